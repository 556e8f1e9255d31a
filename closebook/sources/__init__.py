"""Readers and writers: ledger tables, snapshot and check CSV files, report sinks."""
