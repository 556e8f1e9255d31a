"""Streaming jobs over check files and ledger rows as they land.

Files are parsed by the same header-aligned reader as in the batch ingest.  File
progress, totals and known lines are kept by Spark's streaming checkpoint and state
store, which read only what a batch touches, however long the history.  Every write
replaces what an earlier attempt at the same batch wrote, so results stay
exactly-once across stops and restarts.
"""
