"""Preparation of training text: filtering, de-duplication, extraction, privacy, packing and tokenising.

Every module holds one operator with its own docstring, a general function of
DataFrames and a ``run_*(spark, tables_dir)`` job over the stored tables.
"""
