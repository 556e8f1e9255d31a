"""Plain-SQL statements of what some reports compute, kept beside the reports.

Each ``<report>.sql`` file states the report's result over the ledger tables
registered as views under their own names.  The test suite runs them on an
independent SQL engine and compares the results with the Spark reports.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
