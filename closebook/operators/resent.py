"""Rows that reached a table twice: check files sent again and ledger rows posted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A check file that is sent again is named like the first one with this before ``.csv``.
RESENT_MARK = "r"


def without_resent_files(checks: DataFrame) -> DataFrame:
    """Check lines without the files that repeat another file.

    A file is a repetition when its name ends ``r.csv`` and the same path without that
    ``r`` is there too.  Only file names are compared; the lines are not shuffled as
    long as the list of repeated files is small enough to be sent to them.
    """
    files = checks.select("source_file").distinct()
    ending = f"{RESENT_MARK}.csv"
    again = files.where(F.endswith("source_file", F.lit(ending))).select(
        F.col("source_file").alias("_again"),
        F.concat(F.substring("source_file", F.lit(1), F.length("source_file") - len(ending)), F.lit(".csv")).alias("source_file"),
    )
    repeated = again.join(files, "source_file", "left_semi").select(F.col("_again").alias("source_file"))
    return checks.join(repeated, "source_file", "left_anti").select(*checks.columns)


def posted_once(submittals: DataFrame) -> DataFrame:
    """Ledger rows (lt, rev_amt, submittal_dte) with double postings removed: rows equal in all three count once."""
    return submittals.select("lt", "rev_amt", "submittal_dte").distinct()
