"""Copying ledger periods into a lake table partitioned by ledger and month.

The period is bound as SQL parameters (never spliced into query text).  A
rerun replaces exactly the period: partitions the period covers completely
are overwritten; in partly covered months the rows outside the period are
carried over through a staging copy in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.periods import as_date, month_end
from closebook.session import checkpoint_dir
from closebook.sources.sinks import write_partitioned_table
from closebook.sources.tables import paths_like, read_table

LAKE_COLUMNS = [
    "ledger", "lt", "case_number", "rev_amt", "submittal_dte", "job", "ta",
    "line_of_bus", "service_provided", "submittal_type",
]

# One statement for the three ledgers; :start and :end are bound parameters.
PERIOD_SQL = """
SELECT 'pel' AS ledger, lt, case_number, rev_amt, submittal_dte, job, ta,
       CAST(NULL AS STRING) AS line_of_bus, CAST(NULL AS STRING) AS service_provided, CAST(NULL AS STRING) AS submittal_type
FROM {pel} WHERE submittal_dte BETWEEN :start AND :end
UNION ALL
SELECT 'mor', lt, case_number, rev_amt, submittal_dte, job, ta, NULL, NULL, NULL
FROM {mor} WHERE submittal_dte BETWEEN :start AND :end
UNION ALL
SELECT 'lcs', NULL, case_number, rev_amt, submittal_dte, NULL, NULL, line_of_bus, service_provided, submittal_type
FROM {lcs} WHERE submittal_dte BETWEEN :start AND :end
"""


def ledger_period(spark: SparkSession, pel: DataFrame, mor: DataFrame, lcs: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """The three ledgers' rows dated ``start``..``end`` inclusive, in the lake layout."""
    rows = spark.sql(PERIOD_SQL, args={"start": as_date(start), "end": as_date(end)}, pel=pel, mor=mor, lcs=lcs)
    return rows.select(*LAKE_COLUMNS)


def _whole_months(start: date, end: date) -> bool:
    return start.day == 1 and end == month_end(end.year, end.month)


def sync_ledger_period(spark: SparkSession, rows: DataFrame, lake_dir: str, start: date | str, end: date | str) -> None:
    """Write the period's rows into the lake table, replacing only that period."""
    start, end = as_date(start), as_date(end)
    fresh = rows.withColumn("month", F.date_format("submittal_dte", "yyyyMM"))
    if not _whole_months(start, end):
        stored = paths_like(spark, f"{lake_dir.rstrip('/')}/ledger=*")
        existing = spark.read.parquet(lake_dir) if stored else None
        if existing is not None:
            months = [m for m in _months(start, end)]
            keep = existing.where(
                F.col("month").isin(*months) & ~F.col("submittal_dte").between(F.lit(start), F.lit(end))
            ).select(*LAKE_COLUMNS, "month")
            staging = f"{checkpoint_dir(spark).rstrip('/')}/lake-staging-{uuid.uuid4().hex}"
            fresh.select(*LAKE_COLUMNS, "month").unionByName(keep).write.parquet(staging)
            fresh = spark.read.parquet(staging)
    fresh = fresh.select(*LAKE_COLUMNS, "month")
    filled = {(r["ledger"], str(r["month"])) for r in fresh.select("ledger", "month").distinct().collect()}
    write_partitioned_table(fresh, lake_dir, ["ledger", "month"])
    # A ledger without a row in a month of the period leaves no partition to write, so its old one is emptied.
    for month in _months(start, end):
        for path in paths_like(spark, f"{lake_dir.rstrip('/')}/ledger=*/month={month}"):
            if (path.split("/ledger=")[-1].split("/")[0], month) not in filled:
                fresh.drop("ledger", "month").limit(0).write.mode("overwrite").parquet(path)


def _months(start: date, end: date) -> list[str]:
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_lake_period(spark: SparkSession, lake_dir: str, start: date | str, end: date | str) -> DataFrame:
    return (
        spark.read.parquet(lake_dir)
        .where(F.col("submittal_dte").between(F.lit(as_date(start)), F.lit(as_date(end))))
        .select(*LAKE_COLUMNS)
    )


def run_sync_ledger_period(
    spark: SparkSession, tables_dir: str, start: date | str = date(2016, 6, 1), end: date | str = date(2016, 6, 30),
    lake_dir: str | None = None,
) -> DataFrame:
    """Copy the period into ``lake_dir`` (a fresh folder under the checkpoint folder if not given)."""
    lake_dir = lake_dir or f"{checkpoint_dir(spark).rstrip('/')}/ledger-lake-{uuid.uuid4().hex}"
    rows = ledger_period(
        spark, read_table(spark, tables_dir, "pel_submittals"), read_table(spark, tables_dir, "mor_submittals"),
        read_table(spark, tables_dir, "lcs_submittals_all"), start, end,
    )
    sync_ledger_period(spark, rows, lake_dir, start, end)
    return read_lake_period(spark, lake_dir, start, end)
