"""Report sinks.

Reports are written as headered CSV in one folder per report and period.
Each task writes its own part file (with its own header line), so writing
never funnels a report through a single task; rerunning a period overwrites
only that period's folder or partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.session import job_folder, setting

# Writer options that reproduce plain CSV: quote only where needed, keep
# leading and trailing spaces, write NULL as an empty cell.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


# A task writes up to this many partitions side by side.  Its rows need sorting, and
# holding for that, only when it has more.
SIDE_BY_SIDE = ("spark.sql.maxConcurrentOutputFileWriters", "4")


def report_path(out_dir: str, report: str, period: str) -> str:
    return f"{out_dir.rstrip('/')}/{period}_{report}"


def write_report_csv(df: DataFrame, out_dir: str, report: str, period: str) -> str:
    """Write ``df`` as the headered CSV report of one period, replacing an earlier run."""
    path = report_path(out_dir, report, period)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_report_csv(spark: SparkSession, out_dir: str, report: str, period: str, schema: str | None = None) -> DataFrame:
    """The records of a written report, as text unless a ``schema`` is given; cells may hold line breaks."""
    reader = spark.read.options(**CSV_WRITE_OPTIONS).option("multiLine", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(report_path(out_dir, report, period))


def write_partitioned_csv(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write a multi-period report; only the partitions present in ``df`` are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy(*partition_by)
        .csv(path)
    )
    return path


def write_partitioned_table(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write Parquet partitions, replacing only the partitions present in ``df``."""
    with setting(df.sparkSession, *SIDE_BY_SIDE):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return path


def replace_table(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write a whole partitioned table; partitions that ``df`` has no rows for go.

    Rows are first brought together by partition, large ones in several parts, so that
    not every task writes a small file into every partition.
    """
    with setting(df.sparkSession, *SIDE_BY_SIDE):
        df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, column: str, values: list[str | None]) -> str:
    """Replace the Parquet partitions ``values`` of ``column``; one that ``df`` has no rows for becomes empty."""
    write_partitioned_table(df, path, [column])
    filled = {r[0] for r in df.select(column).distinct().collect()}
    for value in set(values) - filled:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        df.where(F.lit(False)).drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={folder}")
    return path


def write_validated(validated: DataFrame, clean_dir: str, quarantine_dir: str, period: str) -> DataFrame:
    """Sort validated rows into a clean table and a quarantine table, and return all of them.

    A row belongs to the quarantine when its ``problem`` is not null.  Both tables are
    partitioned by ``period`` and lose what they held of the periods in ``validated``,
    also where no such row is left.  The rows are validated once: they are staged in the
    shared checkpoint folder, from which both tables are written.
    """
    spark = validated.sparkSession
    staging = job_folder(spark, "validated")
    validated.write.parquet(staging)
    rows = spark.read.parquet(staging)
    periods = [r[0] for r in rows.select(period).distinct().collect()]
    replace_partitions(rows.where("problem IS NULL").drop("problem"), clean_dir, period, periods)
    replace_partitions(rows.where("problem IS NOT NULL"), quarantine_dir, period, periods)
    return rows
