"""Streaming de-duplication of check lines (re-sent files repeat every line).

The state store knows every line content that has arrived, with its first copy (in
order of landing time, file and line) and the number of copies.  A batch looks up
its own contents only.  What it changed goes to a log, one partition a batch; the
contents it saw for the first time are appended to the clean check table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.plans.checks import CONTENT_COLUMNS
from closebook.streaming.common import batch_path, check_line_stream, start, write_batch

ARRIVAL = ["file_modified", "source_file", "source_row"]


def known_contents(lines: DataFrame) -> DataFrame:
    """Per content: its first copy, its copies so far and whether this batch is the first to bring it."""
    # A batch has one time of its own, the same when it is repeated after a failure.
    return (
        lines.withColumn("_batch", F.current_timestamp())
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.min(F.struct(*ARRIVAL)).alias("first"), F.count(F.lit(1)).alias("copies"), (F.min("_batch") == F.max("_batch")).alias("is_new"))
    )


def start_check_dedup(spark: SparkSession, landing_root: str, contents_dir: str, clean_dir: str, checkpoint: str,
                      max_bytes_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, contents_dir, batch_id)
        fresh = spark.read.parquet(batch_path(contents_dir, batch_id)).where("is_new")
        write_batch(fresh.select("first.source_file", "first.source_row", *CONTENT_COLUMNS), clean_dir, batch_id)

    contents = known_contents(check_line_stream(spark, landing_root, max_bytes_per_trigger, as_given=True))
    return start(contents, handle, checkpoint, available_now, output_mode="update")


def deduplicated_lines(spark: SparkSession, contents_dir: str) -> DataFrame:
    """One row per distinct content with its first copy and total copies so far."""
    latest = spark.read.parquet(contents_dir).groupBy(*CONTENT_COLUMNS).agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    return latest.select("first.source_file", "first.source_row", *CONTENT_COLUMNS, "copies")
