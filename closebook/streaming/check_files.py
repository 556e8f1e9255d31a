"""Streaming ingest of check files into the typed check table.

Lines with a missing or real check date are appended to the check table
(partitioned by batch and month folder); lines with unparsable dates go to
the quarantine table.  Both are keyed by batch id, so each line lands
exactly once however often the query is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import LongType, StructField, StructType

from closebook.sources.ingest import CHECK_TABLE_SCHEMA, dated, split_by_date
from closebook.streaming.common import check_line_stream, read_batches, start, write_batch


def start_check_ingest(spark: SparkSession, landing_root: str, table_dir: str, quarantine_dir: str, checkpoint: str,
                       max_bytes_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both tables are written from one reading of the files
        good, bad = split_by_date(batch)
        write_batch(good, table_dir, batch_id, ["check_month"])
        write_batch(bad, quarantine_dir, batch_id)
        batch.unpersist()

    stream = check_line_stream(spark, landing_root, max_bytes_per_trigger)
    return start(stream, handle, checkpoint, available_now)


def read_check_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The check table as of the last committed batch."""
    schema = StructType(CHECK_TABLE_SCHEMA.fields + [StructField("batch_id", LongType())])
    return dated(read_batches(spark, table_dir, schema))
