"""History of the pending list: what was known about an item as of any month-end.

The snapshots list every pending item again each month.  The history holds one row
for each run of successive snapshots in which an item keeps its job, case, agent and
booked fee, with the dates from which and until which the row is valid.  A lookup as
of a month-end is then a filter and finds exactly one row for an item that was
pending, none for one that was not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.ids import digit_id
from closebook.functions.periods import as_date
from closebook.operators.snapshots import snapshot_calendar
from closebook.sources.tables import read_table

VALUES = ["job", "case_number", "ta", "proc_fee"]


def pending_history(pending: DataFrame) -> DataFrame:
    """Validity rows of every item.

    Where a snapshot lists an item on several rows, the least row counts.  The lines of
    an item are combined per snapshot before they are brought together, so an item
    listed on millions of lines arrives as one row a month-end.
    """
    listed = (
        pending.where(F.col("lt").isNotNull())
        .groupBy(digit_id(F.col("lt")).alias("lt"), "snapshot_date")
        .agg(F.min(F.struct(*VALUES)).alias("now"))
        .join(F.broadcast(snapshot_calendar(pending)), "snapshot_date")
    )
    item = Window.partitionBy("lt").orderBy("snapshot_date")
    follows = F.lag("snapshot_date").over(item).eqNullSafe(F.col("prev_snapshot")) & F.lag("now").over(item).eqNullSafe(F.col("now"))
    runs = listed.select(
        "*", (~follows | F.col("prev_snapshot").isNull()).alias("starts"), F.lead("snapshot_date").over(item).alias("next_listed")
    )
    so_far = item.rowsBetween(Window.unboundedPreceding, 0)
    stays = F.col("next_listed") == F.col("next_snapshot")
    return (
        runs.select(
            "*", F.last(F.when(F.col("starts"), F.col("snapshot_date")), ignorenulls=True).over(so_far).alias("valid_from"),
            F.coalesce(F.lead("starts").over(item), F.lit(True)).alias("ends"),
        )
        .where("ends")
        .select(
            "lt", "valid_from", F.col("next_snapshot").alias("valid_to"),
            F.when(F.col("next_snapshot").isNotNull(), F.when(stays, F.lit("changed")).otherwise(F.lit("cleared"))).alias("ended"),
            *[F.col(f"now.{c}").alias(c) for c in VALUES],
        )
    )


def as_of(history: DataFrame, day: date | str) -> DataFrame:
    """The items pending at the month-end ``day`` with what was known about them then."""
    when = F.lit(as_date(day))
    return history.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))


def run_pending_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_history(read_table(spark, tables_dir, "pel_pending"))
