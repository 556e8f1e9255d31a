"""Current state of every PEL item, kept by merging month-end snapshots in date order.

The state table holds one version per applied snapshot, in folders
``as_of=<snapshot date>``; the current state is the latest version.
Applying a snapshot reads the current version, merges the snapshot's items
into it (a full outer join by item) and writes the next version.  A snapshot
dated on or before the latest applied one is skipped, so reapplying is a
no-op and a restart continues after the last applied snapshot.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from closebook.functions.ids import digit_id
from closebook.functions.periods import as_date
from closebook.operators.snapshots import snapshot_calendar
from closebook.session import checkpoint_dir
from closebook.sources.tables import paths_like, read_table

ATTRIBUTES = ["job", "case_number", "ta", "proc_fee"]
STATE_SCHEMA = StructType([
    StructField("lt", StringType()),
    StructField("first_listed", DateType()),
    StructField("last_listed", DateType()),
    StructField("times_listed", IntegerType()),
    StructField("status", StringType()),
    StructField("cleared_after", DateType()),
    StructField("job", LongType()),
    StructField("case_number", StringType()),
    StructField("ta", StringType()),
    StructField("proc_fee", DecimalType(18, 2)),
])
STATE_COLUMNS = STATE_SCHEMA.fieldNames()


def snapshot_items(snapshot: DataFrame) -> DataFrame:
    """One row per item of a snapshot with the attributes of one of its rows (the least, for determinism)."""
    attrs = F.struct(*[F.col(a) for a in ATTRIBUTES])
    return (
        snapshot.where(F.col("lt").isNotNull())
        .withColumn("lt", digit_id(F.col("lt")))
        .groupBy("lt")
        .agg(F.min(attrs).alias("_a"))
        .select("lt", *[F.col(f"_a.{a}").alias(a) for a in ATTRIBUTES])
    )


def merge_snapshot(state: DataFrame, snapshot: DataFrame, snapshot_date: date | str) -> DataFrame:
    """The state after applying one snapshot."""
    s_date = F.lit(as_date(snapshot_date))
    n = snapshot_items(snapshot).withColumn("_listed", F.lit(True)).alias("n")
    s = state.alias("s")
    j = s.join(n, F.col("s.lt") == F.col("n.lt"), "full")
    listed = F.col("n._listed").isNotNull()
    return j.select(
        F.coalesce(F.col("n.lt"), F.col("s.lt")).alias("lt"),
        F.when(listed, F.coalesce(F.col("s.first_listed"), s_date)).otherwise(F.col("s.first_listed")).alias("first_listed"),
        F.when(listed, s_date).otherwise(F.col("s.last_listed")).alias("last_listed"),
        F.when(listed, F.coalesce(F.col("s.times_listed"), F.lit(0)) + 1).otherwise(F.col("s.times_listed")).cast("int").alias("times_listed"),
        F.when(listed, F.lit("pending")).otherwise(F.lit("cleared")).alias("status"),
        F.when(listed, F.lit(None).cast("date"))
        .when(F.col("s.status") == F.lit("pending"), s_date)
        .otherwise(F.col("s.cleared_after")).alias("cleared_after"),
        *[F.when(listed, F.col(f"n.{a}")).otherwise(F.col(f"s.{a}")).alias(a) for a in ATTRIBUTES],
    )


class PendingStateTable:
    """A versioned item-state table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last_applied(self) -> date | None:
        """Date of the newest version that was written to its end; one cut off half-way does not count."""
        done = paths_like(self.spark, f"{self.path}/as_of=*/_SUCCESS")
        return max((date.fromisoformat(p.split("/as_of=")[-1].split("/")[0]) for p in done), default=None)

    def current(self) -> DataFrame:
        last = self.last_applied()
        if last is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(f"{self.path}/as_of={last.isoformat()}").select(*STATE_COLUMNS)

    def apply(self, snapshot: DataFrame, snapshot_date: date | str) -> bool:
        """Merge one snapshot; returns False (and changes nothing) if it is not after the last applied one."""
        snapshot_date = as_date(snapshot_date)
        last = self.last_applied()
        if last is not None and snapshot_date <= last:
            return False
        merged = merge_snapshot(self.current(), snapshot, snapshot_date)
        merged.write.mode("overwrite").parquet(f"{self.path}/as_of={snapshot_date.isoformat()}")
        return True


def apply_snapshots(table: PendingStateTable, pending: DataFrame) -> DataFrame:
    """Apply every snapshot of ``pending`` after the table's last applied one, in date order."""
    dates = [r[0] for r in pending.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for d in dates:
        table.apply(pending.where(F.col("snapshot_date") == F.lit(d)), d)
    return table.current()


def pending_state(pending: DataFrame) -> DataFrame:
    """The same final state computed in one pass (for checking the merge)."""
    cal = snapshot_calendar(pending)
    items = pending.where(F.col("lt").isNotNull()).withColumn("lt", digit_id(F.col("lt")))
    per_item = items.groupBy("lt").agg(
        F.min("snapshot_date").alias("first_listed"),
        F.max("snapshot_date").alias("last_listed"),
        F.countDistinct("snapshot_date").cast("int").alias("times_listed"),
    )
    attrs = F.struct(*[F.col(a) for a in ATTRIBUTES])
    last_rows = items.join(per_item.select("lt", F.col("last_listed").alias("snapshot_date")), ["lt", "snapshot_date"]).groupBy("lt").agg(
        F.min(attrs).alias("_a")
    )
    out = (
        per_item.join(last_rows, "lt")
        .join(F.broadcast(cal.select(F.col("snapshot_date").alias("last_listed"), "next_snapshot")), "last_listed")
    )
    # The calendar has no next snapshot only for the final one.
    pending_now = F.col("next_snapshot").isNull()
    return out.select(
        "lt", "first_listed", "last_listed", "times_listed",
        F.when(pending_now, F.lit("pending")).otherwise(F.lit("cleared")).alias("status"),
        F.when(pending_now, F.lit(None).cast("date")).otherwise(F.col("next_snapshot")).alias("cleared_after"),
        *[F.col(f"_a.{a}").alias(a) for a in ATTRIBUTES],
    )


def run_upsert_pending_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge all snapshots into the state table at ``state_dir`` (a fresh folder under the checkpoint folder if not given)."""
    state_dir = state_dir or f"{checkpoint_dir(spark).rstrip('/')}/pending-state-{uuid.uuid4().hex}"
    return apply_snapshots(PendingStateTable(spark, state_dir), read_table(spark, tables_dir, "pel_pending"))
