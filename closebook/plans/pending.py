"""The month-end pending lists: roll-forward, aging, cleared items and line checks.

An item is identified by its id with leading zeros removed from all-digit
values; rows without an id are left out of item counts.  Each item's
listings are ordered by snapshot date with a window partitioned by item (at
most one row per month-end after de-duplication), and compared with the
snapshot calendar to find where it was newly listed or cleared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebook.functions.dates import int_date, month_key
from closebook.functions.ids import digit_id
from closebook.functions.money import check_line_amount, sum_or_zero
from closebook.operators.numbering import copy_rank, row_digest
from closebook.operators.snapshots import snapshot_calendar
from closebook.plans.checks import with_line_facts
from closebook.policy import DEFAULT, Policy
from closebook.session import job_folder
from closebook.sources.sinks import write_validated
from closebook.sources.tables import read_table

AGE_BUCKETS: tuple[tuple[int, int | None, str], ...] = (
    (0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180"), (181, None, "181+"),
)


def item_listings(pending: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per (snapshot, item) with the item's neighbouring listings and the calendar's neighbours."""
    # An item has at most one date per snapshot, so its list stays short whatever its number of lines.
    items = pending.where(F.col("lt").isNotNull()).groupBy(digit_id(F.col("lt")).alias("lt")).agg(
        F.array_sort(F.collect_set("snapshot_date")).alias("_dates")
    )
    listed = items.select("lt", "_dates", F.posexplode("_dates").alias("_i", "snapshot_date"))
    return listed.join(F.broadcast(calendar), "snapshot_date").select(
        "snapshot_date", "lt", "prev_snapshot", "next_snapshot",
        F.get("_dates", F.col("_i") - 1).alias("prev_listed"), F.get("_dates", F.col("_i") + 1).alias("next_listed"),
    )


def _is_new() -> Column:
    return F.col("prev_snapshot").isNull() | ~F.col("prev_listed").eqNullSafe(F.col("prev_snapshot"))


def _clears_next() -> Column:
    return F.col("next_snapshot").isNotNull() & ~F.col("next_listed").eqNullSafe(F.col("next_snapshot"))


def rollforward(pending: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """opening, new, cleared and closing item counts per snapshot, plus ``extra`` aggregates per snapshot."""
    cal = snapshot_calendar(pending)
    listed = item_listings(pending, cal)
    at = listed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("closing"), F.count(F.when(_is_new(), F.lit(1))).alias("new")
    )
    cleared = listed.where(_clears_next()).groupBy(F.col("next_snapshot").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("cleared")
    )
    out = F.broadcast(cal).join(at, "snapshot_date", "left").join(cleared, "snapshot_date", "left")
    if extra:
        per_snap = pending.groupBy("snapshot_date").agg(
            *[c.alias(n) for n, c in extra.items()]
        )
        out = out.join(per_snap, "snapshot_date", "left")
    prev_closing = F.lag(F.coalesce(F.col("closing"), F.lit(0))).over(Window.orderBy("snapshot_date"))
    return out.select(
        "snapshot_date",
        F.coalesce(prev_closing, F.lit(0)).cast("bigint").alias("opening"),
        F.coalesce(F.col("new"), F.lit(0)).cast("bigint").alias("new"),
        F.coalesce(F.col("cleared"), F.lit(0)).cast("bigint").alias("cleared"),
        F.coalesce(F.col("closing"), F.lit(0)).cast("bigint").alias("closing"),
        *[F.col(n) for n in (extra or {})],
    )


def pending_rollforward(pending: DataFrame) -> DataFrame:
    return rollforward(pending, {"closing_proc_fee": sum_or_zero(F.col("proc_fee"))})


def mor_rollforward(mor_pending: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    jobs = policy.accrual.mor_att_jobs
    accrual = F.countDistinct(F.when(F.col("job").isin(*jobs), digit_id(F.col("lt"))))
    out = rollforward(mor_pending, {"accrual_items": accrual})
    return out.withColumn("accrual_items", F.coalesce(F.col("accrual_items"), F.lit(0)).cast("bigint"))


def age_bucket(age: Column) -> Column:
    out = F.lit("unknown")
    for low, high, label in reversed(AGE_BUCKETS):
        test = age >= F.lit(low) if high is None else age.between(low, high)
        out = F.when(test, F.lit(label)).otherwise(out)
    return out


def pending_aging(pending: DataFrame) -> DataFrame:
    age = F.datediff(F.col("snapshot_date"), int_date(F.col("sub_dte")))
    return pending.groupBy("snapshot_date", age_bucket(age).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), sum_or_zero(F.col("proc_fee")).alias("proc_fee")
    )


def cleared_items(pending: DataFrame, checks: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Items that left the list at each month-end, with that month folder's cash for them."""
    cal = snapshot_calendar(pending)
    gone = item_listings(pending, cal).where(_clears_next()).select(
        F.col("next_snapshot").alias("snapshot_date"), "lt", month_key(F.col("next_snapshot")).alias("check_month")
    )
    cash = (
        with_line_facts(checks.where(F.col("lt").isNotNull()), policy)
        .groupBy("check_month", F.col("lt_norm").alias("lt"))
        .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("amount")).alias("cash"))
    )
    joined = gone.join(cash, ["check_month", "lt"], "left")
    lines = F.coalesce(F.col("lines"), F.lit(0))
    return joined.select("snapshot_date", "lt", lines.alias("lines"), "cash", (lines > 0).alias("paid"))


def snapshot_summary(pel_pending: DataFrame, mor_pending: DataFrame) -> DataFrame:
    """Per snapshot: PEL and MOR lines, distinct PEL items, repeated PEL lines and fee totals."""
    fees = ["proc_fee", "boi_fee", "div_fee"]
    whole_lines = pel_pending.groupBy("snapshot_date", row_digest(pel_pending).alias("_line")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in fees]
    )
    pel = whole_lines.groupBy("snapshot_date").agg(
        F.sum("_n").alias("pel_rows"),
        F.count(F.lit(1)).alias("_distinct_lines"),
        *[sum_or_zero(F.col(c)).alias(c) for c in fees],
    )
    items = (
        pel_pending.where(F.col("lt").isNotNull())
        .select("snapshot_date", digit_id(F.col("lt")).alias("lt")).distinct()
        .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("pel_items"))
    )
    mor = mor_pending.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("mor_rows"))
    out = pel.join(items, "snapshot_date", "left").join(mor, "snapshot_date", "full")
    zero = F.lit(0).cast("decimal(38,2)")
    return out.select(
        "snapshot_date",
        F.coalesce(F.col("pel_rows"), F.lit(0)).cast("bigint").alias("pel_rows"),
        F.coalesce(F.col("mor_rows"), F.lit(0)).cast("bigint").alias("mor_rows"),
        F.coalesce(F.col("pel_items"), F.lit(0)).cast("bigint").alias("pel_items"),
        (F.coalesce(F.col("pel_rows"), F.lit(0)) - F.coalesce(F.col("_distinct_lines"), F.lit(0))).cast("bigint").alias("pel_repeats"),
        F.coalesce(F.col("proc_fee"), zero).alias("proc_fee"),
        F.coalesce(F.col("boi_fee"), zero).alias("boi_fee"),
        F.coalesce(F.col("div_fee"), zero).alias("div_fee"),
    )


def validate_pending_rows(pending: DataFrame) -> DataFrame:
    """Every line with its process date, copy number among identical lines and first problem."""
    ranked = copy_rank(pending, pending.columns, alias="dup_rank")
    sub_date = int_date(F.col("sub_dte"))
    problem = (
        F.when(F.col("sub_dte").isNotNull() & sub_date.isNull(), F.lit("bad_sub_dte"))
        .when(F.col("dup_rank") > 1, F.lit("repeated_line"))
    )
    return ranked.select("snapshot_date", "lt", "job", sub_date.alias("sub_date"), "dup_rank", problem.alias("problem"))


def _pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pel_pending")


def run_pending_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_rollforward(_pending(spark, tables_dir))


def run_mor_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mor_rollforward(read_table(spark, tables_dir, "mor_pending"))


def run_pending_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_aging(_pending(spark, tables_dir))


def run_cleared_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleared_items(_pending(spark, tables_dir), read_table(spark, tables_dir, "pel_checks"))


def run_snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_summary(_pending(spark, tables_dir), read_table(spark, tables_dir, "mor_pending"))


def run_validate_pending_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate all lines; one copy of each sound line goes to ``pending_lines`` in ``out_dir``, others to ``pending_lines_quarantine``."""
    out_dir = out_dir or job_folder(spark, "pending-validation")
    validated = validate_pending_rows(_pending(spark, tables_dir))
    return write_validated(validated, f"{out_dir}/pending_lines", f"{out_dir}/pending_lines_quarantine", "snapshot_date")
