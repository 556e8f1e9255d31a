"""Cash received against what was submitted or accrued, and how it changes after a close.

Check lines of files that were sent again are left out throughout, and a line counts
from the day typed on it, not from its folder.  Every comparison first totals the
lines of an item per month (or per month-end), so an item paid by millions of lines
reaches a join or a window as a few rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.dates import month_key, parse_check_date
from closebook.functions.ids import digit_id
from closebook.functions.money import check_line_amount, pending_line_amount, sum_or_zero
from closebook.functions.periods import as_date
from closebook.functions.rules import pel_accrual_class
from closebook.functions.text import name_key
from closebook.operators.joins import left_join_on_key
from closebook.operators.resent import posted_once, without_resent_files
from closebook.operators.unions import stack
from closebook.policy import DEFAULT, Policy
from closebook.sources.tables import read_table

LAST_DAY = date(2016, 12, 31)


def cash_lines(checks: DataFrame) -> DataFrame:
    """Lines that count: item ``lt``, day ``check_dte`` (null if none can be read), ``amount`` and landing time."""
    return without_resent_files(checks).select(
        digit_id(F.col("lt")).alias("lt"), parse_check_date(F.col("check_date")).alias("check_dte"),
        check_line_amount().alias("amount"), "file_modified",
    )


def _months(day: Column) -> Column:
    """Months since year 0, to subtract one month from another."""
    return F.year(day) * 12 + F.month(day)


def cash_restatement(checks: DataFrame) -> DataFrame:
    """Cash of each check month by the month its lines landed in, with the running total and what came after the month."""
    rows = (
        cash_lines(checks).where(F.col("check_dte").isNotNull())
        .groupBy(month_key(F.col("check_dte")).alias("month"), month_key(F.col("file_modified")).alias("landed_month"))
        .agg(F.count("*").alias("lines"), sum_or_zero(F.col("amount")).alias("cash"))
    )
    so_far = Window.partitionBy("month").orderBy("landed_month").rowsBetween(Window.unboundedPreceding, 0)
    late = F.when(F.col("landed_month") > F.col("month"), F.col("cash"))
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("decimal(38,2)")
    return rows.select("*", total(F.col("cash")).alias("cash_to_date"), total(late).alias("adjustment"))


def submitted_items(submittals: DataFrame) -> DataFrame:
    """Per item: first submittal day and revenue, double postings removed."""
    rows = posted_once(submittals.where(F.col("lt").isNotNull()).withColumn("lt", digit_id(F.col("lt"))))
    return rows.groupBy("lt").agg(F.min("submittal_dte").alias("submitted_on"), sum_or_zero(F.col("rev_amt")).alias("submitted"))


def collection_curve(submittals: DataFrame, checks: DataFrame, last_day: date | str = LAST_DAY) -> DataFrame:
    """Share of each submittal month's revenue collected after every further month up to ``last_day``."""
    end = F.lit(as_date(last_day))
    items = submitted_items(submittals).where(F.col("submitted_on") <= F.last_day(end)).withColumn("first", F.trunc("submitted_on", "month"))
    cash = (
        cash_lines(checks).where(F.col("lt").isNotNull() & (F.col("check_dte") <= end))
        .groupBy("lt", F.trunc("check_dte", "month").alias("paid")).agg(sum_or_zero(F.col("amount")).alias("cash"))
    )
    age = F.greatest(_months(F.col("paid")) - _months(F.col("first")), F.lit(0)).alias("age")
    received = items.select("lt", "first").join(cash, "lt").groupBy("first", age).agg(sum_or_zero(F.col("cash")).alias("cash"))
    # One row for every age of every cohort, also where nothing came in.
    ages = items.groupBy("first").agg(sum_or_zero(F.col("submitted")).alias("submitted")).select(
        "*", F.explode(F.sequence(F.lit(0), _months(end) - _months(F.col("first")))).alias("age")
    )
    rows = ages.join(received, ["first", "age"], "left").withColumn("cash", F.coalesce("cash", F.lit(0)).cast("decimal(38,2)"))
    so_far = F.sum("cash").over(Window.partitionBy("first").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)")
    return rows.withColumn("cash_to_date", so_far).select(
        month_key(F.col("first")).alias("cohort"), "age", "submitted", "cash", "cash_to_date",
        F.when(F.col("submitted") != 0, F.col("cash_to_date").cast("double") / F.col("submitted").cast("double")).alias("collected"),
    )


def accrual_true_up(pending: DataFrame, checks: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Fees accrued at each month-end against the cash that the accrued items brought later.

    A payment falls to the last month-end before it; the cash after a month-end is the
    running sum from the latest month-end back.  So no payment is matched with every
    snapshot before it.
    """
    rules = policy.accrual
    rows = pending.select(
        "snapshot_date", digit_id(F.col("lt")).alias("lt"), pel_accrual_class(F.col("ta"), F.col("job"), rules).alias("tatype"),
        pending_line_amount().alias("fee"),
    ).where(F.col("tatype") != F.lit(rules.not_applicable))
    accrued = rows.groupBy("snapshot_date", "tatype").agg(sum_or_zero(F.col("fee")).alias("accrued"))
    # A handful of month-ends; they enter the plan as literals.
    month_ends = sorted(r[0] for r in pending.select("snapshot_date").distinct().collect())
    before = F.array_max(F.filter(F.lit(month_ends or [LAST_DAY]), lambda s: s < F.col("check_dte")))
    cash = (
        cash_lines(checks).where(F.col("lt").isNotNull()).select("lt", before.alias("snapshot_date"), "amount")
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("lt", "snapshot_date").agg(F.count("*").alias("lines"), sum_or_zero(F.col("amount")).alias("cash"))
    )
    items = rows.where(F.col("lt").isNotNull()).select("lt", "snapshot_date", "tatype").distinct()
    later = Window.partitionBy("lt").orderBy(F.col("snapshot_date").desc()).rangeBetween(Window.unboundedPreceding, 0)
    paid = (
        stack([items, cash]).select("*", F.sum("lines").over(later).alias("_lines"), F.sum("cash").over(later).alias("_cash"))
        .where(F.col("tatype").isNotNull())
        .groupBy("snapshot_date", "tatype")
        .agg(F.count("*").alias("items"), F.count_if(F.col("_lines") > 0).alias("paid_items"), sum_or_zero(F.col("_cash")).alias("cash"))
    )
    zero = F.lit(0).cast("bigint")
    money = F.coalesce("cash", F.lit(0)).cast("decimal(38,2)")
    return accrued.join(paid, ["snapshot_date", "tatype"], "left").select(
        "snapshot_date", "tatype", F.coalesce("items", zero).alias("items"), "accrued", F.coalesce("paid_items", zero).alias("paid_items"),
        money.alias("cash"), (F.col("accrued") - money).cast("decimal(38,2)").alias("open"),
    )


def item_reconciliation(submittals: DataFrame, checks: DataFrame, pending: DataFrame, last_snapshot: date | str = LAST_DAY) -> DataFrame:
    """Every item of any of the three tables once, with submitted revenue, cash and how they compare.

    The tables are stacked and totalled together: one shuffle of per-item partial
    totals takes the place of two outer joins.
    """
    posted = posted_once(submittals.where(F.col("lt").isNotNull()).withColumn("lt", digit_id(F.col("lt"))))
    lines = cash_lines(checks).where(F.col("lt").isNotNull())
    listed = pending.where(F.col("lt").isNotNull()).select(
        digit_id(F.col("lt")).alias("lt"), (F.col("snapshot_date") == F.lit(as_date(last_snapshot))).alias("pending")
    )
    # Items known only from a file that was sent again are items all the same.
    known = checks.where(F.col("lt").isNotNull()).select(digit_id(F.col("lt")).alias("lt"))
    rows = stack([
        posted.select("lt", F.col("rev_amt").alias("submitted"), F.lit(1).alias("posting")),
        lines.select("lt", F.col("amount").alias("cash"), F.lit(1).alias("line")),
        listed, known,
    ])
    per_item = rows.groupBy("lt").agg(
        sum_or_zero(F.col("submitted")).alias("submitted"), sum_or_zero(F.col("cash")).alias("cash"),
        F.coalesce(F.bool_or("pending"), F.lit(False)).alias("pending"), F.count("posting").alias("postings"), F.count("line").alias("lines"),
    )
    difference = (F.col("submitted") - F.col("cash")).cast("decimal(38,2)")
    status = (
        F.when(F.col("postings") == 0, "unsubmitted").when(F.col("lines") == 0, "unpaid")
        .when(difference == 0, "matched").when(difference > 0, "short").otherwise("over")
    )
    return per_item.select("lt", "submitted", "cash", difference.alias("difference"), "pending", status.alias("status"))


def run_cash_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash_restatement(read_table(spark, tables_dir, "pel_checks"))


def run_collection_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_curve(read_table(spark, tables_dir, "pel_submittals"), read_table(spark, tables_dir, "pel_checks"))


def run_accrual_true_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accrual_true_up(read_table(spark, tables_dir, "pel_pending"), read_table(spark, tables_dir, "pel_checks"))


def run_item_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_reconciliation(*[read_table(spark, tables_dir, t) for t in ("pel_submittals", "pel_checks", "pel_pending")])


def collection_forecast(curve: DataFrame, first: str = "201601", last: str = "201612") -> DataFrame:
    """Cash still to come from each cohort of the :func:`collection_curve`, month by month, up to the age of the oldest one.

    A cohort grows from one age to the next as all cohorts together did that are old
    enough to show it.
    """
    known = curve.where(F.col("cohort").between(first, last)).select("cohort", "age", F.col("cash_to_date").cast("double").alias("total"))
    step = Window.partitionBy("cohort").orderBy("age")
    both = known.withColumn("next", F.lead("total").over(step)).where(F.col("next").isNotNull())
    growth = both.groupBy("age").agg((F.sum("next") / F.nullif(F.sum("total"), F.lit(0.0))).alias("factor"))
    oldest = int(last[:4]) * 12 + int(last[4:]) - int(first[:4]) * 12 - int(first[4:])
    now = known.groupBy("cohort").agg(F.max("age").alias("now"), F.max_by("total", "age").alias("total"))
    ahead = now.where(F.col("now") < oldest).withColumn("until", F.explode(F.sequence(F.col("now") + 1, F.lit(oldest))))
    steps = ahead.withColumn("age", F.explode(F.sequence("now", F.col("until") - 1))).join(growth, "age", "left")
    expected = steps.groupBy("cohort", F.col("until").alias("age"), "total").agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("grown"))
    rows = expected.withColumn("cash_to_date", F.col("total") * F.col("grown"))
    month = F.add_months(F.to_date("cohort", "yyyyMM"), F.col("age"))
    return rows.select(
        "cohort", "age", month_key(month).alias("month"),
        (F.col("cash_to_date") - F.coalesce(F.lag("cash_to_date").over(step), F.col("total"))).alias("cash"), "cash_to_date",
    )


def payment_survival(submittals: DataFrame, checks: DataFrame, year: int = 2016) -> DataFrame:
    """Share of each agent's items still unpaid after so many days, counting items not yet paid for as long as they were watched."""
    end = F.lit(date(year, 12, 31))
    items = (
        submittals.where(F.col("lt").isNotNull()).groupBy(digit_id(F.col("lt")).alias("lt"))
        .agg(F.min("submittal_dte").alias("submitted_on"), F.min(name_key(F.col("ta"))).alias("agent"))
        .where(F.year("submitted_on") == year)
    )
    paid = (
        checks.where(F.col("lt").isNotNull()).select(digit_id(F.col("lt")).alias("lt"), parse_check_date(F.col("check_date")).alias("day"))
        .where(F.col("day") <= end).groupBy("lt").agg(F.min("day").alias("paid_on"))
    )
    days = F.greatest(F.datediff(F.coalesce("paid_on", end), "submitted_on"), F.lit(0)).alias("days")
    counts = items.join(paid, "lt", "left").groupBy("agent", days).agg(F.count("*").alias("items"), F.count("paid_on").alias("paid"))
    # One row per agent and day from here on.
    longest = Window.partitionBy("agent").orderBy(F.col("days").desc())
    at_risk = counts.withColumn("at_risk", F.sum("items").over(longest)).where(F.col("paid") > 0)
    so_far = Window.partitionBy("agent").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(
        "agent", "days", "at_risk", "paid", F.product(1 - F.col("paid") / F.col("at_risk")).over(so_far).alias("unpaid_share")
    )


def place_unidentified_cash(submittals: DataFrame, checks: DataFrame, pending: DataFrame) -> DataFrame:
    """Check lines without an item id, each with the items of its case that are still short of cash."""
    lines = without_resent_files(checks.select("source_file", "source_row", "lt", "case_number", check_line_amount().cast("decimal(20,2)").alias("amount")))
    short = item_reconciliation(submittals, checks, pending).where("difference > 0").select("lt", F.col("difference").alias("open"))
    named = submittals.where(F.col("lt").isNotNull() & F.col("case_number").isNotNull()).select("case_number", digit_id(F.col("lt")).alias("lt")).distinct()
    return left_join_on_key(lines.where(F.col("lt").isNull()).drop("lt"), named.join(short, "lt"), "case_number").select(
        "source_file", "source_row", "case_number", "amount", "lt", "open",
        F.when(F.col("lt").isNotNull(), F.coalesce(F.col("open") == F.col("amount"), F.lit(False))).alias("exact"),
    )


def run_collection_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_forecast(run_collection_curve(spark, tables_dir))


def run_payment_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_survival(read_table(spark, tables_dir, "pel_submittals"), read_table(spark, tables_dir, "pel_checks"))


def run_place_unidentified_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return place_unidentified_cash(*[read_table(spark, tables_dir, t) for t in ("pel_submittals", "pel_checks", "pel_pending")])
