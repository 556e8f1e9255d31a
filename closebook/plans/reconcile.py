"""Reconciliation across the ledgers: items and cases one table knows and another lacks.

Every comparison is an aggregation per item or case followed by joins of the
aggregated sides (one row per key), so a hot item or case is combined
map-side before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import parse_check_date
from closebook.functions.ids import digit_id
from closebook.functions.money import check_line_amount, sum_or_zero
from closebook.functions.periods import as_date
from closebook.functions.text import name_key
from closebook.operators.joins import without_keys
from closebook.operators.unions import stack
from closebook.sources.tables import read_table


def _items(df: DataFrame) -> DataFrame:
    """Rows with an item id, ``lt`` replaced by the normalised id."""
    return df.where(F.col("lt").isNotNull()).withColumn("lt", digit_id(F.col("lt")))


def days_to_payment(submittals: DataFrame, checks: DataFrame) -> DataFrame:
    submitted = _items(submittals).groupBy("lt").agg(F.min("submittal_dte").alias("submitted"))
    paid = (
        _items(checks)
        .select("lt", parse_check_date(F.col("check_date")).alias("d"))
        .groupBy("lt")
        .agg(F.min("d").alias("first_paid"))
    )
    both = submitted.join(paid, "lt").where(F.col("submitted").isNotNull() & F.col("first_paid").isNotNull())
    return both.select("lt", "submitted", "first_paid", F.datediff("first_paid", "submitted").cast("int").alias("days"))


def submitted_untracked(submittals: DataFrame, checks: DataFrame, pending: DataFrame, last_snapshot: date | str) -> DataFrame:
    per_item = _items(submittals).groupBy("lt").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_or_zero(F.col("rev_amt")).alias("rev_amt"),
        F.min("submittal_dte").alias("submitted"),
    )
    paid = _items(checks).select("lt")
    pending_last = _items(pending.where(F.col("snapshot_date") == F.lit(as_date(last_snapshot)))).select("lt")
    return without_keys(without_keys(per_item, paid, ["lt"]), pending_last, ["lt"])


def paid_unsubmitted(checks: DataFrame, submittals: DataFrame) -> DataFrame:
    per_item = _items(checks).groupBy("lt").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero(check_line_amount()).alias("cash"),
        F.min("source_file").alias("first_file"),
    )
    return without_keys(per_item, _items(submittals).select("lt"), ["lt"])


def pending_unsubmitted(pending: DataFrame, submittals: DataFrame) -> DataFrame:
    per_item = _items(pending).groupBy("lt").agg(
        F.min("snapshot_date").alias("first_listed"),
        F.max("snapshot_date").alias("last_listed"),
        F.countDistinct("snapshot_date").alias("snapshots"),
    )
    return without_keys(per_item, _items(submittals).select("lt"), ["lt"])


def unmatched_lcs_cases(lcs: DataFrame, pel: DataFrame, mor: DataFrame, pending: DataFrame) -> DataFrame:
    per_case = lcs.where(F.col("case_number").isNotNull()).groupBy("case_number").agg(
        F.count(F.lit(1)).alias("lcs_rows"),
        sum_or_zero(F.col("rev_amt")).alias("revenue"),
        F.min("submittal_dte").alias("first_dte"),
    )
    referenced = stack([pel.select("case_number"), mor.select("case_number"), pending.select("case_number")])
    return without_keys(per_case, referenced, ["case_number"])


def agent_name_variants(*tables: DataFrame) -> DataFrame:
    """Raw agent names sharing a case- and space-insensitive key with another raw name."""
    per_name = (
        stack([t.select("ta") for t in tables])
        .where(F.col("ta").isNotNull())
        .groupBy("ta")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("name_key", name_key(F.col("ta")))
    )
    shared = per_name.groupBy("name_key").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return per_name.join(shared, "name_key").select(F.col("ta").alias("variant"), "name_key", "rows")


def run_days_to_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_payment(read_table(spark, tables_dir, "pel_submittals"), read_table(spark, tables_dir, "pel_checks"))


def run_submitted_untracked(spark: SparkSession, tables_dir: str, last_snapshot: date | str = date(2016, 12, 31)) -> DataFrame:
    return submitted_untracked(
        read_table(spark, tables_dir, "pel_submittals"), read_table(spark, tables_dir, "pel_checks"),
        read_table(spark, tables_dir, "pel_pending"), last_snapshot,
    )


def run_paid_unsubmitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_unsubmitted(read_table(spark, tables_dir, "pel_checks"), read_table(spark, tables_dir, "pel_submittals"))


def run_pending_unsubmitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_unsubmitted(read_table(spark, tables_dir, "pel_pending"), read_table(spark, tables_dir, "pel_submittals"))


def run_unmatched_lcs_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_lcs_cases(
        read_table(spark, tables_dir, "lcs_submittals_all"), read_table(spark, tables_dir, "pel_submittals"),
        read_table(spark, tables_dir, "mor_submittals"), read_table(spark, tables_dir, "pel_pending"),
    )


def run_agent_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_name_variants(*[read_table(spark, tables_dir, t) for t in ("pel_pending", "pel_checks", "pel_submittals", "mor_submittals")])
