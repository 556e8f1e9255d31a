"""Duplicate submittals: marked duplicates by line of business, rows posted twice, and probable double entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.dates import month_key
from closebook.functions.ids import digit_id
from closebook.functions.money import thousands_text
from closebook.functions.periods import as_date
from closebook.operators.unions import stack
from closebook.sources.tables import read_table

LEDGER_COLUMNS = ["lt", "case_number", "rev_amt", "submittal_dte", "job", "ta"]


def _duplicate_totals(dups: DataFrame, by: list) -> DataFrame:
    """Count of rows naming a case or item, and the revenue sum (NULL when no amount)."""
    return dups.groupBy(*by, F.coalesce(F.col("line_of_bus"), F.col("source")).alias("line_of_bus")).agg(
        F.count(F.coalesce(F.col("dup_case_number"), F.col("lt"))).alias("count"),
        F.sum("rev_amt").cast("decimal(38,2)").alias("revenue"),
    )


def duplicate_summary(dups: DataFrame, start: date | str, end: date | str) -> DataFrame:
    rng = F.col("submittal_dte").between(F.lit(as_date(start)), F.lit(as_date(end)))
    return _duplicate_totals(dups.where(rng), []).select(
        "line_of_bus", "count", thousands_text(F.col("revenue")).alias("revenue")
    )


def duplicate_summary_series(dups: DataFrame) -> DataFrame:
    d = F.col("submittal_dte")
    return _duplicate_totals(dups.where(d.isNotNull()), [month_key(d).alias("month")]).select(
        "month", "line_of_bus", "count", "revenue"
    )


def ledger_duplicates(pel: DataFrame, mor: DataFrame) -> DataFrame:
    """Groups of identical rows (NULLs equal) posted two or more times, per ledger."""
    rows = stack([
        pel.select(F.lit("pel").alias("ledger"), *LEDGER_COLUMNS),
        mor.select(F.lit("mor").alias("ledger"), *LEDGER_COLUMNS),
    ])
    return (
        rows.groupBy("ledger", *LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def run_duplicate_summary(
    spark: SparkSession, tables_dir: str, start: date | str = date(2016, 6, 1), end: date | str = date(2016, 6, 30)
) -> DataFrame:
    return duplicate_summary(read_table(spark, tables_dir, "duplicate_submittals"), start, end)


def run_duplicate_summary_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_summary_series(read_table(spark, tables_dir, "duplicate_submittals"))


def run_ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_duplicates(read_table(spark, tables_dir, "pel_submittals"), read_table(spark, tables_dir, "mor_submittals"))


def probable_duplicates(pel: DataFrame, mor: DataFrame, lcs: DataFrame, marked: DataFrame, days: int = 31) -> DataFrame:
    """Submittals that repeat an earlier one though their rows differ.

    A submittal counts as entered before when another one of the same amount names the
    same item or the same case at most ``days`` earlier, in any ledger.  Spellings of ids
    that mean the same are equal; rows equal in every column are reported by
    :func:`ledger_duplicates` and count once here.  ``marked`` tells whether the
    duplicate is known already.  Rows of a key and amount are compared with the one
    before them by date, never pair by pair.
    """
    columns = ["ledger", "lt", "case_number", "rev_amt", "submittal_dte"]
    rows = stack([
        pel.select(F.lit("PEL").alias("ledger"), digit_id(F.col("lt")).alias("lt"), *columns[2:], "job", "ta"),
        mor.select(F.lit("MOR").alias("ledger"), digit_id(F.col("lt")).alias("lt"), *columns[2:], "job", "ta"),
        lcs.select(F.lit("LCS").alias("ledger"), *columns[2:], "line_of_bus", "service_provided", "submittal_type"),
    ]).where((F.col("rev_amt") != 0) & F.col("submittal_dte").isNotNull()).distinct()
    keyed = rows.select(*columns, F.explode(F.create_map(
        F.lit("item"), F.col("lt"), F.lit("case"), F.upper(F.trim("case_number"))
    )).alias("reason", "key")).where(F.col("key").isNotNull())
    # A case has many items; only across ledgers is its amount a sign of double entry.
    earlier = Window.partitionBy("reason", "key", "rev_amt").orderBy("submittal_dte", "ledger", "lt", "case_number")
    before = F.lag(F.struct("ledger", "lt", "submittal_dte")).over(earlier)
    found = keyed.withColumn("before", before).where(
        (F.datediff("submittal_dte", "before.submittal_dte") <= days) & ((F.col("reason") == "item") | (F.col("ledger") != F.col("before.ledger")))
    )
    known = marked.select(
        F.explode(F.array(digit_id(F.col("lt")), F.upper(F.trim("dup_case_number")))).alias("key"), "rev_amt"
    ).where(F.col("key").isNotNull()).distinct().withColumn("known", F.lit(True))
    return found.join(known, ["key", "rev_amt"], "left").groupBy(*columns).agg(
        F.array_join(F.array_sort(F.collect_set("reason")), "+").alias("reason"), F.min("before").alias("before"),
        F.coalesce(F.bool_or("known"), F.lit(False)).alias("marked"),
    ).select(*columns, "reason", F.col("before.ledger").alias("first_ledger"), F.col("before.submittal_dte").alias("first_dte"), "marked")


def run_probable_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ("pel_submittals", "mor_submittals", "lcs_submittals_all", "duplicate_submittals")
    return probable_duplicates(*[read_table(spark, tables_dir, t) for t in tables])
