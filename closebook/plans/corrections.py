"""What late check files change in reports of months that are already closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import folder_month, parse_check_date
from closebook.functions.ids import digit_id
from closebook.operators.unions import stack
from closebook.plans.checks import bond_fee_detail
from closebook.plans.transfer import revenue_transfer_series
from closebook.policy import DEFAULT, Policy
from closebook.sources.tables import read_table


def landed_by(month_day: Column) -> Column:
    """Whether a line's file had landed when the month of ``month_day`` ended."""
    return F.to_date("file_modified") <= F.last_day(month_day)


def report_corrections(
    spark: SparkSession, checks: DataFrame, pending: DataFrame, lcs: DataFrame,
    first_month: str = "201605", last_month: str = "201612", policy: Policy = DEFAULT,
) -> DataFrame:
    """Rows of the bond fee and transfer reports whose number differs between the close and now.

    Each report is built from the lines that had landed by its month's end and from all
    lines.  Rows are compared by item, case and amount.
    """

    def bond_fees(lines: DataFrame) -> DataFrame:
        rows, _ = bond_fee_detail(lines, first_month[:4], policy)
        return rows.where(F.col("month").between(first_month, last_month)).select(
            F.lit("bond_fee_detail").alias("report"), "month", digit_id(F.col("lt")).alias("lt"), "case_number", F.col("cash_boi_fee").alias("amount")
        )

    def transfers(lines: DataFrame) -> DataFrame:
        return revenue_transfer_series(spark, lines, pending, lcs, first_month, last_month, policy=policy).select(
            F.lit("revenue_transfer").alias("report"), F.col("check_month").alias("month"), "lt", "case_number", F.col("rev_amt").alias("amount")
        )

    folder = F.try_to_date(folder_month(F.col("source_file")), "yyyyMM")
    then = stack([bond_fees(checks.where(landed_by(parse_check_date(F.col("check_date"))))), transfers(checks.where(landed_by(folder)))])
    now = stack([bond_fees(checks), transfers(checks)])
    rows = stack([then.withColumn("closed", F.lit(True)), now.withColumn("closed", F.lit(False))])
    return (
        rows.groupBy("report", "month", "lt", "case_number", F.col("amount").cast("decimal(38,2)").alias("amount"))
        .agg(F.count_if("closed").alias("before"), F.count_if(~F.col("closed")).alias("after"))
        .where("before != after")
    )


def run_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_corrections(spark, *[read_table(spark, tables_dir, t) for t in ("pel_checks", "pel_pending", "lcs_submittals_all")])
