"""Check (payment) lines: validation, bond fee report, file inventory and agent cash.

Check lines arrive as CSV files in ``<year>/<yyyyMM>/<name>.csv`` folders;
the typed check table keeps each line's ``source_file`` and ``source_row``.
Check dates are typed by hand and parsed strictly; a line whose date is text
that is neither missing nor a real day is quarantined, never guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebook.functions import dates
from closebook.functions.ids import digit_id
from closebook.functions.money import check_line_amount, sum_or_zero
from closebook.policy import DEFAULT, Policy
from closebook.session import job_folder
from closebook.sources.sinks import write_report_csv, write_validated
from closebook.sources.tables import read_table

CONTENT_COLUMNS = [
    "job", "lt", "case_number", "check_date", "ta", "ta_acct",
    "cash_boi_fee", "cash_proc_fee", "div_proc_fee",
]


def with_line_facts(checks: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Add the derived facts of a check line.

    ``check_dte`` (parsed date), ``date_status`` (ok / missing / bad),
    ``lt_norm`` (item id), ``amount`` (line cash, NULL if a part is NULL),
    ``year_folder``, ``check_month`` (month folder) and ``file_date`` (date in
    the file name).
    """
    rules = policy.check_files
    src = F.col("source_file")
    return checks.select(
        "*",
        dates.parse_check_date(F.col("check_date")).alias("check_dte"),
        dates.check_date_status(F.col("check_date")).alias("date_status"),
        digit_id(F.col("lt")).alias("lt_norm"),
        check_line_amount().alias("amount"),
        dates.path_part(src, 1).alias("year_folder"),
        dates.folder_month(src).alias("check_month"),
        dates.name_date(src, rules.name_date_start, rules.name_date_length).alias("file_date"),
    )


def under_year(year: str) -> F.Column:
    """Lines of files anywhere below the year folder (a prefix test the Parquet scan can use)."""
    return F.col("source_file").startswith(f"{year}/")


def bond_fee_lines(checks: DataFrame, year: str = "2016", policy: Policy = DEFAULT) -> DataFrame:
    """CSOS lines with a positive BOI fee under the year folder, with facts added."""
    acct = policy.bond_fee.agent_account
    lines = checks.where(under_year(year) & (F.col("ta_acct") == F.lit(acct)) & (F.col("cash_boi_fee") > 0))
    return with_line_facts(lines, policy)


def bond_fee_detail(checks: DataFrame, year: str = "2016", policy: Policy = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The bond fee detail and its quarantine of lines with unparsable check dates."""
    lines = bond_fee_lines(checks, year, policy)
    report = lines.where(F.col("date_status") != F.lit(dates.DATE_BAD)).select(
        "source_file", "source_row", "file_modified", "job", "lt", "case_number",
        F.col("check_dte").alias("check_date"), "ta", "ta_acct",
        "cash_boi_fee", "cash_proc_fee", "div_proc_fee",
        dates.month_key(F.col("check_dte")).alias("month"),
    )
    return report, unreadable_dates(lines)


def unreadable_dates(lines: DataFrame) -> DataFrame:
    """File, line and text of check dates that are neither missing nor a real day."""
    bad = dates.check_date_status(F.col("check_date")) == F.lit(dates.DATE_BAD)
    return lines.where(bad).select("source_file", "source_row", "check_date", F.lit("bad_date").alias("problem"))


def bond_fee_monthly(checks: DataFrame, year: str = "2016", policy: Policy = DEFAULT) -> DataFrame:
    """BOI fees of the bond fee lines totalled by check month."""
    return (
        bond_fee_lines(checks, year, policy)
        .where(F.col("check_dte").isNotNull())
        .groupBy(dates.month_key(F.col("check_dte")).alias("month"))
        .agg(F.sum("cash_boi_fee").cast("decimal(38,2)").alias("cash_boi_fee"))
    )


def validate_check_rows(checks: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Every line with its parsed date, item id, revenue and the first problem found."""
    lines = with_line_facts(checks, policy)
    problem = (
        F.when(F.col("date_status") == F.lit(dates.DATE_BAD), F.lit("bad_date"))
        .when(F.col("lt").isNull(), F.lit("no_lt"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
    )
    return lines.select(
        "source_file", "source_row", "check_dte", "lt_norm",
        F.col("amount").alias("rev_amt"), problem.alias("problem"), "check_month", "file_date",
    )


def check_file_inventory(checks: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """One row per check file: folder month, name date, landing time, lines, date range, bad dates, cash."""
    return (
        with_line_facts(checks, policy)
        .groupBy("source_file", "check_month", "file_date")
        .agg(
            F.max("file_modified").alias("file_modified"),
            F.count(F.lit(1)).alias("lines"),
            F.min("check_dte").alias("first_check"),
            F.max("check_dte").alias("last_check"),
            F.count(F.when(F.col("date_status") == F.lit(dates.DATE_BAD), F.lit(1))).alias("bad_dates"),
            sum_or_zero(F.col("amount")).alias("cash"),
        )
    )


def check_month_mismatch(checks: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Lines filed in a month folder other than their check date's month."""
    lines = with_line_facts(checks, policy).where(F.col("check_dte").isNotNull())
    folder = F.col("check_month")
    folder_index = F.substring(folder, 1, 4).cast("int") * 12 + F.substring(folder, 5, 2).cast("int")
    date_index = F.year("check_dte") * 12 + F.month("check_dte")
    return lines.where(dates.month_key(F.col("check_dte")) != folder).select(
        "source_file", "source_row", "check_dte",
        folder.alias("folder_month"), (folder_index - date_index).cast("int").alias("months_off"),
    )


def agent_revenue_monthly(checks: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Cash, lines and distinct items per check month and transfer agent."""
    return (
        with_line_facts(checks, policy)
        .where(F.col("check_dte").isNotNull())
        .groupBy(dates.month_key(F.col("check_dte")).alias("month"), "ta")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_or_zero(F.col("amount")).alias("cash"),
            F.countDistinct("lt_norm").alias("items"),
        )
    )


def top_agents_revenue(checks: DataFrame, top: int = 5, policy: Policy = DEFAULT) -> DataFrame:
    """The ``top`` agents by cash in each check month (ties by name)."""
    cash = (
        with_line_facts(checks, policy)
        .where(F.col("check_dte").isNotNull() & F.col("ta").isNotNull())
        .groupBy(dates.month_key(F.col("check_dte")).alias("month"), "ta")
        .agg(sum_or_zero(F.col("amount")).alias("cash"))
    )
    # After aggregation a month holds one row per agent, so the window is small.
    w = Window.partitionBy("month").orderBy(F.col("cash").desc(), F.col("ta").asc())
    return (
        cash.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", "rank", "ta", "cash")
    )


def check_duplicates(checks: DataFrame) -> DataFrame:
    """Line contents occurring on two or more lines, with their copies and files."""
    return (
        checks.groupBy(*CONTENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
        )
        .where(F.col("copies") >= 2)
    )


def approx_distinct_items(checks: DataFrame, relative_sd: float = 0.01, policy: Policy = DEFAULT) -> DataFrame:
    """Exact lines and HyperLogLog++ distinct items per month folder and agent account."""
    return (
        with_line_facts(checks.where(F.col("lt").isNotNull()), policy)
        .groupBy("check_month", "ta_acct")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("lt_norm", relative_sd).cast("double").alias("items_est"),
        )
    )


def approx_fee_quantiles(checks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile line amounts per agent account (rank error 1/accuracy)."""
    amount = check_line_amount()
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        checks.where(amount.isNotNull())
        .groupBy("ta_acct")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "ta_acct", "lines",
            F.col("_q")[0].cast("decimal(20,2)").alias("q50"),
            F.col("_q")[1].cast("decimal(20,2)").alias("q90"),
            F.col("_q")[2].cast("decimal(20,2)").alias("q99"),
        )
    )


def heavy_jobs(checks: DataFrame, share: float = 0.0075) -> DataFrame:
    """Job codes holding at least ``share`` of the lines with a job.

    Counting per job is one partial aggregation (the hot job is combined
    map-side).  The line total is a single number fetched first; jobs are
    then kept by comparing with it as a literal.
    """
    lines = checks.where(F.col("job").isNotNull())
    total = lines.count()
    per_job = lines.groupBy("job").agg(F.count(F.lit(1)).alias("n"))
    return per_job.where(F.col("n") >= F.lit(total * share)).select("job", F.col("n").cast("double").alias("lines_est"))


def _checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pel_checks")


def run_bond_fee_detail(spark: SparkSession, tables_dir: str, year: str = "2016", out_dir: str | None = None) -> DataFrame:
    """The report of ``year``; the lines it cannot date go to ``<year>_bond_fee_quarantine`` in ``out_dir``."""
    report, quarantine = bond_fee_detail(_checks(spark, tables_dir), year)
    write_report_csv(quarantine, out_dir or job_folder(spark, "bond-fees"), "bond_fee_quarantine", year)
    return report


def run_bond_fee_monthly(spark: SparkSession, tables_dir: str, year: str = "2016") -> DataFrame:
    return bond_fee_monthly(_checks(spark, tables_dir), year)


def run_validate_check_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate all lines; usable ones go to ``check_lines`` in ``out_dir``, others to ``check_lines_quarantine``, by month folder."""
    out_dir = out_dir or job_folder(spark, "check-validation")
    validated = validate_check_rows(_checks(spark, tables_dir))
    return write_validated(validated, f"{out_dir}/check_lines", f"{out_dir}/check_lines_quarantine", "check_month")


def run_check_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_file_inventory(_checks(spark, tables_dir))


def run_check_month_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_month_mismatch(_checks(spark, tables_dir))


def run_agent_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_revenue_monthly(_checks(spark, tables_dir))


def run_top_agents_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_agents_revenue(_checks(spark, tables_dir))


def run_check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_duplicates(_checks(spark, tables_dir))


def run_approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_items(_checks(spark, tables_dir))


def run_approx_fee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_fee_quantiles(_checks(spark, tables_dir))


def run_approx_heavy_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_jobs(_checks(spark, tables_dir))
