"""Forward-looking and screening analyses: revenue forecast and booked-fee anomalies.

Both are aggregations over the ledgers: the forecast fits a least-squares
trend per stream and line of business to the monthly totals (with the
recent mean as a fallback); the anomaly screen compares each pending line's
booked fee with its revalued fee and with lines of the same agent account
and rate, using approximate quantiles (mergeable sketches, no group is ever
sorted in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import month_key
from closebook.functions.money import sum_or_zero
from closebook.operators.unions import stack
from closebook.plans.metrics import operating_metrics_monthly
from closebook.plans.revaluation import with_revaluation
from closebook.policy import DEFAULT, Policy
from closebook.sources.tables import read_table


def _month_index(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int") - 1


def _fitted() -> list[F.Column]:
    """Aggregates of a series' months ``m`` and ``revenue`` that :func:`_expected` needs."""
    y, m = F.col("revenue").cast("double"), F.col("m").cast("double")
    return [
        F.count(F.lit(1)).alias("months_used"), F.avg(y).alias("mean_revenue"),
        F.regr_slope(y, m).alias("slope"), F.regr_intercept(y, m).alias("intercept"),
    ]


def _expected(target: F.Column) -> tuple[F.Column, F.Column]:
    """(whether the series has a trend, revenue expected in month ``target``)."""
    trend = F.col("intercept") + F.col("slope") * target.cast("double")
    use_trend = (F.col("months_used") >= 3) & F.col("slope").isNotNull()
    return use_trend, F.when(use_trend, F.greatest(trend, F.lit(0.0))).otherwise(F.col("mean_revenue"))


def revenue_forecast(pel: DataFrame, mor: DataFrame, lcs: DataFrame, history_months: int | None = None,
                     policy: Policy = DEFAULT) -> DataFrame:
    """Next month's revenue per stream and line of business.

    History is all months of the ledgers, or the last ``history_months`` of them; a
    series with at least three months gets a linear trend
    (``regr_slope``/``regr_intercept``), otherwise its mean.
    """
    monthly = operating_metrics_monthly(pel, mor, lcs, policy).withColumn("m", _month_index(F.col("month")))
    # The latest month is one number, fetched from the (small) monthly totals.
    last_m = monthly.agg(F.max("m")).first()[0]
    hist = monthly.withColumn("last_m", F.lit(last_m))
    if history_months:
        hist = hist.where(F.col("m") > F.lit(last_m - history_months))
    fit = hist.groupBy("stream", "line_of_bus", "last_m").agg(*_fitted(), F.max_by(F.col("revenue"), F.col("m")).alias("last_revenue"))
    target = F.col("last_m") + 1
    use_trend, forecast = _expected(target)
    month_text = F.format_string("%04d%02d", (target / 12).cast("int"), (target % 12 + 1).cast("int"))
    return fit.select(
        "stream", "line_of_bus", month_text.alias("forecast_month"), "months_used",
        "last_revenue", F.round("mean_revenue", 2).alias("mean_revenue"),
        F.round(forecast, 2).alias("forecast"),
        F.when(use_trend, F.lit("trend")).otherwise(F.lit("mean")).alias("method"),
    )


def forecast_backtest(pel: DataFrame, mor: DataFrame, lcs: DataFrame, first_month: str = "201607", last_month: str = "201612",
                      policy: Policy = DEFAULT) -> DataFrame:
    """The forecast's method on past months, each from earlier months alone, beside what was then submitted.

    ``naive`` is the revenue of the month before.  A series is a ledger, for location
    submittals a line of business; it is tested in months that it has a row before.
    """
    lcs_type = policy.line_of_business.lcs_submittal_type
    nothing = F.lit(None).cast("string").alias("line_of_bus")
    rows = stack([
        pel.select(F.lit("PEL").alias("stream"), nothing, "submittal_dte", "rev_amt"),
        mor.select(F.lit("MOR").alias("stream"), nothing, "submittal_dte", "rev_amt"),
        lcs.where(F.col("submittal_type") == F.lit(lcs_type)).select(F.lit("LCS").alias("stream"), "line_of_bus", "submittal_dte", "rev_amt"),
    ])
    series = ["stream", "line_of_bus"]
    monthly = rows.where(F.col("submittal_dte").isNotNull()).groupBy(*series, _month_index(month_key(F.col("submittal_dte"))).alias("m")).agg(
        sum_or_zero(F.col("rev_amt")).alias("revenue")
    )
    # Each month of a series serves every later test month: a handful of copies of a few totals.
    first, last = (int(m[:4]) * 12 + int(m[4:]) - 1 for m in (first_month, last_month))
    tests = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("at")
    tested = monthly.select("*", tests)
    told = lambda offset: F.coalesce(F.sum(F.when(F.col("m") == F.col("at") - offset, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)")
    facts = tested.groupBy(*series, "at").agg(told(0).alias("actual"), told(1).alias("naive"))
    fits = tested.where(F.col("m") < F.col("at")).groupBy(*series, "at").agg(*_fitted())
    same = F.col("f.stream").eqNullSafe(F.col("t.stream")) & F.col("f.line_of_bus").eqNullSafe(F.col("t.line_of_bus")) & (F.col("f.at") == F.col("t.at"))
    at = F.col("t.at")
    month = F.format_string("%04d%02d", (at / 12).cast("int"), (at % 12 + 1).cast("int"))
    return fits.alias("f").join(facts.alias("t"), same).select(
        month.alias("month"), "t.stream", "t.line_of_bus", _expected(at)[1].alias("forecast"), "t.actual", "t.naive"
    )


def fee_anomalies(pending: DataFrame, threshold: float = 6.0, policy: Policy = DEFAULT) -> DataFrame:
    """Pending lines whose booked fee is far from its revalued fee or from its peers' fee rate.

    ratio = proc_fee / m2m.  Peers share snapshot, agent account and rate; a
    line is flagged when its ratio lies more than ``threshold`` robust
    deviations (median absolute deviation, from approximate quantiles) from
    the peer median, or when it books a fee on a position revalued at zero.
    """
    lines = with_revaluation(pending.where(F.col("proc_fee").isNotNull()), policy).withColumn(
        "ratio", F.when(F.col("m2m") != 0, (F.col("proc_fee") / F.col("m2m")).cast("double"))
    )
    peer = ["snapshot_date", "ta_acct", "proc_fee_pct"]
    medians = lines.groupBy(*peer).agg(F.percentile_approx("ratio", 0.5, 1000).alias("peer_median"))
    with_median = _attach(lines, medians, peer, "peer_median")
    mads = with_median.groupBy(*peer).agg(
        F.percentile_approx(F.abs(F.col("ratio") - F.col("peer_median")), 0.5, 1000).alias("peer_mad")
    )
    scored = _attach(with_median, mads, peer, "peer_mad")
    spread = F.greatest(F.col("peer_mad"), F.abs(F.col("peer_median")) * F.lit(0.01), F.lit(1e-9))
    score = F.abs(F.col("ratio") - F.col("peer_median")) / spread
    reason = (
        F.when((F.col("m2m") == 0) & (F.col("proc_fee") != 0), F.lit("fee_on_zero_value"))
        .when(score > F.lit(threshold), F.lit("ratio_outlier"))
    )
    return scored.select(
        "snapshot_date", "lt", "job", "ta_acct", "proc_fee_pct", "proc_fee", "m2m", "reval",
        F.round("ratio", 6).alias("ratio"), F.round("peer_median", 6).alias("peer_median"),
        F.round(score, 3).alias("score"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def _attach(rows: DataFrame, per_group: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Add a per-group value to each row; a NULL key is a group of its own."""
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys]
    return rows.alias("r").join(per_group.alias("g"), cond, "left").select("r.*", F.col(f"g.{column}"))


def run_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_forecast(
        read_table(spark, tables_dir, "pel_submittals"), read_table(spark, tables_dir, "mor_submittals"),
        read_table(spark, tables_dir, "lcs_submittals_all"),
    )


def run_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_backtest(*[read_table(spark, tables_dir, t) for t in ("pel_submittals", "mor_submittals", "lcs_submittals_all")])


def run_fee_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fee_anomalies(read_table(spark, tables_dir, "pel_pending"))
