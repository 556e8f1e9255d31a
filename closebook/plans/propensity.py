"""Payment propensity: the chance that an item pending at a month-end is paid the next month.

Examples are (snapshot, item) pairs with features taken only from the item's
snapshot row and the snapshot date; the label says whether a check line for
the item sits in the next month's check folder.  A logistic regression is
trained with Spark ML on earlier snapshots and scores later ones, so no
check data after a snapshot reaches that snapshot's features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import int_date, month_key
from closebook.functions.ids import digit_id
from closebook.plans.checks import with_line_facts
from closebook.sources.tables import read_table

NUMERIC = ["age_days", "age_missing", "log_fee", "log_boi", "log_div", "log_value", "rate", "fee_missing"]
ROW = ["job", "ta_acct", "item_type", "sub_dte", "shares", "strike", "proc_fee_pct", "proc_fee", "boi_fee", "div_fee"]


def examples(pending: DataFrame) -> DataFrame:
    """One row per (snapshot, item): the item's first row there (least values) and its features."""
    items = pending.where(F.col("lt").isNotNull()).withColumn("lt", digit_id(F.col("lt")))
    first = items.groupBy("snapshot_date", "lt").agg(F.min(F.struct(*[F.col(c) for c in ROW])).alias("_r"))

    def r(c: str):
        return F.col(f"_r.{c}")

    age = F.datediff(F.col("snapshot_date"), int_date(r("sub_dte")))

    def log_abs(c):
        return F.log1p(F.abs(F.coalesce(c.cast("double"), F.lit(0.0))))

    return first.select(
        "snapshot_date", "lt",
        F.coalesce(age.cast("double"), F.lit(-1.0)).alias("age_days"),
        age.isNull().cast("double").alias("age_missing"),
        log_abs(r("proc_fee")).alias("log_fee"),
        log_abs(r("boi_fee")).alias("log_boi"),
        log_abs(r("div_fee")).alias("log_div"),
        log_abs(r("shares") * r("strike")).alias("log_value"),
        F.coalesce(r("proc_fee_pct").cast("double"), F.lit(0.0)).alias("rate"),
        r("proc_fee").isNull().cast("double").alias("fee_missing"),
        F.coalesce(r("ta_acct"), F.lit("?")).alias("ta_acct"),
        F.coalesce(r("item_type"), F.lit("?")).alias("item_type"),
        month_key(F.add_months(F.col("snapshot_date"), 1)).alias("next_month"),
    )


def labelled(ex: DataFrame, checks: DataFrame) -> DataFrame:
    paid = with_line_facts(checks.where(F.col("lt").isNotNull())).select(
        F.col("check_month").alias("next_month"), F.col("lt_norm").alias("lt")
    ).distinct().withColumn("label", F.lit(1.0))
    return ex.join(paid, ["next_month", "lt"], "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))


def model_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("ta_acct", "item_type")]
    enc = OneHotEncoder(inputCols=["ta_acct_ix", "item_type_ix"], outputCols=["ta_acct_v", "item_type_v"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMERIC, "ta_acct_v", "item_type_v"], outputCol="features")
    return Pipeline(stages=[*idx, enc, vec, LogisticRegression(maxIter=50, regParam=0.001)])


def payment_propensity(pending: DataFrame, checks: DataFrame, train_from: date, train_to: date,
                       score_from: date, score_to: date) -> DataFrame:
    ex = examples(pending)
    train = labelled(ex.where(F.col("snapshot_date").between(F.lit(train_from), F.lit(train_to))), checks)
    model = model_pipeline().fit(train)
    to_score = ex.where(F.col("snapshot_date").between(F.lit(score_from), F.lit(score_to)))
    scored = model.transform(to_score)
    return scored.select("snapshot_date", "lt", vector_to_array("probability")[1].alias("score"))


def run_payment_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_propensity(
        read_table(spark, tables_dir, "pel_pending"), read_table(spark, tables_dir, "pel_checks"),
        date(2016, 1, 31), date(2016, 8, 31), date(2016, 9, 30), date(2016, 11, 30),
    )
