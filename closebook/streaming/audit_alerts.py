"""Audit alerts raised as ledger rows arrive.

A plain streaming query: the three ledgers are read as streams of appended
Parquet files, large submittals are selected and labelled, and the alerts
go to a file sink whose commit log makes each alert appear exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook import schemas
from closebook.operators.unions import stack
from closebook.policy import DEFAULT, Policy

ALERT_COLUMNS = ["source", "lt", "case_number", "line_of_bus", "rev_amt", "submittal_dte"]


def ledger_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def alerts(pel: DataFrame, mor: DataFrame, lcs: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Qualifying rows of any date (works on streaming and static frames alike)."""
    rules = policy.audit
    big = F.col("rev_amt") > F.lit(rules.ledger_threshold)
    ledger_cols = ["lt", "case_number", "rev_amt", "submittal_dte"]
    location = lcs.where(
        (F.col("submittal_type") == F.lit(rules.lcs_submittal_type))
        & (F.col("rev_amt") > F.lit(rules.lcs_threshold))
        & ~F.col("line_of_bus").eqNullSafe(F.lit(rules.excluded_line_of_bus))
    ).select(F.lit("Location").alias("source"), "case_number", "line_of_bus", "rev_amt", "submittal_dte")
    return stack([
        pel.where(big).select(F.lit("PEL").alias("source"), *ledger_cols),
        mor.where(big).select(F.lit("MOR").alias("source"), *ledger_cols),
        location,
    ], ALERT_COLUMNS)


def start_audit_alerts(spark: SparkSession, pel_dir: str, mor_dir: str, lcs_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, policy: Policy = DEFAULT) -> StreamingQuery:
    stream = alerts(
        ledger_stream(spark, pel_dir, schemas.SUBMITTALS),
        ledger_stream(spark, mor_dir, schemas.SUBMITTALS),
        ledger_stream(spark, lcs_dir, schemas.LCS_SUBMITTALS),
        policy,
    )
    writer = stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*ALERT_COLUMNS)
