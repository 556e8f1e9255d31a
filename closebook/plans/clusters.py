"""Business cases across ledgers: items and cases linked directly or through chains.

Every row naming both an item and a case links them.  The connected
components of that item-case graph are one business case each; a component
is named by its least case number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.ids import digit_id
from closebook.operators.graph import hub_labels, spoke_labels
from closebook.operators.unions import stack
from closebook.sources.tables import read_table

LINK_TABLES = ("pel_pending", "pel_checks", "pel_submittals", "mor_submittals")


def item_case_edges(*tables: DataFrame) -> DataFrame:
    """Distinct (item, case) pairs named together on a row of any of the tables."""
    rows = stack([t.select(digit_id(F.col("lt")).alias("lt"), "case_number") for t in tables])
    return rows.where(F.col("lt").isNotNull() & F.col("case_number").isNotNull()).distinct()


def case_link_clusters(*tables: DataFrame) -> DataFrame:
    edges = item_case_edges(*tables).checkpoint()
    cases = hub_labels(edges, spoke="lt", hub="case_number")
    items = spoke_labels(edges, cases, spoke="lt", hub="case_number")
    nodes = stack([
        items.select(F.lit("lt").alias("kind"), F.col("lt").alias("id"), F.col("label").alias("cluster")),
        cases.select(F.lit("case").alias("kind"), F.col("case_number").alias("id"), F.col("label").alias("cluster")),
    ])
    sizes = nodes.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count(F.when(F.col("kind") == "lt", F.lit(1))).alias("items"),
        F.count(F.when(F.col("kind") == "case", F.lit(1))).alias("cases"),
    )
    return nodes.join(sizes, "cluster").select("kind", "id", "cluster", "size", "items", "cases")


def run_case_link_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_link_clusters(*[read_table(spark, tables_dir, t) for t in LINK_TABLES])
