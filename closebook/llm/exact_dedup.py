"""Exact de-duplication by merging sorted runs of text digests up a tree.

Each input partition starts a run of digests.  Runs are merged ``fan_in`` at a
time, level by level, until one is left; every level sorts a run by digest and
keeps one entry per digest with the best document so far and the number of
copies.  A text that makes up a third of the table therefore never meets in one
task: each level passes on one row per run for it.

Texts are equal when they are the same after every space and U+0009 to U+000D is
deleted.  Of equal texts the longest original (in code points) stays, then the
smallest id (an id comes before null).  An entry is verified at every level: a
second, independent hash and the length must agree as well as the SHA-256.

Defined cases: a null text equals an empty one; :func:`decide` gives rows with the
same id and equal text the same verdict, while :func:`drop_copies` keeps exactly one
row of each group, whether or not ids are null or repeated; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import WHITE_SPACE, materialise, read

KEY = ["digest", "second", "size"]


def digested(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of each text and the digest entries that equal texts share."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE + "+", "")
    return docs.select("*", F.length(text).alias("points"), bare.alias("_t")).select(
        *docs.columns,
        "points",
        F.unhex(F.sha2("_t", 256)).alias("digest"),
        F.xxhash64("_t").alias("second"),
        F.octet_length("_t").alias("size"),
    )


def digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: id, digest entries, length and the run it starts in."""
    return digested(docs.select("doc_id", "text")).select("doc_id", "points", *KEY, F.spark_partition_id().alias("run"))


def merged(runs: DataFrame, width: int = 512, fan_in: int = 8) -> DataFrame:
    """One row per digest: ``keep_id``, ``keep_points`` (its length) and ``group_size``.

    The outcome does not depend on which run a row starts in, so a recomputed
    partition cannot change it.
    """
    best = F.struct((-F.col("points")).alias("p"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))
    level = runs.select(*KEY, (F.col("run") % width).alias("run"), best.alias("best"), F.lit(1).cast("long").alias("n"))
    while width >= 1:
        level = level.groupBy(*KEY, "run").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
        level = level.withColumn("run", F.floor(F.col("run") / fan_in))
        width //= fan_in
    return level.select(*KEY, F.col("best.id").alias("keep_id"), (-F.col("best.p")).alias("keep_points"), F.col("n").alias("group_size"))


def decide(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    rows = materialise(digests(docs))
    groups = merged(rows).where("group_size > 1")
    return rows.join(groups, KEY, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with its own columns.

    Rows are told apart by digest, length and id.  Rows that agree in all three and are
    the best of their group are reduced to one, first within each task.
    """
    rows = materialise(digests(docs))
    groups = merged(rows).where("group_size > 1")
    best = (F.col("points") == F.col("keep_points")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    same = [*KEY, "points", "doc_id"]
    copies = materialise(rows.join(groups, KEY).groupBy(*same).agg(F.count("*").alias("n"), F.first(best).alias("best")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    held = digested(docs.select(row, "doc_id", "text")).drop("text")

    def among(marks: DataFrame, how: str) -> DataFrame:
        marks = marks.select(*[F.col(c).alias(f"_{c}") for c in same])
        equal = [held[c].eqNullSafe(marks[f"_{c}"]) if c == "doc_id" else held[c] == marks[f"_{c}"] for c in same]
        return held.join(marks, equal, how)

    sole = among(copies.where("not (best and n = 1)"), "left_anti").select("_row.*")
    repeated = among(copies.where("best and n > 1"), "left_semi").dropDuplicates(KEY).select("_row.*")
    return sole.union(repeated)


def run_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for every document, with the size of its group of equal texts."""
    return decide(read(spark, tables_dir, "documents"))
