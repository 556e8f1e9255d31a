"""Helpers shared by the text operators."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.session import checkpoint_dir

WHITE_SPACE = r"[ \t-\r]"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, for several readers and for lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def words(text: Column) -> Column:
    """Maximal runs of characters other than space and U+0009 to U+000D; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), lambda w: w != "")


def ranked(df: DataFrame, cell: str, order: list[str], splits: int = 64) -> DataFrame:
    """Add ``rank``, gapless from 0 within each ``cell``.

    A cell may hold a third of all rows, so its rows are numbered in ``splits``
    parts chosen by a hash of ``order``, and each part starts after the ones
    before it.  The start table has at most cells x splits rows, which bounds
    the broadcast when the caller's cells are bounded.  ``df`` is read twice
    and must be materialised.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(splits)))
    sizes = parts.groupBy(cell, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(cell).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(cell).alias("_cell"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    numbered = parts.withColumn("_row", F.row_number().over(Window.partitionBy(cell, "_part").orderBy(*order)))
    return (
        numbered.join(F.broadcast(starts), (F.col(cell) == F.col("_cell")) & (F.col("_part") == F.col("_p")))
        .withColumn("rank", F.col("_start") + F.col("_row") - 1)
        .drop("_part", "_p", "_cell", "_start", "_row")
    )


def in_turn_order(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with nulls in role and text made empty and a sort key ``at``.

    Within a conversation rows go by turn number (null first), then role, then text.
    Only rows of one turn number are compared with each other, so a long
    conversation is spread over many tasks.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    tie = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return rows.withColumn("at", F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), tie.alias("tie")))


def joined_digests(rows: DataFrame, key: str, order: list[str], part: str, between: str) -> DataFrame:
    """(``key``, ``sha256``): the digest of each key's ``part`` strings in ``order``, joined by ``between``.

    A digest is a chain, so the strings of one key pass one task, but as a sorted
    stream: memory does not grow with their number.
    """
    kind = rows.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            out = []
            for name, text in zip(batch[key], batch[part], strict=True):
                if state is None or name != last:
                    if state is not None:
                        out.append((last, state.hexdigest()))
                    last, state = name, hashlib.sha256()
                else:
                    state.update(between.encode())
                state.update(text.encode())
            yield pd.DataFrame(out, columns=[key, "sha256"])
        if state is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=[key, "sha256"])

    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, part).mapInPandas(digest, f"{key} {kind}, sha256 string")
