"""Numbering copies within groups without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.session import job_folder

DEFAULT_SPLITS = 64


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """128 bits that stand for a row's values (NULLs are equal), to compare rows by a short key."""
    values = [F.col(c) for c in columns or df.columns]
    # A NULL leaves a hash as it was, so which columns are NULL is part of the value.
    missing = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return F.struct(F.xxhash64(missing, *values).alias("a"), F.xxhash64(F.lit("second"), missing, *values).alias("b"))


def copy_rank(df: DataFrame, keys: list[str], alias: str = "copy_rank", splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Number the rows of each group of ``keys`` 1, 2, ... (NULLs are equal).

    A group of identical lines can be arbitrarily large, so a window over the
    group alone could put a third of the table in one task.  Instead each row
    gets an id and a split, rows are numbered within (group, split), and each split is
    offset by the sizes of the splits before it.  The ids are written to the shared
    checkpoint folder first, so that numbers and sizes see the same ones.
    """
    spark, staging = df.sparkSession, job_folder(df.sparkSession, "numbered")
    df.select("*", row_digest(df, keys).alias("_group"), F.monotonically_increasing_id().alias("_rid")).write.parquet(staging)
    ided = spark.read.parquet(staging).withColumn("_split", F.pmod(F.xxhash64("_rid"), F.lit(splits)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ided.groupBy("_group", "_split").agg(F.count(F.lit(1)).alias("_n")).select(
        "_group", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_group", "_split").orderBy("_rid")
    numbered = ided.withColumn("_local", F.row_number().over(within)).join(offsets, ["_group", "_split"])
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(alias))
