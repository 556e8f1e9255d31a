"""Equi-joins that stay balanced when one key value is hot.

Rows whose join key is NULL all hash to the same shuffle partition.  When a
third of a ledger has no case number, that one task would hold a third of the
join.  The joins below give such rows a deterministic salt taken from a hash
of the row, so they spread over ``buckets`` partitions; hot non-NULL keys are
left to AQE's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
DEFAULT_BUCKETS = 16


def _row_salt(df: DataFrame, key: str, buckets: int) -> Column:
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")


def left_join_on_key(left: DataFrame, right: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """SQL ``LEFT OUTER JOIN ... ON left.key = right.key``: NULL keys never match.

    Every left row appears once per matching right row, and at least once.
    Right columns other than ``key`` are appended; ``key`` comes from the left.
    """
    l = left.withColumn(SALT, _row_salt(left, key, buckets)).alias("l")
    r = right.where(F.col(key).isNotNull()).withColumn(SALT, F.lit(0)).alias("r")
    cond = (F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col(f"l.{SALT}") == F.col(f"r.{SALT}"))
    right_cols = [F.col(f"r.{c}") for c in right.columns if c != key]
    return l.join(r, cond, "left").select(*[F.col(f"l.{c}") for c in left.columns], *right_cols)


def inner_join_null_matching(left: DataFrame, right: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Inner join where a NULL key matches every NULL key on the other side.

    This is the pairing a data-frame merge gives.  The NULL-by-NULL pairs are
    produced by salting left NULL rows into ``buckets`` groups and replicating
    the right NULL rows once per group, so no single task builds the product.
    """
    l = left.withColumn(SALT, _row_salt(left, key, buckets)).alias("l")
    replicas = F.when(F.col(key).isNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    r = right.withColumn(SALT, F.explode(replicas)).alias("r")
    cond = F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")) & (F.col(f"l.{SALT}") == F.col(f"r.{SALT}"))
    right_cols = [F.col(f"r.{c}") for c in right.columns if c != key]
    return l.join(r, cond, "inner").select(*[F.col(f"l.{c}") for c in left.columns], *right_cols)


def without_keys(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has no equal in ``right`` (NOT EXISTS; NULLs in right remove nothing).

    The right keys are made distinct first: skew handling cannot split the right side
    of an anti join, so a key on millions of rows must not reach it as such.
    """
    keys = right.select(*on).where(F.coalesce(*[F.col(c).isNotNull() for c in on])).distinct()
    return left.join(keys, on, "left_anti")
