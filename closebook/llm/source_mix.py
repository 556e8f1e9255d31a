"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source has a weight.  Its target is its share of the corpus's words, but at most
``repeats`` times what it holds; what a source cannot take up is shared out again by
weight.  The mix is made of blocks of equally many words.  Blocks are given to the
sources one by one, each to the highest quotient of target and odd number
(Sainte-Laguë), which yields whole quotas that add up exactly.  A source's quota is
divided among its shards in the same way.

Within a shard the documents stand on a line in an order that the seed decides, and
the line is cut into blocks.  A quota of more blocks than the shard has takes every
block so many times; the blocks that are taken once more follow from the seed.

The number of blocks is fixed, so quotas are as exact for a large corpus as for a
small one.  One number per source and shard is gathered; sources are the entries of a
mixing recipe, not a property of every document.

Defined cases: a null text has no words; documents without a source are a source of
their own, the last; a source without words gets nothing; repeated rows are documents
of their own; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.llm.common import materialise, read, words

SHARDS = 256


def targets(sizes: list[int], weights: list[float], repeats: float) -> list[float]:
    """Words to take from each source: by weight, at most ``repeats`` times its size."""
    out = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > repeats * sizes[i]]
        for i in full or open_:
            out[i] = float(repeats * sizes[i]) if full else unit * weights[i]
            left -= out[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def apportion(seats: int, claims: list[float]) -> list[int]:
    """``seats`` given one by one to the highest claim / (2 x seats held + 1); ties go to the first."""
    total = sum(claims)
    if not total:
        return [0] * len(claims)
    # No claim ends up with fewer seats than this, so the count may start here.
    held = [max(0, math.floor((seats - len(claims) / 2) * c / total - 0.5)) for c in claims]
    queue = [(-c / (2 * h + 1), i) for i, (c, h) in enumerate(zip(claims, held, strict=True)) if c]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        i = queue[0][1]
        held[i] += 1
        heapq.heapreplace(queue, (-claims[i] / (2 * held[i] + 1), i))
    return held


def shard_plan(shard_words: list[int], quota: int, block: int, seed: str) -> list[tuple[int, int, int, int, int, int, int, int]]:
    """Per shard of one source: first word, first block, blocks, times for all, blocks taken once more, stride, shift, times of the block before."""
    starts = [0]
    for n in shard_words:
        starts.append(starts[-1] + n)
    first = [-(-s // block) for s in starts]
    quotas = apportion(quota, [b - a for a, b in zip(first, first[1:])])
    out, before = [], 0
    for shard, (start, at, end, mine) in enumerate(zip(starts, first, first[1:], quotas)):
        n = end - at
        times, more = divmod(mine, n) if n else (0, 0)
        draw = hashlib.blake2b(f"{seed}/{shard}".encode(), digest_size=16).digest()
        stride, shift = int.from_bytes(draw[:4], "big") % max(n, 1), int.from_bytes(draw[4:8], "big") % max(n, 1)
        while math.gcd(stride, n) > 1:
            stride += 1
        out.append((start, at, n, times, more, stride, shift, before))
        if n:
            before = times + (((n - 1) * stride + shift) % n < more)
    return out


def mix(
    docs: DataFrame, weight: Callable[[int, str | None], float], key: str = "doc_id", blocks: int = 1_000_000, repeats: int = 3, seed: int = 0
) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``key``, ``source`` and ``size``; ``weight`` gives a source's weight from
    its number (by name, null last) and its name.  Adds ``source_size``, ``target`` and
    ``taken`` (repeats counted, at most ``repeats`` times ``size``).
    """
    order = F.xxhash64(F.lit(seed), F.col(key), F.col("size"))
    rows = materialise(
        docs.select(key, "source", F.col("size").cast("long").alias("size")).withColumn("_order", order).withColumn("_shard", F.pmod("_order", F.lit(SHARDS)).cast("int"))
    )
    shards: dict[str | None, list[int]] = {}
    for source, shard, size in rows.groupBy("source", "_shard").agg(F.sum("size")).collect():
        shards.setdefault(source, [0] * SHARDS)[shard] = size
    names = sorted(shards, key=lambda s: (s is None, s or ""))
    sizes = [sum(shards[s]) for s in names]
    goals = targets(sizes, [weight(i, s) for i, s in enumerate(names)], repeats)
    block = max(1, -(-sum(sizes) // blocks))
    # A source's last block may be short, so a source that is used up asks for whole blocks.
    claims = [repeats * -(-n // block) if goal >= repeats * n else goal / block for n, goal in zip(sizes, goals, strict=True)]
    plan = []
    for source, n, goal, quota in zip(names, sizes, goals, apportion(round(sum(claims)), claims), strict=True):
        quota = min(quota, repeats * -(-n // block))
        plan += [(source, shard, n, goal, *facts) for shard, facts in enumerate(shard_plan(shards[source], quota, block, f"{seed}/{source}"))]
    table = rows.sparkSession.createDataFrame(
        plan,
        "_source string, _at int, source_size long, target double, _start long, _first long, _blocks long, _times long, _more long, _stride long, _shift long, _before long",
    )
    within = Window.partitionBy("source", "_shard").orderBy("_order", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_end", F.sum("size").over(within)).join(
        table, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_at"))
    )
    begin, end = F.col("_start") + F.col("_end") - F.col("size"), F.col("_start") + F.col("_end")

    def part(taken, i):
        inside = F.least(end, (i + 1) * block) - F.greatest(begin, i * block)
        extra = ((i - F.col("_first")) * F.col("_stride") + F.col("_shift")) % F.col("_blocks") < F.col("_more")
        return taken + inside * F.when(i < F.col("_first"), F.col("_before")).otherwise(F.col("_times") + extra.cast("long"))

    spans = F.sequence(F.floor(begin / block), F.floor((end - 1) / block))
    taken = F.when(F.col("size") > 0, F.aggregate(spans, F.lit(0).cast("long"), part)).otherwise(0)
    return placed.select(key, "source", "size", "source_size", "target", taken.alias("taken"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents with the sources weighing 1, 2, 3, 1, 2, 3, ... in the order of their names."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    return mix(docs, lambda number, _: number % 3 + 1).select("doc_id", "size", "source_size", "target", "taken", "source")
