"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of cells.  Every shard owns the cells that
follow its virtual nodes.  A key falls into the cell of its hash and goes to the
cell's owner while that has room; keys beyond a shard's bound continue clockwise
to the next shard with room.  Only the number of keys per cell is gathered (one
number for each cell, whatever the number of rows); each row then finds its
shard from its cell and its rank in the cell.

With ``slack=0`` the bounds add up to the number of rows, so the shards' row
counts differ by at most one.  With more slack fewer keys leave their owner, and
fewer move when a shard is added.

Defined cases: rows with a null id share one place on the ring; repeated ids are
rows of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import materialise, ranked, read

CELL_BITS = 12


def owners(shards: int, nodes: int = 64) -> list[int]:
    """The shard that owns each cell: that of the last virtual node at or before it."""
    at: dict[int, tuple[int, int]] = {}
    for shard in range(shards):
        for node in range(nodes):
            h = int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")
            cell = h >> (64 - CELL_BITS)
            at[cell] = min(at.get(cell, (h, shard)), (h, shard))
    owner, out = at[max(at)][1], []
    for cell in range(1 << CELL_BITS):
        owner = at[cell][1] if cell in at else owner
        out.append(owner)
    return out


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(rows * (1 + slack) / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def placed(counts: dict[int, int], owner: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, rank after the last, shard, slot of the first) for all keys of all cells."""
    load = [0] * len(room)
    out: list[tuple[int, int, int, int, int]] = []

    def put(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - load[shard])
        if n > 0:
            out.append((cell, first, first + n, shard, load[shard]))
            load[shard] += n
        return max(n, 0)

    over = {cell: (put(cell, 0, n, owner[cell]), n) for cell, n in sorted(counts.items())}
    waiting: deque[list[int]] = deque()
    for lap in range(2):
        for cell, shard in enumerate(owner):
            while waiting and room[shard] > load[shard]:
                first = waiting[0]
                took = put(first[0], first[1], first[2] - first[1], shard)
                first[1] += took
                if first[1] == first[2]:
                    waiting.popleft()
            if lap == 0 and cell in over and over[cell][0] < over[cell][1]:
                waiting.append([cell, *over[cell]])
    # With very many shards some own no cell; the walk does not come by them.
    for cell, first, last in waiting:
        for shard in range(len(room)):
            first += put(cell, first, last - first, shard)
    return out


def assign(rows: DataFrame, key: str = "doc_id", order: list[str] | None = None, shards: int = 8, nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to narrow ``rows``."""
    rows = materialise(rows.withColumn("_cell_of", F.shiftrightunsigned(F.xxhash64(key), 64 - CELL_BITS)))
    counts = {r[0]: r[1] for r in rows.groupBy("_cell_of").count().collect()}
    places = placed(counts, owners(shards, nodes), bounds(sum(counts.values()), shards, slack))
    table = rows.sparkSession.createDataFrame(places, "_at long, _from long, _to long, shard int, _slot long")
    return (
        ranked(rows, "_cell_of", order or [key], splits=4)
        .join(F.broadcast(table), (F.col("_cell_of") == F.col("_at")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to")))
        .withColumn("slot", F.col("_slot") + F.col("rank") - F.col("_from"))
        .drop("_cell_of", "rank", "_at", "_from", "_to", "_slot")
    )


def run_sharding(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign(rows, order=["doc_id", "text_crc32"], shards=shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
