"""Near-duplicate groups by an inverted join on MinHash signature coordinates.

A document is its set of shingles of a few words (five by default), with A-Z in lower case.  Two
documents are linked when their sets' Jaccard similarity is at least 0.8.

1. Equal sets are found by a digest; one document stands for each set.
2. Every set gets a signature of 128 minimums.  Two linked sets agree in at least
   ``MATCHES`` coordinates, but for about one pair in 5,000 right at the threshold.
3. *Prefix*: to agree in ``MATCHES`` coordinates, two signatures must share one of
   the ``COORDINATES - MATCHES + 1`` rarest coordinate values of each, so documents
   are posted under those alone.  *Skip*: the long lists of frequent values, such as
   those of a passage that many documents quote, come last in that order and are
   hardly ever posted.  Rarity comes from a table of fixed size that counts hashed
   coordinate values over the whole corpus.
4. In every list each document is first compared with one of them, the pivot: the
   one whose values are the most common, which tends to be what the others were
   copied from.  Linked documents become components.  The copies of one text fill many
   long lists; these share the pivot of the largest family (:func:`handed_on`).
5. In a short list, the pairs that lie in different components are compared too.  In
   a long list (thousands of edited copies) that would be too many, and is not
   needed.  Two linked sets x and y share at least 4/9 (|x| + |y|) shingles, so they
   share one *outside* the pivot unless each has that many inside it.  Members of long
   lists are therefore posted again under their shingles outside the pivot.  Pairs that
   share none of these are found by what both *lack* of the pivot (:func:`lacking`), so
   that a family is not compared pair by pair.  Where the pivot itself is edited, its
   members share the shingles that it lost: such long lists get a second pivot, the
   member most like the first, and are settled through that in the same way.  This is
   exact; no pair is left out because a list is long.
6. A large family of copies meets again and again: its members share many lists, short
   and long, with other pivots.  Every member of long lists therefore has a *home*, the
   pivot of the largest family that it resembles.  Two members of one home are settled
   there by step 5 and are not compared for any other list that they share.
7. Members of a list are matched by an *outline* first, two bits of each coordinate.
   Signatures that agree in a coordinate agree in its bits, so none is missed.
8. A pair counts when its signatures collide often enough and its full shingle sets,
   made from the whole texts again, are similar enough.

Defined cases: texts without a word, and null texts, have an empty set and are
linked with nothing; in :func:`group`, rows that share an id count as one document and
rows without an id are linked with nothing; :func:`keep_one` judges such rows by their
texts; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import materialise, read
from closebook.operators.graph import components
from closebook.session import short_lived_shuffles

COORDINATES = 128
MATCHES = 86
#: Words in a shingle unless the caller says otherwise, and at most.
SHINGLE, WIDEST = 5, 16
BUCKETS = 1 << 18
#: Lists with more documents than this are settled through their pivot.
LONG = 50
#: Up to this many pairs (16 bytes each) are sent to the signatures and texts; more are joined by a shuffle.
SENT_PAIRS = 1_000_000

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = int(_RANDOM.integers(1, 2**62)) * 2 + 1
_PLACE = _RANDOM.integers(1, 2**63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _RANDOM.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RANDOM.integers(1, 2**63, COORDINATES, dtype=np.uint64)
_PLACE = np.concatenate((_PLACE, _RANDOM.integers(1, 2**63, WIDEST - 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Hashes of the distinct shingles of a text, sorted; keeps the powers of its word hash."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        if len(raw) > len(self.up):
            n = 1 << int(len(raw)).bit_length()
            self.up, self.down = _powers(_STEP, n), _powers(pow(_STEP, -1, 2**64), n)
        space = np.concatenate(([True], _SPACE[raw], [True]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, np.uint64)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * self.up[: len(raw)], dtype=np.uint64)))
        word = (total[ends] - total[starts]) * self.down[starts]
        word ^= word >> np.uint64(29)
        width = min(self.width, len(word))
        joined = np.full(len(word) - width + 1, width, np.uint64)
        for i in range(width):
            joined += word[i : len(word) - width + 1 + i] * _PLACE[i]
        joined ^= joined >> np.uint64(32)
        joined *= np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
        return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions, high 32 bits."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, ``signature``."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "signature": [signature(s).tobytes() for s in sets],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(made, "doc_id long, n_shingles long, digest binary, signature binary")


def tokens(signatures: pd.Series) -> np.ndarray:
    """One number for each coordinate and its value, a row per signature."""
    values = np.frombuffer(b"".join(signatures), "<u4").reshape(-1, COORDINATES).astype(np.uint64)
    mixed = (values | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def buckets(numbers: np.ndarray) -> np.ndarray:
    return (numbers % np.uint64(BUCKETS)).astype(np.int64)


def frequencies(rows: DataFrame, column: str, numbers: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """How often the ``numbers`` of each hash bucket occur in all rows; ``BUCKETS`` counts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(buckets(numbers(batch[column])).ravel(), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    found = rows.select(column).mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def postings(sets: DataFrame) -> DataFrame:
    """(token, id) of each set's rarest coordinate values, as many as the match threshold needs."""
    counts = sets.sparkSession.sparkContext.broadcast(frequencies(sets, "signature", tokens))
    prefix = COORDINATES - MATCHES + 1

    def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = tokens(batch["signature"])
                found.sort(axis=1)
                often = counts.value[buckets(found)]
                rarest = np.argsort(often, axis=1, kind="stable")[:, :prefix]
                common = np.log(often + 1.0).mean(axis=1)
                yield pd.DataFrame(
                    {"token": np.take_along_axis(found, rarest, axis=1).astype(np.int64).ravel(), "id": np.repeat(batch["id"].to_numpy(), prefix), "common": np.repeat(common, prefix), "size": np.repeat(batch["n_shingles"].to_numpy(), prefix)}
                )

    return sets.select("id", "n_shingles", "signature").mapInPandas(posted, "token long, id long, common double, size long")


def outlines(sets: DataFrame) -> DataFrame:
    """(member, outline): two bits of each coordinate, as four numbers of 64 bits."""

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.frombuffer(b"".join(batch["signature"]), "<u4").reshape(-1, COORDINATES)
                bits = [np.packbits((values >> bit & 1).astype(np.uint8), axis=1).view("<i8") for bit in (0, 1)]
                yield pd.DataFrame({"member": batch["id"], "outline": np.hstack(bits).tolist()})

    return sets.select("id", "signature").mapInPandas(drawn, "member long, outline array<long>")


def colliding(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose signatures agree in enough coordinates, and all pairs from long lists.

    Few pairs are sent to the signatures, so that only those that they name are shuffled.
    """
    pairs = materialise(pairs)
    one = sets.select("id", "signature")
    other = sets.select(F.col("id").alias("pivot"), F.col("signature").alias("against"))
    if pairs.count() <= SENT_PAIRS:
        other = other.join(F.broadcast(pairs.select("pivot").distinct()), "pivot", "left_semi")
        pairs = F.broadcast(pairs)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), "<u4").reshape(-1, COORDINATES) for c in ("signature", "against"))
                yield batch.loc[((a == b).sum(axis=1) >= MATCHES) | batch["long"], ["id", "pivot", "long"]]

    return one.join(pairs, "id").join(other, "pivot").select("id", "pivot", "long", "signature", "against").mapInPandas(
        counted, "id long, pivot long, long boolean"
    )


def handed_on(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (id, pivot) of long lists, with one pivot for lists whose pivots are copies of each other; adds ``long``.

    Any document can be the pivot of a list.  The copies of a text fill many lists, each with
    a pivot of its own among them; a pivot that resembles the pivot of a larger family hands
    its members on to that one, so that each is compared and posted once and not per list.
    """
    families = materialise(stars.groupBy("pivot").agg(F.count("*").alias("n")))
    own = families.select(F.col("pivot").alias("id"), F.col("n").alias("own"))
    greater = stars.join(families, "pivot").join(own, "id").where("n > own or n = own and pivot > id")
    alike = materialise(colliding(greater.select("id", "pivot", F.lit(False).alias("long")), sets).select("id", "pivot"))
    # One step only, to pivots that keep their members: what resembles a copy of a copy may not resemble the first.
    heads = alike.join(alike.select(F.col("id").alias("pivot")).distinct(), "pivot", "left_anti").join(families, "pivot")
    heads = heads.groupBy(F.col("id").alias("pivot")).agg(F.max(F.struct("n", "pivot"))["pivot"].alias("head"))
    moved = stars.join(heads, "pivot", "left").select("id", "pivot", F.coalesce("head", "pivot").alias("head"))
    moved = moved.select("id", "head").union(moved.where("pivot != head").select("pivot", "head"))
    return moved.where("id != head").distinct().select("id", F.col("head").alias("pivot"), F.lit(True).alias("long"))


def compared(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Per pair: ``linked``, the number of shingles of ``id``, of the pivot (``whole``) and of those in both (``inside``).

    Pairs from long lists also have the shingles of ``id`` outside the pivot (``again``) and,
    where :func:`lacking` needs them, those of the pivot that ``id`` lacks (``missing``).
    """
    pairs = materialise(pairs)
    few = pairs.count() <= SENT_PAIRS
    texts = docs.select("doc_id", "text")

    def side(end: str, name: str) -> DataFrame:
        wanted = F.broadcast(pairs) if few else pairs
        return texts.join(wanted, F.col("doc_id") == F.col(end)).select("id", "pivot", "long", F.col("text").alias(name))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            out = []
            for doc, pivot, long, text, against in batch[["id", "pivot", "long", "text", "against"]].itertuples(index=False):
                a, b = shingles(text), shingles(against)
                inside = np.isin(a, b, assume_unique=True)
                both = int(inside.sum())
                mark = np.uint64((pivot * 0x9E3779B97F4A7C15) % 2**64)
                again = (a[~inside] ^ mark).astype(np.int64).tolist() if long else None
                missing = (np.setdiff1d(b, a, assume_unique=True) ^ mark).astype(np.int64).tolist() if long and lacking(len(a), len(b), both) else None
                out.append((doc, pivot, 100 * both >= 80 * (len(a) + len(b) - both), again, missing, both, len(a), len(b)))
            yield pd.DataFrame(out, columns=["id", "pivot", "linked", "again", "missing", "inside", "size", "whole"])

    return (
        side("id", "text")
        .join(side("pivot", "against").drop("long"), ["id", "pivot"])
        .mapInPandas(judged, "id long, pivot long, linked boolean, again array<long>, missing array<long>, inside long, size long, whole long")
    )


def lacking(size: int, whole: int, inside: int) -> int:
    """How many of the pivot's shingles that a member lacks it is posted under.

    Let x and y be linked, of different components, and share no shingle outside the pivot
    p.  One of them, say x, is not linked with p.  With i the shingles inside p, both then
    lack at least a + b shingles of p in common, where a = 4/9 (|x| + |p|) - i(x) > 0 and
    b = 4/9 |y| + 5/9 |p| - i(y) >= 0.  One of the common ones is therefore among the
    first |p| - i(x) - a + 1 that x lacks, in any order that all members keep, and among
    the first 4/9 (|p| - |y|), rounded up, that y lacks.  Edited copies as long as the
    pivot are thus hardly posted at all.

    Members of less than half the pivot's size lack too much of it; see :func:`linked_sets`.
    """
    if 2 * size < whole or 5 * inside < 4 * size:
        return 0
    linked = 9 * inside >= 4 * (size + whole)
    return max(0, -(-4 * (whole - size) // 9) if linked else whole + 1 + -4 * (size + whole) // 9)


def rarest(members: DataFrame, column: str, most: Callable[[int, int, int], int]) -> DataFrame:
    """(token, id, pivot, inside, size) of each member's rarest shingles in ``column``, ``most(size, whole, inside)`` of them."""
    members = members.where(F.col(column).isNotNull())

    def joined(shingles: pd.Series) -> np.ndarray:
        return np.concatenate(shingles.to_numpy()).astype(np.int64).view(np.uint64)

    counts = members.sparkSession.sparkContext.broadcast(frequencies(members, column, joined))

    def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                first = []
                for shingles, size, whole, inside in batch[[column, "size", "whole", "inside"]].itertuples(index=False):
                    found = np.asarray(shingles, np.int64)
                    order = np.lexsort((found, counts.value[buckets(found.view(np.uint64))]))
                    first.append(found[order[: most(size, whole, inside)]])
                lengths = [len(f) for f in first]
                yield pd.DataFrame({"token": np.concatenate(first), **{c: np.repeat(batch[c].to_numpy(), lengths) for c in ("id", "pivot", "inside", "size")}})

    return members.select("id", "pivot", column, "inside", "size", "whole").mapInPandas(posted, "token long, id long, pivot long, inside long, size long")


def outside(size: int, whole: int, inside: int) -> int:
    """How many of its shingles outside the pivot a member is posted under.

    Linked sets share at least four fifths of each, so of any part of a set that they
    share something of, one shared shingle is among its rarest fifth of the set plus one.
    """
    return size // 5 + 1


def homes(members: DataFrame) -> DataFrame:
    """(member, home): of the pivots that hold two thirds of a document, else of all its pivots, the one with the most members."""
    families = members.groupBy("pivot").agg(F.count("*").alias("n"))
    best = F.struct((3 * F.col("inside") >= 2 * F.col("size")).alias("alike"), "n", "pivot")
    return members.join(families, "pivot").groupBy(F.col("id").alias("member")).agg(F.max(best)["pivot"].alias("home"))


def family_posts(members: DataFrame) -> DataFrame:
    """The lists through which members of one pivot meet: ``token``, ``id``, ``pivot``, ``size``, ``inside`` and ``near``.

    ``near`` says how much a member resembles the pivot and is null in lists of members that
    share nothing outside the pivot.
    """
    beyond = rarest(members, "again", outside).withColumn("near", F.expr("2 * inside - size"))
    lacked = rarest(members, "missing", lacking)
    # Of two linked sets, the greater has at most 5/4 of the other's size: both are in `lacked` or both are small parts of the pivot.
    within = members.where("5 * inside >= 4 * size and 8 * size < 5 * whole").select(F.xxhash64("pivot").alias("token"), "id", "pivot", "inside", "size")
    return beyond.unionByName(lacked.unionByName(within).withColumn("near", F.lit(None).cast("long")))


def crossing(posts: DataFrame, parts: DataFrame, settled: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of lists that hold sets of different components not settled elsewhere, with the list's length ``n`` and its member ``next`` to the pivot.

    ``settled`` has the home of each ``member``; two members of one home are settled there.
    """
    elsewhere = F.when(~F.col("home").eqNullSafe(F.col("pivot")), F.col("home"))
    placed = (
        posts.join(parts, posts["id"] == parts["node"], "left")
        .join(settled, posts["id"] == settled["member"], "left")
        .select("token", "id", "inside", "near", "size", F.coalesce("component", "id").alias("part"), elsewhere.alias("settled"))
    )
    lists = placed.groupBy("token").agg(
        F.min("part").alias("a"), F.max("part").alias("b"), F.min("settled").alias("c"), F.max("settled").alias("d"), F.count_if(F.col("settled").isNull()).alias("free"),
        F.count("*").alias("n"), F.max(F.struct("near", "id"))["id"].alias("next"),
    )
    placed = placed.join(lists.where("a < b and (free > 0 or c < d)").select("token", "n", "next"), "token")
    drawn = outlines(sets)
    return materialise(placed.join(drawn, placed["id"] == drawn["member"]).drop("member"))


def matching(placed: DataFrame) -> DataFrame:
    """Distinct pairs that share a list, lie in different components and are not settled by a common home.

    Sets of which one is smaller than four fifths of the other, or whose outlines differ in
    too many coordinates, cannot be linked.
    """
    other = placed.select("token", *[F.col(c).alias(f"{c}_2") for c in ("id", "part", "inside", "near", "size", "settled", "outline")])
    possible = (
        "part < part_2 and 5 * least(size, size_2) >= 4 * greatest(size, size_2) and coalesce(settled != settled_2, true)"
        " and (near is not null or inside is null or 9 * least(inside, inside_2) >= 4 * (size + size_2))"
        " and bit_count((outline[0] ^ outline_2[0]) | (outline[2] ^ outline_2[2]))"
        f" + bit_count((outline[1] ^ outline_2[1]) | (outline[3] ^ outline_2[3])) <= {COORDINATES - MATCHES}"
    )
    return placed.join(other, "token").where(possible).select("id", F.col("id_2").alias("pivot")).distinct().withColumn("long", F.lit(False))


def linked_sets(sets: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(node, component) of the sets that are linked with another set."""
    posts = materialise(postings(sets))
    lists = posts.groupBy("token").agg(F.max(F.struct("common", "id"))["id"].alias("pivot"), F.count("*").alias("n")).where("n > 1")
    listed = materialise(posts.join(lists, "token").select("token", "id", "size", "pivot", (F.col("n") > LONG).alias("long")))
    long = materialise(listed.where("long and id != pivot").select("id", "pivot").distinct())
    stars = listed.where("not long and id != pivot").select("id", "pivot", "long").union(handed_on(long, sets)).groupBy("id", "pivot").agg(F.max("long").alias("long"))
    first = materialise(compared(colliding(stars, sets), docs, width))
    links = first.where("linked").select("id", "pivot")
    parts = components(links, "id", "pivot")
    none = F.lit(None).cast("long")
    members = first.where(F.col("again").isNotNull())
    short = listed.where(~F.col("long")).select("token", "id", none.alias("pivot"), none.alias("inside"), none.alias("near"), "size")
    placed = crossing(short.unionByName(materialise(family_posts(members))), parts, materialise(homes(members)), sets)
    long = (F.col("n") > LONG) & F.col("near").isNotNull()
    pairs = matching(placed.where(~long))
    stars = placed.where(long & (F.col("id") != F.col("next"))).select("id", F.col("next").alias("pivot"), F.lit(True).alias("long")).distinct()
    second = materialise(compared(colliding(stars, sets), docs, width))
    if not second.isEmpty():
        links = links.union(second.where("linked").select("id", "pivot"))
        parts = components(links, "id", "pivot")
        nowhere = sets.select(F.col("id").alias("member"), none.alias("home")).where("false")
        pairs = pairs.union(matching(crossing(materialise(family_posts(second)), parts, nowhere, sets))).distinct()
    third = compared(colliding(pairs, sets), docs, width).where("linked").select("id", "pivot")
    return components(links.union(third), "id", "pivot")


def group(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the least id of its group), ``kept``."""
    if not 1 <= width <= WIDEST:
        raise ValueError(f"a shingle has 1 to {WIDEST} words")
    with short_lived_shuffles(docs.sparkSession):
        rows = materialise(sketches(docs, width))
        sets = materialise(
            rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        )
        parts = linked_sets(sets, docs, width)
    named = sets.join(parts, sets["id"] == parts["node"], "left").select("digest", F.coalesce("component", "id").alias("part"))
    own = F.when(F.col("n_shingles") > 0, F.col("part"))
    return (
        rows.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, F.col("doc_id"))))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def keep_one(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each group, with its own columns.

    A row whose id is null or also that of another row gets a number made from its text
    instead, above the usual ids, so that a document with an id of its own stays first.
    """
    shared = materialise(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("_shared")))
    if shared.isEmpty():
        dropped = group(docs, width).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
        return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    unclear = F.col("doc_id").isNull() | F.col("_shared").isNotNull()
    number = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    numbered = docs.select(row, "doc_id", "text").join(shared.where("_shared is not null"), F.col("doc_id") == F.col("_shared"), "left")
    numbered = numbered.select("_row", F.when(unclear, number).otherwise(F.col("doc_id")).alias("doc_id"), "text", unclear.alias("_unclear"))
    dropped = group(numbered, width).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    kept = numbered.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    return kept.where(~F.col("_unclear")).select("_row.*").union(kept.where("_unclear").dropDuplicates(["doc_id"]).select("_row.*"))


def run_minhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one that stays."""
    return group(read(spark, tables_dir, "documents"), width=4)
