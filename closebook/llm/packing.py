"""Packing of documents into training sequences, shortest pack first.

Documents are tokenised once and cut into pieces of at most one sequence.  The
histogram of piece lengths (at most ``size`` numbers) is all that is gathered.
Lengths are placed from the longest to the shortest, each into the emptiest open
packs that it fits; packs with the same contents are held as one pattern with a
count.  Pieces are then joined to the patterns by their rank among the pieces of
their length.

Defined cases: a null text is empty and gives the end id alone; repeated rows are
packed each on its own; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import materialise, ranked, read

END_ID = 1
#: Words remembered by a Python worker before it starts anew; bounds its memory.
REMEMBERED = 1_000_000


@lru_cache(maxsize=1)
def token_bytes(vocabulary: str):
    """A function from a text to its ids as little-endian 32-bit numbers, kept by a Python worker from task to task.

    No token of these vocabularies crosses white space, so a text's ids are those
    of its words, and a word that was seen before needs no second encoding.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        new = [w for w in set(parts) if w not in known]
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(parts))
            for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                known[word] = np.array(found.ids, "<u4").tobytes()
        return b"".join(map(known.__getitem__, parts))

    return encode


def pieces(docs: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Per piece of a document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = END_ID.to_bytes(4, "little")
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_bytes(shared.value)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    out.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long")


def patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of packs, lengths in each) so that every length is used as often as it occurs."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {size: []}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in open_packs.items() if packs and length <= r < size), default=None)
            if room is None:
                open_packs.setdefault(size - length, []).append((left, (length,)))
                break
            n, held = open_packs[room].pop()
            used = min(n, left)
            if n > used:
                open_packs[room].append((n - used, held))
            open_packs.setdefault(room - length, []).append((used, (*held, length)))
            left -= used
    return [pack for packs in open_packs.values() for pack in packs]


def places(found: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, sequence of the first, offset) covering all pieces."""
    used: dict[int, int] = {}
    out, sequence = [], 0
    for n, lengths in found:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            out.append((length, first, first + n, sequence, offset))
            used[length] = first + n
            offset += length
        sequence += n
    return out


def pack(cut: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`pieces`."""
    cut = materialise(cut)
    histogram = {r[0]: r[1] for r in cut.groupBy("length").count().collect()}
    table = cut.sparkSession.createDataFrame(places(patterns(histogram, size)), "_length long, _from long, _to long, _sequence long, offset long")
    return (
        ranked(cut, "length", ["doc_id", "start", "ids_crc32"])
        .join(F.broadcast(table), (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to")))
        .withColumn("sequence_id", F.col("_sequence") + F.col("rank") - F.col("_from"))
        .select(*cut.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 2048) -> DataFrame:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return pack(pieces(docs, vocabulary, size), size)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 ids."""
    return pack_documents(read(spark, tables_dir, "documents"))
