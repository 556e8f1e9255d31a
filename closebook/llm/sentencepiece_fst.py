"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from the model file.  It composes three parts: the
normaliser (the dummy prefix, and spaces written as U+2581), an arc for every piece,
and byte arcs for characters that no piece covers.  Weights are in the tropical
semiring: a piece costs 0, a byte arc 1, and a piece costs infinity after a piece with
which byte-pair merging could not have left it side by side.  The cheapest path of a
text through the transducer is then its segmentation by merging, and there is one
path of finite weight.

Two neighbours could not have been left side by side when a symbol at the end of the
first and one at the start of the second, both present at some time while the pieces
were merged, form a piece that is merged before either of them grows.

Pieces never cross from other characters into a space, so a text is a chain of words,
each with its own shortest path, and a word seen before needs no second search.

Defined cases: a null or empty text has no ids; repeated rows are encoded each on its
own; ids of control pieces are left out by :func:`decode`.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import read

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: Words, and characters in them, remembered by a Python worker before it starts anew; bounds its memory.
REMEMBERED = 400_000
REMEMBERED_CHARACTERS = 10_000_000
#: Neighbours remembered in the same way.
REMEMBERED_PAIRS = 500_000
#: Documents whose ids are held at once.
TOGETHER = 500
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


class Transducer:
    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces or proto.trainer_spec.model_type != 2:
            raise ValueError("only merge models with the identity normaliser are supported")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.order = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.spelled = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces
        ]
        self.joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        #: Lengths of the pieces that end in the same three characters, the longest first, and 2.
        self.lengths: dict[str, list[int]] = {}
        for length, tail in sorted({(len(p), p[-3:]) for p in self.ids if len(p) > 2}, reverse=True):
            self.lengths.setdefault(tail, []).append(length)
        for found in self.lengths.values():
            found.append(2)
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.ids):
            raise ValueError("pieces may hold spaces at their start only")
        self.ends: dict[str, list[tuple[str, float]]] = {}
        self.starts: dict[str, list[tuple[str, float]]] = {}
        self.free: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def made(self, piece: str) -> bool:
        """Whether merging can make the piece from its characters.

        The first call finds the last merge and records the symbols that stood at the
        piece's end and start meanwhile, with the time at which each was merged on.
        """
        if piece in self.ends:
            return bool(self.ends[piece])
        self.ends[piece] = self.starts[piece] = [(piece, math.inf)] if len(piece) == 1 else []
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in self.order and right in self.order and self.made(left) and self.made(right) and self.undisturbed(left, right, piece):
                when = self.order[piece]
                self.ends[piece] = [(s, min(t, when)) for s, t in self.ends[right]] + [(piece, math.inf)]
                self.starts[piece] = [(s, min(t, when)) for s, t in self.starts[left]] + [(piece, math.inf)]
                break
        return bool(self.ends[piece])

    def undisturbed(self, a: str, b: str, but: str = "") -> bool:
        """Whether no merge (``but`` one) joins the end of ``a`` with the start of ``b``; of equal merges the leftmost comes first."""
        for x, gone in self.ends[a]:
            for y, left in self.starts[b]:
                when = self.order.get(x + y)
                if when is not None and when < gone and when <= left and not (x == a and y == b and but):
                    return False
        return True

    def adjacent(self, a: str, b: str) -> bool:
        """Whether merging can leave ``a`` and ``b`` side by side; a character without a piece merges with nothing."""
        found = self.free.get((a, b))
        if found is None:
            found = self.free[a, b] = self.made(b) and (a not in self.order or self.made(a) and self.undisturbed(a, b))
        return found

    def path(self, word: str) -> list[str]:
        """The pieces, and characters without a piece, on the cheapest path.

        Every beginning of a word has one path of finite weight, so one last piece per
        position is all that the search keeps.
        """
        last = ["", word[0]]
        order, free, lengths, pairs = self.order, self.free, self.lengths, [2]
        for end in range(2, len(word) + 1):
            best = word[end - 1]
            for length in lengths.get(word[end - 3 : end], pairs) if end > 2 else pairs:
                piece = word[end - length : end] if length <= end else ""
                if piece in order:
                    pair = (last[end - length], piece)
                    if free[pair] if pair in free else self.adjacent(*pair):
                        best = piece
                        break
            last.append(best)
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def word(self, word: str) -> bytes:
        """Ids of one word; merging never crosses two characters that no piece joins, so the parts between them are looked up alone."""
        found = self.known.get(word)
        if found is None:
            joined = self.joined
            cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined]
            if cuts:
                found = b"".join([self.word(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)])
            else:
                ids = array("i")
                for piece in self.path(word):
                    if piece in self.ids:
                        ids.append(self.ids[piece])
                    else:
                        ids.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
                found = ids.tobytes()
            self.known[word] = found
            self.characters += len(word)
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids as 32-bit numbers."""
        if not text:
            return b""
        words = WORD.findall(self.prefix + text.replace(" ", SPACE))
        known = self.known
        if len(known) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            known.clear()
            self.characters = 0
        if len(self.free) > REMEMBERED_PAIRS:
            self.free.clear()
        for word in words:
            if word not in known:
                self.word(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of the ids: pieces and bytes joined, U+2581 read as a space, without the dummy prefix."""
        raw = b"".join(map(self.spelled.__getitem__, array("i", ids)))
        return raw.decode("utf-8", "replace").removeprefix(" " if self.prefix else "")


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model, kept by a Python worker from task to task."""
    return Transducer(model)


def listed(ids: list[bytes]) -> pa.ListArray:
    """One list of 32-bit numbers per item, without a Python object for each number."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    numbers = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers)


def tokenised(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row: ``doc_id``, ``ids``, and whether decoding them gives the text again."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = compiled(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                texts = part["text"].to_pylist()
                ids = [fst.encode(t) for t in texts]
                back = [zlib.crc32(fst.decode(i).encode()) == zlib.crc32((t or "").replace(SPACE, " ").encode()) for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], listed(ids), pa.array(back)], names=["doc_id", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, ids array<int>, round_trip boolean")


def run_sentencepiece(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokenised(read(spark, tables_dir, "documents"), file.read())
