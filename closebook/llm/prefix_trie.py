"""Prefix trie of conversations, built as a distributed burst trie.

Every conversation is a string over turn ids.  A *container* holds the rest of all
conversations below one trie head; at first the root's container holds them all.
A container with too many turns bursts: the turns that all its members share
become nodes at once, and its members move to new containers by their next turn
id.  What remains is sorted by its turn ids and swept in one pass that opens a node
where a conversation leaves the one before it and closes it when the last member
has passed.

Equal conversations are one member with a count before anything is dealt out, so
thousands of copies weigh as much as one.  Bursting goes on until no container
exceeds ``capacity`` turns; each round splits a container where its members
really differ, however long the common start is.

A member holds one short id and one number for each turn of its conversation.

Defined cases: turns go by number (null first), role and text; a null role or text is
empty; conversations without a turn end at the root; repeated rows are turns of their
own; without any conversation there is no node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.common import in_turn_order, joined_digests, materialise, words

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, above string"
)
#: SHA-256 of nothing: no conversation ends at the node.
NO_END = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
#: Conversation ids joined into one string before they are hashed.
IDS_A_PART = 1024


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct conversations: turn ids ``rest``, their ``words``, copies ``n``, least ``conv`` and digest ``ends`` of all ids."""
    turn_id = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")).cast("binary"))
    said = in_turn_order(turns).select("conv_id", F.struct("at", turn_id.alias("id"), F.size(words(F.col("text"))).alias("words")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    whole = conversations.select("conv_id").distinct().join(whole, "conv_id", "left")
    whole = whole.select(
        "conv_id", F.coalesce("said.id", F.array().cast("array<string>")).alias("rest"), F.coalesce("said.words", F.array().cast("array<int>")).alias("words")
    )
    whole = materialise(whole.withColumn("path", F.sha2(F.array_join("rest", ","), 256)))
    members = whole.groupBy("path").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv"), F.any_value("rest").alias("rest"), F.any_value("words").alias("words")
    )
    part = F.floor(F.col("conv_id") / IDS_A_PART).alias("part")
    ids = whole.groupBy("path", part).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return members.join(joined_digests(ids, "path", ["part"], "ids", ",").withColumnRenamed("sha256", "ends"), "path").drop("path")


def burst(members: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame | None]:
    """(members in containers of at most ``capacity`` turns, heads of the containers that burst)."""
    held = materialise(
        members.select(
            F.lit("").alias("head"), F.lit("").alias("above"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"),
            F.lit(0).alias("top_words"), "rest", "words", "n", "conv", "ends",
        )
    )
    settled, heads = [], []
    while True:
        load = held.groupBy("head", "above", "depth", "parent", "top_words").agg(
            F.sum(F.size("rest") + 1).alias("turns"), F.count("*").alias("members"), F.sum("n").alias("n"), F.min("conv").alias("conv"),
            F.min(F.struct("rest", "words", "ends")).alias("least"), F.max("rest").alias("most"),
        )
        # The least and the greatest member share what all members share.
        shared = F.array_position(F.zip_with("least.rest", "most", lambda a, b: F.coalesce(a == b, F.lit(False))), False) - 1
        full = materialise(load.where((F.col("turns") > capacity) & (F.col("members") > 1)).withColumn("shared", shared.cast("int")))
        if full.isEmpty():
            return _union([*settled, held]), _union(heads) if heads else None
        settled.append(held.join(full.select("head"), "head", "left_anti"))
        heads.append(full)
        cut = full.select("head", "shared", F.col("conv").alias("_conv"))
        at = F.col("shared") + 1
        held = materialise(
            held.join(cut, "head").where(F.size("rest") > F.col("shared")).select(
                F.md5(F.concat("head", F.element_at("rest", at)).cast("binary")).alias("head"),
                F.concat_ws(",", F.when(F.col("above") != "", F.col("above")), F.concat(F.lit("h"), "head")).alias("above"),
                (F.col("depth") + at).alias("depth"), F.col("_conv").alias("parent"), F.element_at("words", at).alias("top_words"),
                F.slice("rest", at + 1, F.size("rest")).alias("rest"), F.slice("words", at + 1, F.size("rest")).alias("words"), "n", "conv", "ends",
            )
        )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


class _Open:
    """A node whose members are still passing; closed children wait in it for its least member."""

    __slots__ = ("words", "conv", "n", "leaves", "saved", "ends", "children", "waiting")

    def __init__(self, words: int):
        self.words, self.conv, self.n, self.leaves, self.saved, self.ends, self.children, self.waiting = words, None, 0, 0, 0, NO_END, 0, []


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the containers in ``batches``, whose members come sorted by container and turn ids."""
    names = [field.split()[0] for field in NODE.split(", ")]
    stack: list[_Open] = []
    before: list[str] = []
    here = None  # head, above, depth, parent
    out: list[tuple] = []

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            level = here[2] + len(stack)
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.words
            out.extend((conv, level + 1, node.conv, *facts, None) for conv, *facts in node.waiting)
            facts = (node.n, node.children, node.leaves, node.saved, node.ends)
            if stack:
                up = stack[-1]
                up.waiting.append((node.conv, *facts))
                up.children += 1
                up.leaves += node.leaves
                up.saved += node.saved
            else:
                out.append((node.conv, level, here[3], *facts, here[1]))

    for batch in batches:
        for head, above, depth, parent, top_words, rest, words, n, conv, ends in batch.itertuples(index=False, name=None):
            if here is None or head != here[0]:
                close(0)
                here = (head, above, depth, None if pd.isna(parent) else int(parent))
                stack.append(_Open(top_words))
                before = []
            same = 0
            while same < len(before) and same < len(rest) and before[same] == rest[same]:
                same += 1
            close(same + 1)
            stack.extend(_Open(int(w)) for w in words[same:])
            for node in stack:
                node.n += n
                node.conv = conv if node.conv is None else min(node.conv, conv)
            stack[-1].ends = ends
            before = rest
        yield _frame(out, names)
        out.clear()
    close(0)
    yield _frame(out, names)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"parent_conv_id": "Int64"})


def nodes(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = 4096) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member ``conv_id`` and its ``depth``.
    ``saved_tokens`` are the words that need no second pass when the common starts
    below the node are processed once.  ``conversations`` may name further
    conversations, which have no turn.
    """
    members, heads = burst(paths(turns, conversations or turns), capacity)
    columns = ["head", "above", "depth", "parent", "top_words", "rest", "words", "n", "conv", "ends"]
    swept = members.select(*columns).repartition("head").sortWithinPartitions("head", "rest").mapInPandas(_sweep, NODE)
    if heads is None:
        return swept.drop("above")
    swept = materialise(swept)
    # Each head's run of shared turns: words of the turns at and below it.
    run = F.concat(F.array("top_words"), F.slice("least.words", F.lit(1), F.col("shared")))
    heads = heads.withColumn("run", F.transform(run, lambda w: w.cast("long") * (F.col("n") - 1)))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    below = (
        swept.where("above != ''").select("above", "n_leaves", "saved_tokens")
        .union(heads.where("above != ''").select("above", F.lit(0).cast("long"), total(F.col("run"))))
        .withColumn("above", F.split("above", ","))
        .select(F.explode("above").alias("_head"), (F.col("_head") == F.element_at("above", -1)).alias("own"), "n_leaves", "saved_tokens")
        .groupBy("_head").agg(F.count_if("own").alias("_children"), F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
    )
    last = F.col("i") == F.col("shared")
    ended = last & (F.size("least.rest") == F.col("shared"))
    upper = heads.join(below, F.concat(F.lit("h"), "head") == F.col("_head")).withColumn("i", F.explode(F.sequence(F.lit(0), "shared"))).select(
        F.col("conv").alias("conv_id"), (F.col("depth") + F.col("i")).alias("depth"),
        F.when(F.col("i") == 0, F.col("parent")).otherwise(F.col("conv")).alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.when(last, F.col("_children")).otherwise(1).alias("n_children"), F.col("_leaves").alias("n_leaves"),
        (F.col("_saved") + total(F.slice("run", F.col("i") + 1, F.size("run")))).alias("saved_tokens"),
        F.when(ended, F.col("least.ends")).otherwise(NO_END).alias("ends_sha256"),
    )
    return swept.drop("above").unionByName(upper)
