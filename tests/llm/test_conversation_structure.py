"""Prefix trie and structure repair against brute force on small invented conversations."""

import collections
import functools
import hashlib
import random
import re

import pytest

from closebook.llm import prefix_trie, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, n long"


def in_order(rows):
    """Conversations as lists of (role, text), by turn (null first), role and text."""
    out = collections.defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out[conv].append((role or "", text or ""))
    return out


def trie_by_hand(conversations):
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(inside) - 1) * words
            leaves[node[:d]] += not children[node]
    out = set()
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(inside), len(node), above, len(inside), children[node], leaves[node], saved[node], digest))
    return out


def families(seed):
    """Conversations that share starts of any length; some are copies, some have odd turns."""
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        depth = rng.choice([1, 2, 3, 9, 40])
        branch = rng.randint(0, 3)
        for turn in range(depth):
            text = f"word {turn}" if turn < depth - branch else f"other {rng.randint(0, 2)} {turn}"
            rows.append((conv, turn, ["user", "assistant"][turn % 2], text, "x", 1))
    rows += [(100, None, None, None, "x", 1), (100, 0, "user", "word 0", "x", 1), (101, 5, "user", "word 0", "x", 1), (101, 5, "user", "word 0", "x", 1)]
    return rows


@pytest.mark.parametrize("capacity", [3, 50, 10_000])
def test_trie_equals_brute_force_whatever_bursts(spark, capacity):
    rows = families(capacity)
    turns = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(c,) for c in [*{r[0] for r in rows}, 777]], "conv_id long")
    found = [tuple(r) for r in prefix_trie.nodes(turns, more, capacity).collect()]
    assert len(found) == len(set(found))
    assert set(found) == trie_by_hand(in_order(rows) | {777: []})


def test_trie_of_nothing(spark):
    assert prefix_trie.nodes(spark.createDataFrame([], SCHEMA)).count() == 0


@functools.cache
def cheapest(turns, last="", inserted=0):
    """(cost, edits) by trying every edit at every turn."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    found = [(0, "")] if not turns and last in ("", "a") else []

    def add(cost, edit, rest):
        if rest:
            found.append((cost + rest[0], edit + rest[1]))

    if inserted < 4:
        for role in set(follows[last]) & set("ua"):
            add(3, "I", cheapest(turns, role, inserted + 1))
    if turns:
        kind, cut = turns[0].lower(), 3 * turns[0].isupper()
        add(4, "D", cheapest(turns[1:], last))
        if kind != "x":
            if kind in follows[last]:
                add(cut, "K", cheapest(turns[1:], kind))
            for role in set(follows[last]) & set("ua"):
                add(3 + cut, "R", cheapest(turns[1:], role))
    return min(found, default=None)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(1500):
        turns = "".join(rng.choice("suaoxSUAO") for _ in range(rng.randint(0, 9)))
        steps, cost = turn_repair.cheapest_steps(turns)
        assert (cost, steps.translate(str.maketrans("uaUA", "IIRR"))) == cheapest(turns), turns


def test_long_conversation_is_searched_in_blocks():
    steps, cost = turn_repair.cheapest_steps("s" + "ua" * 50_000 + "x" + "UA")
    assert cost == 4 + 3 + 3 and steps == "K" * 100_001 + "DKK"


def test_repair_gives_sound_conversations(spark):
    said = [
        (1, None, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Are you there?"), (1, 4, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 1, "assistant", " \n"), (2, 2, "assistant", "cut off"), (2, 2, "assistant", "cut off"),
        (3, 0, None, None), (4, 7, "tool", "Result."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in said], SCHEMA)
    audited = turn_repair.audit(turns)
    found = {r.conv_id: r for r in audited.collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()} == {
        1: (1, 0, 0, 0, 1, 3, "KKIKK"),
        2: (0, 1, 1, 1, 2, 11, "KDKD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 4, "D"),
    }
    lines = collections.defaultdict(list)
    for r in turn_repair.repaired(turns, audited).orderBy("conv_id", "place").collect():
        lines[r.conv_id].append((r.role, r.text, r.edit))
    assert lines[1] == [("system", "Be kind.", "K"), ("user", "Hi.", "K"), ("assistant", "", "I"), ("user", "Are you there?", "K"), ("assistant", "Yes.", "K")]
    assert lines[2] == [("user", "One.", "K"), ("assistant", "cut off", "K")]
    assert set(lines) == {1, 2}


def test_repair_of_nothing(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audited = turn_repair.audit(turns)
    assert audited.count() == 0 and turn_repair.repaired(turns, audited).count() == 0
