"""Mixing of sources: quotas, targets and documents."""

import collections
import random

from closebook.llm import source_mix

SCHEMA = "doc_id long, source string, size long, target string, taken string"


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(200):
        claims = [rng.choice([0.0, 1.0, rng.random() * 100]) for _ in range(rng.randint(1, 9))]
        seats = rng.randint(0, 60)
        held = [0] * len(claims)
        for _ in range(seats if any(claims) else 0):
            i = max(range(len(claims)), key=lambda i: (claims[i] / (2 * held[i] + 1), -i))
            held[i] += 1
        assert source_mix.apportion(seats, claims) == held


def test_targets_share_what_small_sources_cannot_take():
    assert source_mix.targets([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    assert source_mix.targets([10, 0, 290], [1, 1, 1], 3) == [30, 0, 270]
    assert source_mix.targets([], [], 3) == []


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "ü", None]), rng.choice([0, 1, 7, 300]), "x", "y") for i in range(3000)]
    rows += [(9999, "one long text", 40_000, "x", "y"), (5, "b", 7, "x", "y"), (5, "b", 7, "x", "y"), (None, "b", 7, "x", "y"), (6, "empty", 0, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for blocks in (100_000, 2_000):
        found = source_mix.mix(docs, lambda number, name: number + 1, blocks=blocks).collect()
        again = source_mix.mix(docs.repartition(7), lambda number, name: number + 1, blocks=blocks).collect()
        assert sorted(map(str, found)) == sorted(map(str, again))
        assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
        taken, target = collections.Counter(), {}
        for r in found:
            taken[r.source] += r.taken
            target[r.source] = r.target
        assert list(sorted(target, key=lambda s: (s is None, s or ""))) == ["a", "b", "empty", "one long text", "ü", None]
        block = sum(r[2] for r in rows) / blocks
        assert all(abs(taken[s] - target[s]) <= 4 * block + 1 for s in target), (taken, target)


def test_another_seed_takes_other_documents(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10, "", "") for i in range(400)], SCHEMA)
    weigh = lambda number, name: [1, 3][number]
    one, two = ({r.doc_id for r in source_mix.mix(docs, weigh, seed=s).where("source = 'a' AND taken > 5").collect()} for s in (1, 2))
    assert one != two


def test_mix_of_nothing(spark):
    assert source_mix.mix(spark.createDataFrame([], SCHEMA), lambda number, name: 1).count() == 0
