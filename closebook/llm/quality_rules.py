"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the
measurements and one bit per failed rule, so a policy is a bit mask applied
afterwards: a new policy, or the effect of leaving a rule out, needs no second
look at the texts.

Defined cases: a null text has no words and fails ``few_words``; repeated rows
are judged each on its own; an empty table gives an empty ledger; extra columns
are ignored by :func:`ledger` and kept by :func:`keep_passing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import read, words

#: Bit number -> rule name and the condition on the measurements that fails a document.
#: Bits 2 to 4 come from 354 labelled documents that pass bits 0 and 1.  All 27 bad ones have 0.37 symbols a word
#: or more, and no good one has any.  The good ones have at most 6.0 characters a word and a third of their lines
#: repeated; the limits are one and a half times that.
RULES: dict[int, tuple[str, str]] = {
    0: ("few_words", "n_words < 50"),
    1: ("repeats_itself", "100 * n_repeat_words > 50 * n_words"),
    2: ("many_symbols", "10 * n_symbols > 3 * n_words"),
    3: ("long_words", "word_chars > 9 * n_words"),
    4: ("repeated_lines", "2 * n_dup_lines > n_lines"),
    5: ("shouting", "n_exclaims > n_words"),
}

#: Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeats_itself"),
    "v1": ("few_words", "repeats_itself", "many_symbols", "long_words", "repeated_lines", "shouting"),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_exclaims", "n_lines", "n_dup_lines", "n_repeat_words"]


def mask(policy: str) -> int:
    return sum(1 << bit for bit, (name, _) in RULES.items() if name in POLICIES[policy])


def passes(policy: str, bits: str = "fail_bits") -> Column:
    return F.col(bits).bitwiseAND(F.lit(mask(policy))) == 0


def measured(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the measurements of each text, computed row by row without a shuffle.

    Repetition is found by sorting the hashes of a text's three-word windows
    with their positions: windows found twice or more become neighbours, so the
    cost grows as n log n with the length of a text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^ \t-\r]")), lambda x: F.xxhash64(x))
    split = docs.select(
        *keys,
        words(F.col("text")).alias("_w"),
        lines.alias("_l"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_exclaims"),
    )
    hashed = split.select(
        *keys,
        "n_symbols",
        "n_exclaims",
        F.size("_w").cast("long").alias("n_words"),
        F.aggregate("_w", F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
        F.size("_l").cast("long").alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"),
    )
    windows = hashed.withColumn(
        "_t",
        F.transform(
            F.slice("_h", 1, F.greatest(F.size("_h") - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get("_h", i + 1), F.get("_h", i + 2)),
        ),
    ).drop("_h")
    placed = windows.withColumn(
        "_s",
        F.when(
            F.size(F.array_distinct("_t")) < F.size("_t"),
            F.sort_array(F.transform("_t", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("_t")
    twice = F.filter(
        "_s",
        lambda x, j: F.coalesce(F.get("_s", j + 1)["h"] == x["h"], F.lit(False))
        | F.coalesce((j > 0) & (F.get("_s", j - 1)["h"] == x["h"]), F.lit(False)),
    )
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return placed.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).withColumn(
        "n_repeat_words", F.greatest("n_repeat_words", F.lit(0))
    ).drop("_s")


def ledger(docs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys``, the measurements and ``fail_bits`` (bit i is set when rule i fails)."""
    bits = None
    for bit, (_, fails) in RULES.items():
        one = F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0)
        bits = one if bits is None else bits.bitwiseOR(one)
    keys = keys or ["doc_id"]
    return measured(docs, keys).select(*keys, *MEASURES, bits.cast("long").alias("fail_bits"))


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of ``policy``: documents failing it, and those that only it rejects.

    Documents are first counted per bit pattern, so at most 2 ** rules rows are
    shuffled whatever the number of documents.
    """
    patterns = rows.groupBy("fail_bits").agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit")) for bit, (name, _) in RULES.items() if name in POLICIES[policy]])
    hit = F.col("fail_bits").bitwiseAND(F.lit(mask(policy)))
    return (
        patterns.select("n", hit.alias("hit"), F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
        )
    )


def keep_passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their own columns; one scan, no shuffle."""
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")
    # The row number keeps the optimiser from moving the condition below the measurements,
    # which would work each of them out several times.
    numbered = ledger(held, ["_row"]).withColumn("_at", F.monotonically_increasing_id())
    return numbered.where(passes(policy) & (F.col("_at") >= 0)).select("_row.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    base_failed = ~passes("base")
    return ledger(read(spark, tables_dir, "documents")).select(
        "doc_id", *MEASURES, "fail_bits", base_failed.alias("base_failed"), passes("v1").alias("kept")
    )
