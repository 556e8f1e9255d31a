"""Personal data: fixed formats, and identifiers found from the words that introduce them.

Four formats are matched in every text: e-mail and IP addresses, payment cards
and telephone numbers.  They seed a bootstrap: the one to three words before each known identifier are
*patterns*, such as ``call me on`` or ``token``.  A pattern that introduces enough
different identifiers, and little else, is trusted, and the other values that it
introduces are identifiers too, whatever their format.  Patterns and values form a
graph, which Spark scores for a few passes: a value that a trusted pattern introduces
supports further patterns, but never the one that it was found by, nor one that ends
with the same word.

Only values that could identify someone take part: addresses, numbers of five digits
or more, and keys of eight characters or more with a digit.

Everything is DataFrame functions.  Positions count code points; ends are
exclusive.  Repetitions in the expressions are possessive and anchored at the
start of a run, so one pass over a long run of digits or letters is enough.

Defined cases: a null text is empty; rows with the same id and text get the same
spans; an empty table gives an empty result; other columns are ignored by
:func:`find` and kept by :func:`redact`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import materialise, read

EMAIL_CHAR = r"[A-Za-z0-9._%+-]"
#: Kind -> expression, in the order in which kinds are listed at equal starts.
FORMATS = {
    "email": rf"(?:(?<!{EMAIL_CHAR})|\G){EMAIL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: A character or word that a text must hold to have a match at all.
NEEDED = {"email": "@", "phone": "+"}
#: Long random keys also count as known identifiers when a word introduces them.
SECRET = r"^[0-9A-Fa-f]{32,}$"
#: One to three words, then a value: an address, a number, or a key with a digit in it.
INTRODUCED = (
    r"""(?<![\p{L}_])((?:[\p{L}_'\u2019-]{1,30}+[\s:=#"'(\[]{1,3}+){1,3}+)"""
    rf"""({EMAIL_CHAR}++@[A-Za-z0-9.-]*+[A-Za-z0-9]|\+?[0-9](?:[ ().-]{{0,2}}[0-9])++(?![\p{{L}}0-9_])|(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{{8,}}+)"""
)
#: Hits placed by one running sum; longer lists are placed block by block.
BLOCK = 64

SPAN = "array<struct<start:int,end:int,value:string>>"


def occurrences(text: Column, expression: str) -> Column:
    """Leftmost, non-overlapping matches with their places, from the lengths of the gaps between them."""
    both = F.zip_with(
        F.split(text, expression, -1),
        F.regexp_extract_all(text, F.lit(expression), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")),
    )
    hits = F.filter(both, lambda x: x["hit"].isNotNull())
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    # Every step copies its list, so a long one is built in blocks that are moved into place afterwards.
    first = F.sequence(F.lit(1), F.size(hits), F.lit(BLOCK))
    blocks = F.transform(first, lambda i: F.aggregate(F.slice(hits, i, F.lit(BLOCK)), zero, step))
    starts = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x["at"])))
    placed = F.transform(
        F.arrays_zip(blocks.alias("block"), starts.alias("by")),
        lambda x: F.transform(
            x["block"]["out"],
            lambda s: F.struct((s["start"] + x["by"]).alias("start"), (s["end"] + x["by"]).alias("end"), s["value"].alias("value")),
        ),
    )
    few = F.aggregate(hits, zero, step)["out"]
    return F.when(F.size(hits) <= BLOCK, few).otherwise(F.flatten(F.filter(placed, lambda x: x.isNotNull())))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(value: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 above 9."""
    one = F.transform(
        F.filter(F.split(F.reverse(digits(value)), ""), lambda c: c != ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((2 * c.cast("int")) % 10 + F.floor(2 * c.cast("int") / 10).cast("int")),
    )
    return F.aggregate(one, F.lit(0), lambda a, x: a + x) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": luhn,
    "phone": lambda v: F.length(digits(v)).between(10, 15),
}


def matched(text: Column, kind: str) -> Column:
    """Valid spans of one format; a text without a digit or the format's own sign is not searched."""
    possible = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]")
    hits = F.filter(occurrences(text, FORMATS[kind]), lambda x: VALID[kind](x["value"]))
    rank = list(FORMATS).index(kind)
    rows = F.transform(hits, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(possible, rows).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))


def searched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` (a hash of the text), ``base`` spans and ``introduced`` values of every row."""
    text = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    value = lambda x: F.regexp_extract(x["value"], INTRODUCED, 2)
    introduced = F.transform(
        F.when(F.col("text").rlike("[0-9@]"), occurrences(F.col("text"), INTRODUCED)),
        lambda x: F.struct(
            x["end"].alias("end"),
            F.filter(F.split(F.lower(F.regexp_extract(x["value"], INTRODUCED, 1)), r"""[\s:=#"'(\[]+"""), lambda w: w != "").alias("words"),
            value(x).alias("value"),
        ),
    )
    telling = lambda v: F.contains(v, F.lit("@")) | v.rlike("\\p{L}") | (F.length(digits(v)) >= 5)
    return text.select(
        "doc_id",
        F.xxhash64("text").alias("print"),
        F.concat(*[matched(F.col("text"), kind) for kind in FORMATS]).alias("base"),
        F.filter(introduced, lambda x: telling(x["value"]) & (F.size(x["words"]) > 0)).alias("introduced"),
    )


def before(words: Column) -> Column:
    """The last one, two and three of ``words`` as patterns."""
    return F.transform(F.sequence(F.lit(1), F.least(F.size(words), F.lit(3))), lambda n: F.array_join(F.slice(words, -n, n), " "))


def patterns(values: DataFrame, passes: int = 3, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """``pattern`` and ``kind`` of the patterns that introduce identifiers.

    ``values`` has ``pattern``, ``value`` and ``seed`` (the kind of a known identifier, or
    null).  A pattern needs ``support`` different identifiers, known or found by other
    patterns, which make up at least ``confidence`` of its values.
    """
    last = F.substring_index("pattern", " ", -1)
    edges = materialise(values.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).withColumn("last", last))
    known = edges.withColumn("kind", F.col("seed"))
    for turn in range(passes):
        trusted = known.groupBy("pattern", "last").agg(F.avg(F.col("kind").isNotNull().cast("double")).alias("trust"), F.count("kind").alias("support"), F.mode("kind", True).alias("kind"))
        trusted = materialise(trusted.where((F.col("support") >= support) & (F.col("trust") >= confidence)).select("pattern", "kind"))
        if turn + 1 < passes:
            # What is found by a pattern counts for others that end with another word.
            found = edges.where(F.col("seed").isNull()).drop("seed").join(trusted, "pattern").groupBy("value").agg(
                F.min(F.struct("last", "kind")).alias("a"), F.max(F.struct("last", "kind")).alias("b")
            )
            other = F.when(F.col("a.last") != F.col("last"), F.col("a.kind")).when(F.col("b.last") != F.col("last"), F.col("b.kind"))
            known = edges.join(found, "value", "left").withColumn("kind", F.coalesce("seed", other))
    return trusted


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print``, ``base`` and ``spans`` (base and discovered) of every row."""
    rows = materialise(searched(docs))
    values = rows.where(F.size("introduced") > 0).select("doc_id", "print", "base", F.explode("introduced").alias("v")).select(
        "doc_id",
        "print",
        (F.col("v.end") - F.length("v.value")).alias("start"),
        F.col("v.end").alias("end"),
        before(F.col("v.words")).alias("patterns"),
        F.col("v.value").alias("value"),
        "base",
    )
    inside = F.filter("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    values = values.withColumn("hit", F.get(inside, 0)["kind"]).drop("base").withColumn(
        "seed", F.coalesce("hit", F.when(F.col("value").rlike(SECRET), F.lit("secret")))
    )
    trusted = patterns(values.select(F.explode("patterns").alias("pattern"), "value", "seed"))
    found = (
        values.where(F.col("hit").isNull())
        .withColumn("pattern", F.explode("patterns"))
        .join(trusted, "pattern")
        # The longest pattern knows best what it introduces.
        .groupBy("doc_id", "print", "start", "end", "value").agg(F.max_by("kind", F.struct(F.length("pattern"), "pattern")).alias("kind"))
        .withColumn("kind", F.when(F.col("value").rlike("^[^@]*\\p{L}"), F.lit("secret")).otherwise(F.col("kind")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("print").alias("_print"))
        .agg(F.collect_set(F.struct("start", F.lit(len(FORMATS)).alias("rank"), "end", "kind")).alias("more"))
    )
    return rows.join(found, rows["doc_id"].eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left").select(
        "doc_id", "print", F.sort_array("base").alias("base"), F.sort_array(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("spans")
    )


def listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans are cut together."""
    spans = find(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), F.col("spans").alias("_spans"))
    spans = spans.dropDuplicates(["_id", "_print"])
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_print")), "left")
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), acc["at"] + 1, x["start"] - acc["at"])
        free = x["start"] >= acc["at"]
        return F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(free, F.concat(acc["out"], gap, F.lit("<"), x["kind"], F.lit(">"))).otherwise(acc["out"]).alias("out"),
        )

    done = joined.withColumn("_done", F.when(F.col("_spans").isNotNull(), F.aggregate("_spans", zero, step)))
    text = F.when(F.col("_done").isNull(), F.col("text")).otherwise(F.concat("_done.out", F.expr("substring(text, _done.at + 1)")))
    return done.withColumn("text", text).select(docs.columns)


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    count = [F.size(F.array_remove(F.transform("base", lambda b: b["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return find(read(spark, tables_dir, "documents")).select(
        "doc_id", *count, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
