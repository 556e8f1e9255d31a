"""Multi-party chat formatting by rotating the perspective.

For every participant of a conversation the dialogue is rendered once with that
participant as the assistant and all others as named users; system turns stay
system turns.  Only the assistant's own turns are trained on.

The result has one row per rendered turn, not per dialogue, because one
conversation may hold a third of all turns: joined by ``position`` the rows of a
perspective are the dialogue, ``start`` is a turn's first character in it, and
``mask_start`` to ``mask_end`` (exclusive) are the characters that count for the
loss.  Positions are running sums over blocks of turns, so no task needs a whole
conversation.

Defined cases: turns are ordered by number, then role and text; a null turn number
comes first; a null text is empty; a null role is the participant ``unknown``; roles that differ in case or outer spaces are one
participant; turn markers inside a text are broken up; turns
without a conversation id form one conversation; a conversation of system turns alone
has no perspective; repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.llm.common import read

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turn numbers in one block of the running sums.
BLOCK = 1024


def plain(text: Column) -> Column:
    """``text`` with spaces set into turn markers, so that nobody can write another's turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def render(turns: DataFrame) -> DataFrame:
    """One row per turn and perspective of ``turns`` (conv_id, turn, role, text)."""
    said = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        plain(F.coalesce(F.lower(F.trim("role")), F.lit("unknown"))).alias("speaker"),
        plain(F.coalesce("text", F.lit(""))).alias("said"),
    )
    people = said.where("speaker != 'system'").select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = (
        F.when(own, "assistant\n").when(F.col("speaker") == "system", "system\n").otherwise(F.concat(F.lit("user name="), F.col("speaker"), F.lit("\n")))
    )
    rows = said.join(people, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id",
        "perspective",
        "turn",
        "speaker",
        F.concat(F.lit(OPEN), head, F.col("said"), F.lit(CLOSE + "\n")).alias("rendered"),
        F.length(F.concat(F.lit(OPEN), head)).alias("_head"),
        own.alias("_own"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("_block"),
    )
    size = F.length("rendered").cast("long")
    dialogue = ["conv_id", "perspective"]
    earlier = Window.partitionBy(*dialogue).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy(*dialogue, "_block")
        .agg(F.count("*").alias("_n"), F.sum(size).alias("_chars"))
        .select(
            F.col("conv_id").alias("_c"),
            F.col("perspective").alias("_p"),
            F.col("_block").alias("_b"),
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum("_chars").over(earlier), F.lit(0)).alias("_start"),
        )
    )
    within = Window.partitionBy(*dialogue, "_block").orderBy("turn", "speaker", "rendered")
    placed = rows.select(
        "*",
        F.row_number().over(within).alias("_row"),
        (F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("_before"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("perspective") == F.col("_p")) & (F.col("_block") == F.col("_b"))
    start = F.col("_start") + F.col("_before")
    return placed.join(blocks, same).select(
        *dialogue,
        (F.col("_rows") + F.col("_row") - 1).alias("position"),
        "speaker",
        "rendered",
        start.alias("start"),
        F.when(F.col("_own"), start + F.col("_head")).alias("mask_start"),
        F.when(F.col("_own"), start + size - 1).alias("mask_end"),
    )


def run_chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the view of each of its participants."""
    return render(read(spark, tables_dir, "conversations"))
