"""Repair of conversation structure with as little change as possible.

A training dialogue is an optional system turn and then pairs of a user turn and an
assistant turn.  Blank and repeated turns must go, cut-off turns count as damage, and
roles may be out of order.  For every conversation the cheapest edits are found that
give that structure:

========================  ====  =====================================================
edit                      cost  allowed
========================  ====  =====================================================
``D`` delete              4     always; required for blank and repeated turns
``I`` insert              3     an empty user or assistant turn, anywhere
``K`` keep                0     where the role fits
``R`` new role            3     user or assistant
========================  ====  =====================================================

A cut-off turn that stays costs 3 more.  Among equally cheap edits the letters that
come first in ASCII order win.

The search goes backwards over the turns and holds, for each place in the structure,
the cost of the rest.  These cost vectors are stored at every square root of the
length only; the walk forward computes the vectors of one block anew and reads the
edits off them.  A conversation enters the search as one letter a turn.

Defined cases: turns go by number (null first), role and text; a null role or text is
empty, and an empty text is blank; repeated rows are repeated turns; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.common import in_turn_order

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, ROLE, CUT = 4, 3, 3, 3
# Places in the structure: 0 start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
FITS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The place after the user or assistant turn that is due at a place, and that turn's letter.
DUE = (2, 2, 3, 2)
LETTER = {2: "u", 3: "a"}
#: Cost of the rest at each place once no turn is left; the dialogue may end at places 0 and 3.
END = (0, 2 * INSERT, INSERT, 0)


@cache
def back(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]:
    """Cost vector before ``turn`` (less that of place 0), the cost taken off, and the step and next place at each place.

    ``turn`` is ``s``, ``u``, ``a`` or ``o`` (another role), a capital for a cut-off
    turn, or ``x`` for one that must go.  Steps are ``D``, ``K``, a capital ``U`` or
    ``A`` for a new role, and a small ``u`` or ``a`` for an inserted turn.
    """
    role, extra = turn.lower(), CUT if turn.isupper() else 0
    steps: list[dict[str, tuple[int, str, int]]] = []
    for place in range(4):
        ways = {"D": (DELETE + after[place], "D", place)}
        if turn != "x":
            due = DUE[place]
            ways["R"] = (ROLE + extra + after[due], LETTER[due].upper(), due)
            if (place, role) in FITS:
                ways["K"] = (extra + after[FITS[place, role]], "K", FITS[place, role])
        steps.append(ways)
    direct = [min(way[0] for way in ways.values()) for ways in steps]
    best = [min(direct[p], INSERT + direct[DUE[p]], 2 * INSERT + direct[DUE[DUE[p]]]) for p in range(4)]
    for place, ways in enumerate(steps):
        ways["I"] = (INSERT + best[DUE[place]], LETTER[DUE[place]], DUE[place])
    moves = tuple(next(ways[e][1:] for e in "DIKR" if e in ways and ways[e][0] == best[p]) for p, ways in enumerate(steps))
    return tuple(b - best[0] for b in best), best[0], moves


def cheapest_steps(turns: str) -> tuple[str, int]:
    """The steps that repair ``turns`` (one letter each, see :func:`back`) and their cost."""
    n = len(turns)
    block = isqrt(n) + 1
    stored, vector, cost = {n: END}, END, 0
    for i in range(n - 1, -1, -1):
        vector, taken, _ = back(turns[i], vector)
        cost += taken
        if i % block == 0:
            stored[i] = vector
    out, place = [], 0
    for first in range(0, n, block):
        last = min(first + block, n)
        moves, vector = [], stored[last]
        for i in range(last - 1, first - 1, -1):
            vector, _, move = back(turns[i], vector)
            moves.append(move)
        for move in reversed(moves):
            while True:
                step, place = move[place]
                out.append(step)
                if step not in "ua":
                    break
    while END[place]:
        place = DUE[place]
        out.append(LETTER[place])
    return "".join(out), cost


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [cheapest_steps(turns) for turns in batch["turns"]]
        yield batch.drop(columns="turns").assign(steps=[f[0] for f in found], cost=[f[1] for f in found])


def faults(turns: DataFrame) -> DataFrame:
    """Every turn in order (``at``) with its first fault: blank, duplicate, truncated or null."""
    rows = in_turn_order(turns)
    said = F.rtrim("text", F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "_text").orderBy("at")) > 1
    narrow = rows.select(
        "conv_id", "turn", "role", "at", F.sha2("text", 256).alias("_text"), (said == "").alias("_blank"), F.substring(said, -1, 1).isin(".", "!", "?").alias("_ended")
    )
    fault = F.when(F.col("_blank"), "blank").when(earlier, "duplicate").when(~F.col("_ended"), "truncated")
    return narrow.select("conv_id", "turn", "role", "at", fault.alias("fault"))


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and the cheapest repair.

    ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other, ``audit`` the edits in order and ``steps`` the same with the
    roles of new turns (see :func:`back`); ``places`` are the turns' sort keys.
    """
    rows = faults(turns)
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    whole = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", letter.alias("letter"), initial.alias("initial")))).alias("said"),
        (F.max("turn") - F.min("turn") + 1).alias("_span"), count("blank"), count("duplicate"), count("truncated"),
    )
    numbers = F.array_distinct(F.transform(F.filter("said", lambda t: t["at"]["known"]), lambda t: t["at"]["turn"]))
    pairs = F.zip_with(F.slice("said.initial", F.lit(1), F.size("said") - 1), F.slice("said.initial", F.lit(2), F.size("said") - 1), lambda a, b: F.concat(a, b))
    facts = whole.select(
        "conv_id", F.coalesce(F.col("_span") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.col("said.at").alias("places"), F.array_join("said.letter", "").alias("turns"),
    )
    key = facts.schema["conv_id"].dataType.simpleString()
    found = facts.select("conv_id", "turns").mapInPandas(_search, f"conv_id {key}, steps string, cost long")
    return facts.drop("turns").join(found, "conv_id").withColumn("audit", F.translate("steps", "uaUA", "IIRR"))


def repaired(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations (``conv_id``, ``place``, ``role``, ``text``, ``edit``); ``place`` orders them."""
    # Each part of the steps ends with what happens to one turn; new turns stand before it, the last part holds those after all.
    part = audited.select("conv_id", "places", F.posexplode(F.split("steps", "(?<=[DKUA])")).alias("i", "part"))
    step = part.select("conv_id", F.get("places", "i").alias("_at"), "i", F.posexplode(F.split("part", "")).alias("j", "step")).where("step NOT IN ('', 'D')")
    step = step.withColumn("place", F.struct("i", "j"))
    new_role = F.when(F.lower("step") == "u", "user").when(F.lower("step") == "a", "assistant")
    added = step.where("step IN ('u', 'a')").select("conv_id", "place", new_role.alias("role"), F.lit("").alias("text"), F.lit("I").alias("edit"))
    stays = step.where("step NOT IN ('u', 'a')").select(F.col("conv_id").alias("_conv"), "_at", "place", new_role.alias("_role"))
    rows = in_turn_order(turns)
    kept = rows.join(stays, (F.col("conv_id") == F.col("_conv")) & (F.col("at") == F.col("_at"))).select(
        "conv_id", "place", F.coalesce("_role", "role").alias("role"), "text", F.when(F.col("_role").isNull(), "K").otherwise("R").alias("edit")
    )
    return kept.unionByName(added)
