"""Stacking frames by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def stack(frames: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """UNION ALL aligned by name; columns a frame lacks are NULL.

    Positional ``union`` would silently swap same-typed columns (two ids
    listed in different orders); this never does.
    """
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.select(*columns) if columns else out
