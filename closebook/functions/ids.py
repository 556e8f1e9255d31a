"""Item and report identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digit_id(c: Column) -> Column:
    """An all-digit id without its leading zeros (``007`` becomes ``7``, ``000`` becomes ``0``).

    Ids that are not all digits pass through unchanged, NULL stays NULL.
    Check files sometimes carry an item id with extra leading zeros; this makes
    both spellings one item.
    """
    return F.when(c.rlike("^[0-9]+$"), F.regexp_replace(c, "^0+(?=[0-9])", "")).otherwise(c)
