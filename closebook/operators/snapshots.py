"""Month-end snapshot calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def snapshot_calendar(*frames: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """One row per snapshot date with the previous and next snapshot dates.

    The distinct dates are found with a partial aggregation; the result has one
    row per month-end, so ordering it in a single window is cheap and the
    calendar is small enough to broadcast into later joins.
    """
    dates = None
    for f in frames:
        d = f.select(column).distinct()
        dates = d if dates is None else dates.unionByName(d).distinct()
    w = Window.orderBy(column)
    return dates.select(
        column,
        F.lag(column).over(w).alias("prev_snapshot"),
        F.lead(column).over(w).alias("next_snapshot"),
    )
