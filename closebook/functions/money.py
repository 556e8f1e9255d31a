"""Money arithmetic and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_of(*parts: Column) -> Column:
    """Sum of fee parts; NULL when any part is NULL (one missing fee voids the line)."""
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def check_line_amount(prefix: str = "") -> Column:
    """Cash of one check line: BOI fee + processing fee + dividend fee."""
    return total_of(F.col(f"{prefix}cash_boi_fee"), F.col(f"{prefix}cash_proc_fee"), F.col(f"{prefix}div_proc_fee"))


def pending_line_amount() -> Column:
    """Booked revenue of one pending line: processing fee + BOI fee + dividend fee."""
    return total_of(F.col("proc_fee"), F.col("boi_fee"), F.col("div_fee"))


def sum_or_zero(c: Column, dtype: str = "decimal(38,2)") -> Column:
    """Exact sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def thousands_text(c: Column) -> Column:
    """Amount as text with comma thousands separators and one or two decimals.

    1234.5 gives ``1,234.5``, 1000 gives ``1,000.0``, -1234567.89 gives
    ``-1,234,567.89``; NULL stays NULL.  Amounts carry two decimals, so the
    pattern never rounds.
    """
    return F.call_function("format_number", c, F.lit("#,##0.0#"))
