"""Reporting periods derived from parameters, never from the clock.

Periods are computed once, in Python, from the job's arguments; the bounds
then enter the plan as literals, which Catalyst folds and pushes into scans.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta


def as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def previous_month_end(as_of: date | str) -> date:
    """Last day of the month before ``as_of``."""
    d = as_date(as_of)
    return d.replace(day=1) - timedelta(days=1)


def month_end_window(as_of: date | str, days: int = 6) -> tuple[date, date, str]:
    """The ``days`` calendar days ending on the month-end before ``as_of``.

    Returns ``(start, end, yyyyMM of end)``; both bounds are inclusive.
    """
    end = previous_month_end(as_of)
    return end - timedelta(days=days - 1), end, end.strftime("%Y%m")


def business_week(as_of: date | str) -> tuple[date, date]:
    """The latest Monday-to-Friday week whose Friday is on or before ``as_of``."""
    d = as_date(as_of)
    friday = d - timedelta(days=(d.weekday() - 4) % 7)
    return friday - timedelta(days=4), friday


def check_month_bounds(check_month: str) -> tuple[date, date]:
    """Prior and current month-ends of a ``yyyyMM`` check month."""
    year, month = int(check_month[:4]), int(check_month[4:6])
    current = month_end(year, month)
    return current.replace(day=1) - timedelta(days=1), current


def month_range(first: str, last: str) -> list[str]:
    """``yyyyMM`` keys from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[4:])
    out = []
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def yyyymmdd(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day
