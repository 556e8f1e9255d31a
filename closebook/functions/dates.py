"""Date parsing and period keys.

Check dates are typed by hand in three forms (``yyyyMMdd``, ``yyyy-MM-dd``
and ``M/d/yyyy``); process dates are integers ``yyyyMMdd``.  Parsing is
strict: a string parses only when its form matches and it names a real
calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.policy import NA_TOKENS

# Accepted check-date forms: a shape test, then the strict pattern.
CHECK_DATE_FORMS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)

DATE_OK = "ok"
DATE_MISSING = "missing"
DATE_BAD = "bad"


def is_na_token(c: Column) -> Column:
    """True when a text cell is NULL, empty or one of the NA tokens."""
    return c.isNull() | c.isin(*NA_TOKENS)


def parse_check_date(c: Column) -> Column:
    """Parse typed-in date text; NULL for NA tokens and for text that is not a real day."""
    out = F.lit(None).cast("date")
    for shape, pattern in reversed(CHECK_DATE_FORMS):
        out = F.when(c.rlike(shape), F.try_to_date(c, pattern)).otherwise(out)
    return out


def check_date_status(c: Column) -> Column:
    """``missing`` for NULL/NA tokens, ``ok`` when it parses, ``bad`` for other text."""
    return (
        F.when(is_na_token(c), F.lit(DATE_MISSING))
        .when(parse_check_date(c).isNotNull(), F.lit(DATE_OK))
        .otherwise(F.lit(DATE_BAD))
    )


def int_date(c: Column) -> Column:
    """An integer ``yyyyMMdd`` as a date; NULL when it does not name a real day."""
    return F.when(
        c.between(10000101, 99991231),
        F.try_to_date(c.cast("string"), "yyyyMMdd"),
    )


def date_int(c: Column) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return F.date_format(c, "yyyyMMdd").cast("bigint")


def month_key(c: Column) -> Column:
    """``yyyyMM`` text of a date."""
    return F.date_format(c, "yyyyMM")


def path_part(path: Column, index: int) -> Column:
    """The ``index``-th (1-based) ``/``-separated component of a relative path."""
    return F.element_at(F.split(path, "/"), index)


def file_name(path: Column) -> Column:
    """Base name of a path."""
    return F.element_at(F.split(path, "/"), -1)


def folder_month(source_file: Column) -> Column:
    """The month folder of a check file: the folder after the year folder, NULL for a file outside one."""
    parts = F.split(source_file, "/")
    return F.when(F.size(parts) > 2, F.get(parts, 1))


def name_date(source_file: Column, start: int = 3, length: int = 10) -> Column:
    """The date text carried in characters ``start``..``start+length-1`` of a file name."""
    return F.substring(file_name(source_file), start, length)
