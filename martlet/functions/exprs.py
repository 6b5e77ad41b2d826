"""Column expressions shared by the models.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time arithmetic is done on epoch microseconds so that results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- money

def line_amount(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Unit price times quantity; null when either factor is null."""
    return col(price) * col(quantity)


def sum_or_zero(c: str | Column) -> Column:
    """Sum ignoring nulls, 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0))


# ---------------------------------------------------------------- text

def trim_ws(c: str | Column) -> Column:
    """Strip surrounding white space (any Unicode white space, not only ' ')."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def status_clean(c: str | Column = "status") -> Column:
    """Order status trimmed and lower-cased; null stays null."""
    return F.lower(trim_ws(c))


# ---------------------------------------------------------------- time

def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_HOUR))


def date_midnight_micros(d: str | Column) -> Column:
    """Epoch microseconds of midnight UTC starting date ``d``."""
    return F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def month_start(d: str | Column) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(col(d), "month")


def month_end(d: str | Column) -> Column:
    return F.last_day(col(d))
