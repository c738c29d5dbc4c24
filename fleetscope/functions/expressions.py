"""Column expressions shared by the views and questions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.  Dates and times are
zoneless (``timestamp_ntz``); every difference below is computed from
calendar fields, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Snapshot time the business questions are asked at, unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2025, 6, 15, 0, 0, 0)

# The six charges whose sum is a rental's total.
CHARGE_COLUMNS = (
    "base_rate",
    "mileage_charges",
    "equipment_charges",
    "fuel_charges",
    "late_fees",
    "damage_fees",
)

TOTAL_TYPE = T.DecimalType(10, 2)
SUM_TYPE = T.DecimalType(20, 2)


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text for an ``as_of`` parameter."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def shift_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic; the day is clamped to the month's length."""
    index = value.year * 12 + (value.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return value.replace(year=year, month=month, day=min(value.day, last_day))


def ts_lit(value) -> Column:
    """A zoneless timestamp literal; folded to a constant by the optimizer."""
    value = as_datetime(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def date_lit(value) -> Column:
    value = as_datetime(value).date()
    return F.lit(value.isoformat()).cast(T.DateType())


def trailing_year_start(as_of) -> dt.datetime:
    """Start of the trailing twelve months: ``as_of`` minus 12 months, inclusive."""
    return shift_months(as_datetime(as_of), -12)


def rental_total() -> Column:
    """Sum of the six charges; NULL when any of them is NULL."""
    return reduce(add, [F.col(c) for c in CHARGE_COLUMNS]).cast(TOTAL_TYPE)


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (end truncated minus start truncated)."""
    start, end = _c(start), _c(end)
    days = F.datediff(end.cast(T.DateType()), start.cast(T.DateType())).cast(T.LongType())
    return days * 24 + (F.hour(end) - F.hour(start)).cast(T.LongType())


def day_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end``."""
    return F.datediff(_c(end).cast(T.DateType()), _c(start).cast(T.DateType()))


def hour_index(value: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 on the calendar of a zoneless timestamp (monotone, zone-free)."""
    v = _c(value)
    days = F.datediff(v.cast(T.DateType()), F.lit("1970-01-01").cast(T.DateType())).cast(T.LongType())
    return days * 24 + F.hour(v).cast(T.LongType())


def strictly_after(a: Column | str, b: Column | str) -> Column:
    """``a > b``, false when either side is NULL."""
    return F.coalesce(_c(a) > _c(b), F.lit(False))


def joined_name(first: Column | str, second: Column | str) -> Column:
    """Two texts joined by one space; NULL when either is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(second))


def month_start(value: Column | str) -> Column:
    """First day of the value's calendar month, as a date."""
    return F.trunc(_c(value).cast(T.DateType()), "month")


def ratio(num: Column, den: Column, places: int, precision: int = 20) -> Column:
    """``num / den`` as an exact decimal rounded half up; NULL for a 0 or NULL divisor.

    Both sides must be decimal or be cast to decimal by the caller: integer
    ``/`` in Spark yields a double, which would round wrongly at the half.
    """
    return F.round(F.try_divide(num, den), places).cast(T.DecimalType(precision, places))


def count_ratio(num: Column | str, den: Column | str, places: int, factor: int = 1, precision: int = 20) -> Column:
    """``factor * num / den`` for integer inputs, exact and rounded half up."""
    n = _c(num).cast(T.DecimalType(20, 0))
    if factor != 1:
        n = n * F.lit(factor).cast(T.DecimalType(len(str(factor)), 0))
    return ratio(n, _c(den).cast(T.DecimalType(20, 0)), places, precision)


def percent(part: Column | str, whole: Column | str, precision: int = 5) -> Column:
    """``100 * part / whole`` to one place; NULL when ``whole`` is 0 or NULL."""
    return count_ratio(part, whole, 1, factor=100, precision=precision)


def hash_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """Portable salted hash: first 15 hex digits of md5("<key>:<salt>") modulo ``buckets``.

    Any engine with md5 and base-16 parsing gives the same buckets.
    """
    digest = F.md5(F.concat(_c(key), F.lit(f":{salt}")))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast(T.LongType())
    return (value % F.lit(buckets)).cast(T.IntegerType())


def month_name(value: Column | str) -> Column:
    """Three-letter English month name ('Jan')."""
    return F.date_format(_c(value), "MMM")


def day_name(value: Column | str) -> Column:
    """Three-letter English day name ('Sun')."""
    return F.date_format(_c(value), "EEE")


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
