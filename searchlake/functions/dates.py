"""Calendar keys and UTC day arithmetic.

Timestamps are compared through epoch microseconds, so results do not depend on the
session time zone. Period keys: ``YYYYWW`` uses the ISO week-year and ISO week number,
``YYYYMM`` the calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(day) -> Column:
    """Epoch microseconds of midnight UTC at the start of a date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def week_key(d) -> Column:
    d = _col(d)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def month_key(d) -> Column:
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def period_key(d, frequency) -> Column:
    """``YYYYWW`` for 'weekly', else ``YYYYMM``."""
    return F.when(_col(frequency) == "weekly", week_key(d)).otherwise(month_key(d))


def week_start(d) -> Column:
    """Monday of the ISO week."""
    return F.trunc(_col(d), "week")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d) -> Column:
    return F.last_day(_col(d))


def period_start(key, frequency) -> Column:
    """Inverse of :func:`period_key`: the ISO week's Monday or the month's first day."""
    key = _col(key)
    year = (key / 100).cast("int")
    num = (key % 100).cast("int")
    week1_monday = F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")
    weekly = F.date_add(week1_monday, (num - 1) * 7)
    monthly = F.make_date(year, num, F.lit(1))
    return F.when(_col(frequency) == "weekly", weekly).otherwise(monthly)


def days_after(cursor, last_day) -> Column:
    """Every date d with cursor < d <= last_day, or an empty array (never a reversed range)."""
    lo = F.date_add(_col(cursor), 1)
    hi = _col(last_day)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
