"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an aware instant (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                 / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def utc_date_literal(value: dt.datetime | dt.date) -> Column:
    """The UTC calendar date of an instant, as a date literal."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc)
        value = value.date()
    return F.lit(value)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_text(ts: Column) -> Column:
    """The UTC date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_month_text(d: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(d, "yyyy-MM")


def hour_boundaries(start: Column, end: Column) -> Column:
    """Whole-hour boundaries crossed from ``start`` to ``end`` (10:59 to 11:01 is 1)."""
    hours = lambda ts: F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return (hours(end) - hours(start)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end``, fractional."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def days_before(ts: dt.datetime, days: int | float) -> dt.datetime:
    """The instant ``days`` before ``ts``."""
    return ts - dt.timedelta(days=days)
