"""Whole-day ages, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _micros(instant: datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_lit(as_of: datetime) -> Column:
    """The as-of instant as a timestamp literal."""
    return F.timestamp_micros(F.lit(_micros(as_of)))


def days_since(ts: Column | str, as_of: datetime) -> Column:
    """Floor of the elapsed time from ``ts`` to ``as_of`` in days.

    09:00 on the day before ``as_of`` is 0 days (``datediff`` would say 1);
    times after ``as_of`` give negative values; null stays null.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    elapsed = F.lit(_micros(as_of)) - F.unix_micros(col)
    return F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("int")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("long")


def calendar_days_to(d: Column | str, as_of: datetime) -> Column:
    """Calendar days from the date ``d`` to the as-of date."""
    col = F.col(d) if isinstance(d, str) else d
    target = date(as_of.year, as_of.month, as_of.day)
    return F.datediff(F.lit(target), col)
