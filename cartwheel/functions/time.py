"""Clock helpers. Cutoffs are folded to literals on the driver so they reach
the Parquet scan as pushed filters and do not depend on the session zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, functions as F

UTC = timezone.utc
MICROS_PER_DAY = 86_400_000_000


def utc(ts: datetime) -> datetime:
    """A timezone-aware UTC datetime; naive input is taken as UTC."""
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def ts_lit(ts: datetime) -> Column:
    return F.lit(utc(ts))


def epoch_seconds(ts: datetime) -> int:
    """Whole epoch seconds of a datetime (floor)."""
    return int(utc(ts).timestamp() // 1)


def utc_date(ts: datetime) -> date:
    return utc(ts).date()


def midnight(day: date) -> datetime:
    return datetime.combine(day, time(0), tzinfo=UTC)


def lookback_midnight(as_of: datetime, days: int) -> datetime:
    """Midnight UTC starting the date ``days`` before ``as_of``'s UTC date."""
    return midnight(utc_date(as_of) - timedelta(days=days))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp column, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
