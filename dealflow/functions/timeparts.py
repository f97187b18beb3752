"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_AS_OF

_MICROS_PER_DAY = 86_400_000_000


def as_utc(ts: datetime | None) -> datetime:
    """A timezone-aware UTC datetime; naive values are read as UTC and None is the default."""
    if ts is None:
        return DEFAULT_AS_OF
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    micros = int((as_utc(ts) - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone``.

    ``from_utc_timestamp`` yields the zone's wall clock encoded as UTC micros, so the day number
    can be taken from the epoch without touching the session time zone.
    """
    wall = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(wall / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (floored)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("long")
