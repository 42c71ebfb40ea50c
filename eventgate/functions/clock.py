"""One run time per load.

Every rule, stamp and lookup horizon of a load reads the same ``as_of``
instant, given by the caller, so that a retried load makes the same decisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and texts are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal of the run time (an instant, independent of the session zone)."""
    return F.lit(as_instant(value)).cast("timestamp")


def run_date(value: dt.datetime | str) -> dt.date:
    """UTC calendar date of the run time."""
    return as_instant(value).date()


def epoch_seconds(value: dt.datetime | str) -> int:
    """Whole epoch seconds, rounded toward negative infinity."""
    instant = as_instant(value)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return delta.days * 86400 + delta.seconds


def horizon_start(value: dt.datetime | str, days: int) -> dt.date:
    """First UTC date inside a lookup horizon of ``days`` days before the run date."""
    return run_date(value) - dt.timedelta(days=days)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
