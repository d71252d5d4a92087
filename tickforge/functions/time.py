"""Reporting instants and lookback bounds.

Jobs take the reporting instant ``as_of`` as a parameter instead of reading
the wall clock, so a refresh is reproducible and both marts of one refresh
share the same instant.  It is passed to Spark as a literal, so bounds derived
from it are constant-folded and pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value) -> dt.datetime:
    """A UTC-aware ``datetime`` from a datetime or an ISO text (UTC assumed)."""
    if isinstance(value, dt.datetime):
        d = value
    else:
        d = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return d.astimezone(dt.timezone.utc)


def as_timestamp(value) -> Column:
    """A timestamp literal for ``value`` (datetime, ISO text or a Column)."""
    if isinstance(value, Column):
        return value
    return F.lit(to_datetime(value)).cast("timestamp")


def lookback_start(as_of, lookback: str) -> Column:
    """``as_of - lookback`` as a literal timestamp, e.g. ``lookback='7 days'``."""
    if isinstance(as_of, Column):
        return as_of - F.expr(f"INTERVAL {lookback}")
    return as_timestamp(to_datetime(as_of) - _parse_interval(lookback))


def _parse_interval(text: str) -> dt.timedelta:
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return dt.timedelta(seconds=float(amount) * seconds)


def interval_micros(text: str) -> int:
    """Microseconds in an interval text such as ``'5 minutes'``."""
    return int(_parse_interval(text).total_seconds() * 1_000_000)
