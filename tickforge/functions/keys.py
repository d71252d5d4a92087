"""Surrogate keys and elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_id(symbol: Column, recorded_at: Column) -> Column:
    """Surrogate key of a staged tick: MD5 of ``symbol-<UTC time>+00``.

    The time is written ``yyyy-MM-dd HH:mm:ss`` with the fraction, when it is
    non-zero, trimmed of trailing zeros - the text a PostgreSQL ``timestamptz``
    prints in UTC.  Casting a timestamp to string in a UTC session gives
    exactly that text.  The key hashes only symbol and time, so replays and
    distinct ticks sharing a time share a key.
    """
    return F.md5(F.concat(symbol, F.lit("-"), recorded_at.cast("string"), F.lit("+00")))


def micros_between(later: Column, earlier: Column) -> Column:
    """Elapsed microseconds between two timestamps, fraction of a second kept."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds as a double, with the microsecond fraction."""
    return micros_between(later, earlier) / F.lit(1_000_000.0)
