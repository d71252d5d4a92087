"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables at or below this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 500_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of a reference table (one
    small job).  Larger inputs are returned as they are, so the join falls back
    to a shuffle join, which adaptive execution can still convert or split.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _may_match(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``may_match``: false only if no row of ``keys`` has the row's ``key``.

    The keys are marked on a board of fixed size, which is broadcast.  Keys
    that fall on the same mark cannot be told apart.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(64 * BROADCAST_MAX_ROWS))
    line, place = F.floor(mark / 64), (mark % 64).cast("int")
    marks = keys.select(line.alias("_line"), place.alias("_place"))
    board = marks.groupBy("_line").agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_marks"))
    placed = df.withColumn("_line", line).withColumn("_place", place).join(F.broadcast(board), "_line", "left")
    return placed.withColumn("may_match", F.coalesce(F.getbit("_marks", "_place") == 1, F.lit(False))).drop("_line", "_place", "_marks")


def matching_rows(df: DataFrame, keys: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` joined with ``keys``, where ``df`` is wide and few of its rows match.

    More than ``max_rows`` keys are not broadcast; then most rows without a
    match are left out before the others are shuffled.
    """
    keys_side = small_side(keys, max_rows)
    if keys_side is not keys:
        return df.join(keys_side, key)
    return _may_match(df, keys, key).filter("may_match").drop("may_match").join(keys, key)


def unmatched_rows(df: DataFrame, keys: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``keys``, shuffling only those that may match."""
    keys_side = small_side(keys, max_rows)
    if keys_side is not keys:
        return df.join(keys_side, key, "left_anti")
    told = _may_match(df, keys, key)
    doubtful = told.filter("may_match").join(keys, key, "left_anti")
    return told.filter("not may_match").unionByName(doubtful).drop("may_match")
