"""Per-symbol sequence operators: gaps, tick-to-tick moves, coverage sessions.

A window partitioned by symbol alone sends a symbol's whole history to one
task, and one busy symbol can carry a large share of all ticks.  These
operators therefore run the window per (symbol, time bucket) - an hour by
default - and stitch bucket boundaries from a per-bucket summary: the first
tick of a bucket takes its predecessor from the last tick of the symbol's
previous non-empty bucket.  The summary has one row per symbol-bucket, so the
window by symbol over it stays small whatever the tick volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.keys import micros_between, seconds_between
from tickforge.functions.numeric import percent_change4
from tickforge.functions.time import interval_micros

_BUCKET = "_bucket"


def _bucketed(df: DataFrame, bucket: str) -> DataFrame:
    return df.withColumn(_BUCKET, F.date_trunc(bucket, F.col("recorded_at")))


def with_previous_time(staged: DataFrame, bucket: str = "hour") -> DataFrame:
    """Add ``prev_recorded_at``: the symbol's preceding tick time.

    Ticks are ordered by ``recorded_at``; of two ticks with the same time the
    second gets that same time (a gap of 0).  The symbol's earliest tick gets
    NULL.  Also adds ``_new_time`` (True for the first tick at each distinct
    time), which counts distinct times without a distinct aggregate.
    """
    b = _bucketed(staged, bucket)
    w = Window.partitionBy("symbol", _BUCKET).orderBy("recorded_at")
    prev_in_bucket = F.lag("recorded_at").over(w)
    rows = b.withColumn("_prev_in_bucket", prev_in_bucket)
    boundary = _previous_bucket_last(b, F.max("recorded_at"), "_prev_bucket_last")
    joined = rows.join(boundary, ["symbol", _BUCKET], "left")
    return joined.select(
        *[c for c in staged.columns],
        F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last")).alias("prev_recorded_at"),
        (
            F.col("_prev_in_bucket").isNull() | (F.col("_prev_in_bucket") < F.col("recorded_at"))
        ).alias("_new_time"),
    )


def _previous_bucket_last(bucketed: DataFrame, last_value: Column, name: str) -> DataFrame:
    """Per (symbol, bucket): ``last_value`` of the symbol's previous non-empty bucket."""
    summary = bucketed.groupBy("symbol", _BUCKET).agg(last_value.alias("_last"))
    w = Window.partitionBy("symbol").orderBy(_BUCKET)
    return summary.select("symbol", _BUCKET, F.lag("_last").over(w).alias(name))


def tick_gaps(staged: DataFrame, bucket: str = "hour") -> DataFrame:
    """Time since the same symbol's previous tick, for every staged tick."""
    with_prev = with_previous_time(staged.select("price_id", "symbol", "recorded_at"), bucket)
    return with_prev.select(
        "price_id",
        "symbol",
        "recorded_at",
        "prev_recorded_at",
        seconds_between(F.col("recorded_at"), F.col("prev_recorded_at")).alias("gap_seconds"),
    )


def tick_to_tick_moves(staged: DataFrame, bucket: str = "hour") -> DataFrame:
    """Percent move of each tick against the same symbol's previous tick.

    Ticks are ordered by ``(recorded_at, price, ingested_at)``; the previous
    tick of a bucket's first tick is the last tick of the previous non-empty
    bucket, whose price is the largest price at that bucket's latest time.
    """
    cols = staged.select("price_id", "symbol", "recorded_at", "price", "ingested_at")
    b = _bucketed(cols, bucket)
    w = Window.partitionBy("symbol", _BUCKET).orderBy("recorded_at", "price", "ingested_at")
    rows = b.withColumn("_prev_in_bucket", F.lag("price").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    last_price = F.max_by("price", F.struct(F.col("recorded_at"), F.col("price")))
    boundary = _previous_bucket_last(b, last_price, "_prev_bucket_last")
    joined = rows.join(boundary, ["symbol", _BUCKET], "left")
    prev_price = F.when(F.col("_first"), F.col("_prev_bucket_last")).otherwise(
        F.col("_prev_in_bucket")
    )
    move = percent_change4(F.col("price"), F.col("prev_price"))
    return (
        joined.select("price_id", "symbol", "recorded_at", "price", prev_price.alias("prev_price"))
        .withColumn("move_percent", move)
        .withColumn("large", F.coalesce(F.abs(F.col("move_percent")) > 10, F.lit(False)))
    )


def coverage_sessions(staged: DataFrame, gap: str = "5 minutes", bucket: str = "hour") -> DataFrame:
    """Continuous coverage runs per symbol, broken where a gap exceeds ``gap``.

    Each tick whose gap exceeds the limit (or that is the symbol's first)
    starts a session, and sessions are numbered per symbol by a running count
    of starts.  One window pass per (symbol, bucket) gives each tick its
    in-bucket start flag and running count; a per-bucket summary (one row per
    symbol and bucket) decides whether the bucket's first tick starts a
    session and adds the starts of all earlier buckets.  The sessions are
    then a plain ``groupBy`` on (symbol, number), with partial aggregation, so
    a long session spread over many tasks is fine.
    """
    limit = interval_micros(gap)
    b = _bucketed(staged.select("symbol", "recorded_at"), bucket)
    w = Window.partitionBy("symbol", _BUCKET).orderBy("recorded_at")
    prev = F.lag("recorded_at").over(w)
    start_in = F.coalesce((micros_between(F.col("recorded_at"), prev) > limit).cast("int"), F.lit(0))
    rows = b.withColumn("_start_in", start_in).withColumn(
        "_run_in", F.sum("_start_in").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = rows.groupBy("symbol", _BUCKET).agg(
        F.min("recorded_at").alias("_first"),
        F.max("recorded_at").alias("_last"),
        F.sum("_start_in").alias("_starts_in"),
    )
    ws = Window.partitionBy("symbol").orderBy(_BUCKET)
    prev_last = F.lag("_last").over(ws)
    first_starts = (prev_last.isNull() | (micros_between(F.col("_first"), prev_last) > limit)).cast("long")
    per_bucket = summary.withColumn("_first_start", first_starts).withColumn(
        "_bucket_starts", F.col("_first_start") + F.col("_starts_in")
    )
    offsets = per_bucket.select(
        "symbol",
        _BUCKET,
        "_first_start",
        F.coalesce(
            F.sum("_bucket_starts").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = rows.join(offsets, ["symbol", _BUCKET]).select(
        "symbol",
        "recorded_at",
        (F.col("_offset") + F.col("_first_start") + F.col("_run_in")).alias("_session"),
    )
    out = numbered.groupBy("symbol", "_session").agg(
        F.min("recorded_at").alias("session_start"),
        F.max("recorded_at").alias("session_end"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return out.select(
        "symbol",
        "session_start",
        "session_end",
        "ticks",
        (micros_between(F.col("session_end"), F.col("session_start")) / F.lit(60_000_000.0)).alias(
            "minutes"
        ),
    )
