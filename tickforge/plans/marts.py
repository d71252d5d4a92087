"""Mart refreshes, backfills and incremental merges.

* :func:`refresh_marts` stages the raw table as a view (no stored copy) and
  replaces both marts in full and in one step, stamped with one shared
  ``as_of``; the not-null audit runs beside it and only warns.
* :func:`backfill_hourly_bars` / :func:`backfill_daily_quality` write the
  whole history, partitioned by day, so later reads prune by date.
* :func:`merge_bars` / :func:`merge_quality` recompute only the bars and
  symbol-days new ticks touch and merge them by key into the day-partitioned
  table, rewriting only the touched days.  Re-running a merge with the same
  input gives the same table.
* :func:`compact_raw_ticks` rewrites raw ticks into the event-date layout;
  :func:`bars_touched_by_late_ticks` reports bars changed after their hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.time import as_timestamp, interval_micros, to_datetime
from tickforge.operators import audit, bars, quality
from tickforge.operators.joins import small_side
from tickforge.operators.quality import QualityThresholds
from tickforge.operators.staging import register_staged_view, stage_ticks
from tickforge.session import run_folder
from tickforge.sources.partitioned import materialize, merge_into_partitions, read_partitioned, remove_staging, write_partitioned
from tickforge.sources.snapshots import publish, read_latest
from tickforge.sources.tables import RAW_COLUMNS, from_day, on_days

MARTS = ("hourly_bars", "daily_quality")


def refresh_marts(
    raw: DataFrame, root: str, as_of, lookback: str = "7 days", with_tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Rebuild the tables ``hourly_bars`` and ``daily_quality`` of ``root``.

    Both change in one step, together with any further tables given, so
    readers never see marts of different refreshes.  A raw table laid out by
    event date is read from the first day of the lookback on.  Returns the
    audit of the whole raw table (a warning report, never an error).
    """
    first = to_datetime(as_of) - dt.timedelta(microseconds=interval_micros(lookback))
    staged = register_staged_view(from_day(raw, first.date()))
    marts = {
        "hourly_bars": bars.hourly_bars_unordered(staged, as_of, lookback),
        "daily_quality": quality.daily_quality(staged, as_of, lookback, ordered=False),
    }
    publish(root, marts | (with_tables or {}))
    return audit.not_null_audit(raw)


def refresh_summary(spark, root: str, as_of) -> DataFrame:
    """One row per mart written: name, row count, ``calculated_at``."""
    counts = [read_latest(spark, root, name).agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("row_count")) for name in MARTS]
    return counts[0].unionByName(counts[1]).withColumn("calculated_at", as_timestamp(as_of))


def backfill_hourly_bars(raw: DataFrame, table_path: str, as_of) -> None:
    """Hourly bars over all history, written partitioned by ``day``."""
    staged = stage_ticks(raw)
    out = bars.hourly_bars_unordered(staged, as_of, None).withColumn("day", F.to_date("hour"))
    write_partitioned(out, table_path, "day")


def backfill_daily_quality(raw: DataFrame, table_path: str, as_of, thresholds=QualityThresholds()) -> None:
    """Daily quality over all history, written partitioned by ``day``."""
    staged = stage_ticks(raw)
    out = quality.daily_quality(staged, as_of, None, thresholds, ordered=False).withColumn(
        "day", F.to_date("date")
    )
    write_partitioned(out, table_path, "day")


def touched_bars(raw: DataFrame, new_raw: DataFrame, as_of) -> DataFrame:
    """The bars that new ticks touch, with their ``day``, over all ticks.

    Of the raw table, only the touched days are read, and of these only the
    touched hours of each symbol are aggregated.
    """
    new = stage_ticks(new_raw)
    hour = F.date_trunc("hour", F.col("recorded_at"))
    touched = new.select("symbol", hour.alias("hour")).distinct()
    days = [r.day for r in touched.select(F.to_date("hour").alias("day")).distinct().collect()]
    ticks = stage_ticks(on_days(raw, days).select(*RAW_COLUMNS)).unionByName(new)
    ticks = ticks.withColumn("hour", hour).join(small_side(touched), ["symbol", "hour"], "left_semi").drop("hour")
    return bars.hourly_bars_unordered(ticks, as_of, None).withColumn("day", F.to_date("hour"))


def merge_bars(table_path: str, raw: DataFrame, new_raw: DataFrame, as_of, gone: DataFrame | None = None) -> None:
    """Merge the bars that new ticks touch into the bars table (partitioned by ``day``).

    Bars whose ``symbol`` and ``hour`` are in ``gone`` leave it, as far as they lie on the same days.
    """
    merge_into_partitions(touched_bars(raw, new_raw, as_of), table_path, ["symbol", "hour"], "day", gone=gone)


def affected_days(stored: DataFrame, new_staged: DataFrame) -> DataFrame:
    """``symbol, date, previous_record`` of every quality row that new ticks change.

    A new tick changes its own day and, through the gap of the symbol's next
    tick, the next day that has ticks.  ``previous_record`` is the symbol's
    last tick before the day.  ``stored`` holds a row per symbol and day, so
    the window over a symbol's days is small.
    """
    day = F.date_trunc("day", F.col("recorded_at")).alias("date")
    new = new_staged.groupBy("symbol", day).agg(F.max("recorded_at").alias("last_record"), F.lit(True).alias("touched"))
    known = stored.select("symbol", "date", "last_record", F.lit(False).alias("touched"))
    days = known.unionByName(new).groupBy("symbol", "date").agg(F.max("last_record").alias("last_record"), F.max("touched").alias("touched"))
    earlier = Window.partitionBy("symbol").orderBy("date")
    return days.select(
        "symbol", "date", F.lag("last_record").over(earlier).alias("previous_record"),
        (F.col("touched") | F.lag("touched", 1, False).over(earlier)).alias("affected"),
    ).filter("affected").drop("affected")


def merge_quality(
    table_path: str,
    raw: DataFrame,
    new_raw: DataFrame,
    as_of,
    thresholds: QualityThresholds = QualityThresholds(),
    gone: DataFrame | None = None,
) -> None:
    """Recompute the symbol-days that new ticks affect over all ticks, and
    merge them into the quality table (partitioned by ``day``).

    Of the raw table, only the affected days are read: what a day needs to
    know of the one before is in the stored row.  Rows whose ``symbol`` and
    ``date`` are in ``gone`` leave the table, as far as they lie on these days.
    """
    spark = raw.sparkSession
    staging = run_folder(spark, "merge_staging")
    try:
        new = stage_ticks(new_raw)
        affected = materialize(affected_days(read_partitioned(spark, table_path), new), staging)
        days = [r.day for r in affected.select(F.to_date("date").alias("day")).distinct().collect()]
        ticks = stage_ticks(on_days(raw, days).select(*RAW_COLUMNS)).unionByName(new)
        ticks = ticks.withColumn("date", F.date_trunc("day", F.col("recorded_at")))
        ticks = ticks.join(small_side(affected.select("symbol", "date")), ["symbol", "date"], "left_semi").drop("date")
        changed = quality.daily_quality(ticks, as_of, None, thresholds, ordered=False, previous=affected)
        merge_into_partitions(changed.withColumn("day", F.to_date("date")), table_path, ["symbol", "date"], "day", gone=gone)
    finally:
        remove_staging(spark, staging)


def bars_touched_by_late_ticks(staged: DataFrame, grace: str = "1 hour") -> DataFrame:
    """Bars that changed after their hour closed (plus ``grace``).

    A tick is late when it was ingested more than ``grace`` after the end of
    its hour; NULL ingestion times are not late.
    """
    hour = F.date_trunc("hour", F.col("recorded_at"))
    deadline = hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {grace}")
    late = F.col("ingested_at") > deadline
    out = staged.groupBy("symbol", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("update_count"),
        F.count_if(late).alias("late_ticks"),
        F.max(F.when(late, F.col("ingested_at"))).alias("last_ingested_at"),
    )
    return out.filter(F.col("late_ticks") > 0)


def compact_raw_ticks(raw: DataFrame, out_path: str) -> str:
    """Rewrite raw ticks partitioned by event date, sorted by symbol and time.

    Every file then holds a narrow symbol and time range, and its Parquet
    statistics let symbol/time filters skip most row groups.  The rewrite goes
    to a new location; a live stream sink is never rewritten in place.
    """
    dated = raw.withColumn("event_date", F.to_date(F.col("timestamp")))
    write_partitioned(dated, out_path, "event_date", cluster_by=["symbol", "timestamp"])
    return out_path
