"""Daily data-quality report and the drill-downs behind it.

One row per (symbol, UTC day) with ticks: counts, distinct times, time span,
price statistics, the longest gap between consecutive ticks, large moves
from the previous close, and four status labels.

Gaps follow the symbol across midnight: a day's first tick measures from the
previous day's last tick, and only the symbol's first tick in scope has no
gap.  The report is built in one pass over the ticks:

1. a window per (symbol, hour) gives each tick its in-hour predecessor;
2. ticks are summarized per (symbol, hour) - without another shuffle, since
   the window already partitioned them that way;
3. a window per symbol over those hourly summaries adds the gap across each
   hour boundary (small: one row per symbol-hour);
4. hours roll up to days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.keys import micros_between
from tickforge.functions.numeric import DEC, DEC2, round_dec
from tickforge.functions.time import as_timestamp, interval_micros
from tickforge.operators.bars import in_lookback


@dataclass(frozen=True)
class QualityThresholds:
    """Status thresholds of the daily quality report.

    ``complete_from`` of 390 is one tick a minute over a 6.5-hour session.
    """

    partial_from: int = 100
    complete_from: int = 390
    gap_minutes: float = 5
    move_pct: float = 10
    stale_hours: float = 1


def _hourly_summary(staged: DataFrame, move_pct: float, bucket: str = "hour") -> DataFrame:
    hour = F.date_trunc(bucket, F.col("recorded_at"))
    w = Window.partitionBy("symbol", "hour").orderBy("recorded_at")
    prev = F.lag("recorded_at").over(w)
    ticks = (
        staged.select("symbol", "recorded_at", "price", "change_percent")
        .withColumn("hour", hour)
        .withColumn("_prev", prev)
    )
    gap_us = micros_between(F.col("recorded_at"), F.col("_prev"))
    new_time = F.col("_prev").isNull() | (F.col("_prev") < F.col("recorded_at"))
    return ticks.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(new_time).alias("unique_timestamps"),
        F.min("recorded_at").alias("first_record"),
        F.max("recorded_at").alias("last_record"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("sum_price"),
        F.count("price").alias("n_price"),
        F.max(gap_us).alias("max_gap_in_hour_us"),
        F.count_if(F.abs(F.col("change_percent")) > F.lit(move_pct)).alias("large_moves"),
    )


def daily_quality(
    staged: DataFrame,
    as_of,
    lookback: str | None = "7 days",
    thresholds: QualityThresholds = QualityThresholds(),
    ordered: bool = True,
    bucket: str = "hour",
    previous: DataFrame | None = None,
) -> DataFrame:
    """The daily quality report over ticks at or after ``as_of - lookback``.

    ``lookback=None`` reports the whole history (a backfill).  Statuses:
    completeness LOW_VOLUME below ``partial_from`` ticks, PARTIAL below
    ``complete_from``, else COMPLETE; continuity GAP_DETECTED when the
    unrounded longest gap exceeds ``gap_minutes``; anomaly ANOMALY_DETECTED
    when any tick's ``|change_percent|`` exceeds ``move_pct``; freshness
    STALE_DATA when the day's last tick is more than ``stale_hours`` before
    ``as_of``.  Rows are ordered newest day first, then symbol.

    ``bucket`` is the time slice the tick-level window runs over ('hour' by
    default; 'minute' spreads a burst where one symbol-hour holds a large
    share of all ticks over sixty times more tasks).  Any bucket up to a day
    gives the same report.

    Where ``staged`` holds only some of a symbol's days, ``previous`` (``symbol,
    date, previous_record``) tells the last tick before each of them.
    """
    t = thresholds
    hourly = _hourly_summary(in_lookback(staged, as_of, lookback), t.move_pct, bucket)
    ws = Window.partitionBy("symbol").orderBy("hour")
    before = F.lag("last_record").over(ws)
    if previous is not None:
        hourly = hourly.withColumn("date", F.date_trunc("day", F.col("hour"))).join(previous, ["symbol", "date"], "left")
        before = F.greatest(before, "previous_record")
    cross_gap = micros_between(F.col("first_record"), before)
    hourly = hourly.withColumn(
        "max_gap_us", F.greatest(F.col("max_gap_in_hour_us"), cross_gap)
    )
    daily = hourly.groupBy(
        "symbol", F.date_trunc("day", F.col("hour")).alias("date")
    ).agg(
        F.sum("record_count").alias("record_count"),
        F.sum("unique_timestamps").alias("unique_timestamps"),
        F.min("first_record").alias("first_record"),
        F.max("last_record").alias("last_record"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        round_dec(F.try_divide(F.sum("sum_price").cast("decimal(28,4)"), F.sum("n_price"))).alias("avg_price"),
        F.max("max_gap_us").alias("max_gap_us"),
        F.sum("large_moves").alias("large_moves"),
    )
    as_of_ts = as_timestamp(as_of)
    n = F.col("record_count")
    report = daily.select(
        "symbol",
        "date",
        "record_count",
        "unique_timestamps",
        "first_record",
        "last_record",
        F.col("min_price").cast(DEC).alias("min_price"),
        F.col("max_price").cast(DEC).alias("max_price"),
        "avg_price",
        round_dec(
            F.col("max_gap_us").cast("decimal(20,0)") / F.lit(60_000_000), 2, DEC2
        ).alias("max_gap_minutes"),
        "large_moves",
        F.when(n < t.partial_from, "LOW_VOLUME")
        .when(n < t.complete_from, "PARTIAL")
        .otherwise("COMPLETE")
        .alias("completeness_status"),
        F.when(
            F.col("max_gap_us") > F.lit(interval_micros(f"{t.gap_minutes} minutes")), "GAP_DETECTED"
        )
        .otherwise("CONTINUOUS")
        .alias("continuity_status"),
        F.when(F.col("large_moves") > 0, "ANOMALY_DETECTED").otherwise("NORMAL").alias("anomaly_status"),
        F.when(
            micros_between(as_of_ts, F.col("last_record"))
            > F.lit(interval_micros(f"{t.stale_hours} hours")),
            "STALE_DATA",
        )
        .otherwise("FRESH")
        .alias("freshness_status"),
        as_of_ts.alias("calculated_at"),
    )
    if ordered:
        report = report.orderBy(F.col("date").desc(), F.col("symbol"))
    return report


def quality_status_summary(report: DataFrame) -> DataFrame:
    """Per day, how many symbols carry each label of each status check."""
    checks = report.select(
        "date",
        F.explode(
            F.array(
                F.struct(F.lit("completeness").alias("check"), F.col("completeness_status").alias("label")),
                F.struct(F.lit("continuity").alias("check"), F.col("continuity_status").alias("label")),
                F.struct(F.lit("anomaly").alias("check"), F.col("anomaly_status").alias("label")),
                F.struct(F.lit("freshness").alias("check"), F.col("freshness_status").alias("label")),
            )
        ).alias("c"),
    )
    return checks.groupBy("date", F.col("c.check").alias("check"), F.col("c.label").alias("label")).agg(
        F.count(F.lit(1)).alias("symbols")
    )


def large_move_ticks(staged: DataFrame, as_of, lookback: str | None = "7 days", move_pct: float = 10) -> DataFrame:
    """The ticks behind ANOMALY_DETECTED: ``|change_percent| > move_pct``."""
    kept = in_lookback(staged, as_of, lookback)
    return kept.filter(F.abs(F.col("change_percent")) > F.lit(move_pct)).select(
        "price_id", "symbol", "recorded_at", "price", "prev_close", "change_percent"
    )


def late_arrivals(staged: DataFrame, as_of, lookback: str | None = "7 days", late_after: str = "1 hour") -> DataFrame:
    """Per symbol and day: ticks ingested more than ``late_after`` after their time."""
    kept = in_lookback(staged, as_of, lookback)
    delay_us = micros_between(F.col("ingested_at"), F.col("recorded_at"))
    out = kept.groupBy("symbol", F.date_trunc("day", F.col("recorded_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(delay_us > F.lit(interval_micros(late_after))).alias("late_ticks"),
        F.max(delay_us).alias("_max_delay_us"),
    )
    return out.select(
        "symbol",
        "date",
        "ticks",
        "late_ticks",
        (F.col("_max_delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        (F.col("late_ticks") / F.col("ticks")).cast("double").alias("late_share"),
    )


def minutes_covered(staged: DataFrame) -> DataFrame:
    """Per symbol and day: distinct minutes with ticks and the busiest minute.

    Two-level aggregation: per (symbol, minute) first, which partial
    aggregation shrinks before the shuffle, then per (symbol, day).
    """
    per_minute = staged.groupBy(
        "symbol", F.date_trunc("minute", F.col("recorded_at")).alias("minute")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_minute.groupBy("symbol", F.date_trunc("day", F.col("minute")).alias("date")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("n").alias("ticks"),
        F.max("n").alias("busiest_minute_ticks"),
    )


def duplicate_ticks(staged: DataFrame) -> DataFrame:
    """Staged ticks sharing a symbol and time, and whether they are replays.

    A group is a replay when all its rows agree on every staged column except
    ``ingested_at`` (NULL equal to NULL).  Three aggregation levels - per
    distinct content, per price, per (symbol, time) - give copies, distinct
    prices and distinct contents exactly; each level is a partial aggregate,
    so a group with many copies is reduced before it is shuffled.  (Carrying
    min/max/count buffers per column through two levels instead was slower:
    wider shuffle rows for the same row count.)
    """
    content_cols = [c for c in staged.columns if c != "ingested_at"]
    per_content = staged.groupBy(*content_cols).agg(F.count(F.lit(1)).alias("n"))
    per_price = per_content.groupBy("symbol", "recorded_at", "price_id", "price").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("contents")
    )
    grouped = per_price.groupBy("symbol", "recorded_at", "price_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_prices"),
        F.sum("contents").alias("_contents"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "symbol",
        "recorded_at",
        "price_id",
        F.col("copies").cast("long").alias("copies"),
        F.col("distinct_prices").cast("long").alias("distinct_prices"),
        (F.col("_contents") == 1).alias("replay"),
    )


def price_id_collisions(staged: DataFrame) -> DataFrame:
    """Surrogate keys held by more than one staged row."""
    content = ["symbol", "recorded_at", "price", "volume", "change_percent"]
    per_content = staged.groupBy("price_id", *content).agg(F.count(F.lit(1)).alias("n"))
    per_symbol = per_content.groupBy("price_id", "symbol").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("contents")
    )
    out = per_symbol.groupBy("price_id").agg(
        F.sum("n").alias("rows"),
        F.sum("contents").alias("distinct_contents"),
        F.count(F.lit(1)).alias("symbols"),
    )
    return out.filter(F.col("rows") >= 2).select(
        "price_id",
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_contents").cast("long").alias("distinct_contents"),
        F.col("symbols").cast("long").alias("symbols"),
    )


def stale_symbols(staged: DataFrame, instruments: DataFrame, as_of, stale_after: str = "1 hour") -> DataFrame:
    """Each listed symbol's latest tick at ``as_of`` and its feed status."""
    as_of_ts = as_timestamp(as_of)
    latest = (
        staged.filter(F.col("recorded_at") <= as_of_ts)
        .groupBy("symbol")
        .agg(F.max("recorded_at").alias("last_record"))
    )
    out = instruments.select("symbol").join(latest, "symbol", "left")
    status = (
        F.when(F.col("last_record").isNull(), "SILENT")
        .when(
            micros_between(as_of_ts, F.col("last_record")) > F.lit(interval_micros(stale_after)),
            "STALE_DATA",
        )
        .otherwise("FRESH")
    )
    return out.select("symbol", "last_record", status.alias("status"))


def unknown_symbols(staged: DataFrame, instruments: DataFrame) -> DataFrame:
    """Staged symbols with no exact reference entry, and whether a trimmed,
    upper-cased form would match one."""
    per_symbol = staged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("recorded_at").alias("first_record"),
        F.max("recorded_at").alias("last_record"),
    )
    listed = instruments.select("symbol").distinct()
    unknown = per_symbol.join(listed, "symbol", "left_anti")
    normalized = listed.select(F.col("symbol").alias("_norm"), F.lit(True).alias("normalized_match"))
    matched = unknown.join(normalized, F.upper(F.trim(F.col("symbol"))) == F.col("_norm"), "left")
    return matched.select(
        "symbol",
        "ticks",
        "first_record",
        "last_record",
        F.coalesce(F.col("normalized_match"), F.lit(False)).alias("normalized_match"),
    )


def busiest_symbols_daily(staged: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` symbols by staged ticks, with their share.

    A skew monitor: a symbol with a large share of a day's ticks is the one
    that crowds its topic partition and its tasks.  Counts are one partial
    aggregate per (symbol, day); the ranking window runs over those counts
    (one row per symbol and day), partitioned by day.
    """
    per_symbol = staged.groupBy("symbol", F.date_trunc("day", F.col("recorded_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("ticks")
    )
    by_day = Window.partitionBy("date")
    ranked = per_symbol.select(
        "date",
        F.row_number().over(by_day.orderBy(F.col("ticks").desc(), F.col("symbol"))).alias("rank"),
        "symbol",
        "ticks",
        (F.col("ticks") / F.sum("ticks").over(by_day)).alias("share"),
    )
    return ranked.filter(F.col("rank") <= top)
