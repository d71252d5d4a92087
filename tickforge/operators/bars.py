"""Open/high/low/close bars from staged ticks.

A bar is one (symbol, time bucket) having ticks.  Its ticks are ordered by
``(recorded_at, price)``: the open is the price of the first, the close the
price of the last.  Ordering by price as well settles ticks that share a time,
so the result does not depend on input order or partitioning.

The grouped form (:func:`hourly_bars`) computes every column in one
``groupBy().agg()``: partial aggregation runs before the shuffle, so only one
row per bar and map task crosses the network, and a busy symbol is spread over
as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import DEC, mean4, percent_change4
from tickforge.functions.time import as_timestamp, lookback_start


def _tick_order() -> Column:
    return F.struct(F.col("recorded_at"), F.col("price"))


def in_lookback(staged: DataFrame, as_of, lookback: str | None = "7 days") -> DataFrame:
    """Keep ticks at or after ``as_of - lookback``; later ticks stay.

    ``as_of`` is a literal, so the bound is constant-folded and pushed into
    the Parquet scan as a timestamp filter.  ``lookback=None`` keeps all.
    """
    if lookback is None:
        return staged
    return staged.filter(F.col("recorded_at") >= lookback_start(as_of, lookback))


def _bar_aggregates(prefix: str) -> list[Column]:
    order = _tick_order()
    return [
        F.min_by("price", order).alias(f"{prefix}_open"),
        F.max("price").alias(f"{prefix}_high"),
        F.min("price").alias(f"{prefix}_low"),
        F.max_by("price", order).alias(f"{prefix}_close"),
        F.max("volume").alias("volume"),
    ]


def bars(staged: DataFrame, bucket: str, as_of) -> DataFrame:
    """Bars for ``bucket`` ('hour' or 'day') over every staged tick given."""
    p = bucket
    grouped = staged.groupBy(
        F.col("symbol"), F.date_trunc(bucket, F.col("recorded_at")).alias(bucket)
    ).agg(
        *_bar_aggregates(p),
        mean4(F.col("change_percent")).alias("avg_change_percent"),
        F.count(F.lit(1)).alias("update_count"),
        F.max("volatility_pct").alias("max_volatility_pct"),
    )
    change = (F.col(f"{p}_close") - F.col(f"{p}_open")).try_cast(DEC)
    return grouped.select(
        "symbol",
        bucket,
        f"{p}_open",
        f"{p}_high",
        f"{p}_low",
        f"{p}_close",
        "volume",
        "avg_change_percent",
        "update_count",
        "max_volatility_pct",
        change.alias(f"{p}_change"),
        percent_change4(F.col(f"{p}_close"), F.col(f"{p}_open")).alias(f"{p}_change_percent"),
        as_timestamp(as_of).alias("calculated_at"),
    )


def hourly_bars(staged: DataFrame, as_of, lookback: str | None = "7 days") -> DataFrame:
    """Hourly OHLC bars over the lookback, newest hour first, then symbol.

    ``volume`` is the largest tick volume of the hour (the feed's volume is a
    running figure), ``avg_change_percent`` the mean change from the previous
    close, ``update_count`` the ticks including duplicates, and
    ``hour_change`` close minus open within the hour.
    """
    return (
        bars(in_lookback(staged, as_of, lookback), "hour", as_of)
        .orderBy(F.col("hour").desc(), F.col("symbol"))
    )


def hourly_bars_unordered(staged: DataFrame, as_of, lookback: str | None = "7 days") -> DataFrame:
    """:func:`hourly_bars` without the final global sort (for writing tables)."""
    return bars(in_lookback(staged, as_of, lookback), "hour", as_of)


def daily_bars(staged: DataFrame) -> DataFrame:
    """Daily OHLC bars over the whole staged history."""
    daily = staged.groupBy(
        F.col("symbol"), F.date_trunc("day", F.col("recorded_at")).alias("day")
    ).agg(*_bar_aggregates("day"), F.count(F.lit(1)).alias("tick_count"))
    change = (F.col("day_close") - F.col("day_open")).try_cast(DEC)
    return daily.select(
        "symbol",
        "day",
        "day_open",
        "day_high",
        "day_low",
        "day_close",
        "volume",
        "tick_count",
        change.alias("day_change"),
        percent_change4(F.col("day_close"), F.col("day_open")).alias("day_change_percent"),
    )


def daily_bars_from_hourly(hourly: DataFrame) -> DataFrame:
    """Roll hourly bars up to daily bars (bars are mergeable summaries).

    Each hour occurs once per symbol, so ordering by the bare hour is
    deterministic and keeps the aggregation hash-based.
    """
    order_first = F.col("hour")
    daily = hourly.groupBy(
        F.col("symbol"), F.date_trunc("day", F.col("hour")).alias("day")
    ).agg(
        F.min_by("hour_open", order_first).alias("day_open"),
        F.max("hour_high").alias("day_high"),
        F.min("hour_low").alias("day_low"),
        F.max_by("hour_close", order_first).alias("day_close"),
        F.max("volume").alias("volume"),
        F.sum("update_count").alias("tick_count"),
    )
    change = (F.col("day_close") - F.col("day_open")).try_cast(DEC)
    return daily.select(
        "symbol",
        "day",
        "day_open",
        "day_high",
        "day_low",
        "day_close",
        "volume",
        "tick_count",
        change.alias("day_change"),
        percent_change4(F.col("day_close"), F.col("day_open")).alias("day_change_percent"),
    )


def hourly_open_close(staged: DataFrame, as_of, lookback: str | None = "7 days") -> DataFrame:
    """Open and close per symbol-hour in the window form.

    ``first_value``/``last_value`` over the whole (symbol, hour) partition
    ordered by ``(recorded_at, price)``, then ``distinct`` to one row per bar.
    The window is partitioned by symbol *and* hour, so a busy symbol is spread
    over many tasks.  It equals the open and close of :func:`hourly_bars`.
    """
    kept = in_lookback(staged, as_of, lookback).withColumn(
        "hour", F.date_trunc("hour", F.col("recorded_at"))
    )
    w = (
        Window.partitionBy("symbol", "hour")
        .orderBy("recorded_at", "price")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return kept.select(
        "symbol",
        "hour",
        F.first("price").over(w).alias("hour_open"),
        F.last("price").over(w).alias("hour_close"),
    ).distinct()


def hour_over_hour_change(hourly: DataFrame) -> DataFrame:
    """Each bar's close against the same symbol's previous bar close.

    Bars are few (one per symbol-hour), so a window by symbol over them is a
    small job even for a busy symbol: its partition holds one row per hour.
    """
    w = Window.partitionBy("symbol").orderBy("hour")
    prev_hour = F.lag("hour").over(w)
    prev_close = F.lag("hour_close").over(w)
    with_prev = hourly.select(
        "symbol", "hour", "hour_close", prev_hour.alias("prev_hour"), prev_close.alias("prev_close")
    )
    return with_prev.select(
        "symbol",
        "hour",
        "hour_close",
        "prev_hour",
        "prev_close",
        (F.col("hour_close") - F.col("prev_close")).try_cast(DEC).alias("close_change"),
        percent_change4(F.col("hour_close"), F.col("prev_close")).alias("close_change_percent"),
    )


def hourly_return_correlation(hourly: DataFrame, min_hours: int = 10) -> DataFrame:
    """Correlation of the hourly returns of every two symbols.

    A return compares a bar's close with the close of the hour just before.
    Symbols meet in the hours in which both have one, and each map task sums
    up its hours per pair before the shuffle, so the rows that cross the
    network grow with the pairs, not with the ticks.  Pairs with fewer than
    ``min_hours`` common hours are left out; the correlation is NULL when one
    of the two has the same return throughout.
    """
    w = Window.partitionBy("symbol").orderBy("hour")
    close, earlier = F.col("hour_close").cast("double"), F.lag("hour_close").over(w).cast("double")
    returns = (
        hourly.select("symbol", "hour", close.alias("close"), earlier.alias("earlier"), F.lag("hour").over(w).alias("prev_hour"))
        .filter((F.col("prev_hour") + F.expr("INTERVAL 1 HOUR") == F.col("hour")) & (F.col("earlier") != 0))
        .select("symbol", "hour", (F.col("close") / F.col("earlier") - 1).alias("return"))
    )
    a, b = (returns.select("hour", F.col("symbol").alias(f"symbol_{x}"), F.col("return").alias(x)) for x in "ab")
    pairs = a.join(b, "hour").filter("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"),
    )
    bounded = F.greatest(F.least(F.col("r"), F.lit(1.0)), F.lit(-1.0))
    return pairs.filter(F.col("hours") >= min_hours).select(
        "symbol_a", "symbol_b", "hours", F.when(F.col("vary"), bounded).alias("correlation")
    )


def _hour_span(symbol_hours: DataFrame) -> DataFrame:
    """Every UTC hour from each symbol's first to its last listed hour."""
    spans = symbol_hours.groupBy("symbol").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour")
    )
    return spans.select(
        "symbol",
        F.explode(
            F.sequence(F.col("first_hour"), F.col("last_hour"), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour"),
    )


def filled_hourly_bars(hourly: DataFrame) -> DataFrame:
    """A continuous hourly series per symbol from its first bar to its last.

    Hours without ticks repeat the close of the symbol's latest earlier bar as
    open, high, low and close, with ``update_count`` 0 and ``volume`` NULL.
    The span is expanded per symbol with ``sequence`` (its size is the number
    of hours, not of ticks), joined to the bars on (symbol, hour), and the
    last close is carried forward with ``last(..., ignorenulls)``.
    """
    bars_ = hourly.select(
        "symbol", "hour", "hour_open", "hour_high", "hour_low", "hour_close", "volume", "update_count"
    )
    grid = _hour_span(bars_.select("symbol", "hour"))
    joined = grid.join(bars_, ["symbol", "hour"], "left")
    w = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last("hour_close", ignorenulls=True).over(w)
    filled = F.col("update_count").isNull()
    return joined.select(
        "symbol",
        "hour",
        F.when(filled, carried).otherwise(F.col("hour_open")).alias("hour_open"),
        F.when(filled, carried).otherwise(F.col("hour_high")).alias("hour_high"),
        F.when(filled, carried).otherwise(F.col("hour_low")).alias("hour_low"),
        F.when(filled, carried).otherwise(F.col("hour_close")).alias("hour_close"),
        F.col("volume"),
        F.coalesce(F.col("update_count"), F.lit(0).cast("long")).alias("update_count"),
        filled.alias("filled"),
    )


def missing_hours(staged: DataFrame, as_of, lookback: str | None = "7 days") -> DataFrame:
    """Hours with no tick inside each symbol's active span over the lookback."""
    hours = (
        in_lookback(staged, as_of, lookback)
        .select("symbol", F.date_trunc("hour", F.col("recorded_at")).alias("hour"))
        .distinct()
    )
    return _hour_span(hours).join(hours, ["symbol", "hour"], "left_anti")


def late_tick_bar_corrections(staged: DataFrame, grace: str = "1 hour") -> DataFrame:
    """How late ticks changed hourly bars after their hour closed.

    A tick is on time when it was ingested at most ``grace`` after the end of
    its hour (or has no ingestion time); a stream with that lateness bound
    would have emitted the bar from the on-time ticks only.  For every bar
    with a late tick, returns the bar as emitted at close next to the final
    bar, and the close correction.  Both bars come from one aggregation:
    the at-close values are conditional aggregates over on-time ticks
    (``min_by``/``max_by`` skip rows whose ordering key is NULL).
    """
    hour = F.date_trunc("hour", F.col("recorded_at"))
    deadline = hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {grace}")
    on_time = F.col("ingested_at").isNull() | (F.col("ingested_at") <= deadline)
    order = _tick_order()
    on_time_order = F.when(on_time, order)
    on_time_price = F.when(on_time, F.col("price"))
    out = staged.groupBy(F.col("symbol"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("update_count"),
        F.count_if(~on_time).alias("late_ticks"),
        F.min_by(on_time_price, on_time_order).alias("open_at_close"),
        F.min_by("price", order).alias("hour_open"),
        F.max(on_time_price).alias("high_at_close"),
        F.max("price").alias("hour_high"),
        F.min(on_time_price).alias("low_at_close"),
        F.min("price").alias("hour_low"),
        F.max_by(on_time_price, on_time_order).alias("close_at_close"),
        F.max_by("price", order).alias("hour_close"),
    )
    return out.filter(F.col("late_ticks") > 0).withColumn(
        "close_correction", (F.col("hour_close") - F.col("close_at_close")).try_cast(DEC)
    )
