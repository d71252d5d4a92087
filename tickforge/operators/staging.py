"""Staging: the cleaned, standardized view of raw ticks read by every mart.

A raw row is kept when symbol, timestamp and price are present and the raw
price is finite, above 0 and below 10^14 (the largest value a
``decimal(18,4)`` holds).  The filter sees the unrounded price, so 0.00004
passes and stages as 0.0000.  Duplicates and replays all stay: the marts count
them, and ``drop_replays`` is opt-in.

Dropped rows are not lost: :func:`quarantine_invalid_ticks` returns exactly the
complement, each row with the first failed rule as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.keys import price_id
from tickforge.functions.numeric import r4

MAX_PRICE = 1e14


def reject_reason(symbol: Column, timestamp: Column, price: Column) -> Column:
    """First staging rule a raw row breaks, or NULL when it is kept."""
    return (
        F.when(symbol.isNull(), F.lit("null_symbol"))
        .when(timestamp.isNull(), F.lit("null_timestamp"))
        .when(price.isNull(), F.lit("null_price"))
        .when(F.isnan(price) | (F.abs(price) == F.lit(float("inf"))), F.lit("non_finite_price"))
        .when(price <= 0, F.lit("non_positive_price"))
        .when(price >= MAX_PRICE, F.lit("price_out_of_range"))
    )


def is_valid_tick(symbol: Column, timestamp: Column, price: Column) -> Column:
    """The staging filter as one predicate (NULL-safe: NULL inputs are False).

    Written as plain comparisons so the Parquet reader can skip row groups.
    """
    return (
        symbol.isNotNull()
        & timestamp.isNotNull()
        & price.isNotNull()
        & (price > 0)
        & (price < MAX_PRICE)
        & ~F.isnan(price)
    )


def stage_ticks(raw: DataFrame) -> DataFrame:
    """Raw ticks to staged ticks (one ``select``, one ``filter``; no shuffle).

    Renames ``timestamp`` to ``recorded_at``, ``processed_at`` to
    ``ingested_at`` and ``change`` to ``price_change``; rounds prices and
    changes to four places; derives ``daily_range`` (high minus low, may be
    negative) and ``volatility_pct`` (range as a percentage of price) from the
    unrounded doubles; adds the ``price_id`` surrogate key.
    """
    c = F.col
    return raw.filter(is_valid_tick(c("symbol"), c("timestamp"), c("price"))).select(
        price_id(c("symbol"), c("timestamp")).alias("price_id"),
        c("symbol"),
        c("timestamp").alias("recorded_at"),
        c("processed_at").alias("ingested_at"),
        r4(c("price")).alias("price"),
        r4(c("open_price")).alias("open_price"),
        r4(c("high")).alias("high"),
        r4(c("low")).alias("low"),
        r4(c("prev_close")).alias("prev_close"),
        r4(c("change")).alias("price_change"),
        r4(c("change_percent")).alias("change_percent"),
        c("volume").cast("long").alias("volume"),
        r4(c("high") - c("low")).alias("daily_range"),
        r4(F.try_divide(c("high") - c("low"), c("price")) * F.lit(100.0)).alias("volatility_pct"),
    )


def quarantine_invalid_ticks(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops, unchanged, with the first rule they break."""
    reason = reject_reason(F.col("symbol"), F.col("timestamp"), F.col("price"))
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def register_staged_view(raw: DataFrame, name: str = "stg_ticks") -> DataFrame:
    """Expose staged ticks as a temporary view (a lazy plan, not a stored copy)."""
    staged = stage_ticks(raw)
    staged.createOrReplaceTempView(name)
    return staged
