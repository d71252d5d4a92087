"""Approximate statistics with bounded error, for scale.

Exact distinct counts and exact percentiles need every value of a group in
one place.  These use mergeable sketches instead - HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for percentiles - so each
map task keeps a small fixed-size summary per group and only summaries
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (16,384 registers).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/accuracy of the group.
PERCENTILE_ACCURACY = 10_000


def approx_daily_unique_timestamps(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per symbol and day: exact tick count and estimated distinct times."""
    out = staged.groupBy("symbol", F.date_trunc("day", F.col("recorded_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.approx_count_distinct("recorded_at", rsd).alias("unique_timestamps_est"),
    )
    share = F.greatest(F.lit(0.0), 1 - F.col("unique_timestamps_est") / F.col("record_count"))
    return out.withColumn("duplicate_share_est", share.cast("double"))


def approx_hourly_price_quantiles(staged: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per symbol-hour: tick count, approximate median and 95th percentile."""
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.95], accuracy)
    out = staged.groupBy("symbol", F.date_trunc("hour", F.col("recorded_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"), q.alias("q")
    )
    return out.select("symbol", "hour", "ticks", F.col("q")[0].alias("price_p50"), F.col("q")[1].alias("price_p95"))


def approx_gap_percentiles(gaps: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per symbol and day of the later tick: gap count, approximate median
    and 99th percentile, and the exact largest gap (seconds)."""
    known = gaps.filter(F.col("gap_seconds").isNotNull())
    q = F.percentile_approx(F.col("gap_seconds"), [0.5, 0.99], accuracy)
    out = known.groupBy("symbol", F.date_trunc("day", F.col("recorded_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("gaps"), q.alias("q"), F.max("gap_seconds").alias("max_gap_seconds")
    )
    return out.select(
        "symbol",
        "date",
        "gaps",
        F.col("q")[0].alias("gap_p50"),
        F.col("q")[1].alias("gap_p99"),
        "max_gap_seconds",
    )


def price_outlier_ticks(staged: DataFrame, factor: float = 5.0, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Staged ticks priced more than ``factor`` times above or below their
    symbol-hour median - fat-finger prints that distort bar highs and lows.

    The median per (symbol, hour) is a mergeable percentile sketch (one small
    summary per group crosses the shuffle).  The medians - one row per
    symbol-hour - are joined back on (symbol, hour): broadcast when Spark's
    size estimate allows, else a shuffle join whose busy keys adaptive
    execution splits.
    """
    hour = F.date_trunc("hour", F.col("recorded_at"))
    ticks = staged.select("price_id", "symbol", "recorded_at", "price").withColumn("hour", hour)
    medians = ticks.groupBy("symbol", "hour").agg(
        F.percentile_approx(F.col("price"), 0.5, accuracy).alias("hour_median")
    )
    joined = ticks.join(medians, ["symbol", "hour"])
    ratio = F.try_divide(F.col("price"), F.col("hour_median"))
    return joined.filter((ratio > factor) | (ratio < 1 / factor)).select(
        "price_id",
        "symbol",
        "recorded_at",
        "price",
        "hour_median",
        ratio.cast("double").alias("ratio_to_median"),
    )
