"""Point-in-time and range reads of staged ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import r4, round_dec
from tickforge.functions.time import as_timestamp
from tickforge.operators.joins import small_side
from tickforge.sources.codec import FIRST_MS, LAST_MS


def prices_as_of(staged: DataFrame, at) -> DataFrame:
    """Each symbol's last staged price at or before ``at``.

    ``last_time`` is the latest tick time; ``price`` the largest price among
    the rows at that time; ``ticks_at_last_time`` how many rows share it.
    The latest time per symbol is one partial aggregate (one row per symbol);
    it is broadcast back after a size check to pick the rows at that time.
    """
    upto = staged.filter(F.col("recorded_at") <= as_timestamp(at)).select("symbol", "recorded_at", "price")
    last = upto.groupBy("symbol").agg(F.max("recorded_at").alias("recorded_at"))
    at_last = upto.join(small_side(last), ["symbol", "recorded_at"], "left_semi")
    return at_last.groupBy("symbol").agg(
        F.max("recorded_at").alias("last_time"),
        F.max("price").alias("price"),
        F.count(F.lit(1)).alias("ticks_at_last_time"),
    )


def symbol_time_range(staged: DataFrame, symbol: str, start, end) -> DataFrame:
    """One symbol's staged ticks with ``start <= recorded_at < end``, in time
    order (then price).  Symbol and time predicates reach the Parquet scan,
    so on a table laid out by event date and symbol most files are skipped."""
    rows = staged.filter(
        (F.col("symbol") == F.lit(symbol))
        & (F.col("recorded_at") >= as_timestamp(start))
        & (F.col("recorded_at") < as_timestamp(end))
    )
    return rows.select("price_id", "symbol", "recorded_at", "price", "volume", "change_percent").orderBy(
        "recorded_at", "price"
    )


def most_frequent_symbol(staged: DataFrame) -> str | None:
    """The symbol with the most staged ticks (ties: the smallest symbol)."""
    row = (
        staged.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("symbol"))
        .select("symbol")
        .first()
    )
    return None if row is None else row[0]


def quote_jumps(quotes: DataFrame, staged: DataFrame, limit_percent: int = 10) -> DataFrame:
    """Compare each quote with its symbol's last stored price at that moment.

    The last tick is the latest by ``(recorded_at, price)`` at or before the
    quote.  Quotes and ticks are ordered together within symbol-hours, so a
    busy symbol is spread over its hours; a quote with no earlier tick in its
    hour takes the last tick of the hours before, found on one row per
    symbol-hour.  Quotes without a symbol match nothing and stay out of the
    shuffle.
    """
    millis = F.greatest(F.least(F.col("timestamp"), F.lit(LAST_MS)), F.lit(FIRST_MS))
    asked = quotes.select(
        "symbol",
        "timestamp",
        r4(F.col("price")).alias("price"),
        F.when(F.col("timestamp").isNotNull(), F.timestamp_millis(millis)).alias("at"),
    )
    ticks = staged.select("symbol", F.col("recorded_at").alias("at"), F.struct("recorded_at", "price").alias("tick"))
    both = asked.filter("symbol is not null").withColumn("quote", F.lit(True)).unionByName(ticks, allowMissingColumns=True)
    both = both.withColumn("hour", F.date_trunc("hour", F.col("at")))

    # At the same instant, ticks (no quote flag) come before quotes.
    so_far = Window.partitionBy("symbol", "hour").orderBy("at", F.col("quote").asc_nulls_first(), "tick")
    in_hour = both.withColumn("in_hour", F.last("tick", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    hours = both.groupBy("symbol", "hour").agg(F.max("tick").alias("tick"))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("symbol", "hour", F.last("tick", ignorenulls=True).over(earlier).alias("before"))

    matched = in_hour.filter("quote").join(before, ["symbol", "hour"], "left").withColumn("last", F.coalesce("in_hour", "before"))
    found = matched.unionByName(asked.filter("symbol is null"), allowMissingColumns=True)
    last_price = F.col("last.price")
    move = round_dec(F.try_divide((F.col("price") - last_price) * F.lit(100), last_price), 4, "decimal(28,4)")
    return found.select(
        "symbol",
        "timestamp",
        "price",
        F.col("last.recorded_at").alias("last_time"),
        last_price.alias("last_price"),
        move.alias("move_percent"),
        F.coalesce(F.abs(move) > limit_percent, F.lit(False)).alias("jump"),
    )
