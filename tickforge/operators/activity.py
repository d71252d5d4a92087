"""Tick counts judged by what is usual for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.time import as_timestamp

DAY = "INTERVAL 1 DAY"


def daily_activity(staged: DataFrame, as_of, limit: float = 3.0) -> DataFrame:
    """One row per symbol and UTC day from its first tick to the last day that ended by ``as_of``, silent days included.

    ``usual_ticks`` is the median count of the symbol's working days or of its
    weekends.  ``deviation`` is the distance from it in units of its square
    root, the spread of a count; beyond ``limit`` a day is LOW or HIGH.
    Ticks are counted before the shuffle; what follows has a row per symbol-day.
    """
    counts = staged.groupBy("symbol", F.date_trunc("day", "recorded_at").alias("date")).agg(F.count("*").alias("n"))
    last_day = F.date_trunc("day", as_timestamp(as_of)) - F.expr(DAY)
    per_symbol = counts.groupBy("symbol").agg(F.min("date").alias("first_day")).filter(F.col("first_day") <= last_day)
    days = per_symbol.select("symbol", F.explode(F.sequence("first_day", last_day, F.expr(DAY))).alias("date"))
    filled = days.join(counts, ["symbol", "date"], "left").withColumn("ticks", F.coalesce("n", F.lit(0)).cast("long"))

    weekend = F.dayofweek("date").isin(1, 7)
    usual = F.median("ticks").over(Window.partitionBy("symbol", weekend))
    deviation = (F.col("ticks") - F.col("usual_ticks")) / F.sqrt(F.greatest("usual_ticks", F.lit(1.0)))
    status = F.when(F.col("deviation") < -limit, "LOW").when(F.col("deviation") > limit, "HIGH").otherwise("USUAL")
    return (
        filled.withColumn("usual_ticks", usual)
        .withColumn("deviation", deviation)
        .select("symbol", "date", "ticks", "usual_ticks", "deviation", status.alias("status"))
    )
