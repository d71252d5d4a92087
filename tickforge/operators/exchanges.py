"""A price index of each exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.joins import small_side


def exchange_index(hourly: DataFrame, instruments: DataFrame) -> DataFrame:
    """The mean level of an exchange's members in every hour in which one of them traded.

    A member's level is its last hourly close, however old, in percent of its
    previous close; instruments without a usable previous close are no
    members.  Hours are numbered within the exchange, so that a bar stands
    for the hours up to its symbol's next bar and closed hours cost nothing.
    Only bars, one row per symbol-hour, are shuffled.
    """
    usable = (F.col("prev_close") > 0) & (F.col("prev_close") < float("inf"))
    members = small_side(instruments.filter(usable).select("exchange", "symbol", F.col("prev_close").alias("reference")))
    levels = hourly.join(members, "symbol").select(
        "exchange", "symbol", "hour", (F.col("hour_close").cast("double") * 100 / F.col("reference")).alias("level")
    )
    in_order = Window.partitionBy("exchange").orderBy("hour")
    hours = levels.select("exchange", "hour").distinct().withColumn("number", F.row_number().over(in_order))
    last = hours.groupBy("exchange").agg(F.max("number").alias("last"))

    next_bar = F.lead("number").over(Window.partitionBy("exchange", "symbol").orderBy("number"))
    spans = levels.join(small_side(hours), ["exchange", "hour"]).join(small_side(last), "exchange")
    spans = spans.withColumn("until", F.coalesce(next_bar - 1, F.col("last")))
    held = spans.select("exchange", "level", F.col("number").alias("first"), F.explode(F.sequence("number", "until")).alias("number"))
    index = held.groupBy("exchange", "number").agg(
        F.count("*").alias("members"), F.count_if(F.col("first") == F.col("number")).alias("traded"), F.avg("level").alias("index_value")
    )
    return index.join(small_side(hours), ["exchange", "number"]).select("exchange", "hour", "members", "traded", "index_value")
