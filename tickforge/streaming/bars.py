"""Continuously maintained tables: hourly bars and current prices.

Both are streaming aggregations whose state lives in the checkpointed state
store.  In *update* mode each micro-batch emits only the keys it changed, and
``foreachBatch`` merges them into the table by key, so a batch replayed after
a failure writes the same rows again and a restart never applies a batch
twice.

The current-price table (one row per symbol) is replaced as a whole
(:mod:`tickforge.sources.snapshots`).  The bars table is partitioned by day,
and a micro-batch rewrites the days it touches
(:mod:`tickforge.sources.partitioned`), so it costs what it touches, not the
size of the history.

A bounded-lateness variant (:func:`start_watermarked_bars`) emits each bar
once when its hour closes, in append mode, and drops ticks later than the
watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.numeric import DEC, mean4, percent_change4
from tickforge.sources.partitioned import merge_into_partitions, read_partitioned
from tickforge.sources.snapshots import publish, read_latest
from tickforge.streaming.ingest import CATCH_UP, Trigger


def _tick_order():
    return F.struct(F.col("recorded_at"), F.col("price"))


def bar_state(staged_stream: DataFrame) -> DataFrame:
    """Per (symbol, hour) running aggregates of a staged tick stream."""
    return staged_stream.groupBy(
        F.col("symbol"), F.date_trunc("hour", F.col("recorded_at")).alias("hour")
    ).agg(
        F.min_by("price", _tick_order()).alias("hour_open"),
        F.max("price").alias("hour_high"),
        F.min("price").alias("hour_low"),
        F.max_by("price", _tick_order()).alias("hour_close"),
        F.max("volume").alias("volume"),
        mean4(F.col("change_percent")).alias("avg_change_percent"),
        F.count(F.lit(1)).alias("update_count"),
        F.max("volatility_pct").alias("max_volatility_pct"),
    )


def _finish_bars(state: DataFrame, calculated_at) -> DataFrame:
    return state.select(
        "symbol",
        "hour",
        "hour_open",
        "hour_high",
        "hour_low",
        "hour_close",
        "volume",
        "avg_change_percent",
        "update_count",
        "max_volatility_pct",
        (F.col("hour_close") - F.col("hour_open")).try_cast(DEC).alias("hour_change"),
        percent_change4(F.col("hour_close"), F.col("hour_open")).alias("hour_change_percent"),
        calculated_at.alias("calculated_at"),
    )


def merge_by_key(current: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows of ``changed`` replacing those with equal keys."""
    if current is None:
        return changed
    kept = current.join(changed.select(*keys), keys, "left_anti")
    return kept.unionByName(changed)


def _bar_partition_merger(table_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = _finish_bars(batch, F.current_timestamp()).withColumn("day", F.to_date("hour"))
        merge_into_partitions(changed, table_path, ["symbol", "hour"], "day")

    return merge


def start_hourly_bars(
    staged_stream: DataFrame, table_path: str, checkpoint: str, trigger: Trigger = CATCH_UP
) -> StreamingQuery:
    """Maintain hourly bars from a staged tick stream, late ticks included.

    Each micro-batch rewrites only the day partitions of the bars it changed
    (a late tick touches its own day); ``calculated_at`` is the time of the
    micro-batch that last changed the bar.
    """
    state = bar_state(staged_stream)
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/hourly_bars")
        .foreachBatch(_bar_partition_merger(table_path))
    )
    return trigger.apply(writer).start()


def read_bars(spark, table_path: str) -> DataFrame:
    """The maintained bars table (without its ``day`` partition column)."""
    return read_partitioned(spark, table_path).drop("day")


def start_watermarked_bars(
    staged_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    trigger: Trigger = CATCH_UP,
) -> StreamingQuery:
    """Hourly bars emitted once per closed hour, ticks later than ``lateness``
    behind the newest event time dropped (append mode, file sink)."""
    windowed = (
        staged_stream.withWatermark("recorded_at", lateness)
        .groupBy(F.col("symbol"), F.window(F.col("recorded_at"), "1 hour").alias("w"))
        .agg(
            F.min_by("price", _tick_order()).alias("hour_open"),
            F.max("price").alias("hour_high"),
            F.min("price").alias("hour_low"),
            F.max_by("price", _tick_order()).alias("hour_close"),
            F.max("volume").alias("volume"),
            mean4(F.col("change_percent")).alias("avg_change_percent"),
            F.count(F.lit(1)).alias("update_count"),
            F.max("volatility_pct").alias("max_volatility_pct"),
        )
        .withColumn("hour", F.col("w.start"))
        .drop("w")
    )
    writer = (
        _finish_bars(windowed, F.current_timestamp())
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", f"{checkpoint}/watermarked_bars")
    )
    return trigger.apply(writer).start()


def latest_price_state(staged_stream: DataFrame) -> DataFrame:
    """Per symbol: the tick last in (recorded_at, price) order, and the count."""
    last = F.max_by(
        F.struct(F.col("recorded_at"), F.col("price"), F.col("ingested_at")), _tick_order()
    )
    return staged_stream.groupBy("symbol").agg(
        last.alias("last"), F.count(F.lit(1)).alias("updates")
    )


def _finish_prices(state: DataFrame) -> DataFrame:
    return state.select(
        "symbol",
        F.col("last.recorded_at").alias("last_time"),
        F.col("last.price").alias("price"),
        F.col("last.ingested_at").alias("ingested_at"),
        "updates",
    )


def start_latest_prices(
    staged_stream: DataFrame, root: str, checkpoint: str, trigger: Trigger = CATCH_UP
) -> StreamingQuery:
    """Maintain the table ``latest_prices`` of ``root``, one row per symbol.

    The state keeps, per symbol, the greatest (recorded_at, price) seen, so a
    late tick never replaces a newer one; ``updates`` counts every staged
    tick once, restarts included.
    """

    def merge(batch: DataFrame, _: int) -> None:
        current = read_latest(batch.sparkSession, root, "latest_prices")
        publish(root, {"latest_prices": merge_by_key(current, _finish_prices(batch), ["symbol"])})

    writer = (
        latest_price_state(staged_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/latest_prices")
        .foreachBatch(merge)
    )
    return trigger.apply(writer).start()
