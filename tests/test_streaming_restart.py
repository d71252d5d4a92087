"""Streaming jobs stopped and restarted on the same checkpoint lose and repeat
nothing: the topic folder grows between runs, and the final tables equal a
single run over everything."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tickforge.operators.staging import stage_ticks
from tickforge.sources import tables
from tickforge.sources.codec import registered_tick_schemas
from tickforge.sources.snapshots import read_latest
from tickforge.sources.topic import stream_message_folder
from tickforge.streaming import bars as stream_bars
from tickforge.streaming import ingest as stream_ingest

from .compare import rows_of_spark


def _split_topic(spark, tables_dir, folder):
    messages = tables.read_messages(spark, tables_dir)
    cut = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    messages.filter(F.col("timestamp") <= F.lit(cut)).write.parquet(f"{folder}/part=1")
    return messages.filter(F.col("timestamp") > F.lit(cut))


def test_restart_neither_loses_nor_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = f"{root}/topic"
    later = _split_topic(spark, sf001, topic)
    registered = registered_tick_schemas(tables.read_wire_schemas(spark, sf001))

    def run_once():
        stream = stream_message_folder(spark, f"{topic}/*")
        stream_ingest.start_ingestion(stream, registered, f"{root}/log", f"{root}/ck").awaitTermination()
        bars_q = stream_bars.start_hourly_bars(
            stage_ticks(stream_ingest.stream_raw_ticks(spark, f"{root}/log")),
            f"{root}/bars",
            f"{root}/ck",
        )
        bars_q.awaitTermination()

    run_once()
    first = stream_ingest.read_raw_ticks(spark, f"{root}/log").count()
    later.write.parquet(f"{topic}/part=2")
    run_once()
    run_once()

    raw = stream_ingest.read_raw_ticks(spark, f"{root}/log")
    dead = stream_ingest.read_dead_letters(spark, f"{root}/log")
    all_messages = tables.read_messages(spark, sf001)
    assert 0 < first < raw.count()
    assert raw.count() + dead.count() == all_messages.count()
    assert raw.select("id").distinct().count() == raw.count()

    got = stream_bars.read_bars(spark, f"{root}/bars").drop("calculated_at")
    staged = stage_ticks(raw)
    want = staged.groupBy("symbol", F.date_trunc("hour", "recorded_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("update_count")
    )
    assert rows_of_spark(got.select("symbol", "hour", "update_count")) == rows_of_spark(want)


def test_current_prices_survive_a_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = tables.read_raw_ticks(spark, odd)
    cut = raw.agg(F.percentile_approx("id", 0.5)).first()[0]
    raw.filter(F.col("id") <= cut).write.parquet(f"{root}/raw/part=1")

    def run_once():
        stream = spark.readStream.schema(tables.RAW_TICKS).parquet(f"{root}/raw/*")
        stream_bars.start_latest_prices(stage_ticks(stream), f"{root}/prices", f"{root}/ck").awaitTermination()

    run_once()
    raw.filter((F.col("id") > cut) | F.col("id").isNull()).write.parquet(f"{root}/raw/part=2")
    run_once()
    run_once()
    got = read_latest(spark, f"{root}/prices", "latest_prices").drop("ingested_at")
    order = F.struct("recorded_at", "price")
    want = stage_ticks(raw).groupBy("symbol").agg(
        F.max_by("recorded_at", order).alias("last_time"),
        F.max_by("price", order).alias("price"),
        F.count(F.lit(1)).alias("updates"),
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_publishing_a_batch_twice_leaves_one_copy(spark, odd):
    from tickforge.plans import publish

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages, rejected = publish.quote_messages(tables.read_quotes(spark, odd), tables.read_instruments(spark, odd))
    publish.write_message_folder(messages, f"{root}/topic", batch_id="b1")
    publish.write_message_folder(messages, f"{root}/topic", batch_id="b1")
    stored = spark.read.parquet(f"{root}/topic")
    assert stored.count() == messages.count()
    quotes = tables.read_quotes(spark, odd).count()
    assert messages.count() + rejected.count() == quotes


def test_stream_publishing_resumes_without_skipping_quotes(spark, odd):
    from tickforge.plans import publish
    from tickforge.sources.codec import encodable, encode_ticks

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quotes = tables.read_quotes(spark, odd)
    cut = quotes.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    quotes.filter(F.col("timestamp") <= cut).write.parquet(f"{root}/quotes/part=1")
    instruments = tables.read_instruments(spark, odd)

    def run_once():
        stream = spark.readStream.schema(tables.QUOTES).parquet(f"{root}/quotes/*")
        messages = encode_ticks(publish.enriched_quotes(stream, instruments).filter(encodable()))
        (
            messages.writeStream.format("parquet")
            .option("path", f"{root}/topic")
            .option("checkpointLocation", f"{root}/ck")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    run_once()
    quotes.filter(F.col("timestamp") > cut).write.parquet(f"{root}/quotes/part=2")
    run_once()
    run_once()
    published = spark.read.parquet(f"{root}/topic").select("key", "value")
    batch, _ = publish.quote_messages(quotes, instruments)
    assert rows_of_spark(published) == rows_of_spark(batch.select("key", "value"))


def test_tick_streams_keep_every_table_current_across_restarts(spark, sf001):
    from tickforge.streaming.service import start_tick_streams, tick_table_paths

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = f"{root}/topic"
    later = _split_topic(spark, sf001, topic)
    registered = registered_tick_schemas(tables.read_wire_schemas(spark, sf001))

    def run_once():
        queries = start_tick_streams(spark, stream_message_folder(spark, f"{topic}/*"), registered, root)
        for q in queries.values():
            q.awaitTermination()

    run_once()
    later.write.parquet(f"{topic}/part=2")
    run_once()
    paths = tick_table_paths(root)
    raw = stream_ingest.read_raw_ticks(spark, paths["ingest_log"])
    staged = stage_ticks(raw)
    assert spark.read.parquet(paths["staged_ticks"]).count() == staged.count()
    want_bars = staged.groupBy("symbol", F.date_trunc("hour", "recorded_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("update_count"), F.max_by("price", F.struct("recorded_at", "price")).alias("c")
    )
    got_bars = stream_bars.read_bars(spark, paths["hourly_bars"]).select("symbol", "hour", "update_count", F.col("hour_close").alias("c"))
    assert rows_of_spark(got_bars) == rows_of_spark(want_bars)
    prices = read_latest(spark, paths["snapshots"], "latest_prices")
    assert prices.agg(F.sum("updates")).first()[0] == staged.count()
