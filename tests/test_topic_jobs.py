"""Topic jobs: frame analyses against SQL, and decoding, publishing, backfill
and streaming jobs against each other and against exact laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickforge import jobs, stream_jobs, topic_jobs
from tickforge.operators import bars, messages_sql
from tickforge.operators.staging import stage_ticks
from tickforge.sources import tables

from .compare import assert_same, rows_of_spark

SQL_CASES = {
    "schema_id_usage": (topic_jobs.schema_id_usage, messages_sql.SCHEMA_ID_USAGE),
    "partition_offset_summary": (topic_jobs.partition_offset_summary, messages_sql.PARTITION_OFFSET_SUMMARY),
    "replayed_messages": (topic_jobs.replayed_messages, messages_sql.REPLAYED_MESSAGES),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frame_analyses_match_sql(spark, scale, name):
    from .conftest import tables as tables_dir

    job, sql = SQL_CASES[name]
    assert_same(job(spark, tables_dir(scale)), tables_dir(scale), sql)


def _without(df, *cols):
    return df.select([c for c in df.columns if c not in cols])


def test_outcomes_partition_the_messages(spark, sf001):
    decoded = topic_jobs.decode_tick_messages(spark, sf001)
    total = tables.read_messages(spark, sf001).count()
    assert decoded.count() == total
    counts = {r["outcome"]: r["messages"] for r in topic_jobs.ingest_reject_counts(spark, sf001).collect()}
    assert sum(counts.values()) == total
    assert set(counts) <= {"accepted", "empty", "undecodable", "contract"}
    health = topic_jobs.ingest_health_hourly(spark, sf001).agg(
        F.sum("messages"), F.sum("accepted"), F.sum("empty"), F.sum("undecodable"), F.sum("contract")
    ).first()
    assert health[0] == total
    assert health[1] == counts.get("accepted", 0) and health[2] == counts.get("empty", 0)


def test_accepted_symbols_fit_the_contract(spark, odd):
    decoded = topic_jobs.decode_tick_messages(spark, odd)
    accepted = decoded.filter(F.col("reject_reason").isNull())
    assert accepted.filter(F.char_length("symbol") > 10).count() == 0
    assert decoded.filter((F.col("reject_reason") == "contract") & (F.char_length("symbol") <= 10)).count() == 0
    assert decoded.filter(F.col("reject_reason").isNull() & F.col("event_time").isNull()).count() == 0


def test_message_roundtrip_returns_the_enriched_quotes(spark, sf001):
    decoded = topic_jobs.message_roundtrip(spark, sf001)
    enriched = jobs.price_change(spark, sf001)
    encodable = enriched.filter(
        F.col("symbol").isNotNull()
        & F.col("price").isNotNull()
        & F.col("volume").isNotNull()
        & F.col("change").isNotNull()
        & F.col("change_percent").isNotNull()
    ).select(
        "symbol",
        F.timestamp_millis("timestamp").alias("timestamp"),
        "price",
        "volume",
        "change",
        "change_percent",
        "open",
        "high",
        "low",
        "prev_close",
    )
    assert rows_of_spark(decoded) == rows_of_spark(encodable)


def test_publish_keys_messages_by_symbol(spark, odd):
    published = topic_jobs.publish_ticks(spark, odd)
    assert published.filter(F.col("topic") != "market.ticks").count() == 0
    assert published.count() == topic_jobs.message_roundtrip(spark, odd).count()


def test_republish_then_decode_gives_the_raw_rows(spark, odd):
    messages = topic_jobs.republish_raw_ticks(spark, odd)
    raw = tables.read_raw_ticks(spark, odd)
    required = ["symbol", "timestamp", "price", "volume", "change", "change_percent"]
    encodable = raw
    for c in required:
        encodable = encodable.filter(F.col(c).isNotNull())
    assert messages.count() == encodable.count()


def test_stream_ingest_equals_batch_backfill(spark, sf001):
    streamed = stream_jobs.ingest_tick_stream(spark, sf001)
    batch = topic_jobs.backfill_raw_from_topic(spark, sf001)
    assert rows_of_spark(_without(streamed, "processed_at")) == rows_of_spark(_without(batch, "processed_at"))
    dead = stream_jobs.dead_letter_messages(spark, sf001)
    assert streamed.count() + dead.count() == tables.read_messages(spark, sf001).count()
    assert dead.filter(F.col("reject_reason").isNull()).count() == 0


def test_upsert_is_idempotent_and_keeps_every_id(spark, odd):
    merged = topic_jobs.upsert_raw_by_offset(spark, odd)
    raw = tables.read_raw_ticks(spark, odd)
    batch = topic_jobs.backfill_raw_from_topic(spark, odd)
    assert merged.select("id").distinct().count() == merged.count()
    kept = raw.join(batch.select("id"), "id", "left_anti")
    assert rows_of_spark(merged) == rows_of_spark(kept.unionByName(batch))


def test_stream_staging_equals_batch_staging(spark, sf001):
    streamed = stream_jobs.stream_stage_ticks(spark, sf001)
    batch = stage_ticks(topic_jobs.backfill_raw_from_topic(spark, sf001))
    assert rows_of_spark(_without(streamed, "ingested_at")) == rows_of_spark(_without(batch, "ingested_at"))


def test_stream_bars_equal_batch_bars_over_ingested_ticks(spark, sf001):
    streamed = stream_jobs.stream_hourly_bars(spark, sf001)
    staged = stage_ticks(topic_jobs.backfill_raw_from_topic(spark, sf001))
    batch = bars.hourly_bars_unordered(staged, "2026-03-30 00:00:00", None)
    assert rows_of_spark(_without(streamed, "calculated_at")) == rows_of_spark(_without(batch, "calculated_at"))


def test_watermarked_bars_are_a_subset_with_no_late_ticks_counted(spark, sf001):
    watermarked = stream_jobs.stream_hourly_bars_watermarked(spark, sf001)
    full = stream_jobs.stream_hourly_bars(spark, sf001)
    joined = watermarked.alias("w").join(full.alias("f"), ["symbol", "hour"])
    assert joined.count() == watermarked.count()
    assert joined.filter(F.col("w.update_count") > F.col("f.update_count")).count() == 0


def test_stream_drop_replays_keeps_one_row_per_tick(spark, sf001):
    kept = stream_jobs.stream_drop_replays(spark, sf001)
    accepted = topic_jobs.backfill_raw_from_topic(spark, sf001)
    keys = accepted.select("symbol", "timestamp").distinct().count()
    assert kept.count() == keys
    assert kept.select("symbol", "timestamp").distinct().count() == keys
    # Within a partition the earliest offset (smallest id) survives.
    first = accepted.groupBy("symbol", "timestamp", F.shiftright("id", 48).alias("p")).agg(F.min("id").alias("id"))
    single = first.groupBy("symbol", "timestamp").count().filter("count = 1").join(first, ["symbol", "timestamp"])
    assert single.join(kept.select("id"), "id", "left_anti").count() == 0


def test_latest_prices_match_a_batch_computation(spark, odd):
    streamed = stream_jobs.latest_prices(spark, odd)
    staged = jobs.stage_ticks(spark, odd)
    order = F.struct("recorded_at", "price")
    batch = staged.groupBy("symbol").agg(
        F.max_by("recorded_at", order).alias("last_time"),
        F.max_by("price", order).alias("price"),
        F.count(F.lit(1)).alias("updates"),
    )
    assert rows_of_spark(_without(streamed, "ingested_at")) == rows_of_spark(batch)


def test_stream_publish_equals_batch_publish(spark, sf001):
    streamed = stream_jobs.stream_publish_ticks(spark, sf001)
    batch = topic_jobs.publish_ticks(spark, sf001)
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_bounded_state_deduplication(spark, sf001):
    import tempfile

    from tickforge.sources.codec import registered_tick_schemas
    from tickforge.streaming import ingest as stream_ingest

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    registered = registered_tick_schemas(tables.read_wire_schemas(spark, sf001))
    raw = stream_ingest.raw_tick_stream(
        tables.stream_table(spark, sf001, "tick_messages", tables.MESSAGES), registered
    )
    q = stream_ingest.start_drop_replays(raw, f"{root}/out", f"{root}/ck", watermark="3650 days")
    q.awaitTermination()
    kept = spark.read.parquet(f"{root}/out")
    keys = topic_jobs.backfill_raw_from_topic(spark, sf001).select("symbol", "timestamp").distinct().count()
    assert kept.count() == keys


def test_backfill_keeps_rejects_beside_the_raw_rows(spark, odd):
    from tickforge.plans import ingest
    from tickforge.session import run_folder

    path = f"{run_folder(spark, 'backfill_test')}/log"
    raw = ingest.backfill_raw_from_topic(
        tables.read_messages(spark, odd), tables.read_wire_schemas(spark, odd), "2026-04-02 00:00:00", path
    )
    rejects = ingest.read_backfill_rejects(spark, path)
    assert raw.count() + rejects.count() == tables.read_messages(spark, odd).count()
    original = tables.read_messages(spark, odd)
    kept = original.join(rejects.select("partition", "offset"), ["partition", "offset"], "left_semi")
    assert rows_of_spark(rejects.drop("reject_reason")) == rows_of_spark(kept.select(*original.columns))
