"""Properties and brute-force checks for jobs without an SQL statement:
bar invariants, order and partitioning independence, replay removal,
key mismatches, re-encoding round trips and consumer lag."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tickforge import jobs, topic_jobs
from tickforge.operators import bars, quality
from tickforge.operators.staging import stage_ticks
from tickforge.sources import codec, tables

from .compare import rows_of_spark
from .one_message import read_value

AS_OF = "2026-03-30 00:00:00"


def test_bar_prices_lie_within_high_and_low(spark, odd):
    b = jobs.hourly_bars_all_history(spark, odd)
    bad = b.filter(
        (F.col("hour_open") < F.col("hour_low"))
        | (F.col("hour_open") > F.col("hour_high"))
        | (F.col("hour_close") < F.col("hour_low"))
        | (F.col("hour_close") > F.col("hour_high"))
    )
    assert bad.count() == 0


def test_hourly_counts_sum_to_daily_counts(spark, odd):
    hourly = jobs.hourly_bars_all_history(spark, odd).groupBy(F.date_trunc("day", "hour").alias("date"), "symbol").agg(
        F.sum("update_count").alias("n")
    )
    daily = jobs.daily_quality_all_history(spark, odd).select("date", "symbol", F.col("record_count").alias("n"))
    assert rows_of_spark(hourly.select("date", "symbol", "n")) == rows_of_spark(daily)


def test_results_ignore_input_order_and_partitioning(spark, odd):
    raw = tables.read_raw_ticks(spark, odd)
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for build in (
        lambda r: bars.hourly_bars_unordered(stage_ticks(r), AS_OF, None),
        lambda r: quality.daily_quality(stage_ticks(r), AS_OF, None, ordered=False),
        lambda r: jobs.gaps.tick_to_tick_moves(stage_ticks(r)),
    ):
        assert rows_of_spark(build(raw)) == rows_of_spark(build(shuffled))


def test_window_and_grouped_bars_agree(spark, odd):
    grouped = jobs.hourly_bars(spark, odd).select("symbol", "hour", "hour_open", "hour_close")
    assert rows_of_spark(grouped) == rows_of_spark(jobs.hourly_open_close(spark, odd))


def test_drop_replays_keeps_one_whole_row_per_tick(spark, odd):
    raw = tables.read_raw_ticks(spark, odd)
    kept = jobs.drop_raw_replays(spark, odd)
    keys = raw.select("symbol", "timestamp").distinct().count()
    assert kept.count() == keys
    assert kept.select("symbol", "timestamp").distinct().count() == keys
    raw_rows = rows_of_spark(raw)
    assert all(raw_rows[row] >= n for row, n in rows_of_spark(kept).items())


def _messages(spark, tables_dir):
    return tables.read_messages(spark, tables_dir).toPandas()


def _registered(spark, tables_dir):
    return codec.registered_tick_schemas(tables.read_wire_schemas(spark, tables_dir))


def test_key_mismatches_brute_force(spark, odd):
    registered = _registered(spark, odd)
    want = set()
    for m in _messages(spark, odd).itertuples():
        _, reason, rec = read_value(m.value, registered)
        if reason in (None, "contract"):
            key = None if m.key is None else bytes(m.key)
            if key is None or key != rec["symbol"].encode("utf-8"):
                want.add((m.topic, m.partition, m.offset))
    got = {(r["topic"], r["partition"], r["offset"]) for r in topic_jobs.key_symbol_mismatches(spark, odd).collect()}
    assert got == want


def test_decoding_in_spark_equals_decoding_each_message(spark, odd):
    registered = _registered(spark, odd)
    want = {}
    for m in _messages(spark, odd).itertuples():
        sid, reason, rec = read_value(m.value, registered)
        want[(m.partition, m.offset)] = (sid, reason, None if rec is None else rec["symbol"])
    got = {
        (r["partition"], r["offset"]): (r["schema_id"], r["reject_reason"], r["symbol"])
        for r in topic_jobs.decode_tick_messages(spark, odd).collect()
    }
    assert got == want


def test_republished_messages_decode_to_the_raw_rows(spark, odd):
    messages = topic_jobs.republish_raw_ticks(spark, odd)
    decoded = codec.decode_messages(
        messages.select(
            "key",
            "value",
            "topic",
            F.lit(0).alias("partition"),
            F.lit(0).cast("long").alias("offset"),
            F.lit(None).cast("timestamp").alias("timestamp"),
        ),
        _registered(spark, odd),
    )
    assert decoded.filter(F.col("reject_reason").isNotNull() & (F.col("reject_reason") != "contract")).count() == 0
    got = decoded.select(
        "symbol", "event_ms", "price", "volume", "change", "change_percent", "open", "high", "low", "prev_close"
    )
    raw = tables.read_raw_ticks(spark, odd)
    for c in ("symbol", "timestamp", "price", "volume", "change", "change_percent"):
        raw = raw.filter(F.col(c).isNotNull())
    want = raw.select(
        "symbol",
        F.unix_millis("timestamp").alias("event_ms"),
        "price",
        "volume",
        "change",
        "change_percent",
        F.col("open_price").alias("open"),
        "high",
        "low",
        "prev_close",
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_consumer_lag_brute_force(spark, sf001):
    msgs = _messages(spark, sf001)
    committed = {r.partition: r.committed_offset for r in tables.read_committed_offsets(spark, sf001).collect()}
    want = {}
    for p, g in msgs.groupby("partition"):
        c = committed.get(p)
        want[p] = int(len(g) if c is None else (g["offset"] >= c).sum())
    got = {r["partition"]: r["lag_messages"] for r in topic_jobs.consumer_lag(spark, sf001).collect()}
    assert got == want


def test_late_tick_corrections_cover_the_bars_late_ticks_touched(spark, sf001):
    from tickforge import mart_jobs

    corrections = jobs.late_tick_bar_corrections(spark, sf001).select("symbol", "hour", "update_count", "late_ticks")
    touched = mart_jobs.bars_touched_by_late_ticks(spark, sf001).select("symbol", "hour", "update_count", "late_ticks")
    assert rows_of_spark(corrections) == rows_of_spark(touched)
    final = jobs.hourly_bars_all_history(spark, sf001).select("symbol", "hour", "hour_close")
    joined = jobs.late_tick_bar_corrections(spark, sf001).join(final.withColumnRenamed("hour_close", "f"), ["symbol", "hour"])
    assert joined.filter(F.col("f") != F.col("hour_close")).count() == 0
