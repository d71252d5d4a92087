"""Jobs that repair or extend stored tables: what they change and what they leave alone."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickforge import jobs, mart_jobs, topic_jobs
from tickforge.operators.quality import daily_quality
from tickforge.operators.staging import stage_ticks
from tickforge.sources import tables
from tickforge.sources.partitioned import read_partitioned
from tickforge.sources.snapshots import read_latest
from tickforge.streaming.ingest import start_drop_replays


def rows(df) -> Counter:
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_reload_replaces_the_chosen_days_alone(spark, odd):
    day = F.to_date("timestamp")
    chosen = day.between(dt.date(2026, 3, 10), dt.date(2026, 3, 12))
    topic = topic_jobs.backfill_raw_from_topic(spark, odd).filter(chosen)
    held = [r[0] for r in topic.select(day).distinct().collect()]
    kept = tables.read_raw_ticks(spark, odd).filter(day.isNull() | ~day.isin(held))
    assert held and rows(topic_jobs.reload_event_days(spark, odd)) == rows(kept.unionByName(topic))


def test_scheduled_runs_take_each_message_once(spark, odd, tmp_path):
    root = str(tmp_path / "platform")
    first = rows(mart_jobs.scheduled_update(spark, odd, root=root, runs=1))
    position = {(r.topic, r.partition): r.committed_offset for r in tables.read_committed_offsets(spark, odd).collect()}
    accepted = topic_jobs.backfill_raw_from_topic(spark, odd)
    messages = tables.read_messages(spark, odd).collect()
    new = [m for m in messages if m.offset >= position.get((m.topic, m.partition), 0)]
    ids = spark.createDataFrame([((1 << 62) + (m.partition << 48) + m.offset,) for m in new], "id long")
    expected = tables.read_raw_ticks(spark, odd).unionByName(accepted.join(ids, "id", "left_semi").select(*tables.RAW_COLUMNS))
    stored = lambda: rows(tables.read_raw_ticks_laid_out(spark, f"{root}/raw_ticks"))
    assert 0 < len(new) < len(messages) and stored() == rows(expected)
    assert first == rows(daily_quality(stage_ticks(expected), jobs.resolve_as_of(spark, None), jobs.LOOKBACK))
    offsets = rows(read_latest(spark, root, "committed_offsets"))
    assert rows(mart_jobs.scheduled_update(spark, odd, root=root, runs=1)) == first
    assert stored() == rows(expected) and rows(read_latest(spark, root, "committed_offsets")) == offsets


@pytest.mark.parametrize("files_at_once", [1, 2])
def test_lowest_offset_stays_whatever_is_read_first(spark, tmp_path, files_at_once):
    at = dt.datetime(2026, 3, 2, 10)
    for ids in ([7, 8], [3, 9]):
        ticks = [(i, f"S{i % 2}", at, float(i), *[None] * 8) for i in ids]
        spark.createDataFrame(ticks, tables.RAW_TICKS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(tables.RAW_TICKS).option("maxFilesPerTrigger", files_at_once).parquet(str(tmp_path / "in"))
    start_drop_replays(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.id for r in read_partitioned(spark, str(tmp_path / "out")).collect()) == [3, 8]
