"""Upkeep of stored tables: nothing is lost, doubled or left out of step, also when a run stops midway."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from tickforge import jobs, mart_jobs, topic_jobs
from tickforge.operators import bars, quality
from tickforge.operators.staging import stage_ticks
from tickforge.plans import ingest, marts, repairs
from tickforge.plans.metrics import METRICS
from tickforge.sources import tables
from tickforge.sources.metrics_file import read_metrics, write_metrics
from tickforge.sources.partitioned import read_partitioned, write_partitioned

from .compare import rows_of_spark
from .conftest import tables as tables_dir

AS_OF = "2026-03-30 00:00:00"


class Stopped(Exception):
    pass


@contextlib.contextmanager
def stopped_at(monkeypatch, name):
    """What runs in this block ends where it would call ``name``."""

    def stops(*args, **kwargs):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(repairs, name, stops)
        yield


def all_ticks(spark, folder):
    return tables.read_raw_ticks(spark, folder).unionByName(topic_jobs.backfill_raw_from_topic(spark, folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_tick_is_archived_or_live(spark, scale):
    folder = tables_dir(scale)
    found = topic_jobs.archive_old_ticks(spark, folder)
    old = F.coalesce(F.col("timestamp") < F.lit("2026-03-16").cast("timestamp"), F.lit(False))
    assert found.filter((F.col("store") == "archive") != old).isEmpty()
    assert rows_of_spark(found.drop("store")) == rows_of_spark(all_ticks(spark, folder))


def test_archiving_may_stop_midway_and_run_again(spark, odd, tmp_path, monkeypatch):
    live, archive = str(tmp_path / "live"), str(tmp_path / "archive")
    raw = tables.read_raw_ticks(spark, odd)
    marts.compact_raw_ticks(raw, live)
    with stopped_at(monkeypatch, "rewrite_partitions"):
        repairs.archive_old_ticks(spark, live, archive, AS_OF)
    assert read_partitioned(spark, live).count() == raw.count()
    for _ in range(2):
        repairs.archive_old_ticks(spark, live, archive, AS_OF)
        both = read_partitioned(spark, live).unionByName(read_partitioned(spark, archive))
        assert rows_of_spark(both.select(raw.columns)) == rows_of_spark(raw)


@pytest.mark.parametrize("stop", [None, "merge_quality", "merge_raw_by_id"])
def test_repaired_symbols_reach_all_stored_tables(spark, odd, tmp_path, monkeypatch, stop):
    paths = [str(tmp_path / name) for name in ("raw", "bars", "quality")]
    instruments = tables.read_instruments(spark, odd)
    listed = instruments.orderBy("symbol").first().symbol
    raw = tables.read_raw_ticks(spark, odd)
    # Misspellings made up for the test; the last two are no listed symbol's.
    spellings = F.array(*map(F.lit, [listed, f" {listed.lower()}  ", listed.lower(), f"{listed}\t", "?"]))
    raw = raw.withColumn("symbol", F.when(F.col("id") % 3 == 0, F.get(spellings, (F.col("id") / 3 % 5).cast("int"))).otherwise(F.col("symbol")))
    marts.compact_raw_ticks(raw, paths[0])
    marts.backfill_hourly_bars(raw, paths[1], AS_OF)
    marts.backfill_daily_quality(raw, paths[2], AS_OF)
    if stop:
        with stopped_at(monkeypatch, stop):
            repairs.repair_symbols(instruments, *paths, AS_OF)
    for _ in range(2):
        repairs.repair_symbols(instruments, *paths, AS_OF)
    fixed = F.upper(F.trim("symbol"))
    names = [r.symbol for r in instruments.collect()]
    wanted = raw.withColumn("symbol", F.when(~F.col("symbol").isin(names) & fixed.isin(names), fixed).otherwise(F.col("symbol")))
    assert rows_of_spark(read_partitioned(spark, paths[0]).select(raw.columns)) == rows_of_spark(wanted)
    staged = stage_ticks(wanted)
    assert rows_of_spark(read_partitioned(spark, paths[1]).drop("day")) == rows_of_spark(bars.hourly_bars_unordered(staged, AS_OF, None))
    assert rows_of_spark(read_partitioned(spark, paths[2]).drop("day")) == rows_of_spark(quality.daily_quality(staged, AS_OF, None))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bar_changes_turn_the_old_table_into_the_new(spark, scale):
    folder = tables_dir(scale)
    changes = mart_jobs.hourly_bar_changes(spark, folder)
    old = jobs.hourly_bars_all_history(spark, folder).drop("calculated_at")
    new = bars.hourly_bars_unordered(stage_ticks(all_ticks(spark, folder)), AS_OF, None).drop("calculated_at")
    assert rows_of_spark(old.join(changes, ["symbol", "hour"], "left_anti").unionByName(changes.select(old.columns))) == rows_of_spark(new)
    gained = new.select("symbol", "hour", "update_count").exceptAll(old.select("symbol", "hour", "update_count"))
    assert rows_of_spark(changes.select(gained.columns)) == rows_of_spark(gained)
    before = {"hour_open": "old_open", "hour_high": "old_high", "hour_low": "old_low", "hour_close": "old_close", "volume": "old_volume"}
    updates = changes.filter("operation = 'update'").select("symbol", "hour", *(F.col(v).alias(k) for k, v in before.items()))
    assert updates.exceptAll(old.select(updates.columns)).isEmpty()
    assert changes.filter("operation = 'insert' and old_update_count is not null").isEmpty()


def test_a_repeated_run_adds_no_change_twice(spark, odd, tmp_path, monkeypatch):
    table, changes = str(tmp_path / "bars"), str(tmp_path / "changes")
    raw, new = tables.read_raw_ticks(spark, odd), topic_jobs.backfill_raw_from_topic(spark, odd)
    marts.backfill_hourly_bars(raw, table, AS_OF)
    real, calls = repairs.merge_into_partitions, []

    def stops_at_the_bars(changed, path, *args, **kwargs):
        if path == table and not calls:
            calls.append(path)
            raise Stopped
        real(changed, path, *args, **kwargs)

    monkeypatch.setattr(repairs, "merge_into_partitions", stops_at_the_bars)
    with pytest.raises(Stopped):
        repairs.merge_bars_with_changes(table, changes, "monday", raw, new, AS_OF)
    once = rows_of_spark(read_partitioned(spark, changes))
    assert once
    for _ in range(2):
        repairs.merge_bars_with_changes(table, changes, "monday", raw, new, AS_OF)
        assert rows_of_spark(read_partitioned(spark, changes)) == once


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_letters_join_the_raw_table_once(spark, scale, tmp_path, monkeypatch):
    folder, letters, raw = tables_dir(scale), str(tmp_path / "letters"), str(tmp_path / "raw")
    schemas = tables.read_wire_schemas(spark, folder)
    accepted = ingest.backfill_raw_from_topic(tables.read_messages(spark, folder), schemas, AS_OF, out_path=str(tmp_path / "log"))
    marts.compact_raw_ticks(accepted, raw)
    write_partitioned(ingest.read_backfill_rejects(spark, str(tmp_path / "log")), letters, "reject_reason")
    more = schemas.unionByName(schemas.filter("schema_id = 1").withColumn("schema_id", F.lit(9)))
    whole = ingest.accepted_to_raw(ingest.decode_topic(tables.read_messages(spark, folder), more), AS_OF)
    rejected = read_partitioned(spark, letters).count()

    with stopped_at(monkeypatch, "rewrite_partitions"):
        repairs.replay_dead_letters(more, letters, raw, AS_OF)
    found = repairs.replay_dead_letters(more, letters, raw, AS_OF)
    recovered = found.filter("new_reason is null").count()
    assert recovered == whole.count() - accepted.count() and found.count() == rejected
    assert repairs.replay_dead_letters(more, letters, raw, AS_OF).filter("new_reason is null").isEmpty()
    assert read_partitioned(spark, letters).count() == rejected - recovered
    assert rows_of_spark(read_partitioned(spark, raw).select(whole.columns)) == rows_of_spark(whole)


def test_the_metrics_file_keeps_any_label(spark, tmp_path):
    labels = ["", "plain", 'a"b', "a\\nb", "a\nb", "\\", '\\"', "\\\\n\n", "\r", "é 中", '"} 1', "# x"]
    samples = spark.createDataFrame([("age", label, i / 3) for i, label in enumerate(labels)], "metric string, label string, value double")
    path = str(tmp_path / "metrics.prom")
    for kept in (samples.limit(3), samples):
        write_metrics(kept, {"age": ("symbol", "Seconds since the last tick.")}, path)
        assert rows_of_spark(read_metrics(spark, path)) == rows_of_spark(kept)
    lines = (tmp_path / "metrics.prom").read_text(newline="").split("\n")
    assert lines[:2] == ["# HELP age Seconds since the last tick.", "# TYPE age gauge"]
    assert 'age{symbol="a\\"b"} 0.6666666666666666' in lines
    assert not list(tmp_path.glob("metrics.prom.*"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exported_metrics_hold_every_report_row(spark, scale):
    folder = tables_dir(scale)
    found = {name: {} for name in METRICS}
    for r in topic_jobs.export_metrics(spark, folder).collect():
        found[r.metric][r.label] = r.value
    assert found["consumer_lag"] == {f"{r.topic}/{r.partition}": r.lag_messages for r in topic_jobs.consumer_lag(spark, folder).collect()}
    counts = {r.outcome: r.messages for r in topic_jobs.ingest_reject_counts(spark, folder).collect()}
    assert found["ingest_messages"] == {o: counts.get(o, 0) for o in ("accepted", "empty", "undecodable", "contract")}
    seen = jobs.stale_symbols(spark, folder).filter("last_record is not null")
    assert set(found["last_tick_age_seconds"]) == {r.symbol for r in seen.collect()}
