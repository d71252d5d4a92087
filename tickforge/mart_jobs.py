"""Ready-to-run jobs that write tables: mart refresh, backfills, incremental
merges, the raw-table compaction, and the ingest-then-refresh pipeline.
Same conventions as :mod:`tickforge.jobs`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.jobs import LOOKBACK, resolve_as_of
from tickforge.operators import bars
from tickforge.operators.staging import stage_ticks
from tickforge.plans import ingest, marts, repairs, scheduled
from tickforge.session import run_folder, use_utc
from tickforge.sources import tables
from tickforge.sources.partitioned import read_partitioned
from tickforge.sources.snapshots import read_latest
from tickforge.stream_jobs import run_ingestion
from tickforge.streaming import ingest as stream_ingest
from tickforge.topic_jobs import STANDARD_LOAD_TIME

log = logging.getLogger(__name__)


def _warn(audit: DataFrame) -> None:
    for w in audit.filter(F.col("status") == "warn").collect():
        log.warning("not-null audit: %s is NULL in %d raw rows", w["column_name"], w["failures"])


def refresh_marts(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Refresh both marts over the raw table; one row per mart written.

    They replace those under ``root``, which later calls may name again; a new folder is taken without one.
    """
    use_utc(spark)
    as_of = resolve_as_of(spark, as_of)
    root = root or run_folder(spark, "refresh_marts")
    raw = tables.read_raw_ticks(spark, tables_dir)
    _warn(marts.refresh_marts(raw, root, as_of, LOOKBACK))
    return marts.refresh_summary(spark, root, as_of)


def scheduled_update(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None, runs: int = 2) -> DataFrame:
    """Ingest what the topic holds beyond the committed position, replace both marts, commit; returns the stored quality mart.

    The tables last under ``root`` and the next call goes on from there; a new
    root starts from the given raw ticks and positions.  Each of the ``runs``
    takes only messages that no earlier one has committed.
    """
    use_utc(spark)
    as_of = resolve_as_of(spark, as_of)
    root = root or run_folder(spark, "scheduled_update")
    scheduled.start_tables(tables.read_raw_ticks(spark, tables_dir), tables.read_committed_offsets(spark, tables_dir), root)
    messages, schemas = tables.read_messages(spark, tables_dir), tables.read_wire_schemas(spark, tables_dir)
    for _ in range(runs):
        _warn(scheduled.scheduled_update(messages, schemas, root, as_of, STANDARD_LOAD_TIME))
    return read_latest(spark, root, "daily_quality")


def hourly_bars_backfill(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Backfill hourly bars over all history into a table partitioned by day."""
    use_utc(spark)
    path = f"{run_folder(spark, 'hourly_bars_backfill')}/hourly_bars"
    marts.backfill_hourly_bars(tables.read_raw_ticks(spark, tables_dir), path, resolve_as_of(spark, as_of))
    return read_partitioned(spark, path).drop("day")


def daily_quality_backfill(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Backfill the daily quality table over all history, partitioned by date."""
    use_utc(spark)
    path = f"{run_folder(spark, 'daily_quality_backfill')}/daily_quality"
    marts.backfill_daily_quality(tables.read_raw_ticks(spark, tables_dir), path, resolve_as_of(spark, as_of))
    return read_partitioned(spark, path).drop("day")


def compact_raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw table into the event-date / symbol / time layout."""
    use_utc(spark)
    out = f"{run_folder(spark, 'compact_raw_ticks')}/raw_ticks"
    marts.compact_raw_ticks(tables.read_raw_ticks(spark, tables_dir), out)
    return read_partitioned(spark, out).select(*tables.RAW_COLUMNS, "event_date")


def bars_touched_by_late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars that late ticks changed after their hour closed."""
    use_utc(spark)
    staged = stage_ticks(tables.read_raw_ticks(spark, tables_dir))
    return marts.bars_touched_by_late_ticks(staged)


def _new_raw_rows(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The topic's accepted ticks, decoded once and stored under ``root``."""
    return ingest.backfill_raw_from_topic(
        tables.read_messages(spark, tables_dir),
        tables.read_wire_schemas(spark, tables_dir),
        STANDARD_LOAD_TIME,
        out_path=f"{root}/new_ticks",
    )


def incremental_hourly_bars(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Backfill bars over the raw table, then merge in the bars the topic's
    newly ingested ticks touch."""
    use_utc(spark)
    as_of = resolve_as_of(spark, as_of)
    root = run_folder(spark, "incremental_hourly_bars")
    raw = tables.read_raw_ticks(spark, tables_dir)
    table = f"{root}/hourly_bars"
    marts.backfill_hourly_bars(raw, table, as_of)
    marts.merge_bars(table, raw, _new_raw_rows(spark, tables_dir, root), as_of)
    return read_partitioned(spark, table).drop("day")


def incremental_daily_quality(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Backfill the quality table, then merge in the symbol-days the topic's
    newly ingested ticks affect."""
    use_utc(spark)
    as_of = resolve_as_of(spark, as_of)
    root = run_folder(spark, "incremental_daily_quality")
    raw = tables.read_raw_ticks(spark, tables_dir)
    table = f"{root}/daily_quality"
    marts.backfill_daily_quality(raw, table, as_of)
    marts.merge_quality(table, raw, _new_raw_rows(spark, tables_dir, root), as_of)
    return read_partitioned(spark, table).drop("day")


def hourly_bar_changes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Ingest the topic's ticks into the stored hourly bars, and return the bars that this adds or changes, old values beside the new."""
    use_utc(spark)
    as_of = resolve_as_of(spark, as_of)
    root = run_folder(spark, "hourly_bar_changes")
    raw = tables.read_raw_ticks(spark, tables_dir)
    table, changes, run = f"{root}/hourly_bars", f"{root}/hourly_bar_changes", STANDARD_LOAD_TIME
    marts.backfill_hourly_bars(raw, table, as_of)
    repairs.merge_bars_with_changes(table, changes, run, raw, _new_raw_rows(spark, tables_dir, root), as_of)
    return read_partitioned(spark, changes).filter(F.col("run") == run).drop("run")


def repair_symbols(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Correct misspelt symbols in the stored raw table and both marts; returns the stored hourly bars."""
    use_utc(spark)
    as_of = resolve_as_of(spark, as_of)
    root = run_folder(spark, "repair_symbols")
    raw = tables.read_raw_ticks(spark, tables_dir)
    stored = [f"{root}/{name}" for name in ("raw_ticks", "hourly_bars", "daily_quality")]
    marts.compact_raw_ticks(raw, stored[0])
    marts.backfill_hourly_bars(raw, stored[1], as_of)
    marts.backfill_daily_quality(raw, stored[2], as_of)
    repairs.repair_symbols(tables.read_instruments(spark, tables_dir), *stored, as_of)
    return read_partitioned(spark, stored[1]).drop("day")


def hourly_bars_after_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stream the topic into the raw table, then rebuild hourly bars over the
    existing and the newly ingested raw ticks together."""
    use_utc(spark)
    root = run_folder(spark, "hourly_bars_after_ingest")
    log_path = run_ingestion(spark, tables_dir, root)
    raw = tables.read_raw_ticks(spark, tables_dir).unionByName(stream_ingest.read_raw_ticks(spark, log_path))
    return bars.hourly_bars(stage_ticks(raw), resolve_as_of(spark, as_of), LOOKBACK)
