"""Ready-to-run streaming jobs over the tick topic.

Each job runs its streams with an *available-now* trigger - it processes
everything in the topic folder, commits, and stops - and returns the table
the streams maintain.  Tables and checkpoints last under ``root``: the next
call with the same root goes on where the last one stopped.  Without one, they
live in a new folder under the session's ``spark.checkpoint.dir``.  Pointing the same writers at a live topic
with an interval trigger (:class:`tickforge.streaming.ingest.Trigger`) gives
the continuous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators.staging import stage_ticks
from tickforge.session import run_folder, use_utc
from tickforge.sources import tables
from tickforge.sources.codec import registered_tick_schemas
from tickforge.sources.snapshots import read_latest
from tickforge.sources.topic import KafkaTopic
from tickforge.streaming import bars as stream_bars
from tickforge.streaming import ingest as stream_ingest
from tickforge.streaming.publish import start_publishing


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.stream_table(spark, tables_dir, "tick_messages", tables.MESSAGES)


def _registered(spark: SparkSession, tables_dir: str) -> dict:
    return registered_tick_schemas(tables.read_wire_schemas(spark, tables_dir))


def run_ingestion(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Ingest the whole topic into an ingest log under ``root``; returns its path."""
    log_path = f"{root}/ingest_log"
    query = stream_ingest.start_ingestion(
        _topic_stream(spark, tables_dir),
        _registered(spark, tables_dir),
        log_path,
        f"{root}/_checkpoints",
    )
    query.awaitTermination()
    return log_path


def ingest_tick_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic into the raw tick table; returns the table."""
    use_utc(spark)
    log_path = run_ingestion(spark, tables_dir, root or run_folder(spark, "ingest_tick_stream"))
    return stream_ingest.read_raw_ticks(spark, log_path)


def dead_letter_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic; returns the dead-letter table of rejected messages."""
    use_utc(spark)
    log_path = run_ingestion(spark, tables_dir, root or run_folder(spark, "dead_letter_messages"))
    return stream_ingest.read_dead_letters(spark, log_path)


def stream_stage_ticks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the topic, then stage the raw table as a stream into a staged table."""
    use_utc(spark)
    root = root or run_folder(spark, "stream_stage_ticks")
    log_path = run_ingestion(spark, tables_dir, root)
    q = stream_ingest.start_staging(
        stream_ingest.stream_raw_ticks(spark, log_path), f"{root}/staged_ticks", f"{root}/_checkpoints"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/staged_ticks")


def stream_drop_replays(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Accepted ticks of the topic, one per (symbol, event time), deduplicated
    in the stream with checkpointed state."""
    use_utc(spark)
    root = root or run_folder(spark, "stream_drop_replays")
    raw = stream_ingest.raw_tick_stream(_topic_stream(spark, tables_dir), _registered(spark, tables_dir))
    q = stream_ingest.start_drop_replays(raw, f"{root}/deduplicated", f"{root}/_checkpoints")
    q.awaitTermination()
    return tables.read_raw_ticks_laid_out(spark, f"{root}/deduplicated")


def stream_hourly_bars(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly bars maintained from the ingested stream, late ticks included."""
    use_utc(spark)
    root = root or run_folder(spark, "stream_hourly_bars")
    raw = stream_ingest.raw_tick_stream(_topic_stream(spark, tables_dir), _registered(spark, tables_dir))
    q = stream_bars.start_hourly_bars(stage_ticks(raw), f"{root}/hourly_bars", f"{root}/_checkpoints")
    q.awaitTermination()
    return stream_bars.read_bars(spark, f"{root}/hourly_bars")


def stream_hourly_bars_watermarked(
    spark: SparkSession, tables_dir: str, root: str | None = None, lateness: str = "1 hour"
) -> DataFrame:
    """Hourly bars emitted once per closed hour with a lateness bound."""
    use_utc(spark)
    root = root or run_folder(spark, "stream_hourly_bars_watermarked")
    raw = stream_ingest.raw_tick_stream(_topic_stream(spark, tables_dir), _registered(spark, tables_dir))
    q = stream_bars.start_watermarked_bars(
        stage_ticks(raw), f"{root}/hourly_bars", f"{root}/_checkpoints", lateness
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/hourly_bars")


def latest_prices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current price per symbol, maintained from the raw table read as a stream."""
    use_utc(spark)
    root = root or run_folder(spark, "latest_prices")
    raw = tables.stream_table(spark, tables_dir, "raw_ticks", tables.RAW_TICKS)
    q = stream_bars.start_latest_prices(stage_ticks(raw), root, f"{root}/_checkpoints")
    q.awaitTermination()
    return read_latest(spark, root, "latest_prices")


def stream_publish_ticks(
    spark: SparkSession, tables_dir: str, root: str | None = None, sink: KafkaTopic | None = None
) -> DataFrame | None:
    """Publish quotes as they land, to a message folder under ``root`` or to a Kafka topic.

    Returns the messages published to the folder; nothing for Kafka.
    """
    use_utc(spark)
    root = root or run_folder(spark, "stream_publish_ticks")
    quotes = tables.stream_table(spark, tables_dir, "quotes", tables.QUOTES)
    instruments = tables.read_instruments(spark, tables_dir)
    start_publishing(quotes, instruments, sink or f"{root}/topic", f"{root}/_checkpoints").awaitTermination()
    return None if sink else spark.read.parquet(f"{root}/topic").select("key", "value", "topic")
