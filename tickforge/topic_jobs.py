"""Ready-to-run jobs on the tick topic: decoding, feed health, publishing,
backfilling and merging raw ticks.  Same conventions as :mod:`tickforge.jobs`:
each takes ``(spark, tables_dir)`` and writes only under the session's
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.jobs import resolve_as_of, stale_symbols
from tickforge.operators import messages as msg
from tickforge.plans import ingest, metrics, publish, repairs
from tickforge.session import run_folder, use_utc
from tickforge.sources import tables
from tickforge.sources.codec import registered_tick_schemas
from tickforge.sources.metrics_file import read_metrics, write_metrics
from tickforge.sources.partitioned import read_partitioned, write_partitioned
from tickforge.plans.marts import compact_raw_ticks
from tickforge.sources.topic import read_message_folder

# Load time stamped on raw rows rebuilt from the topic when none is given:
# the end of the sample's ingestion period.
STANDARD_LOAD_TIME = "2026-04-02 00:00:00"


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.decode_topic(
        tables.read_messages(spark, tables_dir), tables.read_wire_schemas(spark, tables_dir)
    )


def decode_tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into tick columns, or its reject reason."""
    use_utc(spark)
    return msg.decode_tick_messages(
        tables.read_messages(spark, tables_dir), tables.read_wire_schemas(spark, tables_dir)
    )


def ingest_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per ingestion outcome."""
    return msg.ingest_reject_counts(_decoded(spark, tables_dir))


def ingest_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health per broker hour."""
    return msg.ingest_health_hourly(_decoded(spark, tables_dir))


def key_symbol_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages keyed by something other than their symbol."""
    return msg.key_symbol_mismatches(_decoded(spark, tables_dir))


def schema_id_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per framed writer schema id."""
    use_utc(spark)
    return msg.schema_id_usage(
        tables.read_messages(spark, tables_dir), tables.read_wire_schemas(spark, tables_dir)
    )


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges, holes and empty values per topic partition."""
    use_utc(spark)
    return msg.partition_offset_summary(tables.read_messages(spark, tables_dir))


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stored at more than one offset of a partition."""
    use_utc(spark)
    return msg.replayed_messages(tables.read_messages(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, the messages that ingestion has not committed yet."""
    use_utc(spark)
    return msg.consumer_lag(tables.read_messages(spark, tables_dir), tables.read_committed_offsets(spark, tables_dir))


def export_metrics(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Write consumer lag, messages by outcome and the age of each listed symbol's last tick to
    ``metrics.prom`` under ``root`` for Prometheus to read; returns the samples of the file."""
    latest = stale_symbols(spark, tables_dir, as_of)
    samples = metrics.health_samples(
        consumer_lag(spark, tables_dir), ingest_reject_counts(spark, tables_dir), latest, resolve_as_of(spark, as_of)
    )
    path = f"{root or run_folder(spark, 'export_metrics')}/metrics.prom"
    write_metrics(samples, metrics.METRICS, path)
    return read_metrics(spark, path)


# --- publishing -------------------------------------------------------------------


def _publish_root(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)


def publish_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich, encode and publish the pending quotes to a message folder.

    Quotes that cannot be published are written beside the messages with a
    reason.  Returns the published messages (key, value, topic).
    """
    use_utc(spark)
    quotes = tables.read_quotes(spark, tables_dir)
    instruments = tables.read_instruments(spark, tables_dir)
    messages, rejected = publish.quote_messages(quotes, instruments)
    root = _publish_root(spark, "publish_ticks")
    path = publish.publish(messages, f"{root}/topic", batch_id="quotes")
    rejected.write.mode("overwrite").parquet(f"{root}/unpublished")
    return read_message_folder(spark, path).select("key", "value", "topic")


def republish_raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-encode every encodable raw tick as a topic message."""
    use_utc(spark)
    messages, rejected = publish.raw_tick_messages(tables.read_raw_ticks(spark, tables_dir))
    root = _publish_root(spark, "republish_raw_ticks")
    path = publish.write_message_folder(messages, f"{root}/topic", batch_id="raw_ticks")
    rejected.write.mode("overwrite").parquet(f"{root}/unencodable")
    return read_message_folder(spark, path).select("key", "value", "topic")


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the messages published from the quotes back into tick columns."""
    use_utc(spark)
    quotes = tables.read_quotes(spark, tables_dir)
    instruments = tables.read_instruments(spark, tables_dir)
    messages, _ = publish.quote_messages(quotes, instruments)
    root = _publish_root(spark, "message_roundtrip")
    path = publish.write_message_folder(messages, f"{root}/topic", batch_id="quotes")
    registered = registered_tick_schemas(tables.read_wire_schemas(spark, tables_dir))
    decoded = ingest.decode_messages(read_message_folder(spark, path), registered)
    return decoded.select(
        "symbol",
        F.timestamp_millis(F.col("event_ms")).alias("timestamp"),
        "price",
        "volume",
        "change",
        "change_percent",
        "open",
        "high",
        "low",
        "prev_close",
    )


# --- backfill and merge -------------------------------------------------------------


def backfill_raw_from_topic(spark: SparkSession, tables_dir: str, load_time=STANDARD_LOAD_TIME) -> DataFrame:
    """Rebuild the raw table from every retained message, into a new location."""
    use_utc(spark)
    root = run_folder(spark, "backfill_raw_from_topic")
    return ingest.backfill_raw_from_topic(
        tables.read_messages(spark, tables_dir),
        tables.read_wire_schemas(spark, tables_dir),
        load_time,
        out_path=f"{root}/ingest_log",
    )


def reload_event_days(
    spark: SparkSession, tables_dir: str, first_day="2026-03-10", last_day="2026-03-12", load_time=STANDARD_LOAD_TIME
) -> DataFrame:
    """Repair the stored raw table: the chosen event days are replaced with what the topic holds for them."""
    use_utc(spark)
    table = f"{run_folder(spark, 'reload_event_days')}/raw_ticks"
    compact_raw_ticks(tables.read_raw_ticks(spark, tables_dir), table)
    ingest.reload_event_days(ingest.accepted_to_raw(_decoded(spark, tables_dir), load_time), table, first_day, last_day)
    return tables.read_raw_ticks_laid_out(spark, table)


def upsert_raw_by_offset(spark: SparkSession, tables_dir: str, load_time=STANDARD_LOAD_TIME) -> DataFrame:
    """Merge the topic's ticks into the raw table by position id.

    The raw table is kept in the event-date layout; a merge rewrites only the
    event dates that hold rows of the batch, old or new.  The batch is merged twice to show that a
    re-delivered batch changes nothing.
    """
    use_utc(spark)
    root = run_folder(spark, "upsert_raw_by_offset")
    table = f"{root}/raw_ticks"
    compact_raw_ticks(tables.read_raw_ticks(spark, tables_dir), table)
    batch = ingest.backfill_raw_from_topic(
        tables.read_messages(spark, tables_dir),
        tables.read_wire_schemas(spark, tables_dir),
        load_time,
        out_path=f"{root}/batch",
    )
    for _ in range(2):
        ingest.merge_raw_by_id(batch, table, ids_move=True)
    return tables.read_raw_ticks_laid_out(spark, table)


# --- upkeep -------------------------------------------------------------------------


def archive_old_ticks(
    spark: SparkSession, tables_dir: str, runs=("2026-03-23 00:00:00", "2026-03-30 00:00:00"), load_time=STANDARD_LOAD_TIME
) -> DataFrame:
    """Move old ticks from the live raw table to an archive; returns every tick with the ``store`` it lies in.

    The topic's ticks, many of them late, join the live table before the last of the ``runs``.
    """
    use_utc(spark)
    root = run_folder(spark, "archive_old_ticks")
    live, archive = f"{root}/live", f"{root}/archive"
    compact_raw_ticks(tables.read_raw_ticks(spark, tables_dir), live)
    for as_of in runs:
        if as_of == runs[-1]:
            ingest.merge_raw_by_id(ingest.accepted_to_raw(_decoded(spark, tables_dir), load_time), live)
        repairs.archive_old_ticks(spark, live, archive, as_of)
    stores = [read_partitioned(spark, p).select(*tables.RAW_COLUMNS, F.lit(n).alias("store")) for p, n in ((archive, "archive"), (live, "live"))]
    return stores[0].unionByName(stores[1])


def replay_dead_letters(
    spark: SparkSession, tables_dir: str, schema_id: int = 9, same_as: int = 1, load_time=STANDARD_LOAD_TIME
) -> DataFrame:
    """Register a missing schema, with the record of a known one, and judge all rejected messages again."""
    use_utc(spark)
    root = run_folder(spark, "replay_dead_letters")
    raw, letters = f"{root}/raw_ticks", f"{root}/dead_letters"
    schemas = tables.read_wire_schemas(spark, tables_dir)
    accepted = ingest.backfill_raw_from_topic(tables.read_messages(spark, tables_dir), schemas, load_time, out_path=f"{root}/ingest_log")
    compact_raw_ticks(accepted, raw)
    write_partitioned(ingest.read_backfill_rejects(spark, f"{root}/ingest_log"), letters, "reject_reason")
    registered = schemas.filter(F.col("schema_id") == same_as).withColumns(
        {"schema_id": F.lit(schema_id), "subject": F.lit(tables.TICK_SUBJECT)}
    )
    return repairs.replay_dead_letters(schemas.unionByName(registered), letters, raw, load_time)
