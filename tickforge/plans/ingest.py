"""From topic messages to raw tick rows, in batch.

The streaming ingestion job (:mod:`tickforge.streaming.ingest`) and the batch
backfill share these steps:

* decode each message and classify it (accepted, or rejected with a reason);
* map accepted messages to raw rows: ``open`` becomes ``open_price``, the
  epoch milliseconds become a UTC timestamp, and the row id is derived from
  the message's position, ``2^62 + partition * 2^48 + offset``, so it is
  unique, stable when a batch is replayed, and never meets an id assigned by
  an older loader (those stay below 2^62);
* keep every accepted tick, late or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.time import as_timestamp
from tickforge.sources.partitioned import merge_into_partitions, replace_partitions
from tickforge.sources.codec import decode_messages, registered_tick_schemas
from tickforge.sources.tables import MESSAGES, RAW_COLUMNS, TICK_SUBJECT

ID_BASE = 1 << 62
PARTITION_SHIFT = 48


def position_id(partition: Column, offset: Column) -> Column:
    """Row id of the message at (partition, offset)."""
    return (
        F.lit(ID_BASE)
        + F.shiftleft(partition.cast("long"), PARTITION_SHIFT)
        + offset.cast("long")
    )


def accepted_to_raw(decoded: DataFrame, processed_at) -> DataFrame:
    """Accepted decoded messages as raw tick rows stamped ``processed_at``."""
    return decoded.filter(F.col("reject_reason").isNull()).select(
        position_id(F.col("partition"), F.col("offset")).alias("id"),
        "symbol",
        F.timestamp_millis(F.col("event_ms")).alias("timestamp"),
        "price",
        "volume",
        "change",
        "change_percent",
        F.col("open").alias("open_price"),
        "high",
        "low",
        "prev_close",
        as_timestamp(processed_at).alias("processed_at"),
    )


# Ingest log: one row per message, partitioned by outcome.  Accepted rows carry
# the raw tick columns; rejected rows carry the message bytes and the reason.
ACCEPTED = "accepted"
MESSAGE_PREFIX = "message_"


def ingest_log_rows(decoded: DataFrame, processed_at) -> DataFrame:
    """Every decoded message as one ingest-log row with its ``outcome``.

    Accepted messages fill the raw tick columns (message bytes are not kept
    for them); rejected messages keep the message columns byte for byte and
    the reason.  Topic partition and offset are kept for both, so every row
    traces back to its source position.
    """
    accepted = F.col("reject_reason").isNull()

    def when_accepted(c):
        return F.when(accepted, c)

    def when_rejected(c):
        return F.when(~accepted, c)

    return decoded.select(
        when_accepted(position_id(F.col("partition"), F.col("offset"))).alias("id"),
        when_accepted(F.col("symbol")).alias("symbol"),
        when_accepted(F.timestamp_millis(F.col("event_ms"))).alias("timestamp"),
        when_accepted(F.col("price")).alias("price"),
        when_accepted(F.col("volume")).alias("volume"),
        when_accepted(F.col("change")).alias("change"),
        when_accepted(F.col("change_percent")).alias("change_percent"),
        when_accepted(F.col("open")).alias("open_price"),
        when_accepted(F.col("high")).alias("high"),
        when_accepted(F.col("low")).alias("low"),
        when_accepted(F.col("prev_close")).alias("prev_close"),
        when_accepted(as_timestamp(processed_at)).alias("processed_at"),
        when_rejected(F.col("key")).alias(f"{MESSAGE_PREFIX}key"),
        when_rejected(F.col("value")).alias(f"{MESSAGE_PREFIX}value"),
        F.col("topic").alias(f"{MESSAGE_PREFIX}topic"),
        F.col("partition").alias(f"{MESSAGE_PREFIX}partition"),
        F.col("offset").alias(f"{MESSAGE_PREFIX}offset"),
        when_rejected(F.col("timestamp")).alias(f"{MESSAGE_PREFIX}timestamp"),
        "reject_reason",
        F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED)).alias("outcome"),
    )


def raw_from_log(log: DataFrame) -> DataFrame:
    """The raw tick table: accepted rows of an ingest log (batch or stream)."""
    return log.filter(F.col("outcome") == ACCEPTED).select(*RAW_COLUMNS)


def dead_letters_from_log(log: DataFrame) -> DataFrame:
    """The dead-letter table: rejected messages of an ingest log, unchanged."""
    return log.filter(F.col("outcome") != ACCEPTED).select(
        *[F.col(f"{MESSAGE_PREFIX}{f.name}").alias(f.name) for f in MESSAGES.fields], "reject_reason"
    )


def decode_topic(messages: DataFrame, wire_schemas: DataFrame, subject: str = TICK_SUBJECT) -> DataFrame:
    """Messages decoded against the schemas registered for ``subject``."""
    return decode_messages(messages, registered_tick_schemas(wire_schemas, subject))


def backfill_raw_from_topic(
    messages: DataFrame,
    wire_schemas: DataFrame,
    load_time,
    out_path: str | None = None,
) -> DataFrame:
    """Rebuild raw ticks in one batch from every retained message.

    With ``out_path``, the messages are decoded once and written there as an
    ingest log partitioned by outcome - the rebuilt raw table and, beside it,
    the rejected messages with their reasons (the same layout the streaming
    ingestion writes) - and the raw rows are read back from it.  Without it,
    the raw rows are returned as a lazy plan.
    """
    decoded = decode_topic(messages, wire_schemas)
    if out_path is None:
        return accepted_to_raw(decoded, load_time)
    ingest_log_rows(decoded, load_time).write.mode("errorifexists").partitionBy("outcome").parquet(out_path)
    return raw_from_log(decoded.sparkSession.read.parquet(out_path))


def read_backfill_rejects(spark, out_path: str) -> DataFrame:
    """Rejected messages of a backfill written to ``out_path``."""
    return dead_letters_from_log(spark.read.parquet(out_path))


def reload_event_days(rows: DataFrame, table_path: str, first_day, last_day) -> None:
    """Replace event days of a raw table laid out by ``event_date`` with what ``rows`` hold for them.

    Both days are included.  A day for which there are no rows keeps its
    stored ones, so reloading from a topic that has forgotten a day loses
    nothing.
    """
    dated = rows.select(*RAW_COLUMNS).withColumn("event_date", F.to_date(F.col("timestamp")))
    chosen = dated.filter(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    replace_partitions(chosen, table_path, "event_date", cluster_by=["symbol", "timestamp"])


def merge_raw_by_id(batch: DataFrame, table_path: str, ids_move: bool = False) -> None:
    """Merge raw rows into a raw table laid out by ``event_date``.

    A message always carries the same event time, so a re-delivered row lands
    in the same event date as its first copy: only the batch's event dates
    are read and rewritten.  Rows of other origin may come back under their
    id with a corrected time; ``ids_move`` replaces them on any date, for
    which the ids of the whole table are read.
    """
    rows = batch.select(*RAW_COLUMNS).withColumn("event_date", F.to_date(F.col("timestamp")))
    merge_into_partitions(
        rows, table_path, ["id"], "event_date", cluster_by=["symbol", "timestamp"], keys_move=ids_move
    )
