"""Topic-side analyses over message rows (Kafka source columns).

Frame fields are read with built-in binary functions where possible (the
schema id needs no Avro decoding), so those analyses stay in generated JVM
code; only the outcome-based analyses run the Arrow decoder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.operators.joins import small_side
from tickforge.sources.codec import decode_messages, registered_tick_schemas
from tickforge.sources.tables import TICK_SUBJECT

OUTCOMES = ("accepted", "empty", "undecodable", "contract")


def framed_schema_id(value: Column) -> Column:
    """Writer schema id of a framed value: the 4-byte big-endian signed integer
    after a zero magic byte; NULL when the value is shorter than 5 bytes or the
    magic byte is not 0."""
    framed = value.isNotNull() & (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(b"\x00"))
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int")
    return F.when(framed, signed)


def is_empty_value(value: Column) -> Column:
    return value.isNull() | (F.length(value) == 0)


def schema_id_usage(messages: DataFrame, wire_schemas: DataFrame) -> DataFrame:
    """Messages per framed schema id (NULL included), with its registration."""
    counts = messages.groupBy(framed_schema_id(F.col("value")).alias("schema_id")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    registry = small_side(wire_schemas.select("schema_id", "subject", "version"))
    return counts.join(registry, "schema_id", "left").select(
        "schema_id", "subject", "version", "messages"
    )


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, holes, time range and empty values."""
    out = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(is_empty_value(F.col("value"))).alias("null_values"),
    )
    return out.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        "first_time",
        "last_time",
        "null_values",
    )


def replayed_messages(messages: DataFrame) -> DataFrame:
    """The same key and value stored at several offsets of one partition.

    Grouping by the message bytes hashes them in the shuffle; partial
    aggregation keeps one row per distinct message and map task.
    """
    kept = messages.filter(~is_empty_value(F.col("value")))
    out = kept.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return out.filter(F.col("copies") >= 2).select(
        "topic", "partition", "key", "value", "copies", "first_offset", "last_offset"
    )


def decode_tick_messages(messages: DataFrame, wire_schemas: DataFrame, subject: str = TICK_SUBJECT) -> DataFrame:
    """Every message decoded into tick columns, or the reason it is rejected."""
    decoded = decode_messages(messages, registered_tick_schemas(wire_schemas, subject))
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "schema_id",
        "symbol",
        F.timestamp_millis(F.col("event_ms")).alias("event_time"),
        "price",
        "volume",
        "change",
        "change_percent",
        "open",
        "high",
        "low",
        "prev_close",
        "reject_reason",
    )


def outcome(reject_reason: Column) -> Column:
    return F.coalesce(reject_reason, F.lit("accepted"))


def ingest_reject_counts(decoded: DataFrame) -> DataFrame:
    """Messages per ingestion outcome (only outcomes that occur)."""
    return decoded.groupBy(outcome(F.col("reject_reason")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def ingest_health_hourly(decoded: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per broker hour: messages, counts by outcome, and late accepted ticks
    (event time more than ``late_after_ms`` before the broker timestamp,
    compared in microseconds)."""
    o = outcome(F.col("reject_reason"))
    late = (
        F.col("reject_reason").isNull()
        & ((F.unix_micros(F.col("timestamp")) - F.col("event_ms") * 1000) > late_after_ms * 1000)
    )
    return decoded.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(o == name).alias(name) for name in OUTCOMES],
        F.count_if(late).alias("late"),
    )


def key_symbol_mismatches(decoded: DataFrame) -> DataFrame:
    """Decodable messages whose key is NULL or not the UTF-8 bytes of their symbol."""
    decodable = F.col("reject_reason").isNull() | (F.col("reject_reason") == "contract")
    mismatch = F.col("key").isNull() | (F.col("key") != F.encode(F.col("symbol"), "UTF-8"))
    return decoded.filter(decodable & mismatch).select(
        "topic",
        "partition",
        "offset",
        F.when(F.col("key").isNotNull(), F.make_valid_utf8(F.col("key").cast("string"))).alias("key_text"),
        "symbol",
    )


def consumer_lag(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Per partition: messages at or past the committed position.

    ``committed`` has ``topic, partition, committed_offset`` - the next offset
    the consumer will read, as a Kafka consumer group or a streaming
    checkpoint records it.  Partitions with no committed position lag by all
    their messages.
    """
    ends = messages.groupBy("topic", "partition").agg(
        F.max("offset").alias("latest_offset"),
        F.max("timestamp").alias("latest_time"),
    )
    positions = small_side(committed.select("topic", "partition", "committed_offset"))
    pending = (
        messages.join(positions, ["topic", "partition"], "left")
        .filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("lag_messages"), F.min("timestamp").alias("oldest_pending_time"))
    )
    return (
        ends.join(positions, ["topic", "partition"], "left")
        .join(pending, ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            "latest_offset",
            "committed_offset",
            F.coalesce(F.col("lag_messages"), F.lit(0).cast("long")).alias("lag_messages"),
            "oldest_pending_time",
            "latest_time",
        )
    )
