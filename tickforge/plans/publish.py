"""Publishing ticks to the topic.

Quotes are enriched with their symbol's previous close, checked against the
wire schema, encoded as framed Avro values keyed by symbol and written to the
topic.  Rows that cannot be published are returned with a reason instead of
being dropped silently.

Publishing to a message folder is idempotent per batch: a batch is written
to its own sub-folder named by a batch id, in overwrite mode, so a retried
write of the same batch replaces its files rather than adding copies.  On
Kafka, the producer's idempotence covers retried sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.enrich import with_price_change
from tickforge.sources.codec import TICK_FIELDS, encodable, encode_ticks
from tickforge.sources.tables import TICK_TOPIC
from tickforge.sources.topic import KafkaTopic, key_partition

DEFAULT_PARTITIONS = 12


def _unencodable_reason():
    reason = None
    for name, _, optional in TICK_FIELDS:
        if optional:
            continue
        cond = F.col(name).isNull()
        reason = F.when(cond, F.lit(f"null_{name}")) if reason is None else reason.when(cond, F.lit(f"null_{name}"))
    return reason


def enriched_quotes(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Quotes with previous close and change; unknown symbols give no row."""
    return with_price_change(quotes, instruments)


def quote_messages(quotes: DataFrame, instruments: DataFrame, schema_id: int = 1, topic: str = TICK_TOPIC):
    """``(messages, rejected)`` for a batch of quotes.

    ``messages`` has ``key, value, topic``; ``rejected`` has the quote columns
    and a ``reason``: ``unknown_symbol`` (NULL or not listed, compared
    exactly) or ``null_<field>`` for a required wire field that is missing
    (a NULL price or volume, or an instrument without a previous close).
    """
    enriched = enriched_quotes(quotes, instruments)
    messages = encode_ticks(enriched.filter(encodable()), schema_id).withColumn("topic", F.lit(topic))
    not_encodable = enriched.filter(~encodable()).select(
        "symbol", "timestamp", "price", "volume", "open", "high", "low", _unencodable_reason().alias("reason")
    )
    listed = instruments.select("symbol")
    unknown = quotes.join(listed, "symbol", "left_anti").select(
        "symbol", "timestamp", "price", "volume", "open", "high", "low", F.lit("unknown_symbol").alias("reason")
    )
    return messages, not_encodable.unionByName(unknown)


def raw_tick_messages(raw: DataFrame, schema_id: int = 1, topic: str = TICK_TOPIC):
    """``(messages, rejected)`` re-encoding raw ticks for the topic.

    The wire timestamp is the raw event time in epoch milliseconds, rounded
    toward negative infinity; ``open`` is ``open_price``.  Doubles, NaN and
    infinities included, are copied bit for bit.  Rows missing a required
    field are returned in ``rejected`` with a reason.
    """
    wire = raw.select(
        "symbol",
        F.unix_millis(F.col("timestamp")).alias("timestamp"),
        "price",
        "volume",
        "change",
        "change_percent",
        F.col("open_price").alias("open"),
        "high",
        "low",
        "prev_close",
    )
    messages = encode_ticks(wire.filter(encodable()), schema_id).withColumn("topic", F.lit(topic))
    rejected = raw.filter(~encodable()).withColumn("reason", _unencodable_reason())
    return messages, rejected


def write_message_folder(
    messages: DataFrame,
    folder: str,
    batch_id: str,
    partitions: int = DEFAULT_PARTITIONS,
    base_offset: int = 0,
) -> str:
    """Write one batch of ``key, value, topic`` rows to a message folder.

    Each message gets a partition from its key and an offset unique within
    the topic (``base_offset`` plus a per-task increasing id; offsets may
    have holes, as on a broker).  The batch lands in ``folder/batch=<id>`` in
    overwrite mode, so writing the same batch again leaves one copy.
    """
    path = f"{folder.rstrip('/')}/batch={batch_id}"
    framed = messages.select(
        "key",
        "value",
        "topic",
        key_partition(F.col("key"), partitions).alias("partition"),
        (F.lit(base_offset).cast("long") + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    framed.write.mode("overwrite").parquet(path)
    return path


def publish(messages: DataFrame, sink, batch_id: str, partitions: int = DEFAULT_PARTITIONS) -> str | None:
    """Send ``key, value, topic`` messages to ``sink``: a
    :class:`~tickforge.sources.topic.KafkaTopic`, or a message-folder path.

    Returns the folder the batch landed in (None for Kafka)."""
    if isinstance(sink, KafkaTopic):
        sink.write(messages)
        return None
    return write_message_folder(messages, sink, batch_id, partitions)
