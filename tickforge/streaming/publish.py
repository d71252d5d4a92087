"""Continuous publishing of quotes to the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.plans.publish import DEFAULT_PARTITIONS, enriched_quotes
from tickforge.sources.codec import encodable, encode_ticks
from tickforge.sources.tables import TICK_TOPIC
from tickforge.sources.topic import KafkaTopic, key_partition
from tickforge.streaming.ingest import CATCH_UP, Trigger


def start_publishing(
    quotes: DataFrame,
    instruments: DataFrame,
    sink: KafkaTopic | str,
    checkpoint: str,
    trigger: Trigger = CATCH_UP,
    schema_id: int = 1,
    partitions: int = DEFAULT_PARTITIONS,
) -> StreamingQuery:
    """Publish quotes as they land: enrich them with their symbol's previous close, encode and send them.

    ``sink`` is a Kafka topic or the path of a message folder, for which
    ``partitions`` says into how many partitions the keys are dealt.  The
    checkpoint remembers which quotes have been read, so a stopped stream goes
    on without skipping any.
    """
    messages = encode_ticks(enriched_quotes(quotes, instruments).filter(encodable()), schema_id)
    if isinstance(sink, KafkaTopic):
        writer = sink.stream_writer(messages)
    else:
        placed = messages.select(
            "key", "value", F.lit(TICK_TOPIC).alias("topic"), key_partition(F.col("key"), partitions).alias("partition")
        )
        writer = placed.writeStream.format("parquet").option("path", sink)
    return trigger.apply(writer.option("checkpointLocation", f"{checkpoint}/publish")).start()
