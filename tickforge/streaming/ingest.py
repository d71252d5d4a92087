"""Continuous ingestion of the tick topic.

``readStream`` from the topic (from the earliest offset on first start) ->
decode once -> one exactly-once file sink, the *ingest log*, partitioned by
outcome:

* ``outcome=accepted`` holds the accepted ticks - the raw tick table;
* the other outcomes hold rejected messages, byte for byte with their
  reason - the dead-letter table.

Spark's file sink commits a micro-batch in its metadata log only after the
batch's files are written, and records source progress in the checkpoint
after that, so a restart on the same checkpoint neither loses nor repeats a
row, and readers of the log (batch or stream) never see a half-written batch.
Both tables come from one decoding pass.  Late ticks are stored like any
other: the stream has no watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators.staging import stage_ticks
from tickforge.plans.ingest import accepted_to_raw, dead_letters_from_log, ingest_log_rows, raw_from_log
from tickforge.sources.codec import decode_messages
from tickforge.sources.partitioned import merge_into_partitions
from tickforge.sources.tables import MESSAGES, RAW_COLUMNS, RAW_TICKS

# Columns of the ingest log written by :func:`start_ingestion`.
INGEST_LOG = T.StructType(
    list(RAW_TICKS.fields)
    + [T.StructField(f"message_{f.name}", f.dataType) for f in MESSAGES.fields]
    + [T.StructField("reject_reason", T.StringType()), T.StructField("outcome", T.StringType())]
)


@dataclass(frozen=True)
class Trigger:
    """How a stream is driven: without ``interval``, process everything
    available, commit and stop (a catch-up or scheduled run); with it, run
    continuously with one micro-batch per interval, e.g. ``'1 second'``."""

    interval: str | None = None

    def apply(self, writer):
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


CATCH_UP = Trigger()


def raw_tick_stream(messages: DataFrame, registered: dict) -> DataFrame:
    """Accepted ticks of a message stream as raw rows, stamped with the
    micro-batch's ingestion time."""
    return accepted_to_raw(decode_messages(messages, registered), F.current_timestamp())


def start_ingestion(
    messages: DataFrame,
    registered: dict,
    log_path: str,
    checkpoint: str,
    trigger: Trigger = CATCH_UP,
) -> StreamingQuery:
    """Start the ingestion stream: every message, decoded once, lands in the
    ingest log at ``log_path`` (partitioned by ``outcome``).

    :func:`read_raw_ticks` and :func:`read_dead_letters` (or their streaming
    counterparts) read the raw tick table and the dead-letter table from it.
    """
    log = ingest_log_rows(decode_messages(messages, registered), F.current_timestamp())
    writer = (
        log.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", log_path)
        .option("checkpointLocation", f"{checkpoint}/ingest_log")
    )
    return trigger.apply(writer).start()


def read_raw_ticks(spark: SparkSession, log_path: str) -> DataFrame:
    """The raw tick table of an ingest log (only its committed batches)."""
    return raw_from_log(spark.read.schema(INGEST_LOG).parquet(log_path))


def read_dead_letters(spark: SparkSession, log_path: str) -> DataFrame:
    """The dead-letter table of an ingest log."""
    return dead_letters_from_log(spark.read.schema(INGEST_LOG).parquet(log_path))


def stream_raw_ticks(spark: SparkSession, log_path: str) -> DataFrame:
    """The raw tick table of an ingest log as a stream of newly committed rows."""
    return raw_from_log(spark.readStream.schema(INGEST_LOG).parquet(log_path))


def start_staging(
    raw_stream: DataFrame, staged_path: str, checkpoint: str, trigger: Trigger = CATCH_UP
) -> StreamingQuery:
    """Stage raw ticks as they land, appending to a staged table."""
    writer = (
        stage_ticks(raw_stream)
        .writeStream.format("parquet")
        .option("path", staged_path)
        .option("checkpointLocation", f"{checkpoint}/staged_ticks")
    )
    return trigger.apply(writer).start()


def start_drop_replays(
    raw_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: Trigger = CATCH_UP,
    watermark: str | None = None,
) -> StreamingQuery:
    """Keep one copy of each (symbol, event time).

    The checkpointed state store remembers the ticks seen, across
    micro-batches and restarts.  Without ``watermark`` the copy with the
    lowest id, that is the lowest offset of its partition, stays in a table
    partitioned by ``event_date``, in whatever order the copies are read; no
    tick is dropped for lateness and the state grows with the distinct ticks.
    With ``watermark`` (e.g. ``'3 days'``) the first copy to arrive stays and
    ticks are forgotten once the event time watermark passes them, which
    bounds the state; replays arriving within that delay are still removed,
    and ticks later than the watermark are dropped by Spark.
    """
    tick = ["symbol", "timestamp"]
    if watermark:
        deduplicated = raw_stream.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(tick)
        writer = deduplicated.writeStream.format("parquet").option("path", out_path)
    else:
        lowest = F.min_by(F.struct(*RAW_COLUMNS), F.col("id")).alias("kept")
        changed = raw_stream.groupBy(*tick).agg(lowest).select("kept.*").withColumn("event_date", F.to_date("timestamp"))

        def merge(batch: DataFrame, _: int) -> None:
            merge_into_partitions(batch, out_path, tick, "event_date", cluster_by=tick)

        writer = changed.writeStream.outputMode("update").foreachBatch(merge)
    return trigger.apply(writer.option("checkpointLocation", f"{checkpoint}/deduplicated")).start()


def await_all(queries) -> None:
    """Wait for one query or a list of queries to finish."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
