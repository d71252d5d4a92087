"""The tick topic: Kafka readers and writers, and a message-folder stand-in.

On a cluster the topic is Kafka, read with Spark's ``kafka`` source and
written with its sink (the ``spark-sql-kafka`` package must be on the
classpath).  A *message folder* holds the same rows - ``key, value, topic,
partition, offset, timestamp`` - as Parquet files; it serves as the topic for
tests, replays and environments without a broker, and it is what the batch
jobs in this library read.

Partition choice depends only on the message key (a hash of the key bytes),
so all messages of one symbol keep their order within one partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickforge.sources.tables import MESSAGES, TICK_TOPIC


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings of a Kafka topic."""

    bootstrap_servers: str
    topic: str = TICK_TOPIC
    options: dict = field(default_factory=dict)

    def source_options(self, min_partitions: int) -> dict:
        """Consumer settings: from the earliest retained offset on first start.

        Messages are keyed by symbol, so the busiest symbol crowds one topic
        partition.  ``min_partitions`` makes Spark split large topic partitions
        into several offset ranges, so one hot partition is decoded by many tasks.
        """
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(min_partitions),
            **self.options,
        }

    def read_stream(
        self,
        spark: SparkSession,
        max_offsets_per_trigger: int | None = None,
        min_partitions: int | None = None,
    ) -> DataFrame:
        """The topic as a stream, split for the cluster's default parallelism unless told otherwise."""
        options = self.source_options(min_partitions or spark.sparkContext.defaultParallelism)
        if max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**options).load().select(*MESSAGES.names)

    def read_batch(self, spark: SparkSession, min_partitions: int | None = None) -> DataFrame:
        """Every retained message, earliest to latest offset, as one batch."""
        options = {"endingOffsets": "latest", **self.source_options(min_partitions or spark.sparkContext.defaultParallelism)}
        return spark.read.format("kafka").options(**options).load().select(*MESSAGES.names)

    def producer_options(self) -> dict:
        """Producer settings: all replicas acknowledge, idempotent retries, LZ4."""
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.compression.type": "lz4",
            "kafka.retries": "3",
            "kafka.retry.backoff.ms": "1000",
        }
        opts.update(self.options)
        return opts

    def write(self, messages: DataFrame) -> None:
        """Send ``key, value`` rows to the topic."""
        messages.select("key", "value").write.format("kafka").options(**self.producer_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Sends the ``key, value`` rows of a stream to the topic once started.

        A micro-batch that failed midway is sent again, so consumers may see
        messages twice: ingestion can drop such replays.
        """
        return messages.select("key", "value").writeStream.format("kafka").options(**self.producer_options())


def key_partition(key: Column, partitions: int) -> Column:
    """Topic partition of a message, a function of its key bytes only."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def read_message_folder(spark: SparkSession, path: str) -> DataFrame:
    """A message folder as a batch DataFrame with the Kafka source columns."""
    return spark.read.schema(MESSAGES).parquet(path)


def stream_message_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message folder as a stream; every file present or added later is read once."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
