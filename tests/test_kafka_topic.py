"""What the Kafka reader and writers ask of Spark, recorded without a broker."""

from __future__ import annotations

from tickforge import stream_jobs
from tickforge.sources.topic import KafkaTopic

TOPIC = KafkaTopic("broker:9092", options={"kafka.security.protocol": "SSL"})


class Recorder:
    """Stands in for a session or a table: remembers the format, the options and the columns it is given."""

    def __init__(self):
        self.asked = {}
        self.read = self.readStream = self.write = self.writeStream = self.sparkContext = self
        self.defaultParallelism = 24

    def format(self, name):
        self.asked["format"] = name
        return self

    def options(self, **options):
        self.asked |= options
        return self

    def select(self, *columns):
        self.asked["columns"] = columns
        return self

    def load(self):
        return self

    save = load


def test_reads_from_the_earliest_offset_and_splits_busy_partitions():
    stream = TOPIC.read_stream(Recorder(), max_offsets_per_trigger=1000).asked
    columns = ("key", "value", "topic", "partition", "offset", "timestamp")
    shared = {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "market.ticks", "startingOffsets": "earliest",
        "minPartitions": "24", "kafka.security.protocol": "SSL", "columns": columns,
    }
    assert stream == shared | {"maxOffsetsPerTrigger": "1000"}
    assert TOPIC.read_batch(Recorder()).asked == shared | {"endingOffsets": "latest"}


def test_batches_and_streams_are_written_alike():
    batch, stream = Recorder(), Recorder()
    TOPIC.write(batch)
    TOPIC.stream_writer(stream)
    assert batch.asked == stream.asked == {
        "format": "kafka", "columns": ("key", "value"), "kafka.bootstrap.servers": "broker:9092", "topic": "market.ticks",
        "kafka.acks": "all", "kafka.enable.idempotence": "true", "kafka.compression.type": "lz4", "kafka.retries": "3",
        "kafka.retry.backoff.ms": "1000", "kafka.security.protocol": "SSL",
    }


def test_quotes_are_streamed_to_kafka(spark, odd, monkeypatch, tmp_path):
    """The topic's writer gets the same messages as a folder; here it writes them to files."""
    def to_files(topic, messages):
        return messages.writeStream.format("parquet").option("path", str(tmp_path / topic.topic))

    monkeypatch.setattr(KafkaTopic, "stream_writer", to_files)
    for _ in range(2):
        assert stream_jobs.stream_publish_ticks(spark, odd, root=str(tmp_path), sink=TOPIC) is None
    sent = spark.read.parquet(str(tmp_path / "market.ticks"))
    want = stream_jobs.stream_publish_ticks(spark, odd).select("key", "value")
    assert sent.count() == want.count() and sent.exceptAll(want).isEmpty()


def test_ingestion_goes_on_under_its_root(spark, odd, tmp_path):
    counts = {stream_jobs.ingest_tick_stream(spark, odd, root=str(tmp_path)).count() for _ in range(2)}
    assert counts == {stream_jobs.ingest_tick_stream(spark, odd).count()}
