"""Table schemas and readers.

Every reader passes an explicit schema, so a drifting file never changes the
shape of a job, and only the columns a job uses are scanned (Catalyst prunes
the rest and pushes filters into the Parquet reader).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.time import as_timestamp, to_datetime
from tickforge.sources.partitioned import read_partitioned

RAW_TICKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("change_percent", T.DoubleType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("prev_close", T.DoubleType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_TICKS.fields]

QUOTES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("prev_close", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]
)

# The columns of Spark's Kafka source that ingestion reads.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

WIRE_SCHEMAS = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# Subject under which the tick record schemas are registered.
TICK_SUBJECT = "market.ticks-value"
# Topic the ticks are published to.
TICK_TOPIC = "market.ticks"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_raw_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_ticks", RAW_TICKS)


def read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quotes", QUOTES)


# Where ingestion stands: the next offset to read of each topic and partition.
COMMITTED_OFFSETS = T.StructType().add("topic", "string").add("partition", "long").add("committed_offset", "long")


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments", INSTRUMENTS)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_messages", MESSAGES)


def read_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "committed_offsets", COMMITTED_OFFSETS)


def read_wire_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wire_schemas", WIRE_SCHEMAS)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: every file of it present now or added later is
    read once.  A single-file table is matched through a one-file glob, since
    the file source watches folders."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def from_day(raw: DataFrame, first: dt.date) -> DataFrame:
    """Raw ticks, without those stored under earlier event dates if the table is laid out by them.

    Spark does not derive a partition filter from one on ``timestamp``; this adds it.
    """
    return raw.filter(F.col("event_date") >= F.lit(first)) if "event_date" in raw.columns else raw


def on_days(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """The raw ticks of some UTC days.

    Runs of days become ranges of ``timestamp``, by which Parquet skips row
    groups; a table laid out by event date is read on these dates alone.
    """
    wanted, days = F.lit(False), sorted(set(days))
    for i, day in enumerate(days):
        if not i or day - days[i - 1] > dt.timedelta(1):
            first = day
        if i + 1 == len(days) or days[i + 1] - day > dt.timedelta(1):
            wanted |= (F.col("timestamp") >= as_timestamp(first)) & (F.col("timestamp") < as_timestamp(day + dt.timedelta(1)))
    if "event_date" in raw.columns:
        raw = raw.filter(F.col("event_date").isin(days))
    return raw.filter(wanted)


def read_raw_ticks_laid_out(spark: SparkSession, path: str, since=None, until=None) -> DataFrame:
    """Raw ticks from the event-date layout written by the compaction job.

    A time range on ``timestamp`` is also applied to the ``event_date``
    partition column, so only the partitions it covers are read; within them,
    Parquet statistics of the symbol/time-sorted files skip row groups.
    ``until`` is exclusive.
    """
    df = read_partitioned(spark, path)
    if since is not None:
        df = from_day(df, to_datetime(since).date()).filter(F.col("timestamp") >= as_timestamp(since))
    if until is not None:
        df = df.filter(
            (F.col("event_date") <= F.lit(to_datetime(until).date()))
            & (F.col("timestamp") < as_timestamp(until))
        )
    return df.select(*RAW_COLUMNS)
