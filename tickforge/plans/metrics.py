"""The platform's health as metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.keys import seconds_between
from tickforge.functions.time import as_timestamp
from tickforge.operators.messages import OUTCOMES

# Each metric's label name and help text.
METRICS = {
    "consumer_lag": ("partition", "Messages of a topic partition that ingestion has not committed yet."),
    "ingest_messages": ("outcome", "Messages by ingestion outcome."),
    "last_tick_age_seconds": ("symbol", "Seconds since the last tick of a listed symbol."),
}


def health_samples(lag: DataFrame, outcomes: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """``metric, label, value`` from the reports on consumer lag, ingestion outcomes and listed symbols' last ticks.

    Every outcome has a sample, be it 0; a symbol without ticks has none.
    """
    sample = lambda metric, label, value: [F.lit(metric).alias("metric"), label.alias("label"), value.cast("double").alias("value")]
    partition = F.concat("topic", F.lit("/"), F.col("partition").cast("string"))
    counted = outcomes.agg(*(F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("messages"))), F.lit(0)).alias(o) for o in OUTCOMES))
    each = counted.select(F.explode(F.create_map(*(x for o in OUTCOMES for x in (F.lit(o), F.col(o))))).alias("outcome", "messages"))
    age = seconds_between(as_timestamp(as_of), F.col("last_record"))
    return (
        lag.select(sample("consumer_lag", partition, F.col("lag_messages")))
        .unionByName(each.select(sample("ingest_messages", F.col("outcome"), F.col("messages"))))
        .unionByName(latest.filter("last_record is not null").select(sample("last_tick_age_seconds", F.col("symbol"), age)))
    )
