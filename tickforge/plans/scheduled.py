"""One scheduled run of the whole platform on lasting tables.

Under one root lie ``raw_ticks`` (by event date), ``rejected`` messages, the
two marts and ``committed_offsets``.  The marts and the positions change last,
and in one step.  A run that stops earlier reads the same messages again when
repeated, and merging them by position adds no copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.joins import small_side
from tickforge.plans.ingest import dead_letters_from_log, decode_topic, ingest_log_rows, merge_raw_by_id, raw_from_log
from tickforge.plans.marts import compact_raw_ticks, refresh_marts
from tickforge.session import run_folder
from tickforge.sources.partitioned import materialize, merge_into_partitions, read_partitioned, table_exists
from tickforge.sources.snapshots import publish, read_latest


def start_tables(raw: DataFrame, committed: DataFrame, root: str) -> None:
    """Lay out the raw table and the positions under ``root``, unless they are there."""
    spark = raw.sparkSession
    if not table_exists(spark, f"{root}/raw_ticks"):
        compact_raw_ticks(raw, f"{root}/raw_ticks")
    if read_latest(spark, root, "committed_offsets") is None:
        publish(root, {"committed_offsets": committed})


def uncommitted(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Messages at or above their partition's position; all of a partition that has none."""
    position = small_side(committed.select("topic", F.col("partition").cast("int").alias("partition"), "committed_offset"))
    beyond = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return messages.join(position, ["topic", "partition"], "left").filter(beyond).select(*messages.columns)


def positions_after(committed: DataFrame, log: DataFrame) -> DataFrame:
    """The positions once every message of an ingest log, rejected ones included, counts as read."""
    read = log.select(
        F.col("message_topic").alias("topic"),
        F.col("message_partition").cast("long").alias("partition"),
        (F.col("message_offset") + 1).alias("committed_offset"),
    )
    return committed.unionByName(read).groupBy("topic", "partition").agg(F.max("committed_offset").alias("committed_offset"))


def scheduled_update(messages: DataFrame, wire_schemas: DataFrame, root: str, as_of, load_time) -> DataFrame:
    """Ingest what lies beyond the committed positions, replace both marts, commit; returns the audit of the raw table."""
    spark = messages.sparkSession
    committed = read_latest(spark, root, "committed_offsets")
    decoded = decode_topic(uncommitted(messages, committed), wire_schemas)
    log = materialize(ingest_log_rows(decoded, load_time), run_folder(spark, "scheduled_update_log"))
    merge_raw_by_id(raw_from_log(log), f"{root}/raw_ticks")
    merge_into_partitions(dead_letters_from_log(log), f"{root}/rejected", ["topic", "partition", "offset"], "reject_reason")
    raw = read_partitioned(spark, f"{root}/raw_ticks")
    return refresh_marts(raw, root, as_of, with_tables={"committed_offsets": positions_after(committed, log)})
