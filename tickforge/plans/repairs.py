"""Upkeep of stored tick tables: archiving, symbol repair, replay of rejected messages, captured changes.

Each job changes several tables, one commit each, in an order that makes it
safe to repeat after a stop at any point: what tells the job that there is
work left changes last, and every earlier step gives the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.time import as_timestamp, interval_micros, to_datetime
from tickforge.operators.joins import small_side
from tickforge.operators.staging import stage_ticks
from tickforge.plans.ingest import decode_topic, ingest_log_rows, merge_raw_by_id, raw_from_log
from tickforge.plans.marts import merge_bars, merge_quality, touched_bars
from tickforge.session import run_folder
from tickforge.sources.partitioned import materialize, merge_into_partitions, read_partitioned, remove_staging, rewrite_partitions
from tickforge.sources.tables import RAW_COLUMNS

TICK_ORDER = ["symbol", "timestamp"]
LETTER = ["topic", "partition", "offset"]


def archive_old_ticks(spark: SparkSession, live_path: str, archive_path: str, as_of, keep: str = "14 days") -> None:
    """Move the ticks of the live table from before ``as_of - keep`` to the archive.

    Both tables are laid out by event date.  Ticks without a time stay live.
    They are merged into the archive by id and leave the live table after
    that, so a repeated run neither loses nor doubles any.
    """
    bound = to_datetime(as_of) - dt.timedelta(microseconds=interval_micros(keep))
    live = read_partitioned(spark, live_path)
    old = live.filter((F.col("event_date") <= F.lit(bound.date())) & (F.col("timestamp") < as_timestamp(bound)))
    days = [r.event_date for r in old.select("event_date").distinct().collect()]
    merge_raw_by_id(old, archive_path)
    rewrite_partitions(spark, live_path, "event_date", days, lambda rows: rows.filter(F.col("timestamp") >= as_timestamp(bound)), TICK_ORDER)


def symbol_corrections(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """``symbol, right_symbol`` of every stored symbol that is listed only once outer spaces go and a-z become capitals."""
    listed = small_side(instruments.select(F.col("symbol").alias("right_symbol")).distinct())
    capitals = F.translate(F.trim("symbol"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    unlisted = raw.select("symbol").distinct().join(listed, F.col("symbol") == F.col("right_symbol"), "left_anti")
    return unlisted.join(listed, capitals == F.col("right_symbol"))


def repair_symbols(instruments: DataFrame, raw_path: str, bars_path: str, quality_path: str, as_of) -> None:
    """Give misspelt ticks their listed symbol, in the raw table and in both stored marts.

    Only the days that hold such ticks are rewritten.  The raw table changes
    last: until then a repeated run finds the same ticks.
    """
    spark = instruments.sparkSession
    raw = read_partitioned(spark, raw_path)
    staging = run_folder(spark, "repair_symbols")
    try:
        wrong = small_side(materialize(symbol_corrections(raw, instruments), f"{staging}/corrections"))
        misspelt = materialize(raw.join(wrong, "symbol"), f"{staging}/ticks")
        if misspelt.isEmpty():
            return
        right = misspelt.withColumn("symbol", F.col("right_symbol")).select(RAW_COLUMNS)
        others = raw.join(wrong, "symbol", "left_anti")

        was = stage_ticks(misspelt.select(RAW_COLUMNS))
        bucket = lambda unit, name: was.select("symbol", F.date_trunc(unit, "recorded_at").alias(name)).distinct()
        merge_bars(bars_path, others, right, as_of, gone=bucket("hour", "hour"))
        merge_quality(quality_path, others, right, as_of, gone=bucket("day", "date"))
        merge_raw_by_id(right, raw_path)
    finally:
        remove_staging(spark, staging)


def replay_dead_letters(wire_schemas: DataFrame, letters_path: str, raw_path: str, load_time) -> DataFrame:
    """Decode the stored rejected messages again and move those that are accepted now to the raw table.

    Returns one row per message: the reason it had, the one it has now (NULL
    when accepted) and its tick.  The others stay as they are.  A message
    leaves the dead letters only once its tick is stored under the id of its
    position, so a repeated replay adds no tick twice.
    """
    spark = wire_schemas.sparkSession
    letters = read_partitioned(spark, letters_path)
    log = materialize(ingest_log_rows(decode_topic(letters, wire_schemas), load_time), run_folder(spark, "replayed_letters"))
    position = [F.col(f"message_{c}").alias(c) for c in LETTER]
    before = letters.select(*LETTER, F.col("reject_reason").alias("old_reason"))
    judged = log.select(*position, F.col("reject_reason").alias("new_reason"), "symbol", F.col("timestamp").alias("event_time"), "price")
    result = materialize(before.join(judged, LETTER), run_folder(spark, "replayed_letters"))

    merge_raw_by_id(raw_from_log(log), raw_path)
    accepted = result.filter("new_reason is null")
    reasons = [r.old_reason for r in accepted.select("old_reason").distinct().collect()]
    done = small_side(accepted.select(LETTER))
    rewrite_partitions(spark, letters_path, "reject_reason", reasons, lambda rows: rows.join(done, LETTER, "left_anti").select(rows.columns))
    return result


def _old(column: str) -> Column:
    return F.col(f"old.{column}")


def bar_changes(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """``bars`` that are new or differ from the stored ones in more than ``calculated_at``, beside the old values."""
    compared = [c for c in bars.columns if c not in ("symbol", "hour", "calculated_at", "day")]
    pairs = bars.alias("new").join(stored.alias("old"), ["symbol", "hour"], "left")
    same = F.lit(True)
    for column in compared:
        same &= F.col(f"new.{column}").eqNullSafe(_old(column))
    kept = {"old_open": "hour_open", "old_high": "hour_high", "old_low": "hour_low", "old_close": "hour_close"}
    kept |= {"old_volume": "volume", "old_update_count": "update_count"}
    # Every bar counts its ticks, so a missing count means that there was no bar.
    return pairs.filter(_old("update_count").isNull() | ~same).select(
        F.when(_old("update_count").isNull(), "insert").otherwise("update").alias("operation"),
        "symbol",
        "hour",
        *[F.col(f"new.{c}") for c in compared],
        *[_old(source).alias(name) for name, source in kept.items()],
    )


def merge_bars_with_changes(bars_path: str, changes_path: str, run: str, raw: DataFrame, new_raw: DataFrame, as_of) -> None:
    """Merge the bars that new ticks touch into the bars table, and keep what changed in a table of changes.

    ``run`` names the ingestion run.  Its changes are stored before the bars,
    so a run that stopped in between finds and replaces them when repeated; a
    run repeated after its end finds no change left to add.
    """
    spark = raw.sparkSession
    staging = run_folder(spark, "bar_changes")
    try:
        touched = materialize(touched_bars(raw, new_raw, as_of), staging)
        days = [r.day for r in touched.select("day").distinct().collect()]
        stored = read_partitioned(spark, bars_path).filter(F.col("day").isin(days))
        changes = bar_changes(stored, touched).withColumn("run", F.lit(run))
        merge_into_partitions(changes, changes_path, ["run", "symbol", "hour"], "run")
        merge_into_partitions(touched, bars_path, ["symbol", "hour"], "day")
    finally:
        remove_staging(spark, staging)
