"""The continuous tick system in one call.

Starts the streams that keep every continuously maintained table current,
layered on the ingest log so the topic is decoded once:

    topic --(decode)--> ingest log --+--> staged ticks (append)
                                     +--> hourly bars (update by key, late ticks included)
                                     +--> current prices (update by symbol)

Each downstream stream reads the ingest log's committed batches as a file
stream with its own checkpoint, so any of them can be stopped, restarted or
added later without touching the others.  The daily quality report stays a
batch refresh: its gap logic needs each symbol's ticks in time order, which a
stream only sees batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators.staging import stage_ticks
from tickforge.streaming import bars as stream_bars
from tickforge.streaming.ingest import CATCH_UP, Trigger, start_ingestion, start_staging, stream_raw_ticks


def tick_table_paths(root: str) -> dict[str, str]:
    """Where :func:`start_tick_streams` keeps its tables under ``root``."""
    root = root.rstrip("/")
    return {
        "ingest_log": f"{root}/ingest_log",
        "staged_ticks": f"{root}/staged_ticks",
        "hourly_bars": f"{root}/hourly_bars",
        "snapshots": f"{root}/snapshots",
        "checkpoints": f"{root}/_checkpoints",
    }


def start_tick_streams(
    spark: SparkSession,
    messages: DataFrame,
    registered: dict,
    root: str,
    trigger: Trigger = CATCH_UP,
) -> dict[str, StreamingQuery]:
    """Start ingestion and, once it has caught up (for a catch-up trigger) or
    right away (for an interval trigger), the downstream streams."""
    paths = tick_table_paths(root)
    ck = paths["checkpoints"]
    queries = {"ingest_log": start_ingestion(messages, registered, paths["ingest_log"], ck, trigger)}
    if trigger.interval is None:
        queries["ingest_log"].awaitTermination()
    raw = stream_raw_ticks(spark, paths["ingest_log"])
    queries["staged_ticks"] = start_staging(raw, paths["staged_ticks"], ck, trigger)
    queries["hourly_bars"] = stream_bars.start_hourly_bars(stage_ticks(raw), paths["hourly_bars"], ck, trigger)
    queries["latest_prices"] = stream_bars.start_latest_prices(
        stage_ticks(raw), paths["snapshots"], ck, trigger
    )
    return queries
