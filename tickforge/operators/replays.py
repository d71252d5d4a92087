"""Replay handling.

Ingestion is at-least-once end to end (a producer retry or a redelivered
batch can store a tick twice), so the raw table may hold replays.  Staging and
the marts keep them - the quality report counts them - and removing them is
an explicit, opt-in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickforge.sources.tables import RAW_COLUMNS


def drop_replays(raw: DataFrame) -> DataFrame:
    """One whole raw row per (symbol, timestamp), NULL equal to NULL.

    ``dropDuplicates`` plans as a hash aggregate that keeps the first row it
    meets per key, with partial aggregation on the map side: a key with many
    copies is reduced before the shuffle instead of being gathered into one
    task.  Which copy survives is not specified.
    """
    return raw.dropDuplicates(["symbol", "timestamp"]).select(*RAW_COLUMNS)
