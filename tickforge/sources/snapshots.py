"""Tables that are replaced as a whole, several of them at once if need be.

The marts of one refresh, or the current prices after a micro-batch, are
written to new folders and then become the current ones in a single commit
(:mod:`tickforge.sources.commits`).  Readers never see tables of two different
refreshes, and the previous ones stay readable while new ones are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.sources import commits


def publish(root: str, tables: dict[str, DataFrame]) -> None:
    """Replace tables of ``root`` by these, all in one step."""
    written = {}
    for name, df in tables.items():
        folder = commits.new_folder(root, name)
        df.write.parquet(f"{root}/{folder}")
        written[name] = (df.schema, [folder])
    commits.commit(next(iter(tables.values())).sparkSession, root, written)


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current table ``name`` of ``root``, or None when there is none."""
    return commits.read(spark, root, name)
