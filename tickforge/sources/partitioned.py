"""Tables partitioned by one column, such as a date, into which rows are merged by key.

A merge reads the partitions its rows fall in, replaces the rows whose key the
change set holds, and writes these partitions to a new folder.  One commit
(:mod:`tickforge.sources.commits`) then swaps them in.  Its cost follows the
size of the touched partitions, not of the table.  A merge that dies at any
point leaves the table as it was, and merging the same change set again gives
the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.joins import small_side
from tickforge.session import run_folder
from tickforge.sources import commits

NAME = "rows"


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` (a new staging folder) and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_staging(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this module created for one merge."""
    fs, p, _ = commits._fs(spark, folder)
    fs.delete(p, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    return commits.table(spark, path, NAME) is not None


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The whole table; filters on the partition column decide which folders are read."""
    return commits.read(spark, path, NAME)


def _write(df: DataFrame, path: str, partition_col: str, cluster_by: list[str] | None) -> dict[str, str]:
    """Write new partitions and return the folder of each, by its name."""
    if cluster_by:
        keys = [partition_col, *cluster_by]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    else:
        df = df.repartition(partition_col)
    folder = commits.new_folder(path, NAME)
    df.write.partitionBy(partition_col).parquet(f"{path}/{folder}")
    fs, at, _ = commits._fs(df.sparkSession, f"{path}/{folder}")
    names = [s.getPath().getName() for s in fs.listStatus(at) if s.isDirectory() and "=" in s.getPath().getName()]
    return {name: f"{folder}/{name}" for name in names}


def _by_partition(folders: list[str]) -> dict[str, str]:
    return {f.rsplit("/", 1)[1]: f for f in folders}


def write_partitioned(df: DataFrame, path: str, partition_col: str, cluster_by: list[str] | None = None) -> None:
    """Make ``df`` the whole table at ``path``, partitioned by ``partition_col``.

    Without ``cluster_by``, rows are hash-partitioned on the partition value,
    so each value is written by one task as one file - right for summary
    tables with bounded rows per value.  With ``cluster_by`` (for tick
    tables), rows are range-partitioned on the partition value and those
    columns and sorted within tasks, so a large day is split across many
    tasks and every file covers a narrow, sorted key range.
    """
    folders = _write(df, path, partition_col, cluster_by)
    commits.commit(df.sparkSession, path, {NAME: (df.schema, sorted(folders.values()))})


def replace_partitions(rows: DataFrame, path: str, partition_col: str, cluster_by: list[str] | None = None) -> None:
    """Give each partition that ``rows`` fall in exactly these rows; all other partitions stay as they are."""
    stored = commits.table(rows.sparkSession, path, NAME)
    folders = _by_partition(stored["folders"]) | _write(rows, path, partition_col, cluster_by)
    commits.commit(rows.sparkSession, path, {NAME: (rows.schema, sorted(folders.values()))})


def merge_into_partitions(
    changed: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    cluster_by: list[str] | None = None,
    keys_move: bool = False,
    gone: DataFrame | None = None,
) -> None:
    """Replace or insert ``changed`` rows, matched on ``keys``, in the table at
    ``path`` partitioned by ``partition_col`` (see :func:`write_partitioned`
    for ``cluster_by``).

    A stored row is looked for in the partitions of the changed rows.  With
    ``keys_move`` it may lie in any: then the keys of the whole table are read.
    Rows of these partitions whose key is in ``gone`` are removed in the same step.
    """
    spark = changed.sparkSession
    if not table_exists(spark, path):
        write_partitioned(changed, path, partition_col, cluster_by)
        return
    staging = run_folder(spark, "merge_staging")
    try:
        changed = materialize(changed, staging)
        replaced = changed.select(keys) if gone is None else changed.select(keys).union(gone.select(keys))
        changed_keys = small_side(replaced.select(*[F.col(k).alias(f"_key_{k}") for k in keys]))
        same_key = lambda rows: [rows[k].eqNullSafe(changed_keys[f"_key_{k}"]) for k in keys]
        touched = changed.select(partition_col).distinct()
        if keys_move:
            table = read_partitioned(spark, path)
            touched = touched.union(table.join(changed_keys, same_key(table), "left_semi").select(partition_col)).distinct()
        values = [r[0] for r in touched.collect()]  # a few dates
        merge = lambda rows: rows.join(changed_keys, same_key(rows), "left_anti").unionByName(changed.select(*rows.columns))
        rewrite_partitions(spark, path, partition_col, values, merge, cluster_by)
    finally:
        remove_staging(spark, staging)


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    values: list,
    change: Callable[[DataFrame], DataFrame],
    cluster_by: list[str] | None = None,
) -> None:
    """Put ``change(rows)`` in place of the rows of the partitions with these values; no other partition is read."""
    stored = commits.table(spark, path, NAME)
    folders = _by_partition(stored["folders"])
    held = {name: f for name, f in folders.items() if name in {_partition_name(spark, partition_col, v) for v in values}}
    current = commits.read(spark, path, NAME, list(held.values()))
    written = _write(change(current), path, partition_col, cluster_by)
    kept = {name: f for name, f in folders.items() if name not in held}
    commits.commit(spark, path, {NAME: (current.schema, sorted((kept | written).values()))})


def _partition_name(spark: SparkSession, column: str, value) -> str:
    """The folder that Spark names for a partition value."""
    escaped = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return escaped.getPartitionPathString(column, None if value is None else str(value))
