"""Exact best matches of a set of queries in a table of any size.

Both sides are cut into blocks of bounded size, one row each, and every block
of queries meets every block of the table.  A task keeps the best matches it
has found for each query, so that later blocks need only look for better
ones, and hands on at most ``k`` rows per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.common import stored

# Blocks of queries whose matches a task keeps before it hands them on.
KEPT_BLOCKS = 64
NOTHING = np.iinfo(np.int64).min


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to Python while the block runs, so that large rows fit in a worker."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def packed(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with up to ``rows`` of its rows in one, each column an array of their values."""
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, rows - size)
                held, size, batch = [*held, part], size + part.num_rows, batch.slice(part.num_rows)
                if size == rows:
                    yield _one_row(held)
                    held, size = [], 0
        if held:
            yield _one_row(held)

    types = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in df.schema])
    return df.coalesce(1 + df.count() // rows).select(*names).mapInArrow(run, types)


def _one_row(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    columns = [pa.ListArray.from_arrays([0, len(table)], pa.concat_arrays(c.chunks)) for c in table.columns]
    return pa.RecordBatch.from_arrays(columns, table.schema.names)


class Best:
    """The ``k`` best matches of every query of a block: highest score first, equal scores by ascending id."""

    def __init__(self, n_queries: int, k: int):
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_queries
        self.k = k

    def floor(self, query: int) -> int:
        """The score that a new match must reach."""
        scores = self.found[query][0]
        return int(scores[-1]) if len(scores) == self.k else NOTHING

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.found[query][0], scores), np.append(self.found[query][1], ids)
        kept = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = scores[kept], ids[kept]

    def rows(self, query_ids: np.ndarray) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.found]
        scores, ids = (np.concatenate([pair[i] for pair in self.found]) for i in (0, 1))
        columns = [pa.array(c, pa.int64()) for c in (np.repeat(query_ids, sizes), ids, scores)]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])


def best_matches(queries: DataFrame, blocks: DataFrame, k: int, search: Callable[[dict, Best], None]) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best matches of each query.

    ``queries`` and ``blocks`` hold a block a row and share no column names;
    ``queries`` has the array ``query_id``.  ``search`` gets the columns of
    one row of each as Arrow scalars, and adds what the block holds for the
    queries.  Spark sends all queries to every task if they are small, and
    otherwise pairs the partitions of the two tables.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[np.ndarray, Best]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                number = row["query_block"].as_py()
                if number not in kept:
                    if len(kept) == KEPT_BLOCKS:
                        ids, best = kept.pop(next(iter(kept)))
                        yield best.rows(ids)
                    ids = row["query_id"].values.to_numpy(zero_copy_only=False)
                    kept[number] = ids, Best(len(ids), k)
                search(row, kept[number][1])
        for ids, best in kept.values():
            yield best.rows(ids)

    numbered = stored(queries.withColumn("query_block", F.monotonically_increasing_id()), "search_queries")
    pairs = stored(blocks, "search_blocks").crossJoin(numbered)
    with rows_per_batch(queries.sparkSession, 4):
        found = stored(pairs.mapInArrow(run, "query_id long, id long, score long"), "search_matches")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
