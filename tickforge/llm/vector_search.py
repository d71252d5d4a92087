"""Exact search for the vectors with the highest inner product, reading sorted lists alone.

The vectors of a block form one list per component, sorted by value.  A query
reads all lists from the end that gives it the most, a run at a time, and
never looks a vector up.  What a vector has been read in so far, and what the
lists can still hold for it, bound its score from below and above.  Once no
more than a few vectors can still reach the ``k``-th highest lower bound, the
reading stops and their final scores are worked out.

A run is read for many queries at once: the entries of the run, put back in
the rows of their vectors, times the queries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.common import read_table
from tickforge.llm.search import Best, best_matches, packed

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 256
# How far the lists are read before the bounds are compared, in eighths of their length.
STOPS = (1, 2, 4, 5, 6, 7, 8)
# Vectors of a block whose scores are worked out rather than read on for.
FEW = 256


def _matrix(vectors) -> np.ndarray:
    """An Arrow list of lists as a matrix of whole numbers; shorter vectors end in zeros."""
    lists = vectors.values
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class SortedLists:
    """For every component, the places that its values take in descending order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(-vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, order, 0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(vectors))[:, None], 0)

    def search(self, queries: np.ndarray, floor: np.ndarray, barred: np.ndarray, k: int):
        """For each query, the rows that may be among its ``k`` best and reach ``floor``.

        ``barred`` (vectors x queries) marks vectors that a query must not find.
        """
        n = len(self.vectors)
        reach = (np.abs(queries).max(0) * np.abs(self.sorted[[0, -1]]).max(0).astype(float)).sum()
        kind = np.float32 if reach < 1 << 24 else np.float64  # sums of whole numbers stay exact
        slack = reach * 2.0**-40 if reach >= 1 << 53 else 0
        # Queries read a list from its top where they are positive and from its end where they are negative.
        signed = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], 1).astype(kind)
        values = self.vectors.astype(kind)
        read = np.zeros((n, len(queries)), kind)
        open_queries, start = np.arange(len(queries)), 0
        for stop in STOPS:
            end = -(-n * stop // 8)
            top = (self.place >= start) & (self.place < end)
            bottom = (self.place >= n - end) & (self.place < n - start)
            read += np.concatenate([values * top, values * bottom], 1) @ signed.T
            unread = np.concatenate([self.place >= end, self.place < n - end], 1).astype(kind)
            heads = np.concatenate([self.sorted[end - 1], self.sorted[n - end]]).astype(kind)
            tails = np.concatenate([self.sorted[-1], self.sorted[0]]).astype(kind)
            most, least = read + unread @ (signed * heads).T, read + unread @ (signed * tails).T
            most[barred] = least[barred] = -np.inf
            kth = np.partition(least, n - k, axis=0)[n - k] if n >= k else np.full(len(queries), -np.inf)
            able = (most + slack >= np.maximum(kth - slack, floor)) & ~barred
            counts = able.sum(0)
            done = (counts <= max(FEW, k)) | (stop == STOPS[-1])
            for i in np.flatnonzero(done):
                yield open_queries[i], np.flatnonzero(able[:, i])
            going = ~done
            if not going.any():
                return
            open_queries, queries, signed, floor = open_queries[going], queries[going], signed[going], floor[going]
            read, barred, start = read[:, going], barred[:, going], end


def _search(row: dict, best: Best) -> None:
    ids = row["id"].values.to_numpy(zero_copy_only=False)
    query_ids = row["query_id"].values.to_numpy(zero_copy_only=False)
    vectors, queries = _matrix(row["vector"]), _matrix(row["query"])
    width = max(vectors.shape[1], queries.shape[1], 1)
    vectors, queries = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, queries))
    floor = np.array([best.floor(i) for i in range(len(queries))], float)
    for query, rows in SortedLists(vectors).search(queries, floor, ids[:, None] == query_ids, best.k):
        best.add(query, vectors[rows] @ queries[query], ids[rows])


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down; null if the vector is, or if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, equal ones by ascending id.

    Both tables have the columns ``vec_id`` and ``vector``, an array of whole
    numbers; others are ignored.  Rows in which either is null take no part,
    and rows with a query's id are no matches for it.  A query id that repeats
    stands for its smallest vector; other rows that repeat each count.
    A shorter vector ends in zeros.  Scores must fit 64 bits.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "vector").dropna()
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), "vector").dropna()
    asked = asked.groupBy("query_id").agg(F.min("vector").alias("query"))
    found = best_matches(packed(asked, BLOCK_QUERIES), packed(rows, BLOCK_VECTORS), k, _search)
    return found.withColumnRenamed("id", "vec_id")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
