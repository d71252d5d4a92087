"""Vector search against SQL, and on small made-up tables."""

from __future__ import annotations

import random

import duckdb
import pytest

from tickforge.llm import search, vector_search
from tickforge.llm.search_sql import EMBEDDING_NEIGHBOURS
from tickforge.llm.vector_search import embedding_neighbours, nearest_vectors, whole_numbers

from .conftest import spark_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet')")
    assert spark_rows(embedding_neighbours(spark, folder)) == sorted(con.execute(EMBEDDING_NEIGHBOURS).fetchall(), key=repr)


def brute(rows, queries, k):
    out = []
    for q, vector in queries:
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i) for i, v in rows if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out, key=repr)


def test_small_blocks_ties_and_short_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(vector_search, "FEW", 0)
    monkeypatch.setattr(search, "KEPT_BLOCKS", 2)
    draw = random.Random(5)
    rows = [(i, [draw.randint(-2, 2) for _ in range(draw.choice([0, 3, 6]))]) for i in range(200)]
    rows += [(i, [2**40, -1]) for i in range(200, 203)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, id string").repartition(5)
    queries = [r for r in rows if r[0] % 9 == 0]
    got = nearest_vectors(df, df.filter("vec_id % 9 = 0"), k=4)
    assert spark_rows(got) == brute(rows, queries, 4)


def test_nulls_repeated_rows_and_empty_tables(spark):
    schema = "vec_id long, vector array<double>"
    rows = [(0, [1.0, 0.0]), (0, [0.5, 0.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (None, [9.0, 9.0])]
    rows += [(3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [-0.1, 0.0])]
    df = spark.createDataFrame(rows, schema).withColumn("vector", whole_numbers("vector", 10))
    asked = df.filter("vec_id = 0")
    assert spark_rows(nearest_vectors(df, asked)) == [(0, 1, 1, 50), (0, 2, 1, 50), (0, 3, 6, -5)]
    empty = df.limit(0)
    assert nearest_vectors(empty, asked).collect() == nearest_vectors(df, empty).collect() == []
