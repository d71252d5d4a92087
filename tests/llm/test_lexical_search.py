"""Ranked word search against SQL, and on small made-up tables."""

from __future__ import annotations

import random

import duckdb
import pytest

from tickforge.llm import lexical_search
from tickforge.llm.lexical_search import benchmark_documents, ranked_documents, term_counts
from tickforge.llm.search_sql import BENCHMARK_DOCUMENTS

from .conftest import spark_rows


def sql_rows(con) -> list[tuple]:
    return sorted(con.execute(BENCHMARK_DOCUMENTS).fetchall(), key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert spark_rows(benchmark_documents(spark, folder)) == sql_rows(con)


def test_terms(monkeypatch):
    text = "Ab-ab É,é 3x\x0bÀ_b\x7f" + " long" * 50
    want = {"ab": 2, "É": 1, "é": 1, "3x": 1, "À": 1, "b": 1, "long": 50}
    for piece in (1 << 20, 7):
        monkeypatch.setattr(lexical_search, "PIECE", piece)
        assert {t.decode(): n for t, n in term_counts(text).items()} == want


def test_small_blocks_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 300)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 3)
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 60])))) for i in range(400)]
    docs += [(i, "w1 w2 w2 rare") for i in range(400, 450)] + [(450, ""), (451, None), (452, "?!")]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(10)] + [(10, "rare w1 w1"), (11, "absent"), (12, None)]
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text TEXT)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text TEXT)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", docs)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    df = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, id string, row int").repartition(6)
    asked = spark.createDataFrame([(*r, 2) for r in items], "item_id long, text string, rank int")
    assert spark_rows(ranked_documents(df, asked)) == sql_rows(con)


def test_null_ids_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a"), (None, "a a"), (2, "c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "b"), (7, "a"), (None, "a")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in ranked_documents(docs, items).collect()] == [(7, 1, 1), (7, 2, 1)]
    assert ranked_documents(docs.limit(0), items).collect() == ranked_documents(docs, items.limit(0)).collect() == []
