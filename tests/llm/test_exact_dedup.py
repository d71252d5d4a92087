"""Exact duplicates against SQL, and on small hand-made tables."""

from __future__ import annotations

import hashlib

import pytest

from tickforge.llm.exact_dedup import document_duplicates, drop_exact_duplicates, exact_duplicates
from tickforge.llm.exact_dedup_sql import DOCUMENT_DUPLICATES

from .conftest import spark_rows, sql_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert spark_rows(document_duplicates(spark, folder)) == sql_rows(folder, DOCUMENT_DUPLICATES)


def test_case_nulls_and_non_ascii_letters(documents):
    docs = documents([(1, "Ab c"), (2, "aB C"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "ab  c")])
    rows = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
    assert [i for i, r in rows.items() if not r.kept] in ([2, 6], [6, 2])
    assert rows[2].text_sha256 == hashlib.sha256(b"ab c").hexdigest()


def test_a_text_that_most_rows_share_and_repeated_rows(documents):
    docs = documents([(i, "same") for i in range(500)] + [(1000, "own"), (1000, "own")])
    rows = exact_duplicates(docs, keep="largest").collect()
    shared = [r for r in rows if r.doc_id < 500]
    assert {(r.keep_id, r.group_size) for r in shared} == {(499, 500)}
    assert [r.doc_id for r in shared if r.kept] == [499]
    assert sorted(r.kept for r in rows if r.doc_id == 1000) == [False, True]


def test_an_id_that_names_several_texts_loses_only_the_copy(documents):
    docs = documents([(3, "A"), (5, "a"), (5, "B"), (6, "C"), (6, "C"), (6, "D"), (None, "A")])
    kept = [(r.doc_id, r.text) for r in drop_exact_duplicates(docs).collect()]
    assert sorted(kept, key=repr) == [(3, "A"), (5, "B"), (6, "C"), (6, "D"), (None, "A")]


def test_result_does_not_depend_on_the_tree(documents):
    docs = documents([(i, f"text {i % 7}") for i in range(60)])
    assert spark_rows(exact_duplicates(docs)) == spark_rows(exact_duplicates(docs, runs=5, fan_in=2))


def test_null_ids_extra_columns_and_an_empty_table(spark, documents):
    docs = spark.createDataFrame([(None, "a", 1), (3, "a", 2), (None, "b", 3)], "doc_id long, text string, run int")
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert rows == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)}
    assert exact_duplicates(documents([])).collect() == []
