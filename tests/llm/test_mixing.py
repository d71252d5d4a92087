"""The source mix against its targets worked out by hand and by brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import duckdb
import pytest

from tickforge.llm.mixing import document_mix, mix_sources, mixed_documents


def targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * rate >= 2 * sizes[s]}
        if not over:
            return out | {s: weight[s] * rate for s in open_}
        for s in over:
            out[s] = 2 * sizes[s]
            left -= out[s]
        open_ -= over
    return out


def check(rows: list, texts: dict) -> None:
    """``texts``: source and text by id."""
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, text in texts.values():
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        source, text = texts[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = duckdb.sql(f"SELECT doc_id, source, text FROM read_parquet('{folder}/documents.parquet')").fetchall()
    first = document_mix(spark, folder).collect()
    check(first, {i: (s, t) for i, s, t in rows})
    moments = [r.passes[0].moment for r in first if r.passes]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    assert sorted(map(repr, first)) == sorted(map(repr, document_mix(spark, folder).collect()))


def test_a_growing_source_is_read_later_than_a_fading_one(documents):
    rows = [(i, "w " * 20, "ab"[i % 2]) for i in range(400)]
    mixed = mix_sources(documents(rows), percent=50, schedules=[[0.0, 2.0], [2.0, 0.0]]).collect()
    moments = {s: [p.moment for r in mixed if "ab"[r.doc_id % 2] == s for p in r.passes] for s in "ab"}
    mean = {s: sum(m) / len(m) for s, m in moments.items()}
    assert mean["a"] == pytest.approx(2 / 3, abs=0.01) and mean["b"] == pytest.approx(1 / 3, abs=0.01)


def test_tiny_null_and_empty_sources(documents):
    rows = [(1, "a b c", "x"), (2, None, "y"), (3, "d", None), (4, "e " * 500, "z"), (5, "", None)]
    check(mix_sources(documents(rows)).collect(), {i: (s, t) for i, t, s in rows})
    assert mix_sources(documents([])).collect() == []
    assert [r.taken for r in mix_sources(documents([(1, None), (2, " ")])).collect()] == [0, 0]


def test_mixed_texts_stay_whole(spark):
    """Made-up rows whose ids are null or repeated, and whose columns have the names of the method's own."""
    rows = [(None, "n " * 50, "a", 1), (None, "m " * 40, "a", 2), (7, "x " * 30, "a", 3), (7, "y " * 60, "b", 4), (8, "z " * 45, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long")
    read = [tuple(r) for r in mixed_documents(docs, percent=200).collect()]
    assert sorted(read, key=repr) == sorted(rows * 2, key=repr)
    some = [tuple(r) for r in mixed_documents(docs).collect()]
    assert set(some) <= set(rows)
    assert abs(sum(len(r[1].split()) for r in some) - 1.5 * 225) <= 30 + 25
    assert mixed_documents(docs.limit(0)).collect() == []
