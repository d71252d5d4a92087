"""Near duplicates against a brute-force join of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import combinations
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tickforge.llm import ngram_join
from tickforge.llm.ngram_join import document_near_duplicates, drop_near_duplicates, near_duplicates
from tickforge.llm.shingles import shingle_sets
from tickforge.operators import joins


def shingles(text: str | None) -> frozenset:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(rows: list[tuple]) -> dict:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    holders: dict = {}
    for i, s in sets.items():
        for g in s:
            holders.setdefault(g, []).append(i)
    pairs = {p for ids in holders.values() for p in combinations(ids, 2)}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            group[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def result(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{folder}/documents.parquet')").fetchall()
    assert result(document_near_duplicates(spark, folder)) == brute_force(rows)


def test_families_of_edited_copies_and_a_passage_most_documents_share(documents):
    """Made-up words: copies with ever more edits, so that many pairs lie near the threshold."""
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(10**6)}"
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(4):
        base = [word() for _ in range(150)]
        for _ in range(60):
            copy = list(base)
            for _ in range(draw.randrange(8)):
                copy[draw.randrange(len(copy))] = word()
            rows.append(copy[draw.randrange(12) :])
    rows += [[*passage, *(word() for _ in range(draw.randrange(5, 120)))] for _ in range(120)]
    rows = [(i, " ".join(t)) for i, t in enumerate(rows)]
    assert result(near_duplicates(documents(rows))) == brute_force(rows)


def test_documents_alone_in_their_part_of_a_list(documents, monkeypatch):
    """Made-up words: many exact copies and one near copy leave two documents in lists of many parts."""
    monkeypatch.setattr(ngram_join, "PART_ROWS", 2)
    draw = random.Random(7)
    rows = []
    for _ in range(20):
        base = [f"w{draw.randrange(10**6)}" for _ in range(80)]
        rows += [base] * 12 + [[*base[:40], "changed", *base[41:]]]
    rows = [(i, " ".join(t)) for i, t in enumerate(rows)]
    assert result(near_duplicates(documents(rows))) == brute_force(rows)


def test_whole_texts_are_not_shuffled(spark, documents, monkeypatch):
    """Made-up words: with keys too many to broadcast, only texts that may match reach a shuffle join, and no link is lost."""
    monkeypatch.setattr(joins.small_side, "__defaults__", (0,))
    monkeypatch.setattr(joins.matching_rows, "__defaults__", (0,))
    monkeypatch.setattr(joins.unmatched_rows, "__defaults__", (0,))
    rows = [(i, " ".join(f"w{i // 2 if i < 20 else i}x{j}" for j in range(60)) + (" end" if i % 2 else "")) for i in range(200)]
    docs = documents(rows)
    assert result(near_duplicates(docs)) == brute_force(rows)
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [*range(0, 20, 2), *range(20, 200)]
    keys = spark.range(20).withColumnRenamed("id", "doc_id")
    assert joins._may_match(docs, keys, "doc_id").filter("may_match").count() < 25


def test_outlines_never_rule_out_a_link(spark):
    draw = np.random.default_rng(3)
    sets = []
    for n in (1, 5, 64, 65, 130, 500):
        a = draw.integers(0, 1 << 63, n, np.uint64)
        for kept in (n, n * 9 // 10, n // 2):
            sets.append((a, np.concatenate([a[:kept], draw.integers(0, 1 << 63, n // 3, np.uint64)])))
    rows = [(ngram_join._outline(a).tolist(), ngram_join._outline(b).tolist(), len(np.setxor1d(a, b))) for a, b in sets if len(b)]
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, differ int").select(ngram_join._apart("a", "b").alias("apart"), "differ").collect()
    assert all(r.apart <= r.differ for r in found) and any(r.apart > 100 for r in found)


def test_loosely_similar_documents_do_not_meet_where_counters_are_well_filled(spark):
    """Made-up words: what twenty documents share comes after their own n-grams, though it fills its counters less than twofold."""
    passage = " ".join(f"p{i}" for i in range(120))
    texts = [f"{passage} " + " ".join(f"d{d}x{i}" for i in range(80)) for d in range(20)]
    counts = np.full(1 << ngram_join.COUNTER_BITS, 27, np.uint8)
    for s in shingle_sets([t.encode() for t in texts]):
        np.add.at(counts, ngram_join._counter(s), 1)
    pieces = [(i, bytearray(c.tobytes())) for i, c in enumerate(counts.reshape(-1, ngram_join.CHUNK))]
    levels, mean = ngram_join._commonness(spark.createDataFrame(pieces, "chunk long, counts binary"))
    batch = pa.RecordBatch.from_pydict({"text": texts})
    found = list(ngram_join._postings(5, 75, SimpleNamespace(value=levels), mean)([batch]))
    keys = np.concatenate([b.column("key").to_numpy() for b in found])
    assert len(keys) == 20 * (196 // 4 + 1) == len(np.unique(keys))


def test_counts_of_ngrams_are_not_gathered_on_the_driver(spark):
    """Random counts: the driver holds two bytes for each counter and what is on its way, less than four in all."""
    counts = np.random.default_rng(4).integers(0, 9, 1 << ngram_join.COUNTER_BITS, np.uint8)
    pieces = spark.createDataFrame([(i, bytearray(c.tobytes())) for i, c in enumerate(counts.reshape(-1, ngram_join.CHUNK))], "chunk long, counts binary")
    tracemalloc.start()
    try:
        levels, mean = ngram_join._commonness(pieces.union(pieces))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert mean == 2 * counts.mean()
    assert (levels == np.floor(ngram_join.STEPS * np.log2(np.maximum(2 * counts / mean, 1)))).all()
    assert most < 4 * len(counts)


def test_lists_of_the_same_documents_offer_their_pairs_once(spark):
    """Lists 1 to 3 hold documents 7 and 8, list 4 also 9; list 5 is one component."""
    rows = [(1, 7, 4, 7), (1, 8, 6, 8), (2, 7, 1, 7), (2, 8, 3, 8), (3, 7, 2, 7), (3, 8, 5, 8)]
    rows += [(4, 7, 0, 7), (4, 8, 0, 8), (4, 9, 1, 8), (5, 8, 1, 8), (5, 9, 2, 8)]
    placed = spark.createDataFrame(rows, "key long, node long, rank long, root long")
    assert sorted(map(tuple, ngram_join._split_lists(placed).collect())) == [(2, 7), (4, 7)]


def test_short_blank_and_repeated_texts(documents):
    rows = [(1, "one two"), (2, "One  TWO"), (3, "two one"), (4, None), (5, ""), (6, " \n"), (7, "a b c d e"), (8, "a b c d e f")]
    assert result(near_duplicates(documents(rows))) == brute_force(rows)
    assert result(near_duplicates(documents([*rows, rows[0], rows[6]]))) == brute_force(rows)


def test_a_very_long_text_and_an_empty_table(documents):
    long = " ".join(str(i) for i in range(400_000))
    assert result(near_duplicates(documents([(1, long), (2, long + " end"), (3, "x")]))) == {1: (399_996, 1), 2: (399_997, 1), 3: (1, 3)}
    assert result(near_duplicates(documents([]))) == {}


def test_ids_that_are_null_or_name_several_texts(spark):
    """Made-up texts: of an id's texts only the near copy goes; columns may have any name."""
    text = [" ".join(f"{c}{i}" for i in range(100)) for c in "abc"]
    rows = [(3, text[0] + " end", 1), (5, text[0], 2), (5, text[1], 3), (None, text[2], 4), (9, text[2] + " end", 5), (None, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    assert sorted(r.row for r in drop_near_duplicates(docs).collect()) == [1, 3, 4, 6]
