"""Language identification: held-out accuracy, spans of mixed texts, and the best path by brute force."""

from __future__ import annotations

import zlib
from itertools import product

import duckdb
import numpy as np
import pytest

from tickforge.llm.language_id import best_labels, document_languages, identify_languages, keep_identified, train_languages

# Made-up training sentences.
ENGLISH = "the cat and the dog went with their friends to that house where they think about nothing "
GERMAN = "der hund und die katze gingen nicht mit ihren freunden zu dem haus und dachten über nichts nach "
RUSSIAN = "собака и кошка пошли со своими друзьями к тому дому и ни о чём не думали "


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_held_out_accuracy(spark, request, tables):
    folder = request.getfixturevalue(tables)
    langs = dict(duckdb.sql(f"SELECT doc_id, lang FROM read_parquet('{folder}/documents.parquet')").fetchall())
    rows = document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    judged = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 250 and sum(judged) / len(judged) > 0.97


@pytest.fixture
def model(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"), (None, "en"), ("x", None)]
    return train_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_mixed_text_is_cut_into_spans(model, documents):
    text = f"{ENGLISH * 2}{GERMAN * 3}– {RUSSIAN}"
    row = identify_languages(documents([(1, text)]), model).first()
    assert row.lang_pred == "de" and 0.3 < row.score < 0.7
    assert [s.lang for s in row.spans] == ["en", "de", "ru"]
    assert text[row.spans[2].start : row.spans[2].end] in f"– {RUSSIAN}"
    assert abs(row.spans[1].start - len(ENGLISH * 2)) < 10


def test_texts_without_letters_and_unknown_scripts(model, documents):
    rows = [(1, None), (2, ""), (3, "12 – ?!"), (4, "ไทย"), (5, "THE cat"), (6, "日本")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents(rows), model).collect()}
    assert [i for i, (lang, _) in found.items() if lang == "und"] and {found[i] for i in (1, 2, 3)} == {("und", 0.0)}
    assert found[5] == ("en", 1.0) and found[4][1] == found[6][1] == 0 and found[4][0] in model.languages


def test_typographic_marks_are_no_letters(spark, documents):
    chinese = "猫和狗都回家了他们什么也没想"
    rows = [(ENGLISH, "en"), (RUSSIAN, "ru"), (chinese, "zh")]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    quoted = [" ".join(f"{a}{w}{b}" for w in text.split()) for text, a, b in ((ENGLISH, "“", "”"), (RUSSIAN, "«", "»"), (ENGLISH, "‘", "’—"))]
    docs = documents(list(enumerate([*quoted, f"「{chinese}」", f"“{chinese}”，（{chinese}）"])))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert [found[i] for i in range(5)] == [("en", 1.0), ("ru", 1.0), ("en", 1.0), ("zh", 1.0), ("zh", 1.0)]
    assert keep_identified(docs, model).count() == 5


def test_texts_in_several_languages_are_kept(model, documents):
    mixed = ENGLISH * 2 + GERMAN * 2 + RUSSIAN
    rows = [(1, mixed), (2, ENGLISH), (3, "ไทย " * 20 + "the cat"), (4, "12 34"), (5, None)]
    assert identify_languages(documents(rows[:1]), model).first().score < 0.5
    assert sorted(r.doc_id for r in keep_identified(documents(rows), model).collect()) == [1, 2]


def test_nothing_to_learn_from_and_an_empty_table(documents):
    empty = train_languages(documents([]))
    assert [tuple(r)[1:3] for r in identify_languages(documents([(1, "some text")]), empty).collect()] == [("und", 0.0)]
    assert identify_languages(documents([]), empty).collect() == []


def test_labels_are_the_best_path():
    draw = np.random.default_rng(3)
    bounds = np.array([0, 6, 6, 7, 13])
    for _ in range(30):
        scores = draw.normal(0, 2, (13, 3))
        labels = best_labels(scores, bounds, 2.0)

        def value(path, a):
            return sum(scores[a + i, s] for i, s in enumerate(path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))

        for a, b in zip(bounds, bounds[1:]):
            best = max(value(p, a) for p in product(range(3), repeat=b - a))
            assert value(labels[a:b].tolist(), a) == pytest.approx(best)
