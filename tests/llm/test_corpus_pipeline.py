"""Each stage of the pipeline, and all of them over the whole table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, documents):
    """Made-up texts: an exact copy, a near copy and a text without words."""
    words = [f"the word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join([*words, "and"])), (4, "12 34"), (5, "some other text"), (6, None)]
    docs = documents(rows)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 5], [1, 3, 5], [1, 5]]
    mix = corpus_pipeline.mixed(spark, docs, "")
    assert mix.columns == docs.columns
    texts = [r.text for r in mix.collect()]
    assert set(texts) <= {rows[0][1], rows[4][1]}
    assert abs(sum(len(t.split()) for t in texts) - 1.5 * 403) <= 200


def test_whole_table(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    assert {r.offset for r in rows if r.length == 4096} <= {0}
    assert len({r.sequence_id for r in rows}) <= sum(r.length for r in rows) / 4096 + 2


def test_an_empty_table(spark, documents):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.collect() == []
