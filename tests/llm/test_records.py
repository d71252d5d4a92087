"""Token records: an exact round trip through the files."""

from __future__ import annotations

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tickforge.llm.records import document_records, frame, read_digests, read_shuffled, unframe, write_records
from tickforge.llm.tokens import default_tokenizer


def expected(texts: dict) -> list[tuple]:
    tokenizer, out, start = Tokenizer.from_file(default_tokenizer()), [], 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{folder}/documents.parquet')").fetchall())
    assert sorted(map(tuple, document_records(spark, folder).collect())) == expected(texts)


def test_shuffled_reads_find_every_record(spark, documents, tmp_path):
    texts = {i: "word " * i for i in range(50)} | {50: None}
    write_records(documents(list(texts.items())), str(tmp_path))
    rows = read_shuffled(spark, str(tmp_path), seed=1).collect()
    assert sorted((r.doc_id, len(r.ids)) for r in rows) == [(i, len((t or "").split()) + 1) for i, t in texts.items()]
    assert [r.doc_id for r in rows] != sorted(texts)


def test_empty_table_and_repeated_ids(spark, documents, tmp_path):
    write_records(documents([]), f"{tmp_path}/a")
    assert read_digests(spark, f"{tmp_path}/a").collect() == []
    write_records(documents([(1, "a"), (1, "a"), (-5, "b")]), f"{tmp_path}/b")
    assert sorted((r.start, r.doc_id) for r in read_digests(spark, f"{tmp_path}/b").collect()) == [(0, -5), (2, 1), (4, 1)]


def test_damage_is_noticed():
    record = frame(7, np.array([1, 70_000], "<u4").tobytes()) + b"\n"
    doc_id, tokens, end = unframe(record, 0)
    assert (doc_id, tokens.tolist(), end) == (7, [1, 70_000], len(record))
    for i in range(len(record) - 1):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :], 0)
