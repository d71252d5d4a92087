"""Tokenizing word by word, and packing, against the tokenizer itself and the packing's rules."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tickforge.llm.packing import document_sequences, pack_documents, recipes
from tickforge.llm.tokens import default_tokenizer, word_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_words_encode_as_whole_texts_do(tokenizer):
    texts = ["It's  a dog's life...", "İstanbul É é ß,", "a b c\x1cd", "x.y, 12,5. <|endoftext|>, <|ENDOFTEXT|>", "́a 日本語。", "", "don't!?. a'll", "\x00 ,. ., a-b"]
    draw = random.Random(1)
    texts += ["".join(draw.choice("abzÀéß'., \n12’日-<|>İſK") for _ in range(200)) for _ in range(300)]
    got = word_tokenizer(default_tokenizer()).encode(texts)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def check(rows: list, texts: dict, tokenizer: Tokenizer, capacity: int = 4096) -> int:
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want = [(n, a, ids[a : a + capacity]) for n, a in enumerate(range(0, len(ids), capacity))]
        got = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i])
        assert got == [(n, a, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for n, a, p in want]
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_documents(spark, request, tokenizer, tables):
    folder = request.getfixturevalue(tables)
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{folder}/documents.parquet')").fetchall())
    rows = document_sequences(spark, folder).collect()
    assert check(rows, texts, tokenizer) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_small_tables(documents, tokenizer):
    texts = {1: None, 2: "", 3: "one two three four five six seven eight nine", 4: "a", 5: "b c d"}
    check(pack_documents(documents(list(texts.items())), capacity=4).collect(), texts, tokenizer, 4)
    assert pack_documents(documents([])).collect() == []
    repeated = pack_documents(documents([(1, "a b"), (1, "a b")])).collect()
    assert sorted(r.offset for r in repeated) == [0, 3]


def test_two_smaller_pieces_replace_one():
    # 6 leaves a gap of 4 that 3 does not close, while 2 and 2 do.
    assert next(recipes({6: 1, 3: 1, 2: 2}, 10)) == ({6: 1, 2: 2}, 1)


def test_recipes_use_every_piece_once_and_stay_few():
    draw = random.Random(2)
    counts = Counter(draw.randrange(1, 513) for _ in range(100_000))
    made = list(recipes(counts, 512))
    used = Counter()
    for took, repeats in made:
        assert repeats > 0 and sum(length * n for length, n in took.items()) <= 512
        for length, n in took.items():
            used[length] += n * repeats
    assert used == counts and len(made) <= 512
