"""Dialogues from every side.  All chat turns here are made up."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from tickforge.llm.chat_format import conversation_perspectives, rotate_perspectives


def key(turn: tuple) -> list:
    return [(x is not None, x) for x in turn]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_conversations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    talks = defaultdict(list)
    for conv, *turn in duckdb.sql(f"SELECT conv_id, turn, role, text FROM read_parquet('{folder}/conversations.parquet')").fetchall():
        talks[conv].append(tuple(turn))
    want = {}
    for conv, turns in talks.items():
        for speaker in {s for _, s, _ in turns} - {None, "system"}:
            text, said = "", []
            for _, other, words in sorted(turns, key=key):
                name = "assistant" if other == speaker else other if other == "system" else f"user name={other or 'unknown'}"
                text += f"<|im_start|>{name}\n"
                if other == speaker:
                    said.append((len(text), len(text) + len(words or "") + 11))
                text += f"{words or ''}<|im_end|>\n"
            want[conv, speaker] = (text, said)
    rows = conversation_perspectives(spark, folder).collect()
    assert {(r.conv_id, r.speaker): (r.text, [tuple(m) for m in r.mask]) for r in rows} == want and len(rows) == len(want)


def test_three_speakers_parts_and_nulls(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "ann", "é"), (1, 2, "bob", None), (1, 3, None, "x"), (1, 4, "cy", "late"), (2, None, "system", "only")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.part, r.speaker): (r.text, r.mask) for r in rotate_perspectives(df, part_turns=4).collect()}
    assert set(found) == {(part, speaker) for part in (0, 1) for speaker in ("ann", "bob", "cy")}
    assert found[1, "ann"] == ("<|im_start|>system\ns<|im_end|>\n<|im_start|>user name=cy\nlate<|im_end|>\n", [])
    text, mask = found[0, "ann"]
    assert text[mask[0].start : mask[0].end] == "é<|im_end|>\n"
    assert "<|im_start|>system\ns" in text and "<|im_start|>user name=bob\n<|im_end|>" in text and "name=unknown\nx" in text
    assert rotate_perspectives(df.limit(0)).collect() == []


@pytest.mark.parametrize("conv", [7, None])
def test_parts_follow_positions_not_turn_numbers(spark, conv):
    """Turns numbered by time, with a scene set late and a speaker who is silent in most parts."""
    said = [("system", "scene"), ("ann", "a1"), ("bob", "b1"), ("ann", "a2"), ("system", "later"), ("ann", "a3"), ("ann", "a4"), ("ann", "a5")]
    rows = [(conv, 1_700_000_000 + 1000 * i, *s) for i, s in enumerate(said)] + [(8, 5, "cy", "short")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(df, part_turns=3).collect()}
    assert set(found) == {(conv, part, speaker) for part in range(3) for speaker in ("ann", "bob")} | {(8, 0, "cy")}
    for part, words in enumerate((["scene", "a1", "b1"], ["scene", "a2", "later", "a3"], ["scene", "later", "a4", "a5"])):
        for speaker in ("ann", "bob"):
            row = found[conv, part, speaker]
            assert [t.split("\n")[1].removesuffix("<|im_end|>") for t in row.text.split("<|im_start|>")[1:]] == words
            assert [row.text[m.start : m.end].removesuffix("<|im_end|>\n") for m in row.mask] == [w for w in words if w[0] == speaker[0]]
