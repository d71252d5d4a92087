"""Repairs of conversations against a search through all edits; all chat turns are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tickforge.llm import dialogue_repair
from tickforge.llm.dialogue_repair import cheapest_edits, find_repairs, repair_digests, repaired_turns


def all_edits(turns: str, insert: int) -> tuple[int, str]:
    """The cheapest edits, found by trying all with up to three insertions."""
    found = []

    def edit(i, inserted, roles, cost, audit):
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
        else:
            edit(i + 1, inserted, roles, cost + 2, audit + "D")
            if turns[i] != "x":
                fault = 5 * turns[i].isupper()
                edit(i + 1, inserted, roles + turns[i].lower(), cost + fault, audit + "K")
                for role in "ua":
                    edit(i + 1, inserted, roles + role, cost + fault + 1, audit + "R")
        if inserted < 3:
            for role in "ua":
                edit(i, inserted + 1, roles + role, cost + insert, audit + "I")

    edit(0, 0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("insert", [5, 1])
@pytest.mark.parametrize("run", [1, 2, 6])
def test_cheapest_edits(monkeypatch, insert, run):
    monkeypatch.setattr(dialogue_repair, "INSERT", insert)
    monkeypatch.setattr(dialogue_repair, "RUN", run)
    dialogue_repair._run.cache_clear()
    draw = random.Random(run)
    for _ in range(60):
        turns = "".join(draw.choices("suauauaUAox", k=draw.randint(0, 4)))
        assert cheapest_edits(turns) == all_edits(turns, insert), turns
    dialogue_repair._run.cache_clear()


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "user", "Hello!"), (1, 3, "user", "Hi there."), (1, 5, "assistant", "cut off"), (1, 6, None, None),
        (2, 0, "system", "Be kind."), (2, None, "tool", "x."), (None, 0, "user", "Lost."),
    ]
    df = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(4)
    found = find_repairs(df).cache()
    summary = {r.conv_id: r for r in found.collect()}
    assert {k: getattr(summary[1], k) for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3
    }
    assert (summary[1].cost, summary[1].audit) == (7, "KRDDD") and (summary[2].cost, summary[2].audit) == (2, "RR")
    turns = sorted(tuple(r) for r in repaired_turns(df, found).collect())
    assert turns == [
        (1, 0, "user", "Hi there.", "K"), (1, 1, "assistant", "Hello!", "R"),
        (2, 0, "user", "x.", "R"), (2, 1, "assistant", "Be kind.", "R"),
    ]


def test_a_long_conversation_and_an_empty_table(spark):
    n = 60_000
    chat = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    row = repair_digests(chat).first()
    assert (row.cost, row.audit, row.gaps) == (0, "K" * n, 0)
    assert repair_digests(chat.limit(0)).collect() == []
