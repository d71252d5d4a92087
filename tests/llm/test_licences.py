"""Licence families against the statements that the documents hold."""

from __future__ import annotations

import duckdb
import pytest

from tickforge.llm.licences import document_licences, find_licences, ordinary_lines

PLANTED = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{folder}/documents.parquet')").fetchall())
    want = {i: {f for s, f in PLANTED.items() if s in (t or "")} for i, t in texts.items()}
    rows = document_licences(spark, folder).collect()
    assert {r.doc_id: {x.family for x in r.licences} for r in rows} == want and len(rows) == len(want)


def test_wording_and_near_misses(documents):
    """Made-up lines around licence statements."""
    texts = [
        "Some text.\nThis file: released under the MIT license (see COPYING).",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "Released under the bridge, the public version of the software had no license.",
        None,
        "",
        "first\nLicensed under CC BY 4.0.\nReleased under the MIT License.",
    ]
    rows = {r.doc_id: r for r in find_licences(documents(list(enumerate(texts)))).collect()}
    assert [rows[i].licence for i in range(6)] == ["MIT", "BSD", None, None, None, "MIT"]
    assert [(x.paragraph, x.family) for x in rows[5].licences] == [(1, "CC-BY"), (2, "MIT")]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_notices_wrapped_over_several_lines(documents):
    """The usual notices, plain and in comments, in made-up files."""
    comment = lambda text, mark: "\n".join(f"{mark} {line}" for line in text.split("\n"))
    texts = [
        MIT,
        GPL,
        f"/*\n * A small tool.\n *\n{comment(MIT, ' *')}\n */\nint main;",
        f"{comment(GPL, '#')}\n#\nimport os",
        "A tool.\nReleased under\nthe MIT\nLicense.",
        "A tool that was released under the\n\nMIT License plates are made here.",
    ]
    rows = {r.doc_id: r for r in find_licences(documents(list(enumerate(texts)))).collect()}
    assert [[(x.paragraph, x.family) for x in rows[i].licences] for i in range(6)] == [[(0, "MIT")], [(0, "GPL")], [(3, "MIT")], [(0, "GPL")], [(1, "MIT")], []]


def test_an_empty_table(documents):
    assert find_licences(documents([])).collect() == []


def test_a_text_of_very_many_lines(documents):
    """Made-up log lines around one notice."""
    lines = ["nothing happened at all"] * 200_000
    lines[150_000:150_000] = MIT.split("\n")
    row = find_licences(documents([(1, "\n".join(lines)), (2, "plain")])).filter("doc_id = 1").first()
    assert row.licence == "MIT" and [x.paragraph for x in row.licences] == [150_000]


def test_every_line_teaches_ordinary_text(documents):
    """Made-up lines: those that state a licence are left out, all others count, however many there are."""
    rows = [(i, f"line {i}\nbeneath the terms of the deal\n") for i in range(6000)] + [(6000, "Released under the MIT License."), (6001, None)]
    found = {tuple(r.held): r.lines for r in ordinary_lines(documents(rows)).collect()}
    assert found == {(): 12000, ("of the", "terms of", "the terms"): 6000}
