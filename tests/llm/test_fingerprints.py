"""Fingerprints against exact similarities of the shingle sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickforge.llm.fingerprints import containment, fingerprint_texts, likeness, merged

from .test_ngram_join import shingles


def test_estimates_are_near_the_exact_values(spark):
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    rows = []
    for n in (3, 20, 60, 300, 3000, 20_000):
        for part in (0.1, 0.5, 0.9, 1.0):
            a = words(n)
            rows.append((" ".join(a), " ".join(a[: int(n * part)] + words(n // 10))))
    df = spark.createDataFrame(rows, "x string, y string").withColumn("i", F.monotonically_increasing_id())
    prints = fingerprint_texts(df.withColumn("a", F.col("x")).withColumn("b", F.col("y")), {"a": "fa", "b": "fb"})
    got = prints.select("x", "y", likeness("fa", "fb").alias("near"), containment("fa", "fb").alias("within")).collect()
    for r in got:
        s, t = shingles(r.x), shingles(r.y)
        room = 0.25 if max(len(s), len(t)) > 64 else 1e-9
        assert abs(r.near - len(s & t) / len(s | t)) <= room and abs(r.within - len(s & t) / len(s)) <= room


def test_a_passage_is_found_inside_a_long_text(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    df = spark.createDataFrame([(" ".join(f"w{i}" for i in range(9000, 9800)), long, "other words that are not in it at all")], "a string, b string, c string")
    row = fingerprint_texts(df, {c: f"f{c}" for c in "abc"})
    both = row.withColumn("fm", merged("fa", "fc"))
    assert tuple(both.select(containment("fa", "fb"), containment("fc", "fb"), containment("fa", "fm")).first()) == (1, 0, 1)


def test_null_blank_and_equal_texts(spark):
    df = spark.createDataFrame([(None, ""), ("A b", "a  B"), (" ", "x")], "a string, b string")
    rows = fingerprint_texts(df, {"a": "fa", "b": "fb"}).withColumn("near", likeness("fa", "fb")).collect()
    assert sorted((r.fa == r.fb, r.near) for r in rows) == [(False, 0), (True, 1), (True, 1)]
    assert fingerprint_texts(df.limit(0), {"a": "fa", "b": "fb"}).collect() == []
