"""Find licence statements in documents and name their family.

A passage is classified by the word pairs it shares with the statements below.
The logistic regression is trained on these and on all ordinary lines of the
corpus, which form the class "unknown"; lines that share the same pairs are one
weighted example.  The probability a licence must reach is set so that hardly
any ordinary line would pass.  A prediction counts only
if the passage also holds most word pairs of one of the family's statements,
so only passages that do are classified.

A statement may be wrapped over several lines of a paragraph.  Each line is
therefore looked at alone and joined with the words that follow it, up to a
blank line.  Comment marks are no words, and a line of nothing else is blank.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.common import read_table, stored

# Statements by which texts declare their licence.
STATEMENTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy at apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# Sentences that share words with licences and are none.
ORDINARY = [
    "The version of the software was released under pressure in public.",
    "A driving license is granted free of charge to any person under the new terms.",
    "This work is subject to general conditions.",
    "The foundation published a copy of the source.",
]
FAMILIES = ["unknown", *STATEMENTS]
FEATURES = 1 << 14
# Ordinary lines weigh one each, but all together no more than this, so that a large corpus does not drown the statements.
ORDINARY_WEIGHT = 2000.0


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())


def _statements(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(f).alias("family"), F.lit(s).alias("statement")) for f, all_ in STATEMENTS.items() for s in all_]
    table = spark.range(1).select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    return table.withColumn("needed", F.array_distinct(_pairs(_words(F.col("statement")))))


def _held(pairs: Column) -> Column:
    """The part of a statement's word pairs that ``pairs`` holds."""
    return F.size(F.array_intersect(pairs, "needed")) / F.size("needed")


def _known(statements: DataFrame) -> Column:
    """Every word pair of the statements."""
    return F.array(*(F.lit(p) for p in sorted({p for r in statements.collect() for p in r.needed})))


def ordinary_lines(docs: DataFrame) -> DataFrame:
    """``held, lines``: how many lines of all texts hold just these of the statements' word pairs.

    Lines that hold half of a statement may state a licence and teach nothing about ordinary text.
    """
    statements = _statements(docs.sparkSession)
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    held = lines.select(F.array_intersect(_known(statements), _pairs(_words(F.col("line")))).alias("held"))
    # Written first, so that only different sets of pairs are compared with the statements, not every line.
    counted = stored(held.groupBy("held").agg(F.count("*").alias("lines")), "counted_lines")
    return counted.join(F.broadcast(statements), _held(F.col("held")) >= 0.5, "left_anti")


def _passages(docs: DataFrame, template_share: float) -> DataFrame:
    """``id, hash, number, paragraph, stated, share``: every line, alone or joined, that holds enough of a statement."""
    statements = _statements(docs.sparkSession)
    known = _known(statements)
    # A text whose lines hold a statement holds it as a whole too: this leaves few texts to look at line by line.
    some = docs.withColumn("some", F.array_intersect(_pairs(_words(F.col("text"))), known)).filter(F.size("some") > 0)
    statements = statements.withColumn("code", F.xxhash64("statement")).withColumn("length", F.size(_words(F.col("statement"))))
    able = some.join(F.broadcast(statements), _held(F.col("some")) >= template_share)
    able = stored(able.select("id", "text", "code", F.monotonically_increasing_id().alias("entry")), "licence_texts")

    lines = able.select("entry", "id", F.xxhash64("text").alias("hash"), "code", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    longest = max(r.length for r in statements.select("length").collect())
    following = Window.partitionBy("entry").orderBy("number").rowsBetween(1, longest)
    lines = lines.withColumn("below", F.collect_list("line").over(following)).drop("entry")
    named = statements.select("code", "needed", "length", F.col("family").alias("stated"))
    lines = lines.join(F.broadcast(named), "code").drop("code")
    below = F.slice("below", F.lit(1), F.col("length"))
    blank = F.array_position(F.transform(below, lambda x: x.rlike(r"[\p{L}\p{N}]")), False)
    below = F.when(blank > 0, F.slice(below, 1, (blank - 1).cast("int"))).otherwise(below)
    rest = F.slice(_words(F.array_join(below, " ")), 1, F.col("length"))
    lines = lines.select("id", "hash", "number", "stated", "needed", "line", F.array_join(rest, " ").alias("rest"))
    share = lambda text: _held(_pairs(_words(text)))
    joined = F.concat_ws(" ", "line", "rest")
    lines = lines.select("*", share(F.col("line")).alias("alone"), share(joined).alias("both"), share(F.col("rest")).alias("after"))
    # A statement that the following words hold just as well without this line begins further down.
    found = F.array(
        F.when(F.col("alone") >= template_share, F.struct(F.col("line").alias("paragraph"), F.col("alone").alias("share"))),
        F.when((F.col("both") >= template_share) & (F.col("both") > F.greatest("alone", "after")), F.struct(joined.alias("paragraph"), F.col("both").alias("share"))),
    )
    return lines.select("id", "hash", "number", "stated", F.explode(F.array_compact(found)).alias("p")).select("id", "hash", "number", "stated", "p.*")


def _features(df: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="held", outputCol="features").transform(df)


class LicenceClassifier:
    """A model and the probability from which its predictions count."""

    def __init__(self, ordinary: DataFrame, false_alarms: float = 0.001):
        """``ordinary``: what ``ordinary_lines`` finds."""
        spark = ordinary.sparkSession
        statements = _statements(spark)
        self.known = _known(statements)
        examples, lines = ordinary.agg(F.count("*"), F.sum("lines")).first()
        near = spark.range(1).select(F.explode(F.array(*map(F.lit, ORDINARY))).alias("paragraph"))
        near = near.select(F.array_intersect(self.known, _pairs(_words(F.col("paragraph")))).alias("held"))
        label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
        taught = statements.select(F.col("needed").alias("held"), label.cast("double").alias("label"), F.lit(20.0).alias("weight"))
        each = min(1.0, ORDINARY_WEIGHT / max(1, lines or 0))
        for unknown, weight in ((near, F.lit(20.0)), (ordinary, F.col("lines") * each)):
            taught = taught.union(unknown.select("held", F.lit(0.0), weight))
        trainer = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, weightCol="weight")
        self.model = trainer.fit(_features(taught.repartition(1 + examples // 100_000)))
        # Rounding bounds how many different values the percentile has to keep.
        heard = self._judge(ordinary).agg(F.percentile(F.round("probability", 5), 1 - false_alarms, F.col("lines"))).first()[0]
        self.least = max(0.5, heard or 0.0)

    def predict(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family``, the likeliest licence, and its ``probability``."""
        held = F.array_intersect(self.known, _pairs(_words(F.col("paragraph"))))
        return self._judge(paragraphs.withColumn("held", held)).drop("held")

    def _judge(self, held: DataFrame) -> DataFrame:
        scored = self.model.transform(_features(held))
        chances = F.slice(vector_to_array("probability"), 2, len(FAMILIES))
        best = F.array_max(F.zip_with(chances, F.array(*map(F.lit, FAMILIES[1:])), lambda p, f: F.struct(p.alias("probability"), f.alias("family"))))
        kept = scored.withColumn("best", best).drop("features", "rawPrediction", "probability", "prediction")
        return kept.select("*", "best.family", "best.probability").drop("best")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", template_share: float = 0.7) -> DataFrame:
    """One row per input row: ``id_col, licence, licences``.

    ``licences`` lists every confirmed statement with its ``paragraph`` (number,
    from 0, of the line where it begins), ``family``, ``probability`` and ``share`` of a known
    statement's word pairs; ``licence`` is the family of the last one, null if
    there is none.  The classifier learns ordinary text from every line of
    every document.  A null text has no licence.  Rows that repeat an id keep their own results.  Only the
    two named columns are read; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    classifier = LicenceClassifier(stored(ordinary_lines(docs), "ordinary_lines"))

    likely = classifier.predict(_passages(docs, template_share)).filter(F.col("probability") >= classifier.least)
    best = F.max(F.struct("share", "probability")).alias("best")
    found = likely.filter("family = stated").groupBy("id", "hash", "number", "family").agg(best)
    entry = F.struct(F.col("number").alias("paragraph"), "family", "best.probability", "best.share")
    per_doc = found.groupBy("id", "hash").agg(F.array_sort(F.collect_list(entry)).alias("licences"))
    named = docs.select("id", F.xxhash64("text").alias("hash")).alias("d").join(
        per_doc.alias("f"), F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.hash") == F.col("f.hash")), "left"
    )
    return named.select(
        F.col("d.id").alias(id_col), F.try_element_at("licences", F.lit(-1))["family"].alias("licence"), F.coalesce("licences", F.array()).alias("licences")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every document."""
    return find_licences(read_table(spark, tables_dir, "documents"))
