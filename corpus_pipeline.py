"""From raw documents to packed training sequences.

Five stages, each over everything the stage before it kept: drop documents
without a recognisable language, exact copies and near copies, mix the sources
to their target weights, and pack the result into sequences.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus")   # the folder that holds documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.llm.common import read_table, stored
from tickforge.llm.exact_dedup import drop_exact_duplicates
from tickforge.llm.language_id import keep_identified, train_languages
from tickforge.llm.mixing import mixed_documents
from tickforge.llm.ngram_join import drop_near_duplicates
from tickforge.llm.packing import pack_documents


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, learned from the labelled ones among them."""
    return keep_identified(docs, train_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a word 5-gram similarity of 0.75 or more."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet the sources' weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", with_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
