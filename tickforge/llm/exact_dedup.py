"""Exact duplicates by merging sorted runs of text digests in a tree.

Documents are dealt into ``runs`` by their id.  Each run first reduces its own
documents to one entry per distinct text; then neighbouring runs merge,
``fan_in`` at a time, until one run is left.  Every merge keeps, per text, the
surviving id and the number of documents.  A text held by a third of the
corpus therefore never meets in one task: each merge sees at most ``fan_in``
entries for it.  The decisions return to the documents down the same tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.common import ascii_lower, read_table, stored
from tickforge.operators.joins import small_side

# SHA-256 names a text; its length and a second, unrelated hash verify the match.
TEXT = ["digest", "length", "check"]


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", runs: int = 256, fan_in: int = 16
) -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Of equal texts the row with the ``keep`` ("smallest" or
    "largest") id stays.  Rows that repeat id and text count towards
    ``group_size`` and only one of them is kept; a null id stays only where no
    other id has the text.  Only the two named columns are read, so further
    columns never clash.  An empty table gives an empty result.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = stored(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("length"),
            F.xxhash64("text").alias("check"),
            F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"),
        ),
        "text_digests",
    )

    merged = rows.groupBy("run", *TEXT).agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    levels = []
    while runs > 1:
        merged = stored(merged.sortWithinPartitions("run", *TEXT), "digest_runs")
        levels.append(merged.select("run", *TEXT))
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *TEXT)
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )

    decided = merged.filter("group_size > 1")
    for level in reversed(levels):
        above = F.floor(F.col("run") / fan_in)
        decided = level.withColumn("below", F.col("run")).withColumn("run", above).join(decided, ["run", *TEXT])
        decided = decided.withColumn("run", F.col("below")).drop("below")

    same_row = Window.partitionBy("run", *TEXT, "id").orderBy("id")
    return (
        rows.join(decided, ["run", *TEXT], "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`exact_duplicates` keeps.  Rows with a null id stay."""
    # An id may name several texts, so a row is told by its id and text together.
    row = ["id", "digest"]
    found = exact_duplicates(docs, id_col, text_col, keep).filter("not kept")
    gone = stored(found.select(F.col(id_col).alias("id"), F.col("text_sha256").alias("digest"), "keep_id"), "exact_copies")
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    named = docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.struct("*").alias("doc"))
    left = named.join(small_side(gone.select(row).distinct()), row, "left_anti").select("doc.*")
    repeated = gone.filter("id = keep_id").select(row).distinct()
    if repeated.isEmpty():
        return left
    return left.union(named.join(small_side(repeated), row, "left_semi").dropDuplicates(row).select("doc.*"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")
