"""Helpers that the corpus operators share: words, storage, running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.session import run_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and a column
    derived from whole texts is computed once however often it is used.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def short_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands whole texts to Python a thousand rows at a time, so that they fit in a worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df


def row_key(id_col: str, text_col: str) -> Column:
    """What tells a row from others where ids may be null or name several texts: its id and a hash of its text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone.

    ``lower`` does exactly this to pure ASCII text, and much faster than
    ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def spread(n_rows: int) -> int:
    """A number of buckets that keeps both the rows of a bucket and the number of buckets near ``sqrt(n_rows)``."""
    return max(1, math.isqrt(max(n_rows, 0)))


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``keys``.

    Rows are ordered by ``bucket``, then ``order``.  ``bucket`` must be a
    non-null column that splits each key into bounded groups, so no task ever
    holds a whole key: groups are summed first, their totals run within the
    key, and each group then runs over its own rows.  ``keys`` must not be null.
    """
    group = [*keys, bucket]
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*group)
        .agg(F.sum(value).alias("_total"))
        .select(*group, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, group)
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_start")
    )
