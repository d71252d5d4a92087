"""Samples in a text file of the Prometheus exposition format."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources import commits

LINE = r'(?s)^(\w+)\{\w+="(.*)"\} (\S+)$'


def _escape(label: Column) -> Column:
    return F.replace(F.replace(F.replace(label, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit('"'), F.lit('\\"'))


def _unescape(label: Column) -> Column:
    # Between two escaped backslashes, each backslash starts another escape.
    part = lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit('\\"'), F.lit('"'))
    return F.array_join(F.transform(F.split(label, r"\\\\"), part), "\\")


def write_metrics(samples: DataFrame, metrics: dict[str, tuple[str, str]], path: str) -> None:
    """Replace the file at ``path`` by one with all ``samples`` (``metric, label, value``).

    ``metrics`` gives each metric's label name and help text; all are gauges.
    The file is written elsewhere and takes its name in one step, so readers
    never see half of it.  One task writes it, a sample at a time.
    """
    spark = samples.sparkSession
    about = [(m, f"# HELP {m} {text}\n# TYPE {m} gauge") for m, (_, text) in metrics.items()]
    names = F.create_map(*(F.lit(x) for m, (label, _) in metrics.items() for x in (m, label)))
    line = F.concat("metric", F.lit("{"), names[F.col("metric")], F.lit('="'), _escape(F.col("label")), F.lit('"} '), F.col("value").cast("string"))
    lines = spark.createDataFrame(about, "metric string, line string").withColumn("place", F.lit(0))
    lines = lines.unionByName(samples.select("metric", line.alias("line"), F.lit(1).alias("place")))

    new = f"{path}.{uuid.uuid4().hex}"
    lines.repartition(1).sortWithinPartitions("metric", "place", "line").select("line").write.option("lineSep", "\n").text(new)
    fs, folder, jvm = commits._fs(spark, new)
    (part,) = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(part, fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), how)
    fs.delete(folder, True)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The samples of such a file: ``metric, label, value``."""
    lines = spark.read.option("lineSep", "\n").text(path).filter(~F.col("value").startswith("#"))
    field = lambda i: F.regexp_extract("value", LINE, i)
    return lines.select(field(1).alias("metric"), _unescape(field(2)).alias("label"), field(3).cast("double").alias("value"))
