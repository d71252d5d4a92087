"""Fixtures for the corpus operators."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark: SparkSession):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def build(rows: list[tuple], partitions: int = 3) -> DataFrame:
        full = [(i, t, "en", s[0] if s else "web", len(t or "")) for i, t, *s in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)

    return build


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir}/documents.parquet')")
    return sorted(con.execute(sql).fetchall(), key=repr)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
