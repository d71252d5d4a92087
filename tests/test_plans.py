"""Physical plans: filters reach the scan, columns are pruned, marts stay in
the JVM (no Python stage), and the marts come back in their stated order."""

from __future__ import annotations

import pytest

from tickforge import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("job", [jobs.hourly_bars, jobs.daily_quality, jobs.tick_gaps, jobs.late_arrivals])
def test_lookback_reaches_the_scan_and_no_python_runs(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(timestamp), IsNotNull(price)" in plan
    assert "GreaterThanOrEqual(timestamp,2026-03-23" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_marts_read_only_the_columns_they_use(spark, sf001):
    plan = plan_text(jobs.daily_quality(spark, sf001))
    assert "ReadSchema: struct<symbol:string,timestamp:timestamp,price:double,change_percent:double>" in plan


def test_bars_and_report_come_back_newest_first(spark, sf001):
    bars = [(r["hour"], r["symbol"]) for r in jobs.hourly_bars(spark, sf001).select("hour", "symbol").collect()]
    assert bars == sorted(bars, key=lambda t: (-t[0].timestamp(), t[1]))
    report = [(r["date"], r["symbol"]) for r in jobs.daily_quality(spark, sf001).select("date", "symbol").collect()]
    assert report == sorted(report, key=lambda t: (-t[0].timestamp(), t[1]))
