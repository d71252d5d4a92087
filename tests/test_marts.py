"""Table-writing jobs: refresh, backfills, incremental merges, compaction,
point-in-time reads and the approximate statistics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tickforge import jobs, mart_jobs, topic_jobs
from tickforge.operators import bars, bars_sql, quality, quality_sql
from tickforge.operators.staging import stage_ticks
from tickforge.plans import marts
from tickforge.sources import tables
from tickforge.sources.partitioned import read_partitioned
from tickforge.sources.snapshots import read_latest

from .compare import assert_same, rows_of_spark

AS_OF = "2026-03-30 00:00:00"


@pytest.mark.parametrize(
    "job, sql",
    [
        (mart_jobs.bars_touched_by_late_ticks, bars_sql.BARS_TOUCHED_BY_LATE_TICKS),
        (jobs.prices_as_of, bars_sql.PRICES_AS_OF),
        (jobs.symbol_time_range, bars_sql.SYMBOL_TIME_RANGE),
        (mart_jobs.hourly_bars_backfill, bars_sql.HOURLY_BARS_BACKFILL),
        (mart_jobs.daily_quality_backfill, quality_sql.DAILY_QUALITY_BACKFILL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_jobs_match_sql(spark, scale, job, sql):
    from .conftest import tables as tables_dir

    assert_same(job(spark, tables_dir(scale)), tables_dir(scale), sql)


def test_refresh_marts_writes_both_marts(spark, sf001, tmp_path):
    for as_of in ("2026-03-16 00:00:00", AS_OF):
        summary = {r["mart"]: r["row_count"] for r in mart_jobs.refresh_marts(spark, sf001, as_of, str(tmp_path)).collect()}
    for name, job in (("hourly_bars", jobs.hourly_bars), ("daily_quality", jobs.daily_quality)):
        assert rows_of_spark(read_latest(spark, str(tmp_path), name)) == rows_of_spark(job(spark, sf001))
    assert summary["hourly_bars"] == jobs.hourly_bars(spark, sf001).count()
    assert summary["daily_quality"] == jobs.daily_quality(spark, sf001).count()


def _union_raw(spark, tables_dir):
    return tables.read_raw_ticks(spark, tables_dir).unionByName(topic_jobs.backfill_raw_from_topic(spark, tables_dir))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_bars_equal_a_full_rebuild(spark, scale):
    from .conftest import tables as tables_dir

    d = tables_dir(scale)
    merged = mart_jobs.incremental_hourly_bars(spark, d)
    full = bars.hourly_bars_unordered(stage_ticks(_union_raw(spark, d)), AS_OF, None)
    assert rows_of_spark(merged.select(*full.columns)) == rows_of_spark(full)


def test_merges_are_idempotent(spark, odd):
    from tickforge.session import run_folder

    raw = tables.read_raw_ticks(spark, odd)
    new_raw = topic_jobs.backfill_raw_from_topic(spark, odd)
    for backfill, merge in (
        (marts.backfill_hourly_bars, marts.merge_bars),
        (marts.backfill_daily_quality, marts.merge_quality),
    ):
        table = f"{run_folder(spark, 'merge_test')}/t"
        backfill(raw, table, AS_OF)
        merge(table, raw, new_raw, AS_OF)
        once = rows_of_spark(read_partitioned(spark, table))
        merge(table, raw, new_raw, AS_OF)
        assert rows_of_spark(read_partitioned(spark, table)) == once


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_quality_equals_a_full_rebuild(spark, scale):
    from .conftest import tables as tables_dir

    d = tables_dir(scale)
    merged = mart_jobs.incremental_daily_quality(spark, d)
    full = quality.daily_quality(stage_ticks(_union_raw(spark, d)), AS_OF, None, ordered=False)
    assert rows_of_spark(merged.select(*full.columns)) == rows_of_spark(full)


def test_bars_after_ingest_equal_bars_over_both_tables(spark, sf001):
    got = mart_jobs.hourly_bars_after_ingest(spark, sf001)
    want = bars.hourly_bars(stage_ticks(_union_raw(spark, sf001)), AS_OF, "7 days")
    assert rows_of_spark(got.drop("calculated_at")) == rows_of_spark(want.drop("calculated_at"))


def test_compaction_keeps_every_row(spark, odd):
    compacted = mart_jobs.compact_raw_ticks(spark, odd)
    raw = tables.read_raw_ticks(spark, odd).withColumn("event_date", F.to_date("timestamp"))
    assert rows_of_spark(compacted) == rows_of_spark(raw)


def test_approx_distinct_is_within_bounds(spark, sf001):
    est = jobs.approx_daily_unique_timestamps(spark, sf001)
    exact = quality.daily_quality(jobs.stage_ticks(spark, sf001), AS_OF, None, ordered=False)
    j = est.join(exact.select("symbol", "date", "unique_timestamps"), ["symbol", "date"]).collect()
    assert len(j) == exact.count()
    for r in j:
        err = abs(r["unique_timestamps_est"] - r["unique_timestamps"])
        limit = 1 if r["unique_timestamps"] < 50 else 0.06 * r["unique_timestamps"]
        assert err <= limit
        assert 0 <= r["duplicate_share_est"] < 1


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_price_quantiles_are_within_rank_bounds(spark, sf001):
    got = {(r["symbol"], r["hour"]): r for r in jobs.approx_hourly_price_quantiles(spark, sf001).collect()}
    staged = bars.in_lookback(jobs.stage_ticks(spark, sf001), AS_OF, "7 days")
    groups = staged.groupBy("symbol", F.date_trunc("hour", "recorded_at").alias("hour")).agg(
        F.collect_list(F.col("price").cast("double")).alias("p")
    )
    for r in groups.collect():
        g = got[(r["symbol"], r["hour"])]
        assert g["ticks"] == len(r["p"])
        assert _rank_ok(r["p"], g["price_p50"], 0.5) and _rank_ok(r["p"], g["price_p95"], 0.95)


def test_approx_gap_percentiles_are_within_rank_bounds(spark, sf001):
    got = {(r["symbol"], r["date"]): r for r in jobs.approx_gap_percentiles(spark, sf001).collect()}
    gaps = jobs.tick_gaps(spark, sf001).filter(F.col("gap_seconds").isNotNull())
    groups = gaps.groupBy("symbol", F.date_trunc("day", "recorded_at").alias("date")).agg(
        F.collect_list("gap_seconds").alias("g")
    )
    rows = groups.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r["symbol"], r["date"])]
        assert g["gaps"] == len(r["g"]) and g["max_gap_seconds"] == max(r["g"])
        assert _rank_ok(r["g"], g["gap_p50"], 0.5) and _rank_ok(r["g"], g["gap_p99"], 0.99)


def test_time_range_reads_prune_the_event_date_layout(spark, odd):
    from tickforge.session import run_folder
    from tickforge.plans import marts as plan

    path = f"{run_folder(spark, 'layout_test')}/raw"
    raw = tables.read_raw_ticks(spark, odd)
    plan.compact_raw_ticks(raw, path)
    since, until = "2026-03-10 06:00:00", "2026-03-12 00:00:00"
    got = tables.read_raw_ticks_laid_out(spark, path, since, until)
    want = raw.filter((F.col("timestamp") >= F.lit(since).cast("timestamp")) & (F.col("timestamp") < F.lit(until).cast("timestamp")))
    assert rows_of_spark(got) == rows_of_spark(want)
    plan_text = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan_text


def test_merges_read_only_the_touched_days(spark, odd, tmp_path):
    import datetime as dt

    path = str(tmp_path / "raw")
    marts.compact_raw_ticks(tables.read_raw_ticks(spark, odd), path)
    days = [dt.date(2026, 3, d) for d in (9, 10, 12)]
    laid_out = read_partitioned(spark, path)
    found = tables.on_days(laid_out, days)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [event_date" in plan and "LessThan(timestamp" in plan
    want = laid_out.filter(F.to_date("timestamp").isin(days))
    assert rows_of_spark(found) == rows_of_spark(want) and tables.on_days(laid_out, []).count() == 0

    new = tables.read_raw_ticks(spark, odd).filter(F.to_date("timestamp") == days[1]).limit(5).withColumn("id", F.col("id") + 1)
    for backfill, merge, mart in (
        (marts.backfill_hourly_bars, marts.merge_bars, bars.hourly_bars_unordered),
        (marts.backfill_daily_quality, marts.merge_quality, lambda *a: quality.daily_quality(*a, ordered=False)),
    ):
        table = str(tmp_path / merge.__name__)
        backfill(laid_out, table, AS_OF)
        merge(table, laid_out, new, AS_OF)
        full = mart(stage_ticks(laid_out.select(*tables.RAW_COLUMNS).unionByName(new)), AS_OF, None)
        assert rows_of_spark(read_partitioned(spark, table).select(*full.columns)) == rows_of_spark(full)


def test_price_outliers_against_exact_medians(spark, sf001):
    got = {r["price_id"] + str(r["price"]) for r in jobs.price_outlier_ticks(spark, sf001).collect()}
    staged = jobs.stage_ticks(spark, sf001).withColumn("hour", F.date_trunc("hour", "recorded_at"))
    groups = staged.groupBy("symbol", "hour").agg(F.collect_list(F.struct("price_id", "price")).alias("t")).collect()
    want = set()
    for g in groups:
        prices = sorted(float(t["price"]) for t in g["t"])
        median = prices[max(1, math.ceil(0.5 * len(prices))) - 1]
        for t in g["t"]:
            if median and (float(t["price"]) / median > 5 or float(t["price"]) / median < 0.2):
                want.add(t["price_id"] + str(t["price"]))
    assert got == want and len(want) > 0
