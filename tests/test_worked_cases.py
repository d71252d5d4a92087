"""Hand-built cases for staging, bars and the quality report: thresholds,
ties, NULLs, midnight, replays and out-of-window ticks.

All symbols, prices and times below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.bars import hourly_bars, hourly_open_close
from tickforge.operators.gaps import coverage_sessions, tick_gaps
from tickforge.operators.quality import QualityThresholds, daily_quality
from tickforge.operators.staging import quarantine_invalid_ticks, stage_ticks
from tickforge.sources.tables import RAW_TICKS

AS_OF = "2024-01-10 12:00:00"
UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_row(i, symbol="AAA", ts="2024-01-10 10:00:00", price=100.0, high=None, low=None, change_percent=None, volume=1):
    return (i, symbol, None if ts is None else t(ts), price, volume, None, change_percent, None, high, low, None, None)


def naive(v):
    return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def test_staging_rounds_and_derives(spark):
    rows = [
        raw_row(1, price=100.0, high=101.0, low=99.5),
        raw_row(2, price=1.00005, high=None, low=1.0),
        raw_row(3, price=10.0, high=10.00014, low=10.00006),
        raw_row(4, price=0.00004),
    ]
    staged = stage_ticks(spark.createDataFrame(rows, RAW_TICKS)).collect()
    got = sorted((r["price"], r["high"], r["low"], r["daily_range"], r["volatility_pct"]) for r in staged)
    D = Decimal
    assert got == sorted(
        [
            (D("100.0000"), D("101.0000"), D("99.5000"), D("1.5000"), D("1.5000")),
            (D("1.0001"), None, D("1.0000"), None, None),
            (D("10.0000"), D("10.0001"), D("10.0001"), D("0.0001"), D("0.0008")),
            (D("0.0000"), None, None, None, None),
        ]
    )


def test_staging_drops_invalid_rows_and_keeps_replays(spark):
    rows = [
        raw_row(1, price=0.0),
        raw_row(2, price=-1.0),
        raw_row(3, price=None),
        raw_row(4, price=float("nan")),
        raw_row(5, price=float("inf")),
        raw_row(6, price=1e14),
        raw_row(7, symbol=None),
        raw_row(8, ts=None),
        raw_row(9, price=5.0),
        raw_row(10, price=5.0),
        raw_row(11, symbol=" "),
    ]
    raw = spark.createDataFrame(rows, RAW_TICKS)
    staged = stage_ticks(raw).collect()
    assert len(staged) == 3
    assert len({r["price_id"] for r in staged if r["symbol"] == "AAA"}) == 1
    reasons = {r["id"]: r["reason"] for r in quarantine_invalid_ticks(raw).collect()}
    assert reasons == {
        1: "non_positive_price",
        2: "non_positive_price",
        3: "null_price",
        4: "non_finite_price",
        5: "non_finite_price",
        6: "price_out_of_range",
        7: "null_symbol",
        8: "null_timestamp",
    }


@pytest.mark.parametrize(
    "ts, key",
    [
        ("2024-01-10 10:00:00", "98c452a6cd328d837799a3fa559c7ce4"),
        ("2024-01-10 10:00:00.120", "fd909a52bd069bcb194e168e842b3414"),
    ],
)
def test_price_id_text(spark, ts, key):
    staged = stage_ticks(spark.createDataFrame([raw_row(1, ts=ts)], RAW_TICKS)).first()
    assert staged["price_id"] == key


STAGED = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("volume", T.LongType()),
        T.StructField("change_percent", T.DecimalType(18, 4)),
        T.StructField("volatility_pct", T.DecimalType(18, 4)),
    ]
)


def staged_rows(spark, rows):
    def d(x):
        return None if x is None else Decimal(str(x))

    return spark.createDataFrame(
        [(s, t(ts), d(p), v, d(c), d(vol)) for s, ts, p, v, c, vol in rows], STAGED
    )


def test_hourly_bars_worked_case(spark):
    rows = [
        ("AAA", "2024-01-10 10:00:00", 100, 10, 0.0001, 1.0),
        ("AAA", "2024-01-10 10:20:00", 105, 40, 0.0002, 2.5),
        ("AAA", "2024-01-10 10:40:00", 95, 20, None, None),
        ("AAA", "2024-01-10 10:59:59.999", 102, 30, None, None),
        ("AAA", "2024-01-10 11:00:00", 104, 5, 1.0, None),
        ("AAA", "2024-01-10 11:00:00", 103, 6, 2.0, None),
        ("BBB", "2024-01-10 10:00:00", 0, None, None, None),
        ("BBB", "2024-01-10 10:30:00", 1, None, None, None),
    ]
    got = [
        (r["symbol"], naive(r["hour"]).hour, r["hour_open"], r["hour_high"], r["hour_low"], r["hour_close"],
         r["volume"], r["avg_change_percent"], r["update_count"], r["max_volatility_pct"],
         r["hour_change"], r["hour_change_percent"])
        for r in hourly_bars(staged_rows(spark, rows), AS_OF).collect()
    ]
    D = Decimal
    assert got == [
        ("AAA", 11, D("103"), D("104"), D("103"), D("104"), 6, D("1.5"), 2, None, D("1"), D("0.9709")),
        ("AAA", 10, D("100"), D("105"), D("95"), D("102"), 40, D("0.0002"), 4, D("2.5"), D("2"), D("2")),
        ("BBB", 10, D("0"), D("1"), D("0"), D("1"), None, None, 2, None, D("1"), None),
    ]
    window_form = {(r["symbol"], naive(r["hour"]).hour): (r["hour_open"], r["hour_close"])
                   for r in hourly_open_close(staged_rows(spark, rows), AS_OF).collect()}
    assert window_form == {("AAA", 11): (D("103"), D("104")), ("AAA", 10): (D("100"), D("102")),
                           ("BBB", 10): (D("0"), D("1"))}


def quality_of(spark, rows, thresholds=QualityThresholds()):
    df = staged_rows(spark, [(s, ts, 1, 1, c, None) for s, ts, c in rows])
    return {
        (r["symbol"], naive(r["date"]).date().isoformat()): r
        for r in daily_quality(df, AS_OF, "7 days", thresholds).collect()
    }


def test_mean_price_is_rounded_once(spark):
    prices = [1.0001] * 100 + [1.0] * 101
    rows = [("AAA", "2024-01-10 10:00:00", p, 1, None, None) for p in prices]
    assert daily_quality(staged_rows(spark, rows), AS_OF, "7 days").first()["avg_price"] == Decimal("1.0000")


def test_gap_across_midnight(spark):
    q = quality_of(spark, [("AAA", "2024-01-09 23:58:00", None), ("AAA", "2024-01-10 00:04:00", None)])
    first, second = q[("AAA", "2024-01-09")], q[("AAA", "2024-01-10")]
    assert first["max_gap_minutes"] is None and first["continuity_status"] == "CONTINUOUS"
    assert second["max_gap_minutes"] == Decimal("6.00") and second["continuity_status"] == "GAP_DETECTED"
    assert first["freshness_status"] == second["freshness_status"] == "STALE_DATA"


def test_gap_thresholds_use_the_unrounded_gap(spark):
    exact = quality_of(spark, [("A", "2024-01-10 10:55:00", None), ("A", "2024-01-10 11:00:00", None)])
    row = exact[("A", "2024-01-10")]
    assert row["max_gap_minutes"] == Decimal("5.00") and row["continuity_status"] == "CONTINUOUS"
    assert row["freshness_status"] == "FRESH"
    over = quality_of(spark, [("B", "2024-01-10 10:54:59.899", None), ("B", "2024-01-10 10:59:59.999", None)])
    row = over[("B", "2024-01-10")]
    assert row["max_gap_minutes"] == Decimal("5.00") and row["continuity_status"] == "GAP_DETECTED"
    assert row["freshness_status"] == "STALE_DATA"


def test_duplicates_moves_lookback_and_future_ticks(spark):
    q = quality_of(
        spark,
        [
            ("D", "2024-01-10 11:30:00", None),
            ("D", "2024-01-10 11:30:00", None),
            ("M", "2024-01-10 09:00:00", 10),
            ("M", "2024-01-10 09:01:00", -10.0001),
            ("M", "2024-01-10 09:02:00", None),
            ("L", "2024-01-03 11:59:59.999", None),
            ("L", "2024-01-03 12:00:00", None),
            ("F", "2024-01-10 13:00:00", None),
        ],
    )
    d = q[("D", "2024-01-10")]
    assert (d["record_count"], d["unique_timestamps"], d["max_gap_minutes"]) == (2, 1, Decimal("0.00"))
    m = q[("M", "2024-01-10")]
    assert (m["large_moves"], m["anomaly_status"]) == (1, "ANOMALY_DETECTED")
    low = q[("L", "2024-01-03")]
    assert (low["record_count"], low["max_gap_minutes"]) == (1, None)
    assert q[("F", "2024-01-10")]["freshness_status"] == "FRESH"


@pytest.mark.parametrize("n, label", [(99, "LOW_VOLUME"), (100, "PARTIAL"), (389, "PARTIAL"), (390, "COMPLETE")])
def test_completeness_thresholds(spark, n, label):
    rows = [("C", (dt.datetime(2024, 1, 10, 1) + dt.timedelta(seconds=10 * i)).isoformat(), None) for i in range(n)]
    assert quality_of(spark, rows)[("C", "2024-01-10")]["completeness_status"] == label


def test_gaps_and_sessions_across_hour_buckets(spark):
    rows = [
        ("S", "2024-01-10 09:58:00", 1, 1, None, None),
        ("S", "2024-01-10 10:01:00", 1, 1, None, None),
        ("S", "2024-01-10 10:01:00", 2, 1, None, None),
        ("S", "2024-01-10 13:00:00", 1, 1, None, None),
        ("S", "2024-01-10 13:05:00", 1, 1, None, None),
        ("T", "2024-01-10 13:05:00", 1, 1, None, None),
    ]
    df = staged_rows(spark, rows).withColumn("price_id", F.lit("k"))
    gaps = sorted(
        (r["symbol"], naive(r["recorded_at"]).strftime("%H:%M"), r["gap_seconds"]) for r in tick_gaps(df).collect()
    )
    assert gaps == [
        ("S", "09:58", None),
        ("S", "10:01", 0.0),
        ("S", "10:01", 180.0),
        ("S", "13:00", 10740.0),
        ("S", "13:05", 300.0),
        ("T", "13:05", None),
    ]
    sessions = sorted(
        (r["symbol"], naive(r["session_start"]).strftime("%H:%M"), r["ticks"], r["minutes"])
        for r in coverage_sessions(df).collect()
    )
    assert sessions == [("S", "09:58", 3, 3.0), ("S", "13:00", 2, 5.0), ("T", "13:05", 1, 0.0)]


def test_quality_does_not_depend_on_the_window_bucket(spark):
    from tests.conftest import tables
    from tickforge import jobs

    staged = jobs.stage_ticks(spark, tables("odd"))
    by_hour = daily_quality(staged, "2026-03-30 00:00:00", None, ordered=False)
    by_minute = daily_quality(staged, "2026-03-30 00:00:00", None, ordered=False, bucket="minute")
    assert by_hour.exceptAll(by_minute).count() == 0 and by_minute.exceptAll(by_hour).count() == 0
