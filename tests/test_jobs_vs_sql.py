"""Every batch job against an independent DuckDB statement of its result,
on the regular tables and on the odd copy (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from tickforge import jobs, mart_jobs
from tickforge.operators import audit_sql, bars_sql, enrich_sql, quality_sql, staging_sql

from .compare import assert_same

CASES = {
    "stage_ticks": (jobs.stage_ticks, staging_sql.STAGE_TICKS),
    "quarantine_invalid": (jobs.quarantine_invalid, staging_sql.QUARANTINE_INVALID_TICKS),
    "tick_preview": (jobs.tick_preview, staging_sql.TICK_PREVIEW),
    "hourly_bars": (jobs.hourly_bars, bars_sql.HOURLY_BARS),
    "hourly_open_close": (jobs.hourly_open_close, bars_sql.HOURLY_OPEN_CLOSE),
    "hourly_bars_all_history": (jobs.hourly_bars_all_history, bars_sql.HOURLY_BARS_BACKFILL),
    "daily_bars": (jobs.daily_bars, bars_sql.DAILY_BARS),
    "hour_over_hour_change": (jobs.hour_over_hour_change, bars_sql.HOUR_OVER_HOUR_CHANGE),
    "filled_hourly_bars": (jobs.filled_hourly_bars, bars_sql.FILLED_HOURLY_BARS),
    "missing_hours": (jobs.missing_hours, bars_sql.MISSING_HOURS),
    "daily_quality": (jobs.daily_quality, quality_sql.DAILY_QUALITY),
    "daily_quality_tuned": (jobs.daily_quality_tuned, quality_sql.DAILY_QUALITY_TUNED),
    "daily_quality_all_history": (jobs.daily_quality_all_history, quality_sql.DAILY_QUALITY_BACKFILL),
    "quality_status_summary": (jobs.quality_status_summary, quality_sql.QUALITY_STATUS_SUMMARY),
    "tick_gaps": (jobs.tick_gaps, quality_sql.TICK_GAPS),
    "tick_to_tick_moves": (jobs.tick_to_tick_moves, quality_sql.TICK_TO_TICK_MOVES),
    "coverage_sessions": (jobs.coverage_sessions, quality_sql.COVERAGE_SESSIONS),
    "large_move_ticks": (jobs.large_move_ticks, quality_sql.LARGE_MOVE_TICKS),
    "late_arrivals": (jobs.late_arrivals, quality_sql.LATE_ARRIVALS),
    "minutes_covered": (jobs.minutes_covered, quality_sql.MINUTES_COVERED),
    "duplicate_ticks": (jobs.duplicate_ticks, quality_sql.DUPLICATE_TICKS),
    "price_id_collisions": (jobs.price_id_collisions, quality_sql.PRICE_ID_COLLISIONS),
    "stale_symbols": (jobs.stale_symbols, quality_sql.STALE_SYMBOLS),
    "unknown_symbols": (jobs.unknown_symbols, quality_sql.UNKNOWN_SYMBOLS),
    "not_null_audit": (jobs.not_null_audit, audit_sql.NOT_NULL_AUDIT),
    "raw_null_profile": (jobs.raw_null_profile, audit_sql.RAW_NULL_PROFILE),
    "tick_sanity_violations": (jobs.tick_sanity_violations, audit_sql.TICK_SANITY_VIOLATIONS),
    "staging_reconciliation": (jobs.staging_reconciliation, audit_sql.STAGING_RECONCILIATION),
    "ingest_rate_by_minute": (jobs.ingest_rate_by_minute, audit_sql.INGEST_RATE_BY_MINUTE),
    "price_change": (jobs.price_change, enrich_sql.PRICE_CHANGE),
    "daily_bars_from_hourly": (jobs.daily_bars_from_hourly, bars_sql.DAILY_BARS),
    "busiest_symbols_daily": (jobs.busiest_symbols_daily, quality_sql.BUSIEST_SYMBOLS_DAILY),
    "exchange_index": (jobs.exchange_index, bars_sql.EXCHANGE_INDEX),
    "daily_activity_check": (jobs.daily_activity_check, quality_sql.DAILY_ACTIVITY_CHECK),
    "repair_symbols": (mart_jobs.repair_symbols, bars_sql.REPAIRED_SYMBOL_BARS),
    "hourly_return_correlation": (jobs.hourly_return_correlation, bars_sql.HOURLY_RETURN_CORRELATION),
    "quote_jump_check": (jobs.quote_jump_check, bars_sql.QUOTE_JUMPS),
    "late_tick_bar_corrections": (jobs.late_tick_bar_corrections, bars_sql.LATE_TICK_BAR_CORRECTIONS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
