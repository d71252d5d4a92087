"""Ready-to-run jobs over a folder of tick tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the Parquet
tables ``raw_ticks``, ``quotes``, ``instruments``, ``tick_messages`` and
``wire_schemas``.  Reporting parameters are keyword arguments; when omitted
they come from the session setting ``tickforge.as_of`` (an ISO instant) or the
standard reporting instant below, so every run of a job is reproducible.
Jobs that write tables or checkpoints place them under the session's
``spark.checkpoint.dir``, one new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import activity, approx, audit, bars, exchanges, gaps, pointintime, quality
from tickforge.operators.enrich import with_price_change
from tickforge.operators.quality import QualityThresholds
from tickforge.operators.replays import drop_replays
from tickforge.operators.staging import quarantine_invalid_ticks, register_staged_view
from tickforge.session import use_utc
from tickforge.sources import tables

# Standard reporting instant: the close of the four-week tick sample
# (2026-03-02 to 2026-03-30 UTC) the report parameters are tuned on.
STANDARD_AS_OF = "2026-03-30 00:00:00"
LOOKBACK = "7 days"


def resolve_as_of(spark: SparkSession, as_of=None):
    """``as_of`` if given, else the ``tickforge.as_of`` setting, else the standard."""
    if as_of is not None:
        return as_of
    return spark.conf.get("tickforge.as_of", None) or STANDARD_AS_OF


def staged_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged view of the raw tick table (registered as ``stg_ticks``)."""
    use_utc(spark)
    return register_staged_view(tables.read_raw_ticks(spark, tables_dir))


# --- staging and audits -----------------------------------------------------------


def stage_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, standardized ticks: valid rows, renamed, rounded, keyed."""
    return staged_ticks(spark, tables_dir)


def quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows staging drops, with the reason."""
    use_utc(spark)
    return quarantine_invalid_ticks(tables.read_raw_ticks(spark, tables_dir))


def not_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning-only NULL audit of the raw table's required columns."""
    use_utc(spark)
    return audit.not_null_audit(tables.read_raw_ticks(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and non-finite counts for every raw column."""
    use_utc(spark)
    return audit.raw_null_profile(tables.read_raw_ticks(spark, tables_dir))


def tick_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ticks whose values contradict each other, one row per broken rule."""
    use_utc(spark)
    return audit.tick_sanity_violations(tables.read_raw_ticks(spark, tables_dir))


def staging_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, staged, quarantined and replay counts per event date."""
    use_utc(spark)
    return audit.staging_reconciliation(tables.read_raw_ticks(spark, tables_dir))


def ingest_rate_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks loaded per minute of load time."""
    use_utc(spark)
    return audit.ingest_rate_by_minute(tables.read_raw_ticks(spark, tables_dir))


def tick_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` raw ticks with the smallest ids, in id order (a top-k)."""
    use_utc(spark)
    return tables.read_raw_ticks(spark, tables_dir).orderBy("id").limit(n)


def drop_raw_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per (symbol, event time)."""
    use_utc(spark)
    return drop_replays(tables.read_raw_ticks(spark, tables_dir))


# --- bars -------------------------------------------------------------------------


def hourly_bars(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hourly OHLC bars over the last seven days."""
    staged = staged_ticks(spark, tables_dir)
    return bars.hourly_bars(staged, resolve_as_of(spark, as_of), LOOKBACK)


def hourly_open_close(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hourly open and close in the window form."""
    staged = staged_ticks(spark, tables_dir)
    return bars.hourly_open_close(staged, resolve_as_of(spark, as_of), LOOKBACK)


def hourly_bars_all_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hourly bars over the whole staged history (no lookback)."""
    staged = staged_ticks(spark, tables_dir)
    return bars.hourly_bars_unordered(staged, resolve_as_of(spark, as_of), None)


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLC bars over the whole staged history."""
    return bars.daily_bars(staged_ticks(spark, tables_dir))


def daily_bars_from_hourly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily bars rolled up from the full-history hourly bars (bars are
    mergeable, so the daily mart can be built from the bars table alone)."""
    staged = staged_ticks(spark, tables_dir)
    hourly = bars.hourly_bars_unordered(staged, resolve_as_of(spark, as_of), None)
    return bars.daily_bars_from_hourly(hourly)


def late_tick_bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars as emitted at hour close (one hour of lateness allowed) next to
    the final bars, for every bar a later tick changed."""
    return bars.late_tick_bar_corrections(staged_ticks(spark, tables_dir))


def hour_over_hour_change(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each hourly bar's close against the previous bar's close."""
    staged = staged_ticks(spark, tables_dir)
    hourly = bars.hourly_bars_unordered(staged, resolve_as_of(spark, as_of), LOOKBACK)
    return bars.hour_over_hour_change(hourly)


def hourly_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the hourly returns of every two symbols move together, over all history."""
    return bars.hourly_return_correlation(hourly_bars_all_history(spark, tables_dir))


def exchange_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An hourly, equally weighted price index of each exchange, over all history."""
    return exchanges.exchange_index(hourly_bars_all_history(spark, tables_dir), tables.read_instruments(spark, tables_dir))


def filled_hourly_bars(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hourly bars with empty hours filled from the previous close."""
    staged = staged_ticks(spark, tables_dir)
    hourly = bars.hourly_bars_unordered(staged, resolve_as_of(spark, as_of), LOOKBACK)
    return bars.filled_hourly_bars(hourly)


def missing_hours(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hours without ticks inside each symbol's active span."""
    staged = staged_ticks(spark, tables_dir)
    return bars.missing_hours(staged, resolve_as_of(spark, as_of), LOOKBACK)


# --- quality ----------------------------------------------------------------------


def daily_quality(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily quality report over the last seven days, default thresholds."""
    staged = staged_ticks(spark, tables_dir)
    return quality.daily_quality(staged, resolve_as_of(spark, as_of), LOOKBACK)


def daily_quality_tuned(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    thresholds: QualityThresholds = QualityThresholds(partial_from=60, complete_from=72, gap_minutes=100),
) -> DataFrame:
    """Daily quality report with caller-set thresholds.

    The defaults here suit a sparse feed: completeness from 60 and 72 ticks a
    day and gaps over 100 minutes.
    """
    staged = staged_ticks(spark, tables_dir)
    return quality.daily_quality(staged, resolve_as_of(spark, as_of), LOOKBACK, thresholds)


def daily_quality_all_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily quality report over the whole staged history."""
    staged = staged_ticks(spark, tables_dir)
    return quality.daily_quality(staged, resolve_as_of(spark, as_of), None, ordered=False)


def quality_status_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per day, symbols per status label of the daily quality report."""
    staged = staged_ticks(spark, tables_dir)
    report = quality.daily_quality(staged, resolve_as_of(spark, as_of), LOOKBACK, ordered=False)
    return quality.quality_status_summary(report)


def daily_activity_check(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each symbol's daily tick count against its own median, silent days included."""
    return activity.daily_activity(staged_ticks(spark, tables_dir), resolve_as_of(spark, as_of))


def busiest_symbols_daily(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per day, the ten symbols with the most staged ticks and their share."""
    return quality.busiest_symbols_daily(staged_ticks(spark, tables_dir), top)


def tick_gaps(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Time since each tick's predecessor over the lookback."""
    staged = staged_ticks(spark, tables_dir)
    return gaps.tick_gaps(bars.in_lookback(staged, resolve_as_of(spark, as_of), LOOKBACK))


def tick_to_tick_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent move of each tick against the same symbol's previous tick."""
    return gaps.tick_to_tick_moves(staged_ticks(spark, tables_dir))


def coverage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous coverage runs per symbol, broken at gaps over five minutes."""
    return gaps.coverage_sessions(staged_ticks(spark, tables_dir), "5 minutes")


def large_move_ticks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Ticks more than ten percent from the previous close, over the lookback."""
    staged = staged_ticks(spark, tables_dir)
    return quality.large_move_ticks(staged, resolve_as_of(spark, as_of), LOOKBACK)


def late_arrivals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Late-ingested ticks per symbol and day."""
    staged = staged_ticks(spark, tables_dir)
    return quality.late_arrivals(staged, resolve_as_of(spark, as_of), LOOKBACK)


def minutes_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct minutes with ticks per symbol and day."""
    return quality.minutes_covered(staged_ticks(spark, tables_dir))


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged ticks sharing a symbol and event time."""
    return quality.duplicate_ticks(staged_ticks(spark, tables_dir))


def price_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys held by more than one staged row."""
    return quality.price_id_collisions(staged_ticks(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each listed symbol's latest tick and feed status."""
    staged = staged_ticks(spark, tables_dir)
    instruments = tables.read_instruments(spark, tables_dir)
    return quality.stale_symbols(staged, instruments, resolve_as_of(spark, as_of))


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged symbols with no reference entry."""
    staged = staged_ticks(spark, tables_dir)
    return quality.unknown_symbols(staged, tables.read_instruments(spark, tables_dir))


# --- enrichment -------------------------------------------------------------------


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes with their reference previous close and the change from it."""
    use_utc(spark)
    quotes = tables.read_quotes(spark, tables_dir)
    return with_price_change(quotes, tables.read_instruments(spark, tables_dir))


# --- point-in-time reads ------------------------------------------------------------

# Standard instants of the point-in-time and range reads.
STANDARD_PRICES_AT = "2026-03-20 18:00:00"
STANDARD_RANGE = ("2026-03-16 13:00:00", "2026-03-16 16:00:00")


def prices_as_of(spark: SparkSession, tables_dir: str, at=STANDARD_PRICES_AT) -> DataFrame:
    """Each symbol's last staged price at ``at``."""
    return pointintime.prices_as_of(staged_ticks(spark, tables_dir), at)


def symbol_time_range(
    spark: SparkSession, tables_dir: str, symbol: str | None = None, start=STANDARD_RANGE[0], end=STANDARD_RANGE[1]
) -> DataFrame:
    """One symbol's ticks in ``[start, end)``; by default the busiest symbol."""
    staged = staged_ticks(spark, tables_dir)
    if symbol is None:
        symbol = pointintime.most_frequent_symbol(staged)
    return pointintime.symbol_time_range(staged, symbol, start, end)


def quote_jump_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending quotes against their symbol's last stored price; jumps of more than ten percent are flagged."""
    staged = staged_ticks(spark, tables_dir)
    return pointintime.quote_jumps(tables.read_quotes(spark, tables_dir), staged)


# --- approximate statistics -----------------------------------------------------------


def approx_daily_unique_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tick times per symbol and day."""
    return approx.approx_daily_unique_timestamps(staged_ticks(spark, tables_dir))


def approx_hourly_price_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Approximate median and 95th percentile price per symbol-hour."""
    staged = staged_ticks(spark, tables_dir)
    kept = bars.in_lookback(staged, resolve_as_of(spark, as_of), LOOKBACK)
    return approx.approx_hourly_price_quantiles(kept)


def approx_gap_percentiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Approximate median and 99th percentile gap per symbol and day."""
    return approx.approx_gap_percentiles(tick_gaps(spark, tables_dir, as_of))


def price_outlier_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks priced over five times above or below their symbol-hour median."""
    return approx.price_outlier_ticks(staged_ticks(spark, tables_dir))
