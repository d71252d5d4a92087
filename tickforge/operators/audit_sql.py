"""Raw-table audits written as DuckDB SQL."""

from tickforge.operators.staging_sql import RAW_UTC, VALID_RAW

NOT_NULL_AUDIT = """
WITH c AS (
  SELECT count(*) FILTER (WHERE symbol IS NULL) AS symbol,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS ts,
         count(*) FILTER (WHERE price IS NULL) AS price
  FROM raw_ticks
),
u AS (
  SELECT 'symbol' AS column_name, symbol AS failures FROM c
  UNION ALL SELECT 'timestamp', ts FROM c
  UNION ALL SELECT 'price', price FROM c
)
SELECT column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM u
"""

_DOUBLE_COLUMNS = ("price", "change", "change_percent", "open_price", "high", "low", "prev_close")
_ALL_COLUMNS = (
    "id", "symbol", "timestamp", "price", "volume", "change", "change_percent",
    "open_price", "high", "low", "prev_close", "processed_at",
)


def _profile_row(col: str) -> str:
    non_finite = (
        f'count(*) FILTER (WHERE isnan("{col}") OR isinf("{col}"))' if col in _DOUBLE_COLUMNS else "0"
    )
    return (
        f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE \"{col}\" IS NULL) AS nulls, "
        f"CAST({non_finite} AS BIGINT) AS non_finite, count(*) AS rows FROM raw_ticks"
    )


RAW_NULL_PROFILE = "\nUNION ALL\n".join(_profile_row(c) for c in _ALL_COLUMNS)

TICK_SANITY_VIOLATIONS = """
WITH f AS (SELECT * FROM raw_ticks WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price))
SELECT id, 'high_below_low' AS rule FROM f WHERE high < low
UNION ALL SELECT id, 'price_above_high' FROM f WHERE price > high
UNION ALL SELECT id, 'price_below_low' FROM f WHERE price < low
UNION ALL SELECT id, 'change_mismatch' FROM f WHERE abs(change - (price - prev_close)) > 0.0001
UNION ALL SELECT id, 'percent_mismatch' FROM f
  WHERE prev_close <> 0 AND abs(change_percent - (price - prev_close) / prev_close * 100) > 0.0001
"""

STAGING_RECONCILIATION = f"""
WITH {RAW_UTC},
t AS (
  SELECT CAST(ts AS DATE) AS date, ({VALID_RAW}) IS TRUE AS staged,
         row_number() OVER (PARTITION BY symbol, ts, price, volume, change, change_percent,
                            open_price, high, low, prev_close ORDER BY id) AS copy
  FROM raw
)
SELECT date, count(*) AS raw_rows, count(*) FILTER (WHERE staged) AS staged_rows,
       count(*) FILTER (WHERE NOT staged) AS quarantined_rows,
       count(*) FILTER (WHERE copy > 1) AS replay_rows
FROM t GROUP BY 1
"""

INGEST_RATE_BY_MINUTE = f"""
WITH {RAW_UTC}
SELECT date_trunc('minute', processed_at) AS minute, count(*) AS rows,
       count(DISTINCT symbol) AS symbols,
       max(epoch_us(processed_at) - epoch_us(ts)) / 1000000.0 AS max_lag_seconds
FROM raw WHERE processed_at IS NOT NULL GROUP BY 1
"""
