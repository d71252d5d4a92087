"""Staging written as DuckDB SQL over the raw tick table.

It states independently what :func:`tickforge.operators.staging.stage_ticks`
returns, and is the ``staged`` CTE the other reference queries build on.
Timestamps are converted to zone-less UTC first so that hour and day buckets
are UTC whatever the connection's time zone.
"""


def r4(expr: str) -> str:
    """Four-place rounding through ten places, halves away from zero."""
    return f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(28,10)), 4) AS DECIMAL(18,4))"


def r2(expr: str) -> str:
    """Two-place rounding through ten places, halves away from zero."""
    return f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(28,10)), 2) AS DECIMAL(18,2))"


RAW_UTC = """
raw AS (
  SELECT id, symbol, timezone('UTC', "timestamp") AS ts, price, volume, change,
         change_percent, open_price, high, low, prev_close,
         timezone('UTC', processed_at) AS processed_at
  FROM raw_ticks
)"""

VALID_RAW = (
    "symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL "
    "AND NOT isnan(price) AND price > 0 AND price < 1e14"
)

STAGED_FROM_RAW = f"""
staged AS (
  SELECT md5(symbol || '-' || CAST(ts AS VARCHAR) || '+00') AS price_id,
         symbol,
         ts AS recorded_at,
         processed_at AS ingested_at,
         {r4('price')} AS price,
         {r4('open_price')} AS open_price,
         {r4('high')} AS high,
         {r4('low')} AS low,
         {r4('prev_close')} AS prev_close,
         {r4('change')} AS price_change,
         {r4('change_percent')} AS change_percent,
         CAST(volume AS BIGINT) AS volume,
         {r4('high - low')} AS daily_range,
         {r4('(high - low) / price * 100')} AS volatility_pct
  FROM raw
  WHERE {VALID_RAW}
)"""

# Staged ticks of the raw tick table: a ``raw`` CTE, then ``staged``.
STAGED = f"{RAW_UTC},{STAGED_FROM_RAW}"

STAGE_TICKS = f"WITH {STAGED} SELECT * FROM staged"

QUARANTINE_INVALID_TICKS = f"""
WITH {RAW_UTC}
SELECT id, symbol, ts AS "timestamp", price, volume, change, change_percent, open_price,
       high, low, prev_close, processed_at,
       CASE WHEN symbol IS NULL THEN 'null_symbol'
            WHEN ts IS NULL THEN 'null_timestamp'
            WHEN price IS NULL THEN 'null_price'
            WHEN isnan(price) OR isinf(price) THEN 'non_finite_price'
            WHEN price <= 0 THEN 'non_positive_price'
            WHEN price >= 1e14 THEN 'price_out_of_range' END AS reason
FROM raw
WHERE NOT ({VALID_RAW})
"""

TICK_PREVIEW = f"""
WITH {RAW_UTC}
SELECT id, symbol, ts AS "timestamp", price, volume, change, change_percent, open_price,
       high, low, prev_close, processed_at
FROM raw ORDER BY id LIMIT 10
"""
