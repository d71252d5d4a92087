"""Quality queries written as DuckDB SQL, for the standard reporting instant.

The daily report takes each tick's gap with ``lag`` over the symbol's whole
history in scope, then groups by day - the direct definition, against which
the bucketed Spark plan is checked.
"""

from tickforge.operators.bars_sql import AS_OF, LOOKBACK_START
from tickforge.operators.staging_sql import STAGED, r2, r4


def daily_quality_sql(
    where: str = f"WHERE recorded_at >= {LOOKBACK_START}",
    partial_from: int = 100,
    complete_from: int = 390,
    gap_minutes: float = 5,
    order: str = "ORDER BY date DESC, symbol",
    staged_cte: str = STAGED,
    as_of: str = AS_OF,
) -> str:
    """The daily quality report over ``staged_cte``'s ``staged`` rows."""
    gap_us = int(gap_minutes * 60_000_000)
    return f"""
WITH {staged_cte},
k AS (
  SELECT *, epoch_us(recorded_at)
            - epoch_us(lag(recorded_at) OVER (PARTITION BY symbol ORDER BY recorded_at)) AS gap_us
  FROM staged {where}
),
d AS (
  SELECT symbol, date_trunc('day', recorded_at) AS date,
         count(*) AS record_count, count(DISTINCT recorded_at) AS unique_timestamps,
         min(recorded_at) AS first_record, max(recorded_at) AS last_record,
         min(price) AS min_price, max(price) AS max_price, {r4('avg(price)')} AS avg_price,
         max(gap_us) AS max_gap_us,
         count(*) FILTER (WHERE abs(change_percent) > 10) AS large_moves
  FROM k GROUP BY 1, 2
)
SELECT symbol, date, record_count, unique_timestamps, first_record, last_record,
       min_price, max_price, avg_price,
       {r2('max_gap_us / 60000000')} AS max_gap_minutes,
       large_moves,
       CASE WHEN record_count < {partial_from} THEN 'LOW_VOLUME'
            WHEN record_count < {complete_from} THEN 'PARTIAL' ELSE 'COMPLETE' END
         AS completeness_status,
       CASE WHEN max_gap_us > {gap_us} THEN 'GAP_DETECTED' ELSE 'CONTINUOUS' END
         AS continuity_status,
       CASE WHEN large_moves > 0 THEN 'ANOMALY_DETECTED' ELSE 'NORMAL' END AS anomaly_status,
       CASE WHEN epoch_us({as_of}) - epoch_us(last_record) > 3600000000
            THEN 'STALE_DATA' ELSE 'FRESH' END AS freshness_status,
       {as_of} AS calculated_at
FROM d
{order}
"""


DAILY_QUALITY = daily_quality_sql()
DAILY_QUALITY_TUNED = daily_quality_sql(partial_from=60, complete_from=72, gap_minutes=100)
DAILY_QUALITY_BACKFILL = daily_quality_sql(where="", order="")

QUALITY_STATUS_SUMMARY = f"""
WITH r AS ({daily_quality_sql(order='')}),
c AS (
  SELECT date, 'completeness' AS "check", completeness_status AS label FROM r
  UNION ALL SELECT date, 'continuity', continuity_status FROM r
  UNION ALL SELECT date, 'anomaly', anomaly_status FROM r
  UNION ALL SELECT date, 'freshness', freshness_status FROM r
)
SELECT date, "check", label, count(*) AS symbols FROM c GROUP BY 1, 2, 3
"""

TICK_GAPS = f"""
WITH {STAGED},
k AS (SELECT * FROM staged WHERE recorded_at >= {LOOKBACK_START})
SELECT price_id, symbol, recorded_at, prev AS prev_recorded_at,
       (epoch_us(recorded_at) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM (SELECT *, lag(recorded_at) OVER (PARTITION BY symbol ORDER BY recorded_at) AS prev FROM k)
"""

TICK_TO_TICK_MOVES = f"""
WITH {STAGED},
p AS (
  SELECT price_id, symbol, recorded_at, price,
         lag(price) OVER (PARTITION BY symbol ORDER BY recorded_at, price, ingested_at) AS prev_price
  FROM staged
)
SELECT price_id, symbol, recorded_at, price, prev_price,
       {r4('(price - prev_price) * 100 / NULLIF(prev_price, 0)')} AS move_percent,
       coalesce(abs({r4('(price - prev_price) * 100 / NULLIF(prev_price, 0)')}) > 10, false) AS large
FROM p
"""

COVERAGE_SESSIONS = f"""
WITH {STAGED},
g AS (
  SELECT symbol, recorded_at,
         CASE WHEN lag(recorded_at) OVER w IS NULL
                OR epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER w) > 300000000
              THEN 1 ELSE 0 END AS start
  FROM staged WINDOW w AS (PARTITION BY symbol ORDER BY recorded_at)
),
n AS (
  SELECT *, sum(start) OVER (PARTITION BY symbol ORDER BY recorded_at, start DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT symbol, min(recorded_at) AS session_start, max(recorded_at) AS session_end,
       count(*) AS ticks,
       (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 60000000.0 AS minutes
FROM n GROUP BY symbol, session
"""

LARGE_MOVE_TICKS = f"""
WITH {STAGED}
SELECT price_id, symbol, recorded_at, price, prev_close, change_percent
FROM staged WHERE recorded_at >= {LOOKBACK_START} AND abs(change_percent) > 10
"""

LATE_ARRIVALS = f"""
WITH {STAGED},
k AS (SELECT *, epoch_us(ingested_at) - epoch_us(recorded_at) AS delay_us
      FROM staged WHERE recorded_at >= {LOOKBACK_START})
SELECT symbol, date_trunc('day', recorded_at) AS date, count(*) AS ticks,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_ticks,
       max(delay_us) / 1000000.0 AS max_delay_seconds,
       (count(*) FILTER (WHERE delay_us > 3600000000))::DOUBLE / count(*) AS late_share
FROM k GROUP BY 1, 2
"""

MINUTES_COVERED = f"""
WITH {STAGED},
m AS (SELECT symbol, date_trunc('minute', recorded_at) AS minute, count(*) AS n
      FROM staged GROUP BY 1, 2)
SELECT symbol, date_trunc('day', minute) AS date, count(*) AS minutes, sum(n)::BIGINT AS ticks,
       max(n) AS busiest_minute_ticks
FROM m GROUP BY 1, 2
"""

DUPLICATE_TICKS = f"""
WITH {STAGED},
g AS (
  SELECT symbol, recorded_at, any_value(price_id) AS price_id, count(*) AS copies,
         count(DISTINCT price) AS distinct_prices,
         count(DISTINCT (price_id, price, open_price, high, low, prev_close, price_change,
                         change_percent, volume, daily_range, volatility_pct)) AS contents
  FROM staged GROUP BY 1, 2
)
SELECT symbol, recorded_at, price_id, copies, distinct_prices, contents = 1 AS replay
FROM g WHERE copies >= 2
"""

PRICE_ID_COLLISIONS = f"""
WITH {STAGED}
SELECT price_id, count(*) AS rows,
       count(DISTINCT (symbol, recorded_at, price, volume, change_percent)) AS distinct_contents,
       count(DISTINCT symbol) AS symbols
FROM staged GROUP BY 1 HAVING count(*) >= 2
"""

STALE_SYMBOLS = f"""
WITH {STAGED},
l AS (SELECT symbol, max(recorded_at) AS last_record FROM staged
      WHERE recorded_at <= {AS_OF} GROUP BY 1)
SELECT i.symbol, l.last_record,
       CASE WHEN l.last_record IS NULL THEN 'SILENT'
            WHEN epoch_us({AS_OF}) - epoch_us(l.last_record) > 3600000000 THEN 'STALE_DATA'
            ELSE 'FRESH' END AS status
FROM instruments i LEFT JOIN l ON i.symbol = l.symbol
"""

UNKNOWN_SYMBOLS = f"""
WITH {STAGED}
SELECT symbol, count(*) AS ticks, min(recorded_at) AS first_record, max(recorded_at) AS last_record,
       upper(trim(symbol)) IN (SELECT symbol FROM instruments) AS normalized_match
FROM staged
WHERE symbol NOT IN (SELECT symbol FROM instruments)
GROUP BY symbol
"""

BUSIEST_SYMBOLS_DAILY = f"""
WITH {STAGED},
c AS (SELECT symbol, date_trunc('day', recorded_at) AS date, count(*) AS ticks FROM staged GROUP BY 1, 2),
r AS (
  SELECT date, row_number() OVER (PARTITION BY date ORDER BY ticks DESC, symbol) AS rank, symbol, ticks,
         ticks / sum(ticks) OVER (PARTITION BY date) AS share
  FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

DAILY_ACTIVITY_CHECK = f"""
WITH {STAGED},
c AS (SELECT symbol, date_trunc('day', recorded_at)::TIMESTAMP AS date, count(*) AS n FROM staged GROUP BY 1, 2),
d AS (
  SELECT symbol, unnest(generate_series(min(date), {AS_OF} - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS date
  FROM c GROUP BY symbol
),
f AS (SELECT symbol, date, coalesce(n, 0) AS ticks FROM d LEFT JOIN c USING (symbol, date)),
u AS (SELECT *, median(ticks) OVER (PARTITION BY symbol, isodow(date) > 5) AS usual_ticks FROM f),
v AS (SELECT *, (ticks - usual_ticks) / sqrt(greatest(usual_ticks, 1)) AS deviation FROM u)
SELECT *, CASE WHEN deviation < -3 THEN 'LOW' WHEN deviation > 3 THEN 'HIGH' ELSE 'USUAL' END AS status FROM v
"""
