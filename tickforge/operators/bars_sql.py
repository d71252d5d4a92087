"""Bar queries written as DuckDB SQL, for the standard reporting instant.

Each constant states what the bar job of the same name returns; the tests
compare the Spark jobs with them.  Open and close are ordered aggregates
(``first(price ORDER BY recorded_at, price)``) rather than packed keys, so
the SQL reads as the definition.
"""

from tickforge.operators.staging_sql import RAW_UTC, STAGED, STAGED_FROM_RAW, r4

AS_OF = "TIMESTAMP '2026-03-30 00:00:00'"
LOOKBACK_START = f"({AS_OF} - INTERVAL 7 DAY)"


def lookback_where(as_of: str = AS_OF) -> str:
    return f"WHERE recorded_at >= ({as_of} - INTERVAL 7 DAY)"


def _bars(bucket: str, where: str, staged_cte: str = STAGED, as_of: str = AS_OF) -> str:
    return f"""
WITH {staged_cte},
b AS (
  SELECT symbol, date_trunc('{bucket}', recorded_at) AS {bucket},
         first(price ORDER BY recorded_at, price) AS o,
         max(price) AS h, min(price) AS l,
         last(price ORDER BY recorded_at, price) AS c,
         max(volume) AS volume,
         {r4('avg(change_percent)')} AS avg_change_percent,
         count(*) AS update_count,
         max(volatility_pct) AS max_volatility_pct
  FROM staged {where}
  GROUP BY 1, 2
)
SELECT symbol, {bucket}, o AS {bucket}_open, h AS {bucket}_high, l AS {bucket}_low,
       c AS {bucket}_close, volume, avg_change_percent, update_count, max_volatility_pct,
       CAST(c - o AS DECIMAL(18,4)) AS {bucket}_change,
       {r4('(c - o) * 100 / NULLIF(o, 0)')} AS {bucket}_change_percent,
       {as_of} AS calculated_at
FROM b
"""


def hourly_bars_sql(staged_cte: str = STAGED, as_of: str = AS_OF) -> str:
    """Hourly bars over the 7-day lookback of ``staged_cte``'s ``staged``."""
    return _bars("hour", lookback_where(as_of), staged_cte, as_of) + "ORDER BY hour DESC, symbol"


HOURLY_BARS = hourly_bars_sql()

HOURLY_BARS_BACKFILL = _bars("hour", "")

HOURLY_OPEN_CLOSE = f"""
WITH {STAGED},
k AS (SELECT *, date_trunc('hour', recorded_at) AS hour FROM staged
      WHERE recorded_at >= {LOOKBACK_START})
SELECT DISTINCT symbol, hour,
  first_value(price) OVER w AS hour_open,
  last_value(price) OVER w AS hour_close
FROM k
WINDOW w AS (PARTITION BY symbol, hour ORDER BY recorded_at, price
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

DAILY_BARS = f"""
WITH {STAGED},
b AS (
  SELECT symbol, date_trunc('day', recorded_at) AS day,
         first(price ORDER BY recorded_at, price) AS o,
         max(price) AS h, min(price) AS l,
         last(price ORDER BY recorded_at, price) AS c,
         max(volume) AS volume, count(*) AS tick_count
  FROM staged GROUP BY 1, 2
)
SELECT symbol, day, o AS day_open, h AS day_high, l AS day_low, c AS day_close, volume,
       tick_count, CAST(c - o AS DECIMAL(18,4)) AS day_change,
       {r4('(c - o) * 100 / NULLIF(o, 0)')} AS day_change_percent
FROM b
"""

HOUR_OVER_HOUR_CHANGE = f"""
WITH {STAGED},
b AS (
  SELECT symbol, date_trunc('hour', recorded_at) AS hour,
         last(price ORDER BY recorded_at, price) AS hour_close
  FROM staged WHERE recorded_at >= {LOOKBACK_START} GROUP BY 1, 2
),
p AS (
  SELECT symbol, hour, hour_close,
         lag(hour) OVER (PARTITION BY symbol ORDER BY hour) AS prev_hour,
         lag(hour_close) OVER (PARTITION BY symbol ORDER BY hour) AS prev_close
  FROM b
)
SELECT symbol, hour, hour_close, prev_hour, prev_close,
       CAST(hour_close - prev_close AS DECIMAL(18,4)) AS close_change,
       {r4('(hour_close - prev_close) * 100 / NULLIF(prev_close, 0)')} AS close_change_percent
FROM p
"""

FILLED_HOURLY_BARS = f"""
WITH {STAGED},
b AS (
  SELECT symbol, date_trunc('hour', recorded_at) AS hour,
         first(price ORDER BY recorded_at, price) AS o,
         max(price) AS h, min(price) AS l,
         last(price ORDER BY recorded_at, price) AS c,
         max(volume) AS volume, count(*) AS n
  FROM staged WHERE recorded_at >= {LOOKBACK_START} GROUP BY 1, 2
),
span AS (SELECT symbol, min(hour) AS f, max(hour) AS t FROM b GROUP BY 1),
grid AS (
  SELECT symbol, unnest(generate_series(f, t, INTERVAL 1 HOUR)) AS hour FROM span
),
j AS (
  SELECT g.symbol, g.hour, b.o, b.h, b.l, b.c, b.volume, b.n,
         last_value(b.c IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.hour
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
  FROM grid g LEFT JOIN b ON g.symbol = b.symbol AND g.hour = b.hour
)
SELECT symbol, hour,
       coalesce(o, carried) AS hour_open, coalesce(h, carried) AS hour_high,
       coalesce(l, carried) AS hour_low, coalesce(c, carried) AS hour_close,
       volume, coalesce(n, 0) AS update_count, n IS NULL AS filled
FROM j
"""

MISSING_HOURS = f"""
WITH {STAGED},
h AS (SELECT DISTINCT symbol, date_trunc('hour', recorded_at) AS hour
      FROM staged WHERE recorded_at >= {LOOKBACK_START}),
span AS (SELECT symbol, min(hour) AS f, max(hour) AS t FROM h GROUP BY 1),
grid AS (SELECT symbol, unnest(generate_series(f, t, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT g.symbol, g.hour FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.symbol = g.symbol AND h.hour = g.hour)
"""

BARS_TOUCHED_BY_LATE_TICKS = f"""
WITH {STAGED},
t AS (SELECT *, date_trunc('hour', recorded_at) AS hour,
             ingested_at > date_trunc('hour', recorded_at) + INTERVAL 2 HOUR AS late
      FROM staged)
SELECT symbol, hour, count(*) AS update_count, count(*) FILTER (WHERE late) AS late_ticks,
       max(ingested_at) FILTER (WHERE late) AS last_ingested_at
FROM t GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0
"""

PRICES_AS_OF = f"""
WITH {STAGED},
u AS (SELECT * FROM staged WHERE recorded_at <= TIMESTAMP '2026-03-20 18:00:00'),
l AS (SELECT symbol, max(recorded_at) AS last_time FROM u GROUP BY 1)
SELECT l.symbol, l.last_time, max(u.price) AS price, count(*) AS ticks_at_last_time
FROM l JOIN u ON u.symbol = l.symbol AND u.recorded_at = l.last_time
GROUP BY 1, 2
"""

SYMBOL_TIME_RANGE = f"""
WITH {STAGED},
top AS (SELECT symbol FROM staged GROUP BY 1 ORDER BY count(*) DESC, symbol LIMIT 1)
SELECT price_id, symbol, recorded_at, price, volume, change_percent
FROM staged
WHERE symbol = (SELECT symbol FROM top)
  AND recorded_at >= TIMESTAMP '2026-03-16 13:00:00' AND recorded_at < TIMESTAMP '2026-03-16 16:00:00'
ORDER BY recorded_at, price
"""

LATE_TICK_BAR_CORRECTIONS = f"""
WITH {STAGED},
t AS (SELECT *, date_trunc('hour', recorded_at) AS hour,
             ingested_at IS NULL OR ingested_at <= date_trunc('hour', recorded_at) + INTERVAL 2 HOUR AS on_time
      FROM staged),
b AS (
  SELECT symbol, hour, count(*) AS update_count, count(*) FILTER (WHERE NOT on_time) AS late_ticks,
         first(price ORDER BY recorded_at, price) FILTER (WHERE on_time) AS open_at_close,
         first(price ORDER BY recorded_at, price) AS hour_open,
         max(price) FILTER (WHERE on_time) AS high_at_close, max(price) AS hour_high,
         min(price) FILTER (WHERE on_time) AS low_at_close, min(price) AS hour_low,
         last(price ORDER BY recorded_at, price) FILTER (WHERE on_time) AS close_at_close,
         last(price ORDER BY recorded_at, price) AS hour_close
  FROM t GROUP BY 1, 2
)
SELECT *, CAST(hour_close - close_at_close AS DECIMAL(18,4)) AS close_correction
FROM b WHERE late_ticks > 0
"""

HOURLY_RETURN_CORRELATION = f"""
WITH bars AS ({HOURLY_BARS_BACKFILL}),
r AS (
  SELECT b.symbol, b.hour, CAST(b.hour_close AS DOUBLE) / CAST(p.hour_close AS DOUBLE) - 1 AS r
  FROM bars b JOIN bars p ON p.symbol = b.symbol AND p.hour = b.hour - INTERVAL 1 HOUR
  WHERE p.hour_close <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 10
"""

QUOTE_JUMPS = f"""
WITH {STAGED},
q AS (SELECT row_number() OVER () AS n, symbol, "timestamp", {r4('price')} AS price FROM quotes),
l AS (
  SELECT n, max({{'t': s.recorded_at, 'p': s.price}}) AS last
  FROM q JOIN staged s ON s.symbol = q.symbol AND epoch_us(s.recorded_at) <= q."timestamp" * 1000
  GROUP BY n
),
m AS (
  SELECT q.*, last.t AS last_time, last.p AS last_price,
         {r4('(price - last.p) * 100 / NULLIF(last.p, 0)')} AS move_percent
  FROM q LEFT JOIN l USING (n)
)
SELECT symbol, "timestamp", price, last_time, last_price, move_percent,
       coalesce(abs(move_percent) > 10, false) AS jump
FROM m
"""

EXCHANGE_INDEX = f"""
WITH bars AS ({HOURLY_BARS_BACKFILL}),
members AS (SELECT exchange, symbol, prev_close FROM instruments WHERE prev_close > 0 AND isfinite(prev_close)),
levels AS (
  SELECT exchange, symbol, hour, hour_close::DOUBLE * 100 / prev_close AS level FROM bars JOIN members USING (symbol)
),
wanted AS (SELECT exchange, h.hour, symbol FROM (SELECT DISTINCT exchange, hour FROM levels) h JOIN members USING (exchange))
SELECT w.exchange, w.hour, count(*) AS members, count(*) FILTER (l.hour = w.hour) AS traded, avg(l.level) AS index_value
FROM wanted w ASOF JOIN levels l ON w.symbol = l.symbol AND w.hour >= l.hour
GROUP BY 1, 2
"""

# Hourly bars once symbols that are listed but for outer spaces and lower case are corrected.
REPAIRED_SYMBOL_BARS = _bars("hour", "", f"""
{RAW_UTC.replace("raw AS", "stored AS")},
raw AS (
  SELECT stored.* REPLACE (
    CASE WHEN stored.symbol NOT IN (SELECT symbol FROM instruments) THEN coalesce(i.symbol, stored.symbol) ELSE stored.symbol END AS symbol
  )
  FROM stored LEFT JOIN instruments i
    ON i.symbol = translate(trim(stored.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
),{STAGED_FROM_RAW}""")
