"""Quote enrichment written as DuckDB SQL."""

PRICE_CHANGE = """
SELECT q.symbol, q."timestamp", q.price, q.volume,
       CAST(round(TRY_CAST(q.price - i.prev_close AS DECIMAL(38,10)), 4) AS DOUBLE) AS change,
       CAST(round(TRY_CAST((q.price - i.prev_close) / NULLIF(i.prev_close, 0) * 100 AS DECIMAL(38,10)), 4)
            AS DOUBLE) AS change_percent,
       q.open, q.high, q.low, i.prev_close
FROM quotes q JOIN instruments i ON q.symbol = i.symbol
"""
