"""Audits of the raw tick table: required values, value profiles, sanity rules
and layer reconciliation.  Each is a single aggregation (or a filter) over
one scan, so it costs one pass however wide the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.staging import is_valid_tick

REQUIRED_COLUMNS = ("symbol", "timestamp", "price")


def not_null_audit(raw: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Per audited column: NULL count and 'pass' or 'warn'.

    A warning is a result row, never an exception, so nothing downstream is
    stopped by it.  All columns are counted in one aggregate and unpivoted.
    """
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "failures")
    return long.select(
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("warn").alias("status"),
    )


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """NULL and non-finite counts of every raw column, plus the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        names.append(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            non_finite = F.count_if(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
        else:
            non_finite = F.lit(0).cast("long")
        aggs.append(non_finite.alias(f"{field.name}__non_finite"))
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"{n}__nulls").alias("nulls"),
            F.col(f"{n}__non_finite").alias("non_finite"),
            F.col("_rows").alias("rows"),
        )
        for n in names
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def tick_sanity_violations(raw: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """One row per (raw row, broken rule) for rows with a finite price.

    Rules: high below low, price above high or below low, change not equal
    to price minus previous close, percent change not matching.  A rule with
    a NULL operand is not broken.  One scan, rules exploded per row.
    """
    c = F.col
    expected_change = c("price") - c("prev_close")
    rules = [
        ("high_below_low", c("high") < c("low")),
        ("price_above_high", c("price") > c("high")),
        ("price_below_low", c("price") < c("low")),
        ("change_mismatch", F.abs(c("change") - expected_change) > tolerance),
        (
            "percent_mismatch",
            (c("prev_close") != 0)
            & (F.abs(c("change_percent") - expected_change / c("prev_close") * 100) > tolerance),
        ),
    ]
    finite = raw.filter(
        c("price").isNotNull() & ~F.isnan(c("price")) & (F.abs(c("price")) != F.lit(float("inf")))
    )
    flagged = finite.select(
        "id",
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
            lambda x: x.isNotNull(),
        ).alias("rules"),
    )
    return flagged.select("id", F.explode("rules").alias("rule"))


def staging_reconciliation(raw: DataFrame) -> DataFrame:
    """Raw, staged, quarantined and replay row counts per UTC event date.

    Replays are raw rows beyond the first among rows equal in every column
    but ``id`` and ``processed_at``: counted as (rows - distinct contents),
    with an aggregation per content first so no group is collected.
    """
    content = [c for c in raw.columns if c not in ("id", "processed_at")]
    valid = is_valid_tick(F.col("symbol"), F.col("timestamp"), F.col("price"))
    per_content = raw.groupBy(*content).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(valid).alias("staged")
    )
    out = per_content.groupBy(F.to_date(F.col("timestamp")).alias("date")).agg(
        F.sum("n").alias("raw_rows"),
        F.sum("staged").alias("staged_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("replay_rows"),
    )
    return out.select(
        "date",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("staged_rows").cast("long").alias("staged_rows"),
        (F.col("raw_rows") - F.col("staged_rows")).cast("long").alias("quarantined_rows"),
        F.col("replay_rows").cast("long").alias("replay_rows"),
    )


def ingest_rate_by_minute(raw: DataFrame) -> DataFrame:
    """Rows loaded per UTC minute of load time, with symbols and worst lag.

    Distinct symbols per minute use a two-level aggregation (per minute and
    symbol first) rather than a distinct aggregate over raw rows.
    """
    loaded = raw.filter(F.col("processed_at").isNotNull()).select(
        F.date_trunc("minute", F.col("processed_at")).alias("minute"),
        "symbol",
        (F.unix_micros("processed_at") - F.unix_micros("timestamp")).alias("lag_us"),
    )
    per_symbol = loaded.groupBy("minute", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.max("lag_us").alias("lag_us")
    )
    out = per_symbol.groupBy("minute").agg(
        F.sum("n").alias("rows"),
        F.count("symbol").alias("symbols"),
        F.max("lag_us").alias("lag_us"),
    )
    return out.select(
        "minute",
        F.col("rows").cast("long").alias("rows"),
        "symbols",
        (F.col("lag_us") / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )
