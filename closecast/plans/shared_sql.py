"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

Each query defines a job's expected output in plain SQL, with the input tables registered as views. The tests
compare each job with its reference query; the jobs themselves never run these queries.
"""

FINITE_BAR_COLUMNS = """
    CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close, volume
"""


def sma_sql(window_size: int) -> str:
    """Return the SQL expression for the simple moving average over the named window `w`."""
    frame = f"(w ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count(close) OVER {frame} = {window_size} THEN avg(close) OVER {frame} END"


def rsi_sql(window_size: int, delta: str = "delta") -> str:
    """Return the SQL expression for the RSI over the named window `w`."""
    frame = f"(w ROWS {window_size - 1} PRECEDING)"
    return f"""CASE WHEN count({delta}) OVER {frame} = {window_size}
        THEN 100 * sum(greatest({delta}, 0)) OVER {frame} / nullif(sum(abs({delta})) OVER {frame}, 0) END"""


def indicator_ctes(source_table: str, order_by: str) -> str:
    """Return the `changes` and `indicators` CTEs for a table of per-ticker time series."""
    window = f"WINDOW w AS (PARTITION BY name ORDER BY {order_by})"
    return f"""
    changes AS (
        SELECT *, close - lag(close) OVER w AS delta, lead(close) OVER w AS target_next_close,
            row_number() OVER w AS series_no
        FROM {source_table} {window}),
    indicators AS (
        SELECT *, {sma_sql(20)} AS sma20, {rsi_sql(14)} AS rsi14, {rsi_sql(14, "coalesce(delta, 0)")} AS rsi_zero_fill
        FROM changes {window})"""


def ohlcv_aggregates_sql(order_by: str) -> str:
    """Return the aggregate expressions that roll up multiple bars into one OHLCV bar."""
    return f"""
    first(open ORDER BY {order_by}) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY {order_by}) FILTER (close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume"""


DAILY_CTE = f"""daily AS (
    SELECT row_id, name, date, {FINITE_BAR_COLUMNS} FROM daily_prices WHERE name IS NOT NULL AND date IS NOT NULL)"""

DAILY_INDICATORS_CTE = f"{DAILY_CTE}, {indicator_ctes('daily', 'date, row_id')}"

STORED_BARS_CTE = f"""{DAILY_CTE},
stored AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY row_id DESC) = 1)"""

SAMPLES_CTE = f"""{DAILY_INDICATORS_CTE},
complete AS (
    SELECT *, [open, high, low, close, volume, sma20, rsi14] AS features FROM indicators
    WHERE open + high + low + close + volume + sma20 + rsi14 IS NOT NULL),
usable AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY series_no) AS usable_no,
        count(*) OVER (PARTITION BY name) AS n
    FROM complete WHERE target_next_close IS NOT NULL),
samples AS (SELECT *, usable_no <= n * 4 // 5 AS is_train FROM usable WHERE n >= 50)"""

TICKS_CTE = f"""ticks AS (
    SELECT DISTINCT bar_id, name, ts, {FINITE_BAR_COLUMNS} FROM tick_bars WHERE name IS NOT NULL AND ts IS NOT NULL)"""

TICK_INDICATORS_CTE = f"{TICKS_CTE}, {indicator_ctes('ticks', 'ts, bar_id')}"

CHANGE_FEED_CTE = f"""feed AS (
    SELECT DISTINCT update_id, sent_at, kind, name, date, {FINITE_BAR_COLUMNS} FROM bar_updates
    WHERE kind IN ('upsert', 'delete') AND name IS NOT NULL AND date IS NOT NULL),
winners AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY sent_at DESC, update_id DESC) = 1)"""
