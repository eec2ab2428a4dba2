"""DuckDB reference queries for the `indicators` jobs."""

from closecast.plans.ingest_sql import DELIVERIES
from closecast.plans.shared_sql import (
    DAILY_CTE,
    DAILY_INDICATORS_CTE,
    STORED_BARS_CTE,
    indicator_ctes,
    ohlcv_aggregates_sql,
    rsi_sql,
    sma_sql,
)

_BAR = "row_id, name, date, open, high, low, close, volume"
_WINDOW = "WINDOW w AS (PARTITION BY name ORDER BY date, row_id)"
_END_OF_DAY = f"""{DAILY_INDICATORS_CTE},
end_of_day AS (SELECT * FROM indicators QUALIFY row_id = max(row_id) OVER (PARTITION BY name, date))"""

STRICT_INDICATORS = (
    f"WITH {DAILY_INDICATORS_CTE} SELECT {_BAR}, sma20, rsi14 FROM indicators"
)

DELIVERED_INDICATORS = f"""
WITH {DELIVERIES},
delivered AS (
    SELECT *,
        [name_at] || [list_position(headers, h) FOR h IN ['date', 'open', 'high', 'low', 'close', 'volume']] AS used
    FROM loaded WHERE name IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY file_id DESC, line_no DESC) = 1),
{indicator_ctes("delivered", "date")}
SELECT name, date, file_id, open, high, low, close, volume, sma20, rsi14,
    [h FOR h, i IN headers IF NOT list_contains(used, i)] AS extra_headers,
    [f FOR f, i IN fields IF NOT list_contains(used, i)] AS extra_values
FROM indicators"""

ZERO_FILL_INDICATORS = f"WITH {DAILY_INDICATORS_CTE} SELECT {_BAR}, sma20, rsi_zero_fill AS rsi14 FROM indicators"

GAINS_AND_LOSSES = f"""
WITH {DAILY_INDICATORS_CTE},
moves AS (SELECT *, (abs(delta) + delta) / 2 AS gain, (abs(delta) - delta) / 2 AS loss FROM changes)
SELECT row_id, name, date, delta, gain, loss, coalesce(gain, 0) AS gain_filled, coalesce(loss, 0) AS loss_filled,
    CASE WHEN count(gain) OVER (w ROWS 13 PRECEDING) = 14 THEN avg(gain) OVER (w ROWS 13 PRECEDING) END AS avg_gain,
    CASE WHEN count(loss) OVER (w ROWS 13 PRECEDING) = 14 THEN avg(loss) OVER (w ROWS 13 PRECEDING) END AS avg_loss
FROM moves {_WINDOW}"""

RSI_MISMATCHES = f"""
WITH {DAILY_INDICATORS_CTE}
SELECT row_id, name, date, series_no, rsi_zero_fill, if(series_no = 14, 'warm_up', 'missing_close') AS cause
FROM indicators WHERE rsi14 IS NULL AND rsi_zero_fill IS NOT NULL"""

SWEPT_INDICATORS = f"""
WITH {DAILY_INDICATORS_CTE}
SELECT row_id, name, date, {sma_sql(10)} AS sma10, {sma_sql(20)} AS sma20, {sma_sql(50)} AS sma50, {sma_sql(200)} AS sma200,
    {rsi_sql(7)} AS rsi7, {rsi_sql(14)} AS rsi14, {rsi_sql(28)} AS rsi28
FROM changes {_WINDOW}"""

WEEKLY_BARS = f"""
WITH {STORED_BARS_CTE},
weeks AS (
    SELECT name, date_trunc('week', date)::DATE AS week_start, {ohlcv_aggregates_sql("date")}, count(*) AS bar_days
    FROM stored GROUP BY ALL),
{indicator_ctes("weeks", "week_start")}
SELECT name, week_start, open, high, low, close, volume, bar_days, sma20, rsi14 FROM indicators"""

SMOOTHED_RSI = f"""
WITH RECURSIVE {DAILY_CTE},
moves AS MATERIALIZED (
    SELECT row_id, name, row_number() OVER w - 1 AS step, greatest(close - lag(close) OVER w, 0) AS gain,
        greatest(lag(close) OVER w - close, 0) AS loss
    FROM daily WHERE close IS NOT NULL {_WINDOW}),
means AS (
    SELECT name, max(step) AS step, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves WHERE step BETWEEN 1 AND 14 GROUP BY name HAVING count(*) = 14
    UNION ALL
    SELECT moves.name, moves.step, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM means JOIN moves ON moves.name = means.name AND moves.step = means.step + 1)
SELECT row_id, name, date, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_smoothed
FROM daily LEFT JOIN moves USING (row_id, name) LEFT JOIN means USING (name, step)"""

EXPONENTIAL_MOVING_AVERAGE = f"""
WITH RECURSIVE {DAILY_CTE},
closes AS MATERIALIZED (
    SELECT row_id, name, close, row_number() OVER w AS step FROM daily WHERE close IS NOT NULL {_WINDOW}),
means AS (
    SELECT row_id, name, step, close AS ema20 FROM closes WHERE step = 1
    UNION ALL
    SELECT closes.row_id, closes.name, closes.step, ema20 + (close - ema20) * 2 / 21
    FROM means JOIN closes ON closes.name = means.name AND closes.step = means.step + 1)
SELECT row_id, name, date, close, ema20 FROM daily LEFT JOIN means USING (row_id, name)"""

DRAWDOWNS = f"""
WITH {DAILY_CTE},
peaks AS (
    SELECT *, max(close) OVER w AS peak, count(*) OVER (PARTITION BY name) AS rows_used
    FROM daily WHERE close > 0 {_WINDOW})
SELECT name, rows_used, 1 - close / peak AS max_drawdown, date AS trough_date, close AS trough_close,
    peak AS peak_close
FROM peaks WHERE rows_used >= 50
QUALIFY row_number() OVER (PARTITION BY name ORDER BY round(1 - close / peak, 9) DESC, date, row_id) = 1"""

CROSSOVERS = f"""
WITH {DAILY_INDICATORS_CTE},
sides AS (SELECT *, sign(round(close - sma20, 6)) AS side FROM indicators)
SELECT row_id, name, date, if(side > 0, 'up', 'down') AS direction, close, sma20
FROM sides WHERE side <> 0 {_WINDOW} QUALIFY side <> lag(side) OVER w"""

BREADTH = f"""
WITH {_END_OF_DAY}
SELECT date, count(*) AS tickers, count(sma20) AS with_sma, count(rsi14) AS with_rsi,
    count(*) FILTER (round(close - sma20, 6) > 0) AS above_sma, count(*) FILTER (round(rsi14, 6) > 70) AS overbought,
    count(*) FILTER (round(rsi14, 6) < 30) AS oversold, avg(rsi14) AS mean_rsi
FROM end_of_day GROUP BY date"""

RSI_LEADERS = f"""
WITH {_END_OF_DAY},
sides AS (
    SELECT *, unnest(['high', 'low']) AS side, unnest([-1, 1]) * round(rsi14, 6) AS level
    FROM end_of_day WHERE rsi14 IS NOT NULL)
SELECT date, side, (row_number() OVER (PARTITION BY date, side ORDER BY level, name))::INT AS place, name, rsi14
FROM sides QUALIFY place <= 10"""
