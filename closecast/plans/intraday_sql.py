"""DuckDB reference queries for the `intraday` jobs that return exact results and do not fit a model."""

from closecast.plans.shared_sql import (
    DAILY_INDICATORS_CTE,
    TICK_INDICATORS_CTE,
    TICKS_CTE,
    ohlcv_aggregates_sql,
)

DAILY_BARS = f"""
WITH {TICKS_CTE}
SELECT name, ts::DATE AS date, {ohlcv_aggregates_sql("ts, bar_id")}, count(*) AS bar_count FROM ticks GROUP BY ALL"""

INTRADAY_INDICATORS = f"WITH {TICK_INDICATORS_CTE} SELECT bar_id, name, ts, close, sma20, rsi14 FROM indicators"

PRIOR_DAY_INDICATORS = f"""
WITH {TICKS_CTE}, {DAILY_INDICATORS_CTE},
end_of_day AS (SELECT * FROM indicators QUALIFY row_id = max(row_id) OVER (PARTITION BY name, date))
SELECT bar_id, t.name, ts, d.date AS prior_date, d.close AS prior_close, sma20, rsi14
FROM ticks t ASOF LEFT JOIN end_of_day d ON t.name = d.name AND ts::DATE > d.date"""
