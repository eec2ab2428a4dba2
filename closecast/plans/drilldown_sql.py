"""DuckDB reference queries for the `drilldown` jobs that do not fit a model."""

from closecast.plans.drilldown import DEFAULT_TICKER
from closecast.plans.shared_sql import DAILY_INDICATORS_CTE

NUMBERED_TICKERS = """
SELECT name, row_number() OVER (ORDER BY name) AS ticker_no, count(*) AS row_count,
    count(DISTINCT date) AS bar_days, min(date) AS first_date, max(date) AS last_date
FROM daily_prices WHERE name IS NOT NULL GROUP BY name"""

TICKER_HISTORY = f"""
WITH {DAILY_INDICATORS_CTE}
SELECT row_id, name, date, open, high, low, close, volume, sma20, rsi14, target_next_close
FROM indicators WHERE name = '{DEFAULT_TICKER}'"""
