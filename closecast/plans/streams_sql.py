"""DuckDB reference queries for the `streams` jobs that do not fit a model, once all input has been processed."""

from closecast.plans.ingest_sql import DELIVERIES
from closecast.plans.shared_sql import (
    CHANGE_FEED_CTE,
    TICK_INDICATORS_CTE,
    TICKS_CTE,
    ohlcv_aggregates_sql,
)

LOAD_LOG = f"""
WITH {DELIVERIES}
SELECT file_id, files.accepted, count(*) FILTER (files.accepted AND fits) AS loaded_rows,
    count(line_no) - loaded_rows AS rejected_lines
FROM files LEFT JOIN cells USING (file_id) GROUP BY file_id, files.accepted"""

CURRENT_BARS = f"""
WITH {CHANGE_FEED_CTE}
SELECT name, date, update_id, sent_at, open, high, low, close, volume FROM winners WHERE kind = 'upsert'"""

FIVE_MINUTE_BARS = f"""
WITH {TICKS_CTE}
SELECT name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, {ohlcv_aggregates_sql("ts, bar_id")},
    count(*) AS bar_count
FROM ticks GROUP BY ALL"""

LATEST_INDICATORS = f"""
WITH {TICK_INDICATORS_CTE}
SELECT name, bar_id, ts, close, sma20, rsi14
FROM indicators QUALIFY series_no = max(series_no) OVER (PARTITION BY name)"""

RSI_ZONE_ENTRIES = f"""
WITH {TICK_INDICATORS_CTE},
zones AS (
    SELECT *, CASE WHEN round(rsi14, 6) > 70 THEN 'overbought' WHEN round(rsi14, 6) < 30 THEN 'oversold' END AS zone
    FROM indicators)
SELECT bar_id, name, ts, zone, rsi14 FROM zones
QUALIFY zone IS NOT NULL AND zone IS DISTINCT FROM lag(zone) OVER (PARTITION BY name ORDER BY series_no)"""
