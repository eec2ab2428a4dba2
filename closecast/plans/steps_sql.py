"""DuckDB reference queries for the `steps` jobs that do not fit a model."""

from closecast.plans.drilldown import DEFAULT_TICKER
from closecast.plans.indicators_sql import GAINS_AND_LOSSES
from closecast.plans.ingest_sql import DELIVERIES, FILE_STATUSES
from closecast.plans.shared_sql import (
    DAILY_CTE,
    DAILY_INDICATORS_CTE,
    FINITE_BAR_COLUMNS,
    SAMPLES_CTE,
)
from closecast.plans.training_sql import LATEST_FEATURE_ROWS

_KEY_COLUMNS = "row_id, name, date"

PANEL = "SELECT * FROM daily_prices"
ORDERED_PANEL = (
    "SELECT * FROM daily_prices ORDER BY name NULLS LAST, date NULLS LAST, row_id"
)
REPLICATED_PANEL = " UNION ALL ".join([PANEL] * 10)
SINGLE_TICKER_ROWS = f"SELECT * FROM daily_prices WHERE name = '{DEFAULT_TICKER}'"
TICKERS = "SELECT DISTINCT name FROM daily_prices WHERE name IS NOT NULL ORDER BY name"
ROW_COUNTS_BY_TICKER = (
    "SELECT name, count(*) AS row_count FROM daily_prices GROUP BY name"
)
DATE_TIMESTAMP_CASTS = (
    "SELECT row_id, date::TIMESTAMP AS midnight, date FROM daily_prices"
)
EXPORTED_TICKS = (
    f"SELECT bar_id, ts, {FINITE_BAR_COLUMNS}, nullif(name, '') AS name FROM tick_bars"
)

HEADERS = f"""
WITH {DELIVERIES}
SELECT file_id, generate_subscripts(headers, 1)::INT AS column_no, unnest(headers) AS header FROM files"""
TICKER_COLUMN_HEADERS = f"WITH {DELIVERIES} SELECT file_id, name_at AS column_no, headers[name_at] AS header FROM files"
LINE_DATES = f"WITH {DELIVERIES} SELECT file_id, line_no, date FROM loaded"
ACCEPTED_LINE_DATES = f"""
SELECT * FROM ({LINE_DATES}) WHERE file_id IN (SELECT file_id FROM ({FILE_STATUSES}) WHERE status = 'accepted')"""

MOVING_AVERAGE = (
    f"WITH {DAILY_INDICATORS_CTE} SELECT {_KEY_COLUMNS}, sma20 FROM indicators"
)
STRICT_RSI = f"WITH {DAILY_INDICATORS_CTE} SELECT {_KEY_COLUMNS}, rsi14 FROM indicators"
ZERO_FILL_RSI = f"WITH {DAILY_INDICATORS_CTE} SELECT {_KEY_COLUMNS}, rsi_zero_fill AS rsi14 FROM indicators"
RSI_BY_VARIANT = f"""
SELECT *, 'strict' AS engine FROM ({STRICT_RSI}) UNION ALL SELECT *, 'zero_fill' FROM ({ZERO_FILL_RSI})"""
PRICE_DELTAS = f"SELECT {_KEY_COLUMNS}, delta FROM ({GAINS_AND_LOSSES})"
CLIPPED_GAIN_LOSS = f"SELECT {_KEY_COLUMNS}, gain, loss FROM ({GAINS_AND_LOSSES})"
ZERO_FILLED_GAIN_LOSS = (
    f"SELECT {_KEY_COLUMNS}, gain_filled, loss_filled FROM ({GAINS_AND_LOSSES})"
)
AVG_GAIN_LOSS = f"SELECT {_KEY_COLUMNS}, avg_gain, avg_loss FROM ({GAINS_AND_LOSSES})"
AVG_GAIN_LOSS_WITH_RSI = (
    f"SELECT * FROM ({AVG_GAIN_LOSS}) JOIN ({STRICT_RSI}) USING ({_KEY_COLUMNS})"
)

LABELS = f"WITH {DAILY_INDICATORS_CTE} SELECT {_KEY_COLUMNS}, close, target_next_close FROM indicators"
USABLE_ROWS = f"""
WITH {SAMPLES_CTE} SELECT {_KEY_COLUMNS}, open, high, low, close, volume, sma20, rsi14, target_next_close FROM usable"""
FEATURE_ARRAYS = (
    f"WITH {SAMPLES_CTE} SELECT {_KEY_COLUMNS}, features, target_next_close FROM usable"
)
ELIGIBLE_TICKERS = (
    f"WITH {SAMPLES_CTE} SELECT DISTINCT name, n AS usable_rows FROM samples"
)
SPLIT_ASSIGNMENTS = (
    f"WITH {SAMPLES_CTE} SELECT {_KEY_COLUMNS}, usable_no, is_train FROM samples"
)
FORECAST_ORIGINS = f"SELECT name, row_id, as_of_date FROM ({LATEST_FEATURE_ROWS})"

MOVING_MEDIAN = f"""
WITH {DAILY_CTE}
SELECT {_KEY_COLUMNS}, close, CASE WHEN count(close) OVER w = 20 THEN median(close) OVER w END AS median20
FROM daily WINDOW w AS (PARTITION BY name ORDER BY date, row_id ROWS 19 PRECEDING)"""
FIRST_AND_LAST_CLOSES = f"""
WITH {DAILY_CTE}
SELECT name, first(close ORDER BY date, row_id) AS first_close, last(close ORDER BY date, row_id) AS last_close
FROM daily WHERE close IS NOT NULL GROUP BY name"""
