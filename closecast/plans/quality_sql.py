"""DuckDB reference queries for the `quality` jobs."""

from closecast.plans.ingest_sql import DELIVERIES
from closecast.plans.shared_sql import (
    DAILY_CTE,
    CHANGE_FEED_CTE,
    FINITE_BAR_COLUMNS,
    STORED_BARS_CTE,
    indicator_ctes,
)

MONTHLY_PROFILE = """
WITH cells AS (
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS bar_month,
        unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
        unnest([open, high, low, close, volume]) AS value
    FROM daily_prices)
SELECT bar_month, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count, min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value, avg(value) FILTER (isfinite(value)) AS mean_value
FROM cells GROUP BY ALL"""

RULE_VIOLATIONS = f"""
WITH bars AS (SELECT row_id, name, date, {FINITE_BAR_COLUMNS} FROM daily_prices),
judged AS (
    SELECT row_id, name, date, unnest([
        CASE WHEN coalesce(name, '') = '' OR date IS NULL THEN 'missing_key' END,
        CASE WHEN open + high + low + close + volume IS NULL THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN high < low OR open > high OR close > high OR open < low OR close < low THEN 'outside_range' END,
        CASE WHEN date IS NOT NULL AND is_open IS NOT TRUE THEN 'closed_day' END]) AS rule
    FROM bars LEFT JOIN trading_calendar USING (date))
SELECT row_id, rule, name, date FROM judged WHERE rule IS NOT NULL"""

UNIQUE_BARS = f"""
WITH {STORED_BARS_CTE},
groups AS (
    SELECT name, date, sum(equal_rows)::BIGINT AS copies, count(*) > 1 AS is_conflict
    FROM (SELECT name, date, open, high, low, close, volume, count(*) AS equal_rows FROM daily GROUP BY ALL)
    GROUP BY ALL)
SELECT name, date, row_id, open, high, low, close, volume, copies, is_conflict
FROM stored JOIN groups USING (name, date)"""

CALENDAR_GAPS = f"""
WITH {DAILY_CTE},
open_days AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM trading_calendar WHERE is_open),
spans AS (SELECT name, min(date) AS since, max(date) AS until FROM daily GROUP BY name),
missing AS (
    SELECT name, date, day_no - row_number() OVER (PARTITION BY name ORDER BY date) AS run
    FROM (SELECT * FROM spans JOIN open_days ON date BETWEEN since AND until) ANTI JOIN daily USING (name, date))
SELECT name, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY name, run"""

FLAT_RUNS = f"""
WITH {DAILY_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY date, row_id)
        - row_number() OVER (PARTITION BY name, close ORDER BY date, row_id) AS run
    FROM daily)
SELECT first(row_id ORDER BY date, row_id) AS first_row_id, name, min(date) AS start_date, max(date) AS end_date,
    count(*) AS run_rows, close
FROM runs WHERE close IS NOT NULL GROUP BY name, close, run HAVING count(*) >= 15"""

JUMPS = f"""
WITH {DAILY_CTE},
neighbours AS (
    SELECT *, lag(close) OVER w AS previous_close, lead(close) OVER w AS next_close FROM daily WHERE close > 0
    WINDOW w AS (PARTITION BY name ORDER BY date, row_id))
SELECT row_id, name, date, previous_close, close, close / previous_close AS ratio,
    round(next_close / previous_close, 6) < 1.5 AND round(previous_close / next_close, 6) < 1.5 AS reverts
FROM neighbours WHERE round(close / previous_close, 6) >= 1.5 OR round(previous_close / close, 6) >= 1.5"""

COVERAGE = """
WITH days AS (SELECT DISTINCT name, date FROM daily_prices WHERE name IS NOT NULL)
SELECT coalesce(d.name, l.name) AS name,
    CASE WHEN l.name IS NULL THEN 'unlisted' WHEN d.name IS NULL THEN 'no_prices' ELSE 'matched' END AS status,
    count(date) AS bar_days, count(*) FILTER (date < listed_on) AS days_before_listing,
    count(*) FILTER (date > delisted_on) AS days_after_delisting
FROM days d FULL JOIN listings l ON d.name = l.name GROUP BY 1, 2"""

FIRST_VALID_BARS = f"""
WITH {STORED_BARS_CTE}, {CHANGE_FEED_CTE}, {DELIVERIES},
candidates AS (
    SELECT name, date, open, high, low, close, volume, 1 AS source FROM stored ANTI JOIN winners USING (name, date)
    UNION ALL
    SELECT name, date, open, high, low, close, volume, 1 FROM winners
    UNION ALL
    SELECT name, date, open, high, low, close, volume, 2 FROM loaded
    QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY file_id DESC, line_no DESC) = 1),
counted AS (SELECT *, count(*) OVER (PARTITION BY name, date) AS sources FROM candidates)
SELECT name, date, open, high, low, close, volume,
    CASE WHEN source = 1 THEN 'kept' WHEN sources = 2 THEN 'replaced' ELSE 'filled' END AS status
FROM counted ANTI JOIN (FROM winners WHERE kind = 'delete') USING (name, date) JOIN trading_calendar USING (date)
WHERE is_open AND name <> '' AND volume >= 0 AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
QUALIFY source = min(source) OVER (PARTITION BY name, date)"""

SPLIT_ADJUSTED_BARS = f"""
WITH {STORED_BARS_CTE},
neighbours AS (
    SELECT name, date, lag(close, 2) OVER w AS a, lag(close) OVER w AS b, close AS c, lead(close) OVER w AS d
    FROM stored WHERE close > 0 WINDOW w AS (PARTITION BY name ORDER BY date)),
steps AS (
    SELECT name, date, CASE
        WHEN round(a / c, 6) >= 1.5 AND round(a / d, 6) >= 1.5 AND round(b / c, 6) >= 1.5 AND round(b / d, 6) >= 1.5
        THEN floor(round(b / c, 6) + 0.5)
        WHEN round(c / a, 6) >= 1.5 AND round(d / a, 6) >= 1.5 AND round(c / b, 6) >= 1.5 AND round(d / b, 6) >= 1.5
        THEN 1 / floor(round(c / b, 6) + 0.5) END AS step
    FROM neighbours),
factors AS (
    SELECT *, coalesce(product(step) OVER later, 1) AS split_factor FROM stored LEFT JOIN steps USING (name, date)
    WINDOW later AS (PARTITION BY name ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
adjusted AS (
    SELECT name, date, split_factor, open / split_factor AS open, high / split_factor AS high,
        low / split_factor AS low, close / split_factor AS close, volume * split_factor AS volume
    FROM factors),
{indicator_ctes("adjusted", "date")}
SELECT name, date, split_factor, open, high, low, close, volume, sma20, rsi14 FROM indicators"""
