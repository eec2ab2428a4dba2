"""DuckDB reference queries for the `training` jobs."""

from closecast.plans.shared_sql import SAMPLES_CTE

TRAINING_SET = f"""
WITH {SAMPLES_CTE} SELECT row_id, name, date, usable_no, features, target_next_close, is_train FROM samples"""

HISTORY_GATE_REPORT = f"""
WITH {SAMPLES_CTE}
SELECT name, series_rows, coalesce(n, 0) AS usable_rows, usable_rows >= 50 AS passes_batch,
    usable_rows >= 60 AS passes_drilldown, train_rows, first_test_date
FROM (SELECT name, count(*) AS series_rows FROM daily GROUP BY name)
LEFT JOIN (SELECT DISTINCT name, n FROM usable) USING (name)
LEFT JOIN (
    SELECT name, count(*) FILTER (is_train) AS train_rows, min(date) FILTER (NOT is_train) AS first_test_date
    FROM samples GROUP BY name) USING (name)"""

LATEST_FEATURE_ROWS = f"""
WITH {SAMPLES_CTE}
SELECT name, row_id, date AS as_of_date, open, high, low, close, volume, sma20, rsi14,
    series_rows - series_no AS rows_behind
FROM complete JOIN (SELECT name, count(*) AS series_rows FROM daily GROUP BY name) USING (name)
QUALIFY series_no = max(series_no) OVER (PARTITION BY name)"""

CORRELATIONS = f"""
WITH {SAMPLES_CTE},
cells AS (
    SELECT row_id, name, unnest(range(8)) AS place, unnest(features || [target_next_close]) AS value,
        unnest(['open', 'high', 'low', 'close', 'volume', 'sma20', 'rsi14', 'label']) AS variable
    FROM samples WHERE is_train)
SELECT a.name, a.variable AS variable_a, b.variable AS variable_b,
    CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) < 1e-9 THEN NULL
        WHEN abs(corr(a.value, b.value)) < 1e-9 THEN 0 ELSE corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place GROUP BY 1, 2, 3"""

LABELS_OUT_OF_RANGE = f"""
WITH {SAMPLES_CTE},
ranges AS (
    SELECT name, min(target_next_close) AS train_min, max(target_next_close) AS train_max
    FROM samples WHERE is_train GROUP BY name)
SELECT name, train_min, train_max, count(*) AS test_rows,
    count(*) FILTER (target_next_close < train_min) AS rows_below,
    count(*) FILTER (target_next_close > train_max) AS rows_above,
    avg(abs(target_next_close - least(greatest(target_next_close, train_min), train_max))) AS floor_mae
FROM samples JOIN ranges USING (name) WHERE NOT is_train GROUP BY ALL"""
