"""DuckDB reference queries for the `updates` jobs that do not fit a model."""

from closecast.plans.shared_sql import CHANGE_FEED_CTE, STORED_BARS_CTE, indicator_ctes

MERGED_PANEL = f"""
WITH {STORED_BARS_CTE}, {CHANGE_FEED_CTE}
SELECT name, date, open, high, low, close, volume, 'stored' AS origin
FROM stored ANTI JOIN winners USING (name, date)
UNION ALL
SELECT name, date, w.open, w.high, w.low, w.close, w.volume, if(row_id IS NULL, 'inserted', 'updated')
FROM winners w LEFT JOIN stored USING (name, date) WHERE kind = 'upsert'"""

BAR_VERSIONS = f"""
WITH {STORED_BARS_CTE}, {CHANGE_FEED_CTE},
versions AS (
    SELECT *, 'stored' AS kind FROM stored SEMI JOIN feed USING (name, date)
    UNION ALL BY NAME SELECT * FROM feed WHERE kind = 'upsert'
    UNION ALL BY NAME SELECT update_id, sent_at, kind, name, date FROM feed WHERE kind = 'delete')
SELECT name, date, row_number() OVER w AS version_no, kind, sent_at AS valid_from,
    lead(sent_at) OVER w AS valid_to, open, high, low, close, volume
FROM versions WINDOW w AS (PARTITION BY name, date ORDER BY sent_at NULLS FIRST, update_id)"""

MERGED_INDICATORS = f"""
WITH merged AS ({MERGED_PANEL}), {indicator_ctes("merged", "date")}
SELECT name, date, close, sma20, rsi14 FROM indicators"""
