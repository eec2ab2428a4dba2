"""DuckDB reference queries for the `storage` jobs that do not report measurements."""

from closecast.plans.shared_sql import FINITE_BAR_COLUMNS

EXPORTED_PANEL = f"SELECT row_id, date, {FINITE_BAR_COLUMNS}, nullif(name, '') AS name FROM daily_prices"

NUMBERED_PANEL = f"""
SELECT row_id, row_number() OVER (ORDER BY name NULLS LAST, date NULLS LAST, row_id) AS row_no, name, date,
    {FINITE_BAR_COLUMNS}
FROM daily_prices"""
