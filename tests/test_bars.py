"""Tests for deduplicating bars by ticker and date."""

from closecast.operators import bars
from closecast.plans import quality_sql
from closecast.sources.tables import read_table
from tests.support import assert_matches_sql, get_physical_plan


def test_deduplication_bounds_rows_per_task(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(bars, "GROUPED_ROWS_PER_TASK", 200)
    prices = read_table(spark, awkward_dir, "daily_prices")
    deduplicated_df = bars.deduplicate(prices)
    _, pre_shuffle_plan = get_physical_plan(deduplicated_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert (
        deduplicated_df.rdd.getNumPartitions() >= bars.clean_bars(prices).count() / 200
    )


def test_long_series_deduplication_matches_sql(spark, awkward_dir, small_blocks):
    deduplicated_df = bars.deduplicate(read_table(spark, awkward_dir, "daily_prices"))
    assert_matches_sql(deduplicated_df, awkward_dir, quality_sql.UNIQUE_BARS)
