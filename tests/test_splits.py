"""Tests for stock split detection and adjustment on synthetic closing prices."""

import pytest

from closecast.operators.series import BLOCK_ROWS_SETTING
from closecast.plans import quality, quality_sql
from tests import market
from tests.support import assert_matches_sql, session_settings

CLOSES = {
    "TWICE": [120.0] * 12 + [60.0] * 12 + [20.0] * 12,
    "BACK": [10.0, 10.0, 25.0, 25.0, 8.0, 8.0],
    "GAPS": [30.0, None, 30.0, 0.0, -1.0, 20.0, float("nan"), 20.0],
    "TYPO": [10.0, 10.0, 100.0, 10.0, 10.0],
    "EDGES": [90.0, 30.0, 30.0, 30.0, 10.0],
    "ALMOST": [30.0, 30.0, 20.0, 20.001],
}


@pytest.mark.parametrize("block_rows", [50_000, 5])
def test_detects_splits_and_adjusts_bars(spark, tmp_path, block_rows):
    bars = [
        dict(
            name=name,
            date=day,
            open=close,
            high=close,
            low=None,
            close=close,
            volume=100,
        )
        for name, closes in CLOSES.items()
        for day, close in zip(market.WEEKDAYS, closes)
    ]
    superseded = [bar | {"close": 1.0} for bar in bars[:3]]
    rows = [bar | {"row_id": row_id} for row_id, bar in enumerate(superseded + bars)]
    data_dir = market.write_market(tmp_path / "data", {"daily_prices": rows})
    with session_settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        panel = quality.split_adjusted_panel(spark, data_dir, str(tmp_path))

    assert sorted(spark.read.parquet(f"{tmp_path}/share_splits").collect()) == [
        ("BACK", market.WEEKDAYS[2], "reverse_split", 3),
        ("BACK", market.WEEKDAYS[4], "split", 3),
        ("GAPS", market.WEEKDAYS[5], "split", 2),
        ("TWICE", market.WEEKDAYS[12], "split", 2),
        ("TWICE", market.WEEKDAYS[24], "split", 3),
    ]
    two_splits_df = (
        panel.where("name = 'TWICE'")
        .select("split_factor", "close", "volume", "rsi14")
        .distinct()
    )
    assert sorted(two_splits_df.collect()) == [
        (1, 20, 100, None),
        (3, 20, 300, None),
        (6, 20, 600, None),
    ]
    assert_matches_sql(panel, data_dir, quality_sql.SPLIT_ADJUSTED_BARS)
