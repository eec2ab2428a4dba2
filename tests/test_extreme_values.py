"""Tests that extreme values in one ticker neither fail a job nor affect other tickers. All bars are synthetic."""

import numpy as np
import pytest

from closecast.plans import indicators, linear
from tests import market
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    """Return two data directories: one with only a normal ticker, and one that adds an extreme ticker.

    The extreme ticker's prices and volumes overflow when summed or squared.
    """
    rng = np.random.default_rng(1)
    normal_bars = market.generate_random_walk(rng, 120)
    extreme_bars = market.generate_random_walk(rng, 120)
    for index, close in {40: 1.7e308, 41: 1.7e308, 70: -1e200, 80: 1e-320}.items():
        extreme_bars[index] |= {"close": close, "volume": 2**63 - 1}
    return [
        market.write_market(
            tmp_path_factory.mktemp("extreme"),
            {"daily_prices": market.make_panel(series)},
        )
        for series in (
            {"SOUND": normal_bars},
            {"SOUND": normal_bars, "ABSURD": extreme_bars},
        )
    ]


@pytest.mark.parametrize(
    "job", [indicators.weekly_indicators, linear.robust_linear_fit]
)
def test_overflow_does_not_affect_other_tickers(spark, folders, job):
    baseline_rows, combined_rows = (
        records(job(spark, data_dir)) for data_dir in folders
    )
    assert {row["name"] for row in combined_rows} == {"SOUND", "ABSURD"}
    assert_same_rows(
        [row for row in combined_rows if row["name"] == "SOUND"], baseline_rows
    )
