"""Single-task and distributed training produce the same forest for a series."""

from dataclasses import replace

import numpy as np
import pytest

from closecast.models import forest_store, trees, trunks
from closecast.models.backtest import predict
from closecast.models.forest import ForestModel
from closecast.operators.series import BLOCK_ROWS_SETTING
from closecast.plans.inputs import load_forest_samples
from closecast.settings import BATCH, LABEL_COLUMN
from closecast.sources import workspace
from closecast.sources.files import read_parquet, create_small_dataframe
from tests import market
from tests.support import assert_same_rows, records, session_settings

SETTINGS = replace(BATCH, trees=10)


def make_volume_driven_bars(length: int) -> list[dict]:
    """Generate bars whose next close depends on volume. Volumes have ties, and about 25% of labels are identical."""
    rng = np.random.default_rng(5)
    volumes = rng.integers(200, size=length)
    closes = np.roll(
        np.where(volumes < 50, 50.0, volumes + 20 + rng.normal(0, 3, length)).round(2),
        1,
    )
    bars = market.bars_of(closes.tolist())
    return [
        bar | {"volume": int(volume), "high": bar["high"] + rng.random()}
        for bar, volume in zip(bars, volumes)
    ]


@pytest.fixture
def small_strata_and_branches(monkeypatch):
    monkeypatch.setattr(trees, "STRATUM_ROWS", 700)
    monkeypatch.setattr(trunks, "MIN_BRANCH_DRAWS", 1)


@pytest.mark.usefixtures("small_strata_and_branches")
def test_block_size_changes_plan_but_not_trees(spark, tmp_path):
    bars = enumerate(make_volume_driven_bars(2500))
    rows = [
        bar | dict(row_id=n, name="LONG", date=market.WEEKDAYS[n // 10])
        for n, bar in bars
    ]
    data_dir = market.write_market(tmp_path, {"daily_prices": rows})

    def train_and_score(block_rows: int) -> tuple[set[str], list]:
        with session_settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
            samples = load_forest_samples(spark, data_dir, SETTINGS)
            path = f"{tmp_path}/forests-{block_rows}"
            forest_store.write_forests(samples, path)
            forests = read_parquet(spark, path, forest_store.FOREST_SCHEMA)
            scoring_df = samples.series.rows.select(
                "row_id", "name", "usable_no", *SETTINGS.features
            )
            result_dfs = [
                forest_store.compute_tree_stats(forests),
                forest_store.compute_feature_importances(forests, SETTINGS.features),
                forest_store.score_forests(spark, path, scoring_df, SETTINGS.features),
                predict(
                    samples, [ForestModel((3, 10), 42, ("few", "all"))]
                ).rows.select("row_id", "few", "all"),
            ]
            return {row.node for row in forests.select("node").collect()} - {
                None
            }, list(map(records, result_dfs))

    (single_task_nodes, single_task), (distributed_nodes, distributed) = (
        train_and_score(50_000),
        train_and_score(300),
    )
    assert not single_task_nodes and max(map(len, distributed_nodes)) >= 3
    for actual, expected in zip(distributed, single_task):
        assert_same_rows(actual, expected, 1e-12)
    assert {row["feature"]: row["importance"] for row in distributed[1]}[
        "volume"
    ] > 0.95


@pytest.mark.usefixtures("small_strata_and_branches")
def test_long_series_votes_are_aggregated_per_row_and_forest_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest_store, "SLICE_ROWS", 100)
    bars = enumerate(make_volume_driven_bars(500))
    rows = [
        bar | dict(row_id=n, name="LONG", date=market.WEEKDAYS[n // 10])
        for n, bar in bars
    ]
    with session_settings(spark, {BLOCK_ROWS_SETTING: 300}):
        samples = load_forest_samples(
            spark, market.write_market(tmp_path, {"daily_prices": rows}), SETTINGS
        )
        forests = workspace.stage(forest_store.train_forests(samples), "forests")
    scoring_df = workspace.stage(samples.series.rows, "wanted")
    with_unmatched_df = scoring_df.union(
        scoring_df.replace("LONG", "NO FOREST", "name")
    )
    votes_df = forest_store.aggregate_subtree_votes(
        with_unmatched_df, ["row_id"], forests, SETTINGS.features, [3]
    )
    expected = [
        (row.row_id, *tree_range)
        for row in scoring_df.collect()
        for tree_range in [(3, 3), (10, 7)]
    ]
    assert sorted(
        votes_df.select("row_id", "last_tree_no", "votes").collect()
    ) == sorted(expected)


def make_training_matrices(spark, series: dict[str, np.ndarray]):
    """Build a training DataFrame from per-ticker matrices of two features and a label."""
    rows = [
        (name, len(matrix), n, *row)
        for name, matrix in series.items()
        for n, row in enumerate(matrix.tolist(), 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"name string, train_rows long, usable_no long, x double, y double, {LABEL_COLUMN} double",
    )


def test_scratch_space_does_not_scale_with_tree_count_times_depth(
    spark, tmp_path, monkeypatch
):
    x, y = np.random.default_rng(0).random((2, 20_000))
    train_df = make_training_matrices(spark, {"LONG": np.column_stack([x, y, x + y])})

    def measure_scratch_bytes(tree_count: int) -> int:
        monkeypatch.setattr(
            workspace, "shared_folder", lambda _: f"{tmp_path}/{tree_count}"
        )
        with session_settings(spark, {BLOCK_ROWS_SETTING: 4000}):
            top_trees = trunks.train_top_trees(
                train_df, 20_000, ["x", "y"], tree_count, 42
            )
        assert top_trees.ends.count() >= 20_000 / 4000 * tree_count
        return sum(
            file.stat().st_size
            for file in (tmp_path / str(tree_count)).rglob("*.parquet")
        )

    assert measure_scratch_bytes(50) < 2 * measure_scratch_bytes(8)


@pytest.mark.usefixtures("small_strata_and_branches")
def test_large_unsplittable_nodes_become_leaves(spark):
    noise = np.random.default_rng(1).random(900)
    binary_feature = np.arange(900) % 2
    series = {
        "FLAT": np.c_[noise, noise, np.full(900, 5)],
        "TIED": np.c_[np.zeros(900), binary_feature, binary_feature + noise],
    }
    with session_settings(spark, {BLOCK_ROWS_SETTING: 100}):
        top_trees = trunks.train_top_trees(
            make_training_matrices(spark, series), 1800, ["x", "y"], 2, 42
        )
    assert (
        top_trees.splits.select("name", "node", "feature", "threshold").collect()
        == [("TIED", "", 1, 0.5)] * 2
    )
    terminal_nodes = {
        (row.name, row.node, row.is_leaf, round(row.mean, 1))
        for row in top_trees.ends.collect()
    }
    assert terminal_nodes == {
        ("FLAT", "", True, 5),
        ("TIED", "0", True, 0.5),
        ("TIED", "1", True, 1.5),
    }
    assert top_trees.draws.isEmpty()


def test_scoring_does_not_shuffle_stored_tree_groups(spark, awkward_dir, tmp_path):
    samples = load_forest_samples(spark, awkward_dir, SETTINGS)
    forest_store.write_forests(samples, str(tmp_path))
    scoring_df = samples.series.rows.select(
        "row_id", "name", "usable_no", *SETTINGS.features
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scored_df = forest_store.score_forests(
            spark, str(tmp_path), scoring_df, SETTINGS.features
        )
        plan = spark._jvm.PythonSQLUtils.explainString(
            scored_df._jdf.queryExecution(), "formatted"
        )
    exchanges = [
        node
        for node in plan.split("\n\n")[1:]
        if "Exchange" in node.strip().partition("\n")[0]
    ]
    assert (
        exchanges
        and "Bucketed: true" in plan
        and not any("levels" in node for node in exchanges)
    )
    assert scored_df.count() == scoring_df.count()
