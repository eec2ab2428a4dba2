"""Performance optimizations in the forest jobs reduce work without changing results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame

from closecast.models import backtest, forest_store, trees
from closecast.models.arrays import SeriesArrays, to_training_arrays
from closecast.models.backtest import build_scorecard, build_scorecards_by_variant
from closecast.models.forest import ForestModel
from closecast.operators.indicators import (
    for_each_rsi_variant,
    with_indicators,
    with_indicators_and_label,
)
from closecast.operators.samples import build_samples
from closecast.plans import inputs
from closecast.plans.inputs import load_daily_bars, load_forest_samples
from closecast.settings import BATCH, LABEL_COLUMN
from closecast.sources.workspace import stage
from tests import market
from tests.support import assert_same_rows, records, session_settings

SETTINGS = replace(BATCH, trees=10)


@pytest.fixture(scope="module")
def samples(spark, awkward_dir):
    return load_forest_samples(spark, awkward_dir, SETTINGS)


@pytest.fixture(scope="module")
def forests(samples):
    return stage(forest_store.train_forests(samples), "forests")


class CountingModel:
    """Stub model that predicts 0 and counts predictor calls and fitted series."""

    columns = ("pred_zero",)

    def __init__(self, spark) -> None:
        self.calls = spark.sparkContext.accumulator(0)
        self.fits = spark.sparkContext.accumulator(0)

    def series_predictor(self):
        calls, fits = self.calls, self.fits

        def predict(batch):
            calls.add(1)
            fits.add(len(batch))
            return [[np.zeros(len(series.wanted))] for series in batch]

        return predict


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_batched_training_matches_per_ticker_training(samples, forests):
    rows = samples.series.rows.where("is_train").toArrow()
    forest_rows = forests.collect()
    training_sets = [
        to_training_arrays(
            rows.filter(rows["name"].to_numpy() == r.name), BATCH.features
        )
        for r in forest_rows
    ]
    (batch,) = trees.batch_tree_groups(training_sets, SETTINGS.trees, SETTINGS.seed)
    assert len(batch) == len(forest_rows) > samples.series.tasks
    for forest_row, group in zip(forest_rows, batch):
        expected = [
            (level.feature.tobytes(), level.value.tobytes())
            for level in group.grower.grow(group.bootstrap)
        ]
        assert forest_row.levels == expected


def test_feature_importances_shuffle_rows_per_ticker_not_per_tree(forests):
    importances = forest_store.compute_feature_importances(forests, BATCH.features)
    expected = []
    for row in forests.collect():
        reductions = [
            np.array(tree.error_reductions)
            for tree in row.trees
            if any(tree.error_reductions)
        ]
        scores = np.mean(
            [tree / tree.sum() for tree in reductions]
            or [np.zeros(len(BATCH.features))],
            axis=0,
        )
        expected += [
            dict(name=row.name, feature=f, importance=s)
            for f, s in zip(BATCH.features, scores.tolist())
        ]
    assert_same_rows(importances, expected, 1e-12)
    assert 0 < count_shuffled_rows(importances) <= 2 * forests.count()


def test_stats_for_complete_trees_require_no_shuffle(forests):
    stats_df = forest_store.compute_tree_stats(forests)
    assert stats_df.distinct().count() == forests.count() * SETTINGS.trees
    assert count_shuffled_rows(stats_df) == 0


def test_variants_with_identical_samples_reuse_fits(spark, awkward_dir, forests):
    model = CountingModel(spark)
    scores = build_scorecards_by_variant(
        load_daily_bars(spark, awkward_dir), models=[model]
    ).collect()
    assert (len(scores), model.fits.value) == (2 * forests.count(), forests.count())


def test_variants_with_different_samples_are_fitted_separately(spark, awkward_dir):
    series = load_daily_bars(spark, awkward_dir)
    settings = replace(SETTINGS, sma_window=3)
    expected = records(
        for_each_rsi_variant(
            lambda variant: build_scorecard(build_samples(series, variant)), settings
        )
    )
    assert len({(row["name"], row["rows_used"]) for row in expected}) > len(
        {row["name"] for row in expected}
    )
    assert_same_rows(build_scorecards_by_variant(series, settings), expected, 1e-12)


def make_random_series(n_train: int, n_predict: int) -> SeriesArrays:
    rng = np.random.default_rng(n_train)
    return SeriesArrays(
        rng.random((n_train, 7)).round(2),
        rng.random(n_train),
        rng.random((n_predict, 7)),
    )


def test_batched_predictions_match_unbatched_for_every_forest_size(monkeypatch):
    predictor = ForestModel((10, 50, 200), 42).series_predictor()
    batch = [
        make_random_series(*lengths)
        for lengths in [(40, 10), (1, 3), (230, 58), (60, 0), (75, 1)]
    ]
    unbatched = [predictor([series])[0] for series in batch]
    monkeypatch.setattr(trees, "DRAWS_PER_STAND", 45_000)
    for actual, expected in zip(predictor(batch), unbatched, strict=True):
        assert np.array_equal(actual, expected)


def test_scorecard_batches_multiple_tickers_per_model_call(spark, tmp_path):
    bars = market.bars_of((100 + np.random.default_rng(0).normal(size=80)).tolist())
    rows = [
        bar
        | dict(row_id=ticker * 100 + day, name=f"T{ticker}", date=market.WEEKDAYS[day])
        for ticker in range(40)
        for day, bar in enumerate(bars)
    ]
    samples = load_forest_samples(
        spark, market.write_market(tmp_path, {"daily_prices": rows})
    )
    model = CountingModel(spark)
    assert len(build_scorecard(samples, [model]).collect()) == model.fits.value == 40
    assert model.calls.value <= 2 * samples.series.tasks < 40


def test_batching_reduces_split_passes_for_deep_trees_on_noisy_labels(monkeypatch):
    pass_counts, original_cut = [], trees._cut

    def spy_cut(*args):
        pass_counts[-1] += 1
        return original_cut(*args)

    monkeypatch.setattr(trees, "_cut", spy_cut)
    for ticker_count in (1, 20):
        pass_counts.append(0)
        ForestModel((50,), 42).series_predictor()(
            [make_random_series(100 + ticker, 25) for ticker in range(ticker_count)]
        )
    assert pass_counts[1] < 20 * pass_counts[0] / 2


def test_small_arrow_batches_are_coalesced_into_bounded_training_batches(
    spark, samples, forests, monkeypatch
):
    batched_model = CountingModel(spark)
    unbatched_model = CountingModel(spark)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        build_scorecard(samples, [batched_model]).collect()
        expected = sorted(backtest.predict_changes_with_forest(samples).collect())
        monkeypatch.setattr(backtest, "ROWS_PER_FIT", 1, raising=False)
        build_scorecard(samples, [unbatched_model]).collect()
        assert (
            sorted(backtest.predict_changes_with_forest(samples).collect()) == expected
        )
    assert (
        batched_model.fits.value
        == unbatched_model.fits.value
        == unbatched_model.calls.value
        == forests.count()
    )
    assert (
        batched_model.calls.value <= samples.series.tasks < unbatched_model.calls.value
    )


def test_smaller_forests_use_fewer_tasks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(inputs, "FOREST_ROWS_PER_TASK", 20)
    small, medium, large = (
        load_forest_samples(spark, awkward_dir, replace(BATCH, trees=n)).series
        for n in (50, 200, 500)
    )
    assert 3 * small.tasks < medium.tasks == large.tasks <= 4 * small.tasks


def test_label_adds_no_extra_window_operator(spark, awkward_dir, capsys):
    def count_window_operators(df: DataFrame) -> int:
        df.explain()
        return capsys.readouterr().out.count("Window [")

    series = load_daily_bars(spark, awkward_dir)
    unlabelled_df = with_indicators(series).rows
    labelled_df = with_indicators_and_label(series).rows
    assert labelled_df.columns == [*unlabelled_df.columns, LABEL_COLUMN]
    assert (
        count_window_operators(labelled_df) == count_window_operators(unlabelled_df) > 0
    )
