"""Backtest model that trains one random forest per ticker.

A series that fits in one task is trained and scored there. Longer series use distributed training, which produces
identical trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from closecast.models import forest_store
from closecast.models.arrays import SeriesPredictor, SeriesArrays
from closecast.models.trees import TreeTraversal, train_tree_batch, batch_tree_groups
from closecast.operators.samples import Samples
from closecast.settings import Settings
from closecast.sources.files import stage_wide_rows
from closecast.sources.workspace import stage

# Tree training costs far more per row than shuffling, so forests use many more, smaller tasks.
FOREST_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ForestModel:
    """Random forest backtest model. `columns[i]` holds the mean prediction of the first `sizes[i]` trees.

    In-task training splits only the nodes reached by a row being predicted, which does not affect the predictions.
    """

    sizes: tuple[int, ...]
    seed: int
    columns: tuple[str, ...] = ("pred_rf",)
    min_split_rows: int = 2

    @classmethod
    def of(cls, settings: Settings, **options) -> "ForestModel":
        """Create a single forest with the tree count and seed from `settings`."""
        return cls((settings.trees,), settings.seed, **options)

    def series_predictor(self) -> SeriesPredictor:
        """Return a function that trains a forest on each series and predicts its `wanted` rows."""
        return partial(
            _predict_series,
            sizes=self.sizes,
            seed=self.seed,
            min_split_rows=self.min_split_rows,
        )

    def predict_split(self, samples: Samples, query_df: DataFrame) -> DataFrame:
        """Train and stage forests for the split series, then add their predictions to `query_df`."""
        features = samples.features
        join_keys = ["name", *samples.series.order]
        params = forest_store.ForestParams(
            max(self.sizes), self.seed, self.min_split_rows
        )
        forests_df = stage_wide_rows(
            forest_store.train_distributed_forests(samples, params), "long-forests"
        )
        query_df = stage(query_df, "wanted")
        votes_df = forest_store.aggregate_subtree_votes(
            query_df, join_keys, forests_df, features, self.sizes
        )
        means = [
            forest_store.forest_prediction(size).alias(column)
            for size, column in zip(self.sizes, self.columns)
        ]
        predictions_df = stage_wide_rows(
            votes_df.groupBy(*join_keys).agg(*means), "long-predictions"
        )
        return query_df.join(predictions_df, join_keys).select(
            *query_df.columns, *self.columns
        )


def _predict_series(
    batch: Sequence[SeriesArrays],
    sizes: tuple[int, ...],
    seed: int,
    min_split_rows: int,
) -> list[list[np.ndarray]]:
    votes_by_series = [[] for _ in batch]
    for groups in batch_tree_groups(
        ((data.features, data.labels) for data in batch),
        max(sizes),
        seed,
        min_split_rows,
    ):
        queries = [batch[group.series].wanted for group in groups]
        traversal = TreeTraversal(
            np.vstack(queries),
            [len(group.trees) for group in groups],
            list(map(len, queries)),
        )
        for level in train_tree_batch(groups, traversal.reaches):
            traversal.step(level.feature, level.value)
        for group, votes in zip(groups, traversal.votes_by_grove):
            votes_by_series[group.series].append(votes)
    return [
        [_mean_tree_prediction(votes[:size]) for size in sizes]
        for votes in map(np.vstack, votes_by_series)
    ]


def _mean_tree_prediction(votes: np.ndarray) -> np.ndarray:
    """Average the per-tree predictions, clipping to their range to guard against floating-point rounding."""
    return votes.mean(axis=0).clip(votes.min(axis=0), votes.max(axis=0))
