"""Fit models on each ticker's training rows, generate predictions, and evaluate them."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from closecast.batches import append_columns, add_double_fields
from closecast.functions.metrics import mae, rmse, sqrt_rmse
from closecast.models.arrays import (
    SeriesPredictor,
    SeriesArrays,
    to_bool_array,
    to_matrix,
)
from closecast.models.forest import ForestModel
from closecast.models.linear import LinearModel
from closecast.operators.indicators import for_each_rsi_variant
from closecast.operators.samples import Samples, build_samples
from closecast.operators.series import Series
from closecast.settings import BATCH, FOREST, LABEL_COLUMN, LINEAR, Settings

METRICS = {"mae": mae, "rmse": rmse, "sqrt_rmse": sqrt_rmse}
SCORE_COLUMNS = [f"{model}_{metric}" for model in ("lr", "rf") for metric in METRICS]
SCORECARD_SCHEMA = "name string, rows_used bigint, " + ", ".join(
    f"{column} double" for column in SCORE_COLUMNS
)

# Training is faster when more trees are batched together, and one Arrow batch holds only a few dozen tickers.
# A much larger value would stop Spark from preparing the next batch while Python fits the current one.
ROWS_PER_FIT = 16_000


class Model(Protocol):
    """Interface for fitting one model per ticker and generating predictions."""

    @property
    def columns(self) -> Sequence[str]:
        """The names of the model's prediction columns."""

    def series_predictor(self) -> SeriesPredictor:
        """Return the fit-and-predict function that tasks run on each batch of unsplit series."""

    def predict_split(self, samples: Samples, query_df: DataFrame) -> DataFrame:
        """Fit on the split series' training rows as a Spark job and add prediction columns to `query_df`."""


def build_default_models(settings: Settings) -> list[Model]:
    """Return the linear model (`pred_lr`) and the random forest (`pred_rf`)."""
    return [LinearModel(), ForestModel.of(settings)]


def get_model_by_name(name: str, settings: Settings) -> Model:
    """Return the model with the given user-facing name."""
    if name not in (LINEAR, FOREST):
        raise ValueError(f"model must be {LINEAR!r} or {FOREST!r}, not {name!r}")
    return LinearModel() if name == LINEAR else ForestModel.of(settings)


def predict(
    samples: Samples,
    models: Sequence[Model],
    row_filter: Column | None = None,
    versions: Sequence[str] = (),
) -> Series:
    """Return the rows matching `row_filter` (the test rows by default) with each model's predictions.

    Unsplit series are fitted and scored in one pass, in the tasks that computed their features. They may have multiple
    versions, identified by the `versions` columns. Consecutive identical versions of a ticker are fitted only once.
    """
    series = samples.series
    columns = [*samples.features, LABEL_COLUMN]
    if versions and series.split is not None:
        raise ValueError(
            "Only whole series can be predicted in several versions at once"
        )
    row_filter = col("is_test") if row_filter is None else row_filter
    output_cols = [column for model in models for column in model.columns]
    predictors = [model.series_predictor() for model in models]

    def predict_batch(
        batch: pa.RecordBatch, ticker_slices: list[slice]
    ) -> pa.RecordBatch:
        matrix = to_matrix(batch, columns)
        is_train = to_bool_array(batch, "is_train")
        is_query = to_bool_array(batch, "_wanted")
        unique_series = []
        series_indices = []
        previous_key = None
        for ticker_slice in ticker_slices:
            train_rows = matrix[ticker_slice][is_train[ticker_slice]]
            query_rows = matrix[ticker_slice][is_query[ticker_slice], :-1]
            dedup_key = (
                batch["name"][ticker_slice.start].as_py(),
                train_rows.tobytes(),
                query_rows.tobytes(),
            )
            if dedup_key != previous_key:
                unique_series.append(
                    SeriesArrays(train_rows[:, :-1], train_rows[:, -1], query_rows)
                )
            previous_key = dedup_key
            series_indices.append(len(unique_series) - 1)
        model_outputs = [predictor(unique_series) for predictor in predictors]
        predictions = [
            np.vstack([output[index] for output in model_outputs])
            for index in series_indices
        ]
        return append_columns(
            batch.drop_columns("_wanted").filter(is_query),
            output_cols,
            np.hstack(predictions),
        )

    schema = add_double_fields(series.whole.schema, output_cols)
    flagged_series = series.with_columns(_wanted=row_filter)
    unsplit_df = flagged_series.map_whole(
        predict_batch, schema, versions=versions, least_rows=ROWS_PER_FIT
    )
    if series.split is None:
        return series.with_parts(unsplit_df, None)
    split_df = series.long_rows.where(row_filter)
    for model in models:
        split_df = model.predict_split(samples, split_df)
    return series.with_parts(unsplit_df, split_df)


def prediction_error(prediction: str) -> Column:
    """Return the prediction minus the actual next close."""
    return col(prediction) - col(LABEL_COLUMN)


def predict_linear_test_rows(samples: Samples) -> DataFrame:
    """Return the test rows with the linear prediction `pred_lr` and its `error`."""
    return predict(samples, [LinearModel()]).rows.withColumn(
        "error", prediction_error("pred_lr")
    )


def predict_changes_with_forest(samples: Samples) -> DataFrame:
    """Return the test rows with a next-close `prediction` from a random forest trained on price changes."""
    changes = samples.with_columns(
        next_close=col(LABEL_COLUMN), **{LABEL_COLUMN: col(LABEL_COLUMN) - col("close")}
    )
    predictions_df = predict(changes, [ForestModel.of(samples.settings)]).rows
    price_cols = {
        LABEL_COLUMN: col("next_close"),
        "prediction": col("close") + col("pred_rf"),
    }
    return predictions_df.withColumns(price_cols).drop("next_close", "pred_rf")


def build_scorecard(
    samples: Samples,
    models: Sequence[Model] | None = None,
    versions: Sequence[str] = (),
) -> DataFrame:
    """Compute `rows_used` and the test metrics `<x>_<metric>` for each `pred_<x>` column, per ticker and version."""
    models = build_default_models(samples.settings) if models is None else models
    metric_exprs = [
        metric_fn(prediction_error(column)).alias(
            f"{column.removeprefix('pred_')}_{metric}"
        )
        for model in models
        for column in model.columns
        for metric, metric_fn in METRICS.items()
    ]
    predictions_df = predict(samples, models, versions=versions).rows
    scores_df = predictions_df.groupBy(
        "name", col("usable_rows").alias("rows_used"), *versions
    ).agg(*metric_exprs)
    return scores_df.select(
        *(column for column in scores_df.columns if column not in versions), *versions
    )


def build_scorecards_by_variant(
    series: Series, settings: Settings = BATCH, models: Sequence[Model] | None = None
) -> DataFrame:
    """Return the union of the scorecards for all RSI variants, labelled by the `engine` column.

    Each variant builds its own samples. All variants of an unsplit series are processed in the same task, which fits
    identical ones only once.
    """
    unsplit = series.with_parts(series.whole, None)
    variants_df = for_each_rsi_variant(
        lambda variant: build_samples(unsplit, variant).series.whole, settings
    )
    scores_df = build_scorecard(
        Samples(unsplit.with_parts(variants_df, None), settings), models, ["engine"]
    )
    if series.split is None:
        return scores_df
    split = replace(series, whole=series.whole.limit(0))
    split_df = for_each_rsi_variant(
        lambda variant: build_scorecard(build_samples(split, variant), models), settings
    )
    return scores_df.unionByName(split_df)


def summarize_scores(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate a scorecard into a `tickers` count and the unweighted mean of each metric."""
    means = [
        avg(column).alias(column)
        for column in SCORE_COLUMNS
        if column in scores_df.columns
    ]
    return scores_df.groupBy(*group_cols).agg(count("*").alias("tickers"), *means)
