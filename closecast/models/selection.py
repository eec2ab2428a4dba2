"""Per-ticker model selection: walk-forward folds, ridge penalties, feature subsets, forest sizes and model families."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from closecast.functions.metrics import mae, mae_and_rmse
from closecast.models.backtest import (
    prediction_error,
    get_model_by_name,
    predict,
    build_scorecard,
)
from closecast.models.forest import ForestModel
from closecast.models.least_squares import LinearFit, Moments
from closecast.models.linear import fit_linear, linear_prediction
from closecast.operators.samples import Samples
from closecast.operators.series import Series
from closecast.partitioning import KeySet
from closecast.settings import FOREST, LINEAR
from closecast.sources.workspace import stage

RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)

# Tolerances for tied training errors, relative to the smallest error and to the label's magnitude respectively.
RELATIVE_TIE_TOLERANCE = 1e-9
ROUNDING_TIE_TOLERANCE = 1e-13


def evaluate_walk_forward(samples: Samples, num_folds: int = 5) -> DataFrame:
    """Evaluate the linear model on `num_folds` equal folds of each series' second half, refitting before each."""
    usable = samples.where(col("is_train") | col("is_test"))
    fold = greatest(
        ceil(col("usable_no") * (2 * num_folds) / col("usable_rows")) - num_folds,
        lit(0),
    ).cast("int")

    def fit_expanding_windows(segments: list[Moments]) -> list[LinearFit]:
        return [
            cumulative.least_squares()
            for cumulative in accumulate(segments, lambda a, b: Moments.merge([a, b]))
        ]

    models = fit_linear(
        usable, fit_expanding_windows, stretch=when(fold < num_folds, fold)
    )
    models_by_fold = map_from_entries(
        collect_list(struct("variant", struct("fitted_rows", "intercept", "slopes")))
    )
    return (
        usable.series.where(fold > 0)
        .join(models.groupBy("name").agg(models_by_fold.alias("models")))
        .with_columns(fold=fold, model=col("models")[fold])
        .with_columns(
            prediction=linear_prediction(
                samples.features, "model.intercept", "model.slopes"
            )
        )
        .per_part(
            lambda df: df.groupBy("name", "fold").agg(
                F.max("model.fitted_rows").alias("train_rows"),
                count("*").alias("test_rows"),
                *mae_and_rmse(prediction_error("prediction")),
            )
        )
    )


def select_ridge_penalty(
    samples: Samples, penalties: Sequence[float] = RIDGE_PENALTIES
) -> DataFrame:
    """Select each ticker's penalty by MAE on held-out training rows, and report its test MAE after a refit."""
    validation_cutoff = floor(col("train_rows") * samples.settings.train_fraction)
    is_validation = col("is_train") & (col("usable_no") > validation_cutoff)

    def fit_validation_and_final(segments: list[Moments]) -> list[LinearFit]:
        return [
            moments.ridge(penalty)
            for moments in (segments[0], Moments.merge(segments))
            for penalty in penalties
        ]

    models = fit_linear(
        samples,
        fit_validation_and_final,
        when(col("is_train"), is_validation.cast("int")),
    )
    is_final = col("variant") > len(penalties)
    penalty = lit([float(value) for value in penalties])[
        (col("variant") - 1) % len(penalties)
    ]
    scored = _with_model_errors(
        samples.where(is_validation | col("is_test")), models, 2 * len(penalties)
    )

    def select_best_penalty(df: DataFrame) -> DataFrame:
        candidates = df.groupBy("name", penalty.alias("penalty")).agg(
            mae(when(is_validation & ~is_final, col("error"))).alias("validation_mae"),
            mae(when(col("is_test") & is_final, col("error"))).alias("test_mae"),
        )
        best = candidates.groupBy("name").agg(
            F.min(struct("validation_mae", "penalty", "test_mae")).alias("best")
        )
        return best.select(
            "name", "best.penalty", "best.validation_mae", "best.test_mae"
        )

    return scored.per_part(select_best_penalty)


def select_features(samples: Samples, num_rounds: int = 3) -> DataFrame:
    """Run greedy forward feature selection per ticker by training RMSE. Ties go to the earliest feature."""
    feature_count = len(samples.features)

    def fit_forward_selection(segments: list[Moments]) -> list[LinearFit]:
        train_moments, selected, fits = segments[0], [], []
        for _ in range(num_rounds):
            candidates = [
                train_moments.least_squares([*selected, index])
                for index in range(feature_count)
                if index not in selected
            ]
            errors = np.array([candidate.train_rmse for candidate in candidates])
            is_best = errors <= errors.min() * (
                1 + RELATIVE_TIE_TOLERANCE
            ) + ROUNDING_TIE_TOLERANCE * abs(train_moments.mean[-1])
            fits.append(candidates[is_best.argmax()])
            selected = fits[-1].offered
        return fits

    added_feature = lit(list(samples.features))[element_at("offered", -1)]
    models = fit_linear(samples, fit_forward_selection).withColumn(
        "feature", added_feature
    )
    return _with_model_errors(
        samples.where(col("is_test")), models, num_rounds
    ).per_part(
        lambda df: df.groupBy(
            "name", col("variant").alias("round_no"), "feature", "train_rmse"
        ).agg(mae(col("error")).alias("test_mae"))
    )


def compare_forest_sizes(
    samples: Samples, sizes: Sequence[int] = (10, 50, 200)
) -> DataFrame:
    """Return each ticker's test errors using the first n trees of one forest, for each n in `sizes`."""
    forest = replace(
        ForestModel.of(samples.settings),
        sizes=tuple(sizes),
        columns=tuple(f"pred_{n}" for n in sizes),
    )
    scores = [
        struct(
            lit(size).alias("trees"),
            count("*").alias("test_rows"),
            *mae_and_rmse(prediction_error(column), "rf_"),
        )
        for size, column in zip(forest.sizes, forest.columns)
    ]
    per_ticker = (
        predict(samples, [forest])
        .rows.groupBy("name")
        .agg(array(*scores).alias("scores"))
    )
    return per_ticker.select("name", inline("scores"))


def select_model(samples: Samples) -> DataFrame:
    """Select each ticker's model by MAE on held-out training rows, and report its test MAE after a refit."""
    validation_scores = build_scorecard(samples.for_validation()).select(
        "name",
        col("lr_mae").alias("lr_validation_mae"),
        col("rf_mae").alias("rf_validation_mae"),
    )
    is_forest_better = col("rf_validation_mae") < col("lr_validation_mae")
    choices = stage(
        validation_scores.withColumn(
            "chosen_model", when(is_forest_better, FOREST).otherwise(LINEAR)
        ),
        "choices",
    )

    def refit_and_evaluate(model_name: str) -> DataFrame:
        model = get_model_by_name(model_name, samples.settings)
        tickers = KeySet.of(choices.where(col("chosen_model") == model_name), "name")
        predictions = predict(samples.of_tickers(tickers), [model]).rows
        return predictions.groupBy("name").agg(
            mae(prediction_error(model.columns[0])).alias("test_mae")
        )

    return choices.join(
        refit_and_evaluate(LINEAR).union(refit_and_evaluate(FOREST)), "name"
    )


def _with_model_errors(
    samples: Samples, models: DataFrame, models_per_ticker: int
) -> Series:
    """Join each row with every model for its ticker and add that model's `prediction` and `error`."""
    joined = samples.series.join(models, models_per_ticker).with_columns(
        prediction=linear_prediction(samples.features)
    )
    return joined.with_columns(error=prediction_error("prediction"))
