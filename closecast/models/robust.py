"""Least absolute deviations (LAD) linear regression.

The absolute value is smoothed to `hypot(residual, smoothing)` and minimized by Newton steps while the
smoothing decays. Each step is a weighted least-squares fit, so it can be distributed the same way. A step also
yields a feasible point of the dual problem, and with it a lower bound on every linear model's error; a ticker
has converged when the duality gap is within tolerance. A fit that does not converge raises `NotConvergedError`.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    hypot,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from closecast.functions.cleaning import finite_or_null
from closecast.functions.metrics import mae
from closecast.models.arrays import to_matrix
from closecast.models.backtest import prediction_error
from closecast.models.least_squares import Moments
from closecast.models.linear import fit_linear_map_side, linear_prediction, score_linear
from closecast.operators.samples import Samples
from closecast.partitioning import broadcast_if_small
from closecast.settings import LABEL_COLUMN
from closecast.sources.workspace import stage

RELATIVE_GAP_TOLERANCE = 0.008
ABSOLUTE_GAP_TOLERANCE = 5e-5
MAX_STEPS = 1_000
STEP_SIZES = tuple(2.0**power for power in range(2, -12, -1))
SMOOTHING_DECAY = 0.3
MIN_SMOOTHING_SHARE = 0.01


class NotConvergedError(ArithmeticError):
    """A fit has used up its steps, which are far more than it should need, short of its bound."""


def fit_least_absolute(samples: Samples) -> DataFrame:
    """Fit a LAD model on each ticker's training rows and return its `name`, `intercept` and `slopes`."""
    features = samples.features
    series = samples.series.where(col("is_train"))

    def fit_batch(rows: pa.RecordBatch, tickers: list[slice]) -> pa.RecordBatch:
        matrix = to_matrix(rows, features)
        labels = rows[LABEL_COLUMN].to_numpy()
        names = rows["name"].take([ticker.start for ticker in tickers])
        fits = (
            _fit_series(name.as_py(), matrix[ticker], labels[ticker])
            for name, ticker in zip(names, tickers)
        )
        intercepts, slopes = zip(*fits)
        return pa.record_batch(
            {"name": names, "intercept": intercepts, "slopes": slopes}
        )

    schema = "name string, intercept double, slopes array<double>"
    models = series.map_whole(fit_batch, schema, ["name", *features, LABEL_COLUMN])
    if series.split is None:
        return models
    return models.unionByName(
        _fit_distributed(series.long_rows, features, series.long_keys.count)
    )


def build_robust_scorecard(samples: Samples) -> DataFrame:
    """Return each ticker's LAD model with its training and test MAE."""
    models = stage(fit_least_absolute(samples), "robust-models")
    errors = score_linear(samples, models).per_part(
        lambda df: df.groupBy("name", "train_rows").agg(
            mae(when(col("is_train"), prediction_error("pred_lr"))).alias("train_mae"),
            mae(when(col("is_test"), prediction_error("pred_lr"))).alias("test_mae"),
        )
    )
    return errors.join(models, "name").select(
        "name", "train_rows", "intercept", "slopes", "train_mae", "test_mae"
    )


def _has_converged(error: Column | float, lower_bound: Column | float) -> Column | bool:
    return error <= (1 + RELATIVE_GAP_TOLERANCE) * lower_bound + ABSOLUTE_GAP_TOLERANCE


def _fit_series(
    name: str, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit one series in memory within a single task."""
    initial_fit = Moments.of(np.column_stack([features, labels])).least_squares()
    intercept = initial_fit.intercept
    slopes = initial_fit.slopes
    smoothing = initial_fit.train_rmse
    for _ in range(MAX_STEPS):
        residual = labels - intercept - features @ slopes
        error = np.abs(residual).mean()
        if _has_converged(error, 0) or not np.isfinite(smoothing):
            break
        smoothed_abs = np.hypot(residual, smoothing)
        weight = (smoothing / smoothed_abs) ** 2
        target = residual * smoothed_abs / smoothing
        step = Moments.of(np.column_stack([features, target]), weight).least_squares()
        direction = step.predict(features)
        dual = weight * (target - direction)
        if dual.any() and _has_converged(
            error, (dual * residual).mean() / np.abs(dual).max()
        ):
            break
        step_size = STEP_SIZES[
            np.hypot(residual - np.outer(STEP_SIZES, direction), smoothing)
            .sum(axis=1)
            .argmin()
        ]
        intercept = intercept + step_size * step.intercept
        slopes = slopes + step_size * step.slopes
        smoothing = max(smoothing * SMOOTHING_DECAY, error * MIN_SMOOTHING_SHARE)
    else:
        raise NotConvergedError(
            f"The fit for {name!r} is short of its bound after {MAX_STEPS} steps"
        )
    return intercept, slopes


def _fit_distributed(
    train_df: DataFrame, features: Sequence[str], tickers: int
) -> DataFrame:
    """Fit all long series together with iterative Spark jobs. Finished tickers are excluded from later iterations."""
    rows = stage(train_df.select("name", *features, LABEL_COLUMN), "robust-rows")
    initial_models = fit_linear_map_side(rows, [*features, LABEL_COLUMN])
    error = col("train_rmse")
    state = initial_models.withColumns(
        {
            "smoothing": error,
            "done": _has_converged(error, 0) | finite_or_null(error).isNull(),
        }
    )
    finished = []
    for _ in range(MAX_STEPS):
        state = stage(state, "robust-state")
        finished.append(state.where("done"))
        state = state.where(~col("done"))
        if state.isEmpty():
            break
        state = _run_distributed_step(
            rows,
            state.select("name", "intercept", "slopes", "smoothing"),
            features,
            tickers,
        )
    else:
        raise NotConvergedError(
            f"The fit for {state.first()['name']!r} is short of its bound after {MAX_STEPS} steps"
        )
    return reduce(
        DataFrame.union,
        [models.select("name", "intercept", "slopes") for models in finished],
    )


def _run_distributed_step(
    rows: DataFrame, state: DataFrame, features: Sequence[str], tickers: int
) -> DataFrame:
    """Run one Newton step in two scans: the weighted fit, then the dual bound and line search."""
    residual = col("residual")
    smoothing = col("smoothing")
    direction = col("move")
    smoothed_abs = hypot(residual, smoothing)
    weighted = (
        rows.join(broadcast_if_small(state, tickers), "name")
        .withColumn("residual", col(LABEL_COLUMN) - linear_prediction(features))
        .withColumns(
            {
                "weight": (smoothing / smoothed_abs) ** 2,
                "target": residual * smoothed_abs / smoothing,
            }
        )
    )
    steps = fit_linear_map_side(weighted, [*features, "target"], "weight")
    steps = stage(
        steps.selectExpr(
            "name", "intercept AS step_intercept", "slopes AS step_slopes"
        ),
        "robust-step",
    )

    dual = col("weight") * (col("target") - direction)
    candidates = [
        struct(
            F.sum(hypot(residual - step_size * direction, smoothing)).alias("loss"),
            lit(step_size).alias("length"),
        )
        for step_size in STEP_SIZES
    ]
    line_search = (
        weighted.join(broadcast_if_small(steps, tickers), "name")
        .withColumn(
            "move", linear_prediction(features, "step_intercept", "step_slopes")
        )
        .groupBy("name")
        .agg(
            mae(residual).alias("error"),
            zeroifnull(try_divide(avg(dual * residual), F.max(F.abs(dual)))).alias(
                "bound"
            ),
            least(*candidates)["length"].alias("length"),
        )
    )
    converged = _has_converged(col("error"), greatest("bound", lit(0.0)))
    step_size = when(converged, 0.0).otherwise(col("length"))
    return line_search.join(state.join(steps, "name"), "name").select(
        "name",
        (col("intercept") + step_size * col("step_intercept")).alias("intercept"),
        zip_with(
            "slopes", "step_slopes", lambda slope, step: slope + step_size * step
        ).alias("slopes"),
        greatest(smoothing * SMOOTHING_DECAY, col("error") * MIN_SMOOTHING_SHARE).alias(
            "smoothing"
        ),
        converged.alias("done"),
    )
