"""One linear model per ticker: fitting to a coefficient table, and scoring from it."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import ArrayType, DoubleType, StructType

from closecast.batches import arrow_schema, rows_by_key
from closecast.models.arrays import SeriesPredictor, SeriesRows, to_matrix
from closecast.models.least_squares import LinearFit, Moments
from closecast.operators.samples import Samples
from closecast.operators.series import Series
from closecast.partitioning import broadcast_if_small
from closecast.settings import LABEL

MODEL_SCHEMA = (
    "name string, variant int, fitted_rows bigint, intercept double, slopes array<double>, "
    "train_rmse double, offered array<int>"
)

# Turns the moments of one ticker's stretches, in ascending order, into that ticker's models.
Solver = Callable[[list[Moments]], Sequence[LinearFit]]


def ordinary_fit(stretches: list[Moments]) -> list[LinearFit]:
    """One least-squares model on all the rows."""
    return [Moments.merge(stretches).least_squares()]


def fit_linear(
    samples: Samples, solver: Solver = ordinary_fit, stretch: Column | None = None
) -> DataFrame:
    """A `MODEL_SCHEMA` row for each ticker and each model of the solver; `variant` numbers them from 1.

    `stretch` sorts the rows to fit on into numbered sets, and is null for the others. By default the training
    rows form one set.
    """
    columns = [*samples.features, LABEL]
    stretch = when(col("is_train"), 0) if stretch is None else stretch
    series = samples.series.with_columns(stretch=stretch).where(
        col("stretch").isNotNull()
    )
    schema = arrow_schema(MODEL_SCHEMA)

    def fit_whole(rows: pa.RecordBatch, tickers: list[slice]) -> pa.RecordBatch:
        matrix = to_matrix(rows, columns)
        stretches = rows["stretch"].to_numpy()
        models = []
        for ticker in tickers:
            own_rows, own_stretches = matrix[ticker], stretches[ticker]
            moments = [
                Moments.of(own_rows[own_stretches == number])
                for number in np.unique(own_stretches)
            ]
            models += _model_rows(rows["name"][ticker.start].as_py(), solver(moments))
        return pa.RecordBatch.from_pylist(models, schema)

    models = series.map_whole(fit_whole, MODEL_SCHEMA, ["name", "stretch", *columns])
    if series.split is None:
        return models
    return models.unionByName(
        solve_moments(
            partial_moments(series.split, ["name", "stretch"], columns), solver
        )
    )


def fit_unshuffled(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """One least-squares model per `name` for the last of the columns, without moving its rows."""
    return solve_moments(
        partial_moments(
            rows.withColumn("stretch", lit(0)), ["name", "stretch"], columns, weight
        )
    )


def partial_moments(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Reduce rows where they lie, without a shuffle, to one `moments` value per task and group."""
    schema = StructType(list(rows.select(*by).schema)).add(
        "moments", ArrayType(DoubleType())
    )
    batch_schema = arrow_schema(schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, Moments] = {}
        for batch in batches:
            matrix = to_matrix(batch, columns)
            weights = batch[weight].to_numpy() if weight else np.ones(len(matrix))
            for key, members in rows_by_key(batch, by):
                moments = Moments.of(matrix[members], weights[members])
                groups[key] = (
                    Moments.merge([groups[key], moments]) if key in groups else moments
                )
        found = [
            dict(zip(by, key), moments=moments.to_array())
            for key, moments in groups.items()
        ]
        yield pa.RecordBatch.from_pylist(found, batch_schema)

    return rows.select(*by, *columns, *([weight] if weight else [])).mapInArrow(
        summarize, schema
    )


def solve_moments(partials: DataFrame, solver: Solver = ordinary_fit) -> DataFrame:
    """Merge rows of `name`, `stretch` and `moments` into each ticker's models."""
    schema = arrow_schema(MODEL_SCHEMA)

    def solve(rows: pa.Table) -> pa.Table:
        stretches = rows["stretch"].to_numpy()
        moments = [
            _merged(rows.filter(stretches == number)) for number in np.unique(stretches)
        ]
        return pa.Table.from_pylist(
            _model_rows(rows["name"][0].as_py(), solver(moments)), schema
        )

    return partials.groupBy("name").applyInArrow(solve, MODEL_SCHEMA)


def linear_prediction(
    features: Sequence[Column | str],
    intercept: str = "intercept",
    slopes: str = "slopes",
) -> Column:
    """The prediction for a row that has been joined with its model."""
    values = [
        col(feature) if isinstance(feature, str) else feature for feature in features
    ]
    return sum(
        (col(slopes)[index] * value for index, value in enumerate(values)),
        col(intercept),
    )


def score_linear(rows: Samples, models: DataFrame) -> Series:
    """Add each row's `pred_lr` from a table with one model per ticker. Tickers without a model drop out."""
    joined = rows.series.join(models.select("name", "intercept", "slopes"))
    return joined.with_columns(pred_lr=linear_prediction(rows.features))


@dataclass(frozen=True)
class LinearModel:
    """Least squares as a backtest model."""

    columns: tuple[str] = ("pred_lr",)

    def series_predictor(self) -> SeriesPredictor:
        """Fit on each series' training rows and predict the wanted rows."""
        return _predict_series

    def predict_split(self, samples: Samples, wanted: DataFrame) -> DataFrame:
        """Fit from merged moments and join the coefficients to the wanted rows."""
        models = fit_unshuffled(
            samples.series.long_rows.where("is_train"), [*samples.features, LABEL]
        )
        models = broadcast_if_small(
            models.select("name", "intercept", "slopes"), samples.series.long_keys.count
        )
        prediction = linear_prediction(samples.features).alias(self.columns[0])
        return wanted.join(models, "name").select(*wanted.columns, prediction)


def _predict_series(batch: Sequence[SeriesRows]) -> list[list[np.ndarray]]:
    return [
        [
            Moments.of(np.column_stack([features, labels]))
            .least_squares()
            .predict(wanted)
        ]
        for features, labels, wanted in batch
    ]


def _merged(partials: pa.Table) -> Moments:
    """Merge in an order that doesn't depend on how the shuffle delivered the rows."""
    return Moments.merge(
        map(
            Moments.from_array,
            sorted(partials["moments"].to_numpy(), key=np.ndarray.tobytes),
        )
    )


def _model_rows(name: str, fits: Sequence[LinearFit]) -> list[dict]:
    return [
        dict(vars(fit), name=name, variant=number) for number, fit in enumerate(fits, 1)
    ]
