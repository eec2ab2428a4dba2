"""Brute-force reference models that process one ticker and one row at a time, used to verify the jobs."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

OHLCV_COLUMNS = ["open", "high", "low", "close", "volume"]
FEATURE_COLUMNS = [*OHLCV_COLUMNS, "sma20", "rsi14"]


def compute_indicators(closes: list[float | None]) -> list[float | None]:
    """Return sma20 and rsi14 as of the last close."""
    sma = (
        sum(closes[-20:]) / 20
        if len(closes) >= 20 and None not in closes[-20:]
        else None
    )
    if len(closes) < 15 or None in closes[-15:]:
        return [sma, None]
    changes = [new - old for old, new in zip(closes[-15:], closes[-14:])]
    total_abs_change = sum(map(abs, changes))
    return [
        sma,
        (
            100 * sum(change for change in changes if change > 0) / total_abs_change
            if total_abs_change
            else None
        ),
    ]


@dataclass
class Ticker:
    """One ticker's time series. Rows with no null features get `features` and a nullable `label`."""

    name: str
    series: list[dict]

    @cached_property
    def complete(self) -> list[dict]:
        closes = [row["close"] for row in self.series] + [None]
        rows = []
        for index, row in enumerate(self.series):
            recent_closes = closes[max(0, index - 19) : index + 1]
            features = [
                *(row[column] for column in OHLCV_COLUMNS),
                *compute_indicators(recent_closes),
            ]
            if None not in features:
                rows.append(
                    row
                    | {
                        "features": features,
                        "label": closes[index + 1],
                        "recent": recent_closes,
                    }
                )
        return rows

    @cached_property
    def usable(self) -> list[dict]:
        return [row for row in self.complete if row["label"] is not None]

    @property
    def train(self) -> list[dict]:
        return self.usable[: len(self.usable) * 4 // 5]

    @property
    def test(self) -> list[dict]:
        return self.usable[len(self.train) :]


def group_by_ticker(rows: list[dict], order_by: tuple[str, ...]) -> list[Ticker]:
    series = defaultdict(dict)
    for row in rows:
        if row["name"] is not None and row[order_by[0]] is not None:
            null_overrides = {
                column: None
                for column in OHLCV_COLUMNS
                if row[column] is not None and not math.isfinite(row[column])
            }
            series[row["name"]][tuple(row[column] for column in order_by)] = (
                row | null_overrides
            )
    return [
        Ticker(name, [rows[sort_key] for sort_key in sorted(rows)])
        for name, rows in series.items()
    ]


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@cache
def all_tickers(data_dir: str, table: str = "daily_prices") -> list[Ticker]:
    return group_by_ticker(
        read(data_dir, table),
        ("date", "row_id") if table == "daily_prices" else ("ts", "bar_id"),
    )


def get_eligible_tickers(
    data_dir: str, min_rows: int = 50, table: str = "daily_prices"
) -> list[Ticker]:
    return [
        ticker
        for ticker in all_tickers(data_dir, table)
        if len(ticker.usable) >= min_rows
    ]


def features(rows: list[dict]) -> np.ndarray:
    return np.array([row["features"] for row in rows], float)


def labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["label"] for row in rows], float)


def mae(predictions, rows: list[dict]) -> float:
    return float(np.abs(predictions - labels(rows)).mean())


def rmse(predictions, rows: list[dict]) -> float:
    return float(np.sqrt(np.square(predictions - labels(rows)).mean()))


@dataclass
class Line:
    intercept: float
    slopes: np.ndarray

    def __call__(self, rows: list[dict]) -> np.ndarray:
        return self.intercept + features(rows) @ self.slopes

    def mae(self, rows: list[dict]) -> float:
        return mae(self(rows), rows)

    def rmse(self, rows: list[dict]) -> float:
        return rmse(self(rows), rows)


def least_squares(rows: list[dict], columns=range(7)) -> Line:
    x = features(rows)
    y = labels(rows)
    slopes = np.zeros(7)
    columns = list(columns)
    # Scale volume to avoid losing half the floating-point precision. Volume is never collinear with a price
    # here, so scaling it doesn't change the minimum-norm solution.
    scales = np.array([1, 1, 1, 1, max(x[:, 4].max(), 1), 1, 1])
    centred = ((x - x.mean(axis=0)) / scales)[:, columns]
    slopes[columns] = (
        np.linalg.lstsq(centred, y - y.mean(), rcond=1e-11)[0] / scales[columns]
    )
    return Line(float(y.mean() - x.mean(axis=0) @ slopes), slopes)


def ridge(rows: list[dict], penalty: float) -> Line:
    x = features(rows)
    y = labels(rows)
    slopes = np.zeros(7)
    has_variance = x.std(axis=0) >= 1e-9
    z = (x - x.mean(axis=0))[:, has_variance] / x.std(axis=0)[has_variance]
    slopes[has_variance] = (
        np.linalg.solve(
            z.T @ z + penalty * np.eye(has_variance.sum()), z.T @ (y - y.mean())
        )
        / x.std(axis=0)[has_variance]
    )
    return Line(float(y.mean() - x.mean(axis=0) @ slopes), slopes)


def approximate_min_mae(rows: list[dict]) -> float:
    """Approximate the minimum training MAE using iteratively reweighted least squares (IRLS)."""
    x, y = features(rows), labels(rows)
    design = np.column_stack(
        [np.ones(len(x)), x / np.maximum(np.abs(x).max(axis=0), 1e-300)]
    )
    abs_residuals, min_mae = np.ones(len(y)), math.inf
    for epsilon in np.geomspace(1e-1, 1e-7, 400):
        scale = 1 / np.sqrt(np.maximum(abs_residuals, epsilon))
        abs_residuals = np.abs(
            design @ np.linalg.lstsq(design * scale[:, None], y * scale, rcond=1e-11)[0]
            - y
        )
        min_mae = min(min_mae, abs_residuals.mean())
    return min_mae


def find_best_split(
    x: np.ndarray, y: np.ndarray, rng: np.random.Generator
) -> tuple[int, float, float]:
    """Return the best split's feature index and the values on either side of it, trying features in random order."""
    columns = rng.permutation(x.shape[1])
    order = np.argsort(x[:, columns], axis=0)
    values = np.take_along_axis(x[:, columns], order, axis=0)
    left_counts = np.arange(1, len(y))[:, None]
    gains = (y - y.mean())[order].cumsum(axis=0)[:-1] ** 2 / (
        left_counts * (len(y) - left_counts)
    )
    column, split_index = divmod(
        np.where(values[1:] > values[:-1], gains, -1).T.argmax(), len(y) - 1
    )
    return columns[column], values[split_index, column], values[split_index + 1, column]


def predict_with_tree(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Recursively fit a fully grown regression tree and return its predictions for `x_test`."""
    if not len(x_test) or np.ptp(y) == 0 or not np.ptp(x, axis=0).any():
        return np.full(len(x_test), y.mean())
    feature, left_max, right_min = find_best_split(x, y, rng)
    train_left = x[:, feature] <= left_max
    test_left = x_test[:, feature] <= (left_max + right_min) / 2
    predictions = np.empty(len(x_test))
    predictions[test_left] = predict_with_tree(
        x[train_left], y[train_left], x_test[test_left], rng
    )
    predictions[~test_left] = predict_with_tree(
        x[~train_left], y[~train_left], x_test[~test_left], rng
    )
    return predictions


def predict_with_forest(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, num_trees: int
) -> np.ndarray:
    rng = np.random.default_rng(len(y))
    bootstrap_samples = rng.integers(len(y), size=(num_trees, len(y)))
    return np.mean(
        [
            predict_with_tree(x[sample], y[sample], x_test, rng)
            for sample in bootstrap_samples
        ],
        axis=0,
    )


def compute_tree_error_reductions(
    x: np.ndarray, y: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the total squared error reduction per feature in a fully grown tree."""
    reductions = np.zeros(x.shape[1])
    if np.ptp(y) > 0 and np.ptp(x, axis=0).any():
        feature, left_max, _ = find_best_split(x, y, rng)
        left_mask = x[:, feature] <= left_max
        reductions[feature] = len(y) * y.var() - sum(
            mask.sum() * y[mask].var() for mask in (left_mask, ~left_mask)
        )
        reductions += sum(
            compute_tree_error_reductions(x[mask], y[mask], rng)
            for mask in (left_mask, ~left_mask)
        )
    return reductions


def compute_forest_importances(
    x: np.ndarray, y: np.ndarray, num_trees: int
) -> np.ndarray:
    rng = np.random.default_rng(len(y))
    reductions = [
        compute_tree_error_reductions(x[sample], y[sample], rng)
        for sample in rng.integers(len(y), size=(num_trees, len(y)))
    ]
    return np.mean(
        [
            tree_reductions / tree_reductions.sum()
            for tree_reductions in reductions
            if tree_reductions.any()
        ],
        axis=0,
    )
