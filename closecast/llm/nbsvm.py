"""NB-SVM: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each row is a sparse array of distinct feature indices. Each indicator is scaled by its feature's log-count ratio,
and the row is L2-normalised so that long and short texts carry equal weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from closecast.llm.logistic import fit_logistic

CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class NbSvmModel:
    """A fitted NB-SVM: log-count `ratios` for feature scaling, and the `weights` and `bias` of the hyperplane."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, row_lengths: np.ndarray) -> np.ndarray:
        """Compute each row's margin from the concatenated feature indices and the number of features per row."""
        row_ids = np.repeat(np.arange(len(row_lengths)), row_lengths)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_ids, values * values, len(row_lengths)))
        dot_products = np.bincount(
            row_ids, values * self.weights[features], len(row_lengths)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def log_count_ratios(
    rows: Sequence[np.ndarray], is_positive: np.ndarray, width: int
) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed frequency in the positive class to that in the negative class.

    Features that occur in fewer than two rows don't generalise, so their ratio is 0.
    """
    counts = np.zeros((2, width))
    for row, label in zip(rows, is_positive):
        counts[int(label), row] += 1
    is_frequent = counts.sum(axis=0) > 1
    smoothed = counts[:, is_frequent] + 1
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(width, np.float32)
    ratios[is_frequent] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    is_positive: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
) -> tuple[NbSvmModel, np.ndarray]:
    """Minimise half the squared weight norm plus `cost` times the total hinge loss (Hsieh et al., 2008).

    Returns the model and the dual variables. The bias is the weight of a constant feature. Uses shrinking: rows whose
    dual variable is stuck at a bound are skipped until the active set converges. Stops when no projected gradient
    in a full pass exceeds the tolerance.
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active = list(range(len(rows)))
    while True:
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            row = rows[i].astype(np.intp)
            values = ratios[row] / np.float64(norms[i] or 1.0)
            gradient = signs[i] * (float(weights[row] @ values) + bias) - 1
            if (duals[i] == 0 and gradient >= 0) or (
                duals[i] == cost and gradient <= 0
            ):
                continue
            max_violation = max(max_violation, abs(gradient))
            next_active.append(i)
            dual = min(max(duals[i] - gradient / (2 if norms[i] else 1), 0.0), cost)
            delta, duals[i] = (dual - duals[i]) * signs[i], dual
            weights[row] += delta * values
            bias += delta
        if max_violation <= tolerance and len(active) == len(rows):
            return NbSvmModel(ratios, weights, bias), np.array(duals)
        active = next_active if max_violation > tolerance else list(range(len(rows)))


def fit_calibrated(
    rows: Sequence[np.ndarray], is_positive: np.ndarray, width: int, cost: float
) -> NbSvmModel:
    """Fit on all rows, and calibrate the margins to log-odds using Platt scaling on out-of-fold margins."""

    def fit(train_indices: np.ndarray) -> NbSvmModel:
        train_rows = [rows[i] for i in train_indices]
        labels = is_positive[train_indices]
        return dual_coordinate_descent(
            train_rows, labels, log_count_ratios(train_rows, labels, width), cost
        )[0]

    indices = np.arange(len(rows))
    margins = np.zeros(len(rows))
    for fold in range(CALIBRATION_FOLDS):
        model = fit(indices[indices % CALIBRATION_FOLDS != fold])
        for i in indices[fold::CALIBRATION_FOLDS]:
            margins[i] = model.margins(rows[i], np.array([len(rows[i])]))[0]

    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    ones = np.ones(len(rows))
    slope, intercept = fit_logistic(
        np.column_stack([margins, ones]),
        targets,
        ones,
        np.array([1.0, 0.0]),
        ridge=0.01,
    )
    model = fit(indices)
    return NbSvmModel(
        model.ratios,
        (slope * model.weights).astype(np.float32),
        float(slope * model.bias + intercept),
    )
