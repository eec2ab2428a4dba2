"""Least squares from compact sufficient statistics that can be computed per task and merged.

The features combine four nearly collinear prices with an unscaled volume, and the normal equations would square
the already large condition number. Rows are therefore summarized by a triangular QR factor, as in the
tall-and-skinny QR of Demmel, Grigori, Hoemmen and Langou (2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Variation below this fraction of a feature's magnitude is treated as rounding noise.
ROUNDING_TOLERANCE = 1e-10

# Ridge models exclude features whose standard deviation is below this.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class LinearFit:
    """A linear model on unscaled features. `offered` lists the candidate feature indices; the rest have slope 0."""

    fitted_rows: int
    intercept: float
    slopes: np.ndarray
    train_rmse: float
    offered: list[int]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + features @ self.slopes


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares on rows of features followed by a label.

    `factor.T @ factor` is the rows' weighted scatter matrix about their `mean`.
    """

    weight: float
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray | None = None) -> Moments:
        """Compute the moments of the rows. Shifting by the first row keeps a constant column exactly constant."""
        weights = np.ones(len(rows)) if weights is None else weights
        mean = rows[0] + weights @ (rows - rows[0]) / weights.sum()
        return cls(
            weights.sum(),
            mean,
            _compress_matrix((rows - mean) * np.sqrt(weights)[:, None]),
        )

    @classmethod
    def merge(cls, partials: Iterable[Moments]) -> Moments:
        """Merge partial moments into the moments of all their rows."""
        partials = list(partials)
        if len(partials) == 1:
            return partials[0]
        between_groups = cls.of(
            np.array([part.mean for part in partials]),
            np.array([part.weight for part in partials]),
        )
        stacked = np.vstack(
            [between_groups.factor, *(part.factor for part in partials)]
        )
        return cls(
            between_groups.weight, between_groups.mean, _compress_matrix(stacked)
        )

    def to_array(self) -> np.ndarray:
        """Serialize the moments as one `array<double>` value."""
        return np.concatenate(
            [[len(self.mean), self.weight], self.mean, self.factor.ravel()]
        )

    @classmethod
    def from_array(cls, values: np.ndarray) -> Moments:
        matrix = values[2:].reshape(-1, int(values[0]))
        return cls(values[1], matrix[0], matrix[1:])

    def least_squares(self, candidates: Sequence[int] | None = None) -> LinearFit:
        """Fit least squares with an intercept, choosing the minimum-norm slopes if the solution is not unique."""
        candidates = list(
            range(len(self.mean) - 1) if candidates is None else candidates
        )
        centered_norm = np.linalg.norm(self.factor, axis=0)
        magnitude = np.hypot(centered_norm, np.sqrt(self.weight) * self.mean)
        non_constant = [
            index
            for index in candidates
            if centered_norm[index] > ROUNDING_TOLERANCE * magnitude[index]
        ]

        # Determine the rank on features scaled to equal magnitude, but minimize the norm in their original units.
        scale = magnitude[non_constant]
        u, singular_values, vt = np.linalg.svd(self.factor[:, non_constant] / scale)
        rank = np.count_nonzero(singular_values > ROUNDING_TOLERANCE)
        slopes = (
            (self.factor[:, -1] @ u[:, :rank] / singular_values[:rank])
            @ vt[:rank]
            / scale
        )
        if rank < len(non_constant):
            null_space, _ = np.linalg.qr((vt[rank:] / scale).T)
            slopes -= null_space @ (slopes @ null_space)
        return self._fit(candidates, non_constant, slopes)

    def ridge(self, penalty: float) -> LinearFit:
        """Minimize squared error plus `penalty` times the squared slopes of the standardized features."""
        stddev = np.linalg.norm(self.factor[:, :-1], axis=0) / np.sqrt(self.weight)
        non_constant = np.flatnonzero(stddev >= MIN_STDDEV).tolist()
        u, singular_values, vt = np.linalg.svd(
            self.factor[:, non_constant] / stddev[non_constant], full_matrices=False
        )
        shrunk_coefs = (
            (self.factor[:, -1] @ u) * singular_values / (singular_values**2 + penalty)
        )
        return self._fit(
            non_constant, non_constant, shrunk_coefs @ vt / stddev[non_constant]
        )

    def _fit(
        self,
        candidates: list[int],
        active_indices: list[int],
        active_slopes: np.ndarray,
    ) -> LinearFit:
        slopes = np.zeros(len(self.mean) - 1)
        slopes[active_indices] = active_slopes
        residual_norm = np.linalg.norm(
            self.factor[:, :-1] @ slopes - self.factor[:, -1]
        )
        intercept = self.mean[-1] - self.mean[:-1] @ slopes
        return LinearFit(
            round(self.weight),
            intercept,
            slopes,
            residual_norm / np.sqrt(self.weight),
            candidates,
        )


def _compress_matrix(matrix: np.ndarray) -> np.ndarray:
    """Return a matrix with the same Gram matrix and no more rows than columns."""
    return matrix if len(matrix) <= matrix.shape[1] else np.linalg.qr(matrix, mode="r")
