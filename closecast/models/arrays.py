"""Conversions between Arrow data and the NumPy matrices that models work on inside a task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closecast.settings import LABEL_COLUMN


class SeriesArrays(NamedTuple):
    """One series' training features and labels, and the feature rows that are to be predicted."""

    features: np.ndarray
    labels: np.ndarray
    wanted: np.ndarray


# Fits a model on each of several series, and gives for each series all its predictions for the wanted rows.
SeriesPredictor = Callable[[Sequence[SeriesArrays]], list[list[np.ndarray]]]


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """The columns as a matrix of doubles, with NaN for null."""
    matrix = np.empty((rows.num_rows, len(columns)))
    for index, column in enumerate(columns):
        matrix[:, index] = rows[column].to_numpy(zero_copy_only=False)
    return matrix


def to_bool_array(rows: pa.RecordBatch, column: str) -> np.ndarray:
    """A boolean column without nulls."""
    return rows[column].to_numpy(zero_copy_only=False)


def to_record_batch(rows: pa.ListScalar) -> pa.RecordBatch:
    """The rows held in one value of type `array<struct>`."""
    return pa.RecordBatch.from_struct_array(rows.values)


def to_training_arrays(
    rows: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels in series order, so that the bootstrap draws don't depend on the shuffle."""
    matrix = to_matrix(rows, [*features, LABEL_COLUMN])[
        np.argsort(rows["usable_no"].to_numpy())
    ]
    return matrix[:, :-1], matrix[:, -1]
