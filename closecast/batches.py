"""Utilities for grouping rows within the Arrow batches that a Python task receives."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType


def iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch],
    key_cols: Sequence[str],
    max_rows: int | None = None,
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches sorted by a non-null key so no group spans two, and yield each with its group slices.

    If `max_rows` is set, larger groups are split into chunks of at most that many rows.
    """
    carryover = None
    for batch in filter(len, batches):
        combined = batch if carryover is None else pa.concat_batches([carryover, batch])
        *complete_slices, last_slice = find_group_slices(combined, key_cols, max_rows)
        carryover = combined[last_slice]
        if complete_slices:
            yield combined[: last_slice.start], complete_slices
    if carryover is not None:
        yield carryover, [slice(0, len(carryover))]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least `min_rows` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def find_group_slices(
    batch: pa.RecordBatch, key_cols: Sequence[str], max_rows: int | None = None
) -> list[slice]:
    """Return a slice for each group in a sorted batch, splitting groups larger than `max_rows`."""
    key_changed = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in key_cols
    ]
    starts = [0, *(np.flatnonzero(np.any(key_changed, axis=0)) + 1).tolist()]
    if max_rows:
        starts = [
            start
            for bounds in pairwise([*starts, len(batch)])
            for start in range(*bounds, max_rows)
        ]
    return [slice(*bounds) for bounds in pairwise([*starts, len(batch)])]


def iter_groups(
    batches: Iterable[pa.RecordBatch],
    key_cols: Sequence[str],
    max_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each group found by `iter_group_aligned_batches` as its own batch."""
    return (
        batch[group]
        for batch, groups in iter_group_aligned_batches(batches, key_cols, max_rows)
        for group in groups
    )


def group_indices_by_key(
    batch: pa.RecordBatch, key_cols: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in an unsorted batch with its row indices."""
    indexed = pa.table(
        append_columns(batch.select(key_cols), ["_row"], [np.arange(len(batch))])
    )
    groups = indexed.group_by(key_cols, use_threads=False).aggregate([("_row", "list")])
    return zip(
        zip(*(groups[name].to_pylist() for name in key_cols)),
        groups["_row_list"].to_numpy(),
    )


def append_columns(
    batch: pa.RecordBatch, names: Iterable[str], arrays: Iterable
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch([*batch.columns, *arrays], [*batch.column_names, *names])


def add_double_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return the schema with a double field appended for each name."""
    return StructType([*schema, *(StructField(name, DoubleType()) for name in names)])


def spark_to_arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
