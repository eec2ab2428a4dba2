"""Run a caller's pandas function over each ticker's ordered series.

A series that is too long for one task is processed block by block, in parallel. The caller says how blocks
connect: a transform with a `Carry`, a reduction by merging partial records.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from closecast.batches import arrow_schema, with_arrays, with_doubles
from closecast.operators.series import BLOCK, Series

Record = Mapping[str, object]


@dataclass(frozen=True)
class Carry:
    """How to replace all earlier blocks by a few *stand-in* values that have the same effect on a function.

    `summarize` reduces one block's values to a few numbers. `extend` turns the stand-ins before a block, at
    first none, and that block's summary into the stand-ins after it.
    """

    summarize: Callable[[pd.Series], Sequence[float]]
    extend: Callable[[Sequence[float], Sequence[float]], Sequence[float]]

    @classmethod
    def last(cls, rows: int) -> "Carry":
        """The carry for any function that looks back at most that many rows."""
        return cls(
            lambda values: values.tail(rows).tolist(),
            lambda earlier, tail: [*earlier, *tail][-rows:] if rows else [],
        )


def transform_series(
    series: Series,
    function: Callable[[pd.Series], ArrayLike],
    columns: Mapping[str, str],
    carry: Carry,
) -> Series:
    """For each `output: input` in `columns`, add the length-preserving function of that numeric input.

    Nulls reach the function as NaN, and NaN comes back as null. `carry` connects the blocks of a long series.
    """
    key = list(series.key)
    order = series.order
    block_key = [*series.key, BLOCK]

    def apply(values: np.ndarray) -> np.ndarray:
        result = np.asarray(function(pd.Series(values, copy=True)), float)
        if result.shape != values.shape:
            raise ValueError(
                f"The series function turned {len(values)} values into {result.size}"
            )
        return result

    def transform_whole(rows: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        inputs = [_values(rows, source) for source in columns.values()]
        results = [
            np.concatenate([apply(values[own]) for own in slices]) for values in inputs
        ]
        return with_arrays(
            rows, columns, (pa.array(result, from_pandas=True) for result in results)
        )

    def summarize_block(block: pa.Table) -> pa.Table:
        rows = _in_order(block, order)
        summaries = {
            out: [carry.summarize(pd.Series(_values(rows, source)))]
            for out, source in columns.items()
        }
        return _with_lists(rows.select(block_key)[:1], summaries)

    def connect_blocks(summaries: pa.Table) -> pa.Table:
        blocks = _in_order(summaries, [BLOCK])
        before = {
            out: list(
                accumulate(blocks[out].to_pylist()[:-1], carry.extend, initial=[])
            )
            for out in columns
        }
        return _with_lists(blocks.select(block_key), before)

    def transform_block(block: pa.Table, stand_ins: pa.Table) -> pa.Table:
        rows = _in_order(block, order)
        inputs = [
            np.append(stand_ins[out][0].as_py(), _values(rows, source))
            for out, source in columns.items()
        ]
        results = [
            pa.array(apply(values)[-len(rows) :], from_pandas=True) for values in inputs
        ]
        return pa.table(with_arrays(rows, columns, results))

    whole = series.map_whole(
        transform_whole, with_doubles(series.whole.schema, columns)
    )
    if series.split is None:
        return series.with_parts(whole, None)
    rows = series.blocks()
    blocks = rows.groupBy(*block_key)
    lists = StructType(
        [
            *rows.select(*block_key).schema,
            *(StructField(c, ArrayType(DoubleType())) for c in columns),
        ]
    )
    stand_ins = (
        blocks.applyInArrow(summarize_block, lists)
        .groupBy(*key)
        .applyInArrow(connect_blocks, lists)
    )
    paired = blocks.cogroup(stand_ins.groupBy(*block_key))
    return series.with_parts(
        whole, paired.applyInArrow(transform_block, with_doubles(rows.schema, columns))
    )


def reduce_series(
    series: Series,
    summarize: Callable[[pd.DataFrame], Record],
    finish: Callable[[list[Record]], Record | None],
    schema: str,
) -> DataFrame:
    """Reduce each series to its key and one record of the given schema, or to no row.

    `summarize` turns consecutive rows into a record. `finish` gets a series' records in order, only one
    unless the series is split, and returns the result or None.
    """
    key = list(series.key)
    order = series.order
    block_key = [*series.key, BLOCK]
    fields = StructType.fromDDL(schema)
    record_schema = arrow_schema(schema)

    def keyed(keys: pa.RecordBatch, records: list[Record | None]) -> pa.RecordBatch:
        found = pa.RecordBatch.from_pylist(
            [record for record in records if record is not None], record_schema
        )
        return with_arrays(
            keys.filter([record is not None for record in records]),
            found.column_names,
            found.columns,
        )

    def reduce_whole(rows: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        frame = rows.to_pandas()
        keys = rows.select(key).take([own.start for own in slices])
        return keyed(
            keys,
            [finish([summarize(frame[own].reset_index(drop=True))]) for own in slices],
        )

    def reduce_block(block: pa.Table) -> pa.Table:
        rows = _in_order(block, order)
        return pa.table(
            keyed(rows.select(block_key)[:1], [summarize(rows.to_pandas())])
        )

    def merge_blocks(records: pa.Table) -> pa.Table:
        parts = _in_order(records, [BLOCK])
        return pa.table(
            keyed(
                parts.select(key)[:1],
                [finish(parts.select(record_schema.names).to_pylist())],
            )
        )

    result_schema = StructType([*series.whole.select(*key).schema, *fields])
    whole = series.map_whole(reduce_whole, result_schema)
    if series.split is None:
        return whole
    rows = series.blocks()
    parts = rows.groupBy(*block_key).applyInArrow(
        reduce_block, StructType([*rows.select(*block_key).schema, *fields])
    )
    return whole.unionByName(
        parts.groupBy(*key).applyInArrow(merge_blocks, result_schema)
    )


def _in_order(rows: pa.Table, order: Sequence[str]) -> pa.RecordBatch:
    return pa.concat_batches(
        rows.sort_by([(column, "ascending") for column in order]).to_batches()
    )


def _values(rows: pa.RecordBatch, column: str) -> np.ndarray:
    return rows[column].to_numpy(zero_copy_only=False).astype(float)


def _with_lists(keys: pa.RecordBatch, lists: Mapping[str, list]) -> pa.Table:
    return pa.table(
        with_arrays(
            keys,
            lists,
            (pa.array(values, pa.list_(pa.float64())) for values in lists.values()),
        )
    )
