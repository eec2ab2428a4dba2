"""Skew-aware window operations over ordered series of any length.

A window partitioned by ticker sends each ticker to one task. That is the cheapest plan for almost every
ticker, but fails for a skewed one that holds a large share of the table. `Series` therefore counts the rows per
key first and keeps two DataFrames:

* `whole`: unsplit series of at most one block. They are shuffled once, by key, and every later window or
  aggregation reuses that partitioning.
* `split`: skewed series. They are range-sorted, numbered and split into blocks that run in parallel. Rolling
  frames use overlapping rows from adjacent blocks, and cumulative aggregates get a carry from the preceding
  blocks, so the results match those of a single window over the full series.

If no key is skewed, `split` is None and the plan is the plain window plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from closecast.batches import (
    iter_group_aligned_batches,
    coalesce_batches,
    find_group_slices,
)
from closecast.operators.ordering import with_global_row_number
from closecast.partitioning import MAX_TASKS, KeySet, broadcast_if_small, task_count
from closecast.sources.workspace import stage

BLOCK_ROWS_SETTING = "spark.closecast.series.blockRows"
DEFAULT_BLOCK_ROWS = 50_000
MAX_BLOCK_ROWS = 250_000
WINDOW_ROWS_PER_TASK = 1_000_000
MIN_BLOCK_ROWS = 2_000
BLOCKS_PER_CORE = 8

POSITION = "_position"
BLOCK = "_block"


def block_rows(spark: SparkSession) -> int:
    """Return the row count above which a series is split. It affects only the query plan, never the results."""
    return min(
        int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))), MAX_BLOCK_ROWS
    )


@dataclass(frozen=True)
class CumulativeAggregate:
    """An associative aggregate from the first row of a series up to `end`, a frame bound relative to each row.

    `combine` merges the aggregate of the preceding blocks with the aggregate within the current block.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    end: int = Window.currentRow


def running_sum(value: Column) -> CumulativeAggregate:
    """Return the cumulative sum of `value`, which must not be null."""
    return CumulativeAggregate(
        value, F.sum, lambda carry, local: zeroifnull(carry) + local
    )


def running_count(condition: Column | bool = True) -> CumulativeAggregate:
    """Return the cumulative count of rows matching a non-null condition; by default, the row number in the series."""
    return running_sum(lit(condition).cast("bigint"))


def running_max(value: Column) -> CumulativeAggregate:
    """Return the cumulative maximum of `value`."""
    return CumulativeAggregate(value, F.max, greatest)


def running_min(value: Column) -> CumulativeAggregate:
    """Return the cumulative minimum of `value`."""
    return CumulativeAggregate(value, F.min, least)


def last_non_null(value: Column) -> CumulativeAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return CumulativeAggregate(
        value,
        partial(last, ignorenulls=True),
        lambda carry, local: coalesce(local, carry),
    )


def previous_non_null(value: Column) -> CumulativeAggregate:
    """Return the last non-null value before the current row."""
    return replace(last_non_null(value), end=-1)


def over_whole_series(agg: CumulativeAggregate) -> CumulativeAggregate:
    """Extend the aggregate's frame to cover the entire series."""
    return replace(agg, end=Window.unboundedFollowing)


@dataclass(frozen=True)
class SkewedKeys(KeySet):
    """The keys of the series that are too long for one task, with their total row count and block size."""

    rows: int
    block_rows: int

    @property
    def most_blocks(self) -> int:
        """An upper bound on the number of (key, block) pairs."""
        return math.ceil(self.rows / self.block_rows) + self.count

    def tasks(self, rows_per_task: int = WINDOW_ROWS_PER_TASK) -> int:
        """Return the number of tasks to distribute the skewed rows across."""
        return task_count(self.keys.sparkSession, self.rows, rows_per_task)


@dataclass(frozen=True)
class Series:
    """Rows grouped by `key` and totally ordered by `order` within each key. Keys are never null."""

    whole: DataFrame
    order: tuple[str, ...]
    key: tuple[str, ...] = ("name",)
    split: DataFrame | None = None
    long_keys: SkewedKeys | None = None
    has_gaps: bool = False
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        key: Sequence[str] = ("name",),
        *,
        drop_copies: bool = False,
        rows_per_task: int = WINDOW_ROWS_PER_TASK,
    ) -> Series:
        """Build a Series from a DataFrame. Runs one aggregation over the key columns to detect skewed keys.

        `drop_copies` removes exact duplicates, which are the only rows allowed to tie on `order`.
        `rows_per_task` sizes the shuffle partitions for the downstream work.
        """
        spark = df.sparkSession
        skew_threshold = block_rows(df.sparkSession)
        key_counts = df.groupBy(*key).count()
        skewed_length = when(col("count") > skew_threshold, col("count"))
        [(total_row_count, skewed_row_count, skewed_key_count)] = key_counts.agg(
            zeroifnull(F.sum("count")),
            zeroifnull(F.sum(skewed_length)),
            count(skewed_length),
        ).collect()

        whole, split, skewed_keys = df, None, None
        if skewed_key_count:
            keys = stage(
                key_counts.where(skewed_length.isNotNull()).select(*key), "long-keys"
            )
            skewed_keys = SkewedKeys(
                keys,
                skewed_key_count,
                skewed_row_count,
                _choose_block_size(spark, skewed_row_count),
            )
            whole = skewed_keys.reject(df)
            split = skewed_keys.select(df)
        tasks = task_count(spark, total_row_count - skewed_row_count, rows_per_task)
        series = cls(
            whole.repartition(tasks, *key),
            tuple(order),
            tuple(key),
            split,
            skewed_keys,
            tasks=tasks,
        )
        return series._without_copies() if drop_copies else series

    @classmethod
    def by_day(cls, df: DataFrame, date_col: str = "date") -> Series:
        """Build a Series from one row per name and day. The calendar bounds each series' length, so none is split."""
        return cls(df, (date_col,))

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        return self.per_part(lambda df: df)

    @property
    def long_rows(self) -> DataFrame | None:
        """The rows of the skewed series, without the internal position and block columns."""
        return None if self.split is None else self.split.drop(POSITION, BLOCK)

    def with_parts(self, whole: DataFrame, skewed_df: DataFrame | None) -> Series:
        """Return a copy with both parts replaced by DataFrames derived from them, with the same keys."""
        split = None if skewed_df is None else skewed_df.drop(POSITION, BLOCK)
        return replace(self, whole=whole, split=split, has_gaps=False)

    def per_part(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-key transformation, such as an aggregation that groups by the key, and union the parts.

        Unlike transforming `rows`, this lets the unsplit series reuse their partitioning.
        """
        result = transform(self.whole)
        return (
            result
            if self.split is None
            else result.unionByName(transform(self.long_rows))
        )

    def map_rows(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise transformation that adds, changes or drops columns."""
        split = None if self.split is None else transform(self.split)
        return replace(self, whole=transform(self.whole), split=split)

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns."""
        return self.map_rows(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> Series:
        """Remove columns."""
        return self.map_rows(lambda df: df.drop(*columns))

    def where(self, condition: Column) -> Series:
        """Filter rows. Removed rows no longer count towards window offsets."""
        return replace(self.map_rows(lambda df: df.where(condition)), has_gaps=True)

    def reordered(self, *order: str) -> Series:
        """Return the same series with a different total order within each key."""
        return replace(self.with_parts(self.whole, self.long_rows), order=order)

    def join(self, lookup: DataFrame, rows_per_key: int = 1) -> Series:
        """Inner-join a lookup table with at most `rows_per_key` rows per key, without reshuffling the series."""
        key = list(self.key)
        if self.split is None:
            return self.with_parts(self.whole.join(lookup, key), None)
        lookup = stage(lookup, "per-key")
        skewed_lookup = broadcast_if_small(
            self.long_keys.select(lookup), self.long_keys.count * rows_per_key
        )
        return self.with_parts(
            self.whole.join(lookup, key), self.long_rows.join(skewed_lookup, key)
        )

    def rolling(
        self,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
    ) -> Series:
        """Add columns using window functions that read at most `before` preceding and `after` following rows."""
        whole = compute(self.whole, self._window())
        if self.split is None:
            return replace(self, whole=whole)
        position = col(POSITION)
        numbered = (self.reordered(*self.order) if self.has_gaps else self)._numbered()
        target_blocks = sequence(
            self._block_at(position - after), self._block_at(position + before)
        )
        padded = compute(
            self._by_block(numbered.withColumn(BLOCK, explode(target_blocks))),
            self._window(BLOCK),
        )
        split = padded.where(col(BLOCK) == self._block_at(position))
        return replace(self, whole=whole, split=split, has_gaps=False)

    def accumulate(self, **columns: CumulativeAggregate) -> Series:
        """Add columns that aggregate over all preceding rows of the series, or over the entire series."""
        whole = self.whole.withColumns(
            {
                name: _aggregate_over_window(c, self._window())
                for name, c in columns.items()
            }
        )
        return replace(
            self,
            whole=whole,
            split=None if self.split is None else self._carried(columns),
        )

    def map_whole(
        self,
        func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
        schema: StructType | str,
        columns: Sequence[str] = ("*",),
        versions: Sequence[str] = (),
        least_rows: int = 1,
    ) -> DataFrame:
        """Apply a Python function to the unsplit series, passing it a sorted Arrow batch and one slice per series.

        `applyInArrow` would open an Arrow stream per series, which for a few hundred rows costs more than the
        computation itself. Rows of one key that differ in the `versions` columns get separate, adjacent slices.
        Every batch except the last of a task has at least `least_rows` rows.
        """
        key = self.key
        ordered = replace(self, order=(*versions, *self.order))

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(
                (batch for batch, _ in iter_group_aligned_batches(batches, key)),
                least_rows,
            ):
                yield func(batch, find_group_slices(batch, [*key, *versions]))

        return ordered.sorted_whole().select(*columns).mapInArrow(map_batches, schema)

    def sorted_whole(self) -> DataFrame:
        """Partition the unsplit series by key and sort them. Spark skips a shuffle or sort already done by a window."""
        clustered = (
            self.whole.repartition(self.tasks, *self.key)
            if self.tasks
            else self.whole.repartition(*self.key)
        )
        return clustered.sortWithinPartitions(*self.key, *self.order)

    def blocks(self) -> DataFrame:
        """Return the skewed rows with their `POSITION` in the sort order and their `BLOCK` number."""
        return self._by_block(self._numbered())

    def _numbered(self) -> DataFrame:
        if POSITION in self.split.columns:
            return self.split
        numbered = with_global_row_number(
            self.split, [*self.key, *self.order], POSITION, self.long_keys.tasks()
        )
        return numbered.withColumn(BLOCK, self._block_at(col(POSITION)))

    def _by_block(self, df: DataFrame) -> DataFrame:
        """Repartition by key and block. An explicit count stops AQE coalescing well-compressed blocks into one task."""
        return df.repartition(self.long_keys.tasks(), *self.key, BLOCK)

    def _without_copies(self) -> Series:
        """Deduplicate rows. Duplicates are adjacent in a sorted series; skewed series drop them before any shuffle."""
        window = self._window()
        matches_previous = [
            lag(column).over(window).eqNullSafe(col(column)) for column in self.order
        ]
        flagged = self.whole.withColumn(
            "_is_copy", reduce(and_, matches_previous, row_number().over(window) > 1)
        )
        whole = flagged.where("NOT _is_copy").drop("_is_copy")
        return self.with_parts(
            whole, None if self.split is None else self.split.distinct()
        )

    def _carried(self, columns: dict[str, CumulativeAggregate]) -> DataFrame:
        """Aggregate within each block, then across one summary row per block, and combine the two."""
        block_key = [*self.key, BLOCK]
        block_window = self._window(BLOCK)
        cross_block_window = Window.partitionBy(*self.key).orderBy(BLOCK)
        local_aggs = {}
        summaries = {}
        carries = {}
        results = {}
        for name, agg in columns.items():
            summary_col = f"_summary_{name}"
            carry_col = f"_carry_{name}"
            local_aggs[name] = _aggregate_over_window(agg, block_window)
            summaries[summary_col] = _aggregate_over_window(
                over_whole_series(agg), block_window
            )
            cross_block_agg = replace(agg, value=col(summary_col))
            if agg.end == Window.unboundedFollowing:
                carries[carry_col] = _aggregate_over_window(
                    cross_block_agg, cross_block_window
                )
                results[name] = col(carry_col)
            else:
                carries[carry_col] = _aggregate_over_window(
                    replace(cross_block_agg, end=-1), cross_block_window
                )
                results[name] = agg.combine(col(carry_col), col(name))

        is_first = row_number().over(block_window) == 1
        staged = stage(
            self.blocks().withColumns(
                {**local_aggs, **summaries, "_is_first": is_first}
            ),
            "blocks",
        )
        block_carries = (
            staged.where("_is_first").withColumns(carries).select(*block_key, *carries)
        )
        joined = staged.join(
            broadcast_if_small(block_carries, self.long_keys.most_blocks), block_key
        )
        return joined.withColumns(results).drop(*summaries, *carries, "_is_first")

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.key, *extra_partition_cols).orderBy(*self.order)

    def _block_at(self, position: Column) -> Column:
        return floor((position - 1) / self.long_keys.block_rows)


def _choose_block_size(spark: SparkSession, skewed_row_count: int) -> int:
    """Choose a block size that gives each core several blocks, increasing it only to cap the number of blocks."""
    target_size = math.ceil(
        skewed_row_count / spark.sparkContext.defaultParallelism / BLOCKS_PER_CORE
    )
    return max(
        min(block_rows(spark), max(target_size, MIN_BLOCK_ROWS)),
        math.ceil(skewed_row_count / MAX_TASKS),
    )


def _aggregate_over_window(agg: CumulativeAggregate, window: WindowSpec) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, agg.end)
    return agg.aggregate(agg.value).over(frame)
