"""Shuffle partition sizing and join strategy selection based on row counts and byte sizes."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

MAX_TASKS = 2**18
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 2**26
MAX_LISTED_KEYS = 50


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count for `rows`, rounded up to a multiple of the core count and capped at `MAX_TASKS`."""
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(rows / rows_per_task / cores))
    return min(waves * cores, MAX_TASKS)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle of unknown size: one per core, or the session setting if higher."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(configured or 0), spark.sparkContext.defaultParallelism)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `max_rows`, an upper bound on its row count, is within the broadcast limit.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def broadcast_or_shuffle(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `rows` is within the broadcast limit; otherwise hint a sort-merge join.

    Spark estimates table size from file size, so it could auto-broadcast millions of well-compressed sorted keys.
    """
    return broadcast(df) if rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame of any row width if its row count and byte size are within limits. Scans it once."""
    row_bytes = octet_length(to_json(struct("*")))
    row_count, total_bytes = df.agg(F.count("*"), zeroifnull(F.sum(row_bytes))).first()
    return (
        broadcast_if_small(df, row_count) if total_bytes <= MAX_BROADCAST_BYTES else df
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in `keys`, joining on all of its columns."""
    return rows.join(keys, keys.columns, "semi").select(*rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in `keys`, the complement of `semi_join`."""
    return rows.join(keys, keys.columns, "anti").select(*rows.columns)


@dataclass(frozen=True)
class KeySet:
    """A set of distinct keys that filters rows using the cheapest strategy for its size.

    Small sets use an IN predicate, which is pushed down to skip Parquet row groups. Larger sets use a broadcast
    join, and the largest a shuffle join.
    """

    keys: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "KeySet":
        """Build a key set from the distinct values of `columns` in `rows`."""
        keys = rows.select(*columns).distinct()
        return cls(keys, keys.count())

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key in the set."""
        if self._filter is not None:
            rows = rows.where(self._filter)
        return (
            rows
            if self._filter_suffices
            else semi_join(rows, broadcast_if_small(self.keys, self.count))
        )

    def reject(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match no key in the set."""
        if self._filter_suffices:
            return rows.where(~self._filter.eqNullSafe(True))
        return anti_join(rows, broadcast_if_small(self.keys, self.count))

    @cached_property
    def _filter(self) -> Column | None:
        """An IN predicate on the first key column, or None if there are more than `MAX_LISTED_KEYS` keys."""
        if self.count > MAX_LISTED_KEYS:
            return None
        return col(self.keys.columns[0]).isin([key[0] for key in self.keys.collect()])

    @property
    def _filter_suffices(self) -> bool:
        return len(self.keys.columns) == 1 and self._filter is not None
