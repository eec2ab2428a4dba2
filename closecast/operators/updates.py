"""Change data capture (CDC) for price bars: merges, incremental refreshes and revision history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lead, lit, struct, when

from closecast.operators.bars import (
    GROUPED_ROWS_PER_TASK,
    clean_bars,
    daily_series,
    latest_bars,
)
from closecast.operators.series import Series, running_count
from closecast.partitioning import KeySet
from closecast.settings import OHLCV_COLUMNS
from closecast.sources.versioned import VersionedTable
from closecast.sources.workspace import stage

UPSERT = "upsert"
DELETE = "delete"
STORED = "stored"
CHANGE_ORDER = ("sent_at", "update_id")

# Computes a derived table's rows from a Series and the set of tickers it covers (None means all tickers).
ComputeFunction = Callable[[Series, KeySet | None], DataFrame]

_BAR_SCHEMA = (
    "name string, date date, open double, high double, low double, close double, volume bigint, "
    "kind string, sent_at timestamp_ntz, update_id bigint, was_stored boolean, version bigint"
)


def filter_valid_changes(updates: DataFrame) -> DataFrame:
    """Return upserts and deletes with a valid key, nulling non-finite prices and the OHLCV values of deletes."""
    changes = clean_bars(updates.where(col("kind").isin(UPSERT, DELETE)))
    return changes.withColumns(
        {column: when(col("kind") == UPSERT, col(column)) for column in OHLCV_COLUMNS}
    )


class BarStore:
    """A versioned price panel, keyed by name and date and updated from the change feed.

    Each row records the last change applied to it, and deletes are kept as tombstones. This makes late, duplicate
    and out-of-order changes safe: a stale upsert cannot restore a bar that a newer delete removed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _BAR_SCHEMA, ["name", "date"])

    @property
    def version(self) -> int:
        """The current version: 0 after the initial load, increasing with each batch of changes applied."""
        return self._table.version or 0

    def load(self, prices: DataFrame) -> None:
        """Initialize the store with the latest bar per ticker and date. Does nothing if already initialized."""
        if not self._table.has(0):
            metadata_columns = {
                "kind": lit(STORED),
                "was_stored": lit(True),
                "version": lit(0),
            }
            bars = daily_series(prices, rows_per_task=GROUPED_ROWS_PER_TASK).per_part(
                latest_bars
            )
            self._table.overwrite(0, bars.withColumns(metadata_columns))

    def apply(self, updates: DataFrame, version: int | None = None) -> None:
        """Atomically merge a batch of changes as `version`, which defaults to the next version."""
        version = self.version + 1 if version is None else version
        changes = filter_valid_changes(updates)
        existing = self._table.read_matching(changes, "name", "date")
        existing = existing.select(
            "name", "date", "was_stored", struct(*CHANGE_ORDER).alias("applied")
        )
        latest = latest_bars(
            changes, CHANGE_ORDER, [*OHLCV_COLUMNS, "kind", *CHANGE_ORDER]
        )
        is_newer = col("applied.sent_at").isNull() | (
            struct(*CHANGE_ORDER) > col("applied")
        )
        new_changes = (
            latest.join(existing, ["name", "date"], "left")
            .where(is_newer)
            .fillna({"was_stored": False})
        )
        self._table.merge(version, new_changes.withColumn("version", lit(version)))

    def bars(self, tickers: KeySet | None = None) -> DataFrame:
        """Return the current bars of `tickers` (default all), with `origin` 'stored', 'updated' or 'inserted'."""
        origin = (
            when(col("kind") == STORED, STORED)
            .when(col("was_stored"), "updated")
            .otherwise("inserted")
        )
        current = self._table.read(tickers).where(col("kind") != DELETE)
        return current.select(
            "name",
            "date",
            "update_id",
            "sent_at",
            *OHLCV_COLUMNS,
            origin.alias("origin")
        )

    def names_changed_after(self, version: int) -> DataFrame:
        """Return the tickers with a bar upserted or deleted after `version`."""
        return (
            self._table.written_after(version)
            .where(col("version") > version)
            .select("name")
            .distinct()
        )

    def refresh(self, table: VersionedTable, compute_fn: ComputeFunction) -> None:
        """Incrementally refresh a per-ticker derived table to this store's version.

        The first call computes all tickers. Later calls recompute only those changed since the table's version.
        """
        table_version = table.version
        if table_version is None:
            table.overwrite(self.version, compute_fn(self._series(), None))
        elif table_version < self.version:
            changed_tickers = KeySet.of(self.names_changed_after(table_version), "name")
            table.replace(
                self.version,
                changed_tickers,
                compute_fn(self._series(changed_tickers), changed_tickers),
            )

    def _series(self, tickers: KeySet | None = None) -> Series:
        return Series.by_day(self.bars(tickers).select("name", "date", *OHLCV_COLUMNS))


def build_revision_history(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar in the change feed, starting with its stored version."""
    changes = filter_valid_changes(updates)
    stored = latest_bars(KeySet.of(changes, "name", "date").select(prices))
    stored = stage(stored, "revised-bars").withColumn("kind", lit(STORED))
    versions = changes.unionByName(stored, allowMissingColumns=True)

    def add_valid_to(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", lead("sent_at").over(window))

    return (
        Series.of(versions, CHANGE_ORDER, key=("name", "date"), drop_copies=True)
        .rolling(add_valid_to, before=0, after=1)
        .accumulate(version_no=running_count())
        .with_columns(valid_from=col("sent_at"))
        .rows.select(
            "name",
            "date",
            "version_no",
            "kind",
            "valid_from",
            "valid_to",
            *OHLCV_COLUMNS
        )
    )
