"""Jobs that apply the change feed in `bar_updates` to stored tables.

With a new output folder, the jobs first initialize their tables from the stored panel. With a previously used
folder, they apply the feed to the existing tables, so reruns are idempotent and new feeds apply incrementally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from closecast.models.backtest import build_scorecard
from closecast.models.linear import LinearModel
from closecast.operators.indicators import with_indicators
from closecast.operators.samples import build_samples
from closecast.operators.series import Series
from closecast.operators.updates import (
    BarStore,
    ComputeFunction,
    build_revision_history,
)
from closecast.partitioning import KeySet
from closecast.settings import OHLCV_COLUMNS
from closecast.sources.files import save_parquet
from closecast.sources.tables import read_table
from closecast.sources.versioned import VersionedTable
from closecast.sources.workspace import resolve_output_folder

INDICATOR_SCHEMA = "name string, date date, close double, sma20 double, rsi14 double"
SCORE_SCHEMA = (
    "name string, rows_used bigint, lr_mae double, lr_rmse double, refreshed boolean"
)


def merge_bar_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically merge inserts, updates and deletes into the stored panel.

    Writes `bars`.
    """
    prices, updates = _read_panel_and_feed(spark, data_dir)
    store = BarStore(spark, f"{resolve_output_folder(spark, output_dir, 'merge')}/bars")
    store.load(prices)
    store.apply(updates)
    return store.bars().select("name", "date", *OHLCV_COLUMNS, "origin")


def bar_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with every version of each revised bar and its validity interval.

    Writes `history`.
    """
    history = build_revision_history(*_read_panel_and_feed(spark, data_dir))
    return save_parquet(
        history, f"{resolve_output_folder(spark, output_dir, 'revisions')}/history"
    )


def refresh_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the indicator table, recomputing only the tickers affected by the change feed.

    Writes `bars` and `indicators`.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    table = VersionedTable(
        spark, f"{folder}/indicators", INDICATOR_SCHEMA, ["name", "date"]
    )

    def compute_indicators(series: Series, _: KeySet | None) -> DataFrame:
        return with_indicators(
            Series(table.arrange(series.rows), series.order, ("bucket", *series.key))
        ).rows

    return _refresh_incrementally(
        data_dir, BarStore(spark, f"{folder}/bars"), table, compute_indicators
    )


def refresh_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the linear scorecard, refitting only the tickers affected by the change feed.

    Writes `bars` and `scorecard`.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    store = BarStore(spark, f"{folder}/bars")
    table = VersionedTable(spark, f"{folder}/scorecard", SCORE_SCHEMA, ["name"])

    def compute_scores(series: Series, _: KeySet | None) -> DataFrame:
        changed_tickers = store.names_changed_after(0).withColumn(
            "refreshed", lit(True)
        )
        scores = build_scorecard(build_samples(series), [LinearModel()])
        return scores.join(changed_tickers, "name", "left").fillna({"refreshed": False})

    return _refresh_incrementally(data_dir, store, table, compute_scores)


def _read_panel_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "daily_prices"), read_table(
        spark, data_dir, "bar_updates"
    )


def _refresh_incrementally(
    data_dir: str, store: BarStore, table: VersionedTable, compute: ComputeFunction
) -> DataFrame:
    prices, updates = _read_panel_and_feed(table.spark, data_dir)
    store.load(prices)
    store.refresh(table, compute)
    store.apply(updates)
    store.refresh(table, compute)
    return table.read()
