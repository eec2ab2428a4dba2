"""Data quality jobs for the stored price panel."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from closecast.operators import quality, repair, splits
from closecast.operators.bars import (
    daily_series,
    deduplicate,
    get_last_row_per_day,
    latest_bars,
)
from closecast.operators.indicators import with_indicators
from closecast.operators.trading_days import find_calendar_gaps
from closecast.plans.inputs import load_daily_bars, load_daily_closes
from closecast.settings import BATCH
from closecast.sources import deliveries
from closecast.sources.files import save_parquet, write_parquet
from closecast.sources.tables import read_table
from closecast.sources.workspace import resolve_output_folder, scratch_scope, stage


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column by month: null count, non-finite count, range and mean."""
    return quality.profile_by_month(read_table(spark, data_dir, "daily_prices"))


def bar_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every bar against the basic price rules and return one row per bar and violated rule.

    Writes each bar to either `clean_bars` or `quarantined_bars`.
    """
    prices, calendar = (
        read_table(spark, data_dir, table)
        for table in ("daily_prices", "trading_calendar")
    )
    validated = quality.with_rule_violations(prices, calendar)
    folder = resolve_output_folder(spark, output_dir, "validation")
    is_valid = size("rules") == 0
    write_parquet(validated.where(is_valid).drop("rules"), f"{folder}/clean_bars")
    invalid_bars = save_parquet(
        validated.where(~is_valid), f"{folder}/quarantined_bars"
    )
    return invalid_bars.select("row_id", explode("rules").alias("rule"), "name", "date")


def repaired_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a clean panel: apply the change feed and backfill invalid or missing days from the CSV deliveries.

    Writes `delivered`, `rejected_lines`, `quarantined_bars` and `panel` under `repair`.
    """
    tables = ("daily_prices", "bar_updates", "price_files", "trading_calendar")
    prices, updates, files, calendar = (
        read_table(spark, data_dir, table) for table in tables
    )
    folder = f"{resolve_output_folder(spark, output_dir, 'repair')}/repair"
    delivered, _ = deliveries.load(
        files, f"{folder}/delivered", f"{folder}/rejected_lines"
    )
    delivered = latest_bars(delivered, deliveries.DELIVERY_ORDER)
    # Persisting to executor disk preserves the partitioning by name and date, so selecting a candidate needs no shuffle.
    candidates = repair.candidates(prices, updates, delivered, calendar).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        with scratch_scope(spark):
            # Staging materializes all candidates before the previous quarantine output is overwritten.
            write_parquet(
                stage(repair.filter_invalid_bars(candidates), "faulty-candidates"),
                f"{folder}/quarantined_bars",
            )
        return save_parquet(
            repair.select_first_valid_bars(candidates), f"{folder}/panel"
        )
    finally:
        candidates.unpersist()


def dedupe_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the last one loaded and flagging conflicting duplicates.

    Writes `unique_bars`.
    """
    bars = deduplicate(read_table(spark, data_dir, "daily_prices"))
    return save_parquet(
        bars, f"{resolve_output_folder(spark, output_dir, 'dedupe')}/unique_bars"
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each ticker's history, which row-based windows silently skip."""
    dates = daily_series(read_table(spark, data_dir, "daily_prices"), values=())
    return find_calendar_gaps(dates, read_table(spark, data_dir, "trading_calendar"))


def flat_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged closes (halts or stale prices) long enough to leave the RSI undefined."""
    return quality.find_flat_runs(load_daily_closes(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price jumps by a factor of 1.5 or more. A reverting jump suggests a typo; a persistent one suggests a split."""
    jumps = quality.find_price_jumps(load_daily_closes(spark, data_dir))
    return jumps.select(
        "row_id", "name", "date", "previous_close", "close", "ratio", "reverts"
    )


def split_adjusted_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect unadjusted stock splits and back-adjust earlier bars so indicators are computed on a continuous series.

    Uses the last loaded bar for each day. Writes `share_splits` and `adjusted_panel`.
    """
    series = get_last_row_per_day(load_daily_bars(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "splits")
    detected_splits = save_parquet(splits.find_splits(series), f"{folder}/share_splits")
    adjusted = with_indicators(splits.adjust_for_splits(series, detected_splits)).rows
    return save_parquet(
        adjusted.select("name", "date", "split_factor", *BATCH.features),
        f"{folder}/adjusted_panel",
    )


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the panel with `listings`: unlisted tickers, listings without prices, bars outside the listing period."""
    prices, listings = (
        read_table(spark, data_dir, table) for table in ("daily_prices", "listings")
    )
    return quality.compute_listing_coverage(prices, listings)
