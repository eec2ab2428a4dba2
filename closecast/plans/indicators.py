"""Jobs that compute indicators and signals over the daily panel."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from closecast.operators import indicators, signals
from closecast.operators.bars import clean_bars, daily_series, get_last_row_per_day
from closecast.operators.grouped import transform_series
from closecast.operators.series import Series
from closecast.operators.smoothing import ExponentialMean, with_wilder_rsi
from closecast.plans.inputs import load_daily_bars, load_daily_closes
from closecast.settings import OHLCV_COLUMNS, BATCH, ZERO_FILL
from closecast.sources import deliveries
from closecast.sources.files import save_parquet
from closecast.sources.tables import read_table, table_path
from closecast.sources.workspace import resolve_output_folder

SWEPT_SMA_WINDOWS = (10, 20, 50, 200)
SWEPT_RSI_WINDOWS = (7, 14, 28)
EMA_SPAN = 20


def add_indicators(
    spark: SparkSession, data_dir: str, keep_other_columns: bool = False
) -> DataFrame:
    """Add the 20-period SMA and 14-period RSI to every bar. Both require a full window.

    With `keep_other_columns`, extra columns in the stored panel are appended, except existing SMA and RSI columns.
    """
    if not keep_other_columns:
        return indicators.with_indicators(load_daily_bars(spark, data_dir)).rows
    schema_columns = read_table(spark, data_dir, "daily_prices").columns
    prices = spark.read.parquet(table_path(data_dir, "daily_prices")).drop(
        BATCH.sma_column, BATCH.rsi_column
    )
    series = daily_series(
        prices.select(*schema_columns, struct("*").alias("stored")),
        [*OHLCV_COLUMNS, "stored"],
    )
    extra_columns = [
        col("stored")[column].alias(column)
        for column in prices.drop(*schema_columns).columns
    ]
    df = indicators.with_indicators(series).rows
    return df.select(*df.drop("stored").columns, *extra_columns)


def add_indicators_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the SMA and the RSI variant that treats null price changes as zero."""
    return indicators.with_indicators(
        load_daily_bars(spark, data_dir), replace(BATCH, rsi_variant=ZERO_FILL)
    ).rows


def indicators_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an indicator table from raw CSV deliveries, preserving any extra columns.

    Keeps the last delivered bar per ticker and date.
    Writes `panel`, `rejected` and `indicators` under `file_indicators`.
    """
    files = read_table(spark, data_dir, "price_files")
    base_dir = (
        f"{resolve_output_folder(spark, output_dir, 'indicators')}/file_indicators"
    )
    panel, _ = deliveries.load(
        files, f"{base_dir}/panel", f"{base_dir}/rejected", with_extras=True
    )
    series = get_last_row_per_day(
        Series.of(clean_bars(panel), ["date", *deliveries.DELIVERY_ORDER])
    )
    columns = [
        "name",
        "date",
        "file_id",
        *BATCH.features,
        "extra_headers",
        "extra_values",
    ]
    return save_parquet(
        indicators.with_indicators(series).rows.select(*columns),
        f"{base_dir}/indicators",
    )


def gain_loss_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate RSI values: price changes, gains, losses and their 14-period averages."""
    return indicators.with_gains_and_losses(
        load_daily_closes(spark, data_dir)
    ).rows.drop("close")


def rsi_variant_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows where the two RSI variants differ, with the cause."""
    mismatches = indicators.find_rsi_mismatches(load_daily_closes(spark, data_dir))
    return mismatches.select(
        "row_id", "name", "date", "series_no", "rsi_zero_fill", "cause"
    )


def indicator_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMA and RSI for several window lengths at once, as candidates for feature selection."""
    series = indicators.with_indicator_sweep(
        load_daily_closes(spark, data_dir), SWEPT_SMA_WINDOWS, SWEPT_RSI_WINDOWS
    )
    return series.rows.drop("close")


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly bars and compute their SMA and RSI."""
    return indicators.resample_weekly_with_indicators(load_daily_bars(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, as used by charting tools."""
    return with_wilder_rsi(load_daily_closes(spark, data_dir)).rows.drop("close")


def series_transform_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-period exponential moving average by applying a pandas function to each ticker's closes."""
    ema = ExponentialMean.of_span(EMA_SPAN)
    return transform_series(
        load_daily_closes(spark, data_dir), ema, {f"ema{EMA_SPAN}": "close"}, ema.carry
    ).rows


def series_reduce_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with a pandas function that reduces its series to one row."""
    return signals.compute_max_drawdowns(load_daily_closes(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker's close crosses its moving average."""
    crossovers = signals.find_crossovers(load_daily_closes(spark, data_dir))
    return crossovers.select("row_id", "name", "date", "direction", "close", "sma20")


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: counts of tickers above their SMA, overbought and oversold, and the mean RSI."""
    return signals.compute_market_breadth(load_daily_closes(spark, data_dir))


def daily_rsi_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten tickers by RSI for each day."""
    return signals.rank_rsi_leaders(load_daily_closes(spark, data_dir))
