"""Input loaders and helpers shared by most jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from closecast.models.forest import FOREST_ROWS_PER_TASK
from closecast.operators.bars import daily_series
from closecast.operators.samples import Samples, build_samples
from closecast.operators.series import WINDOW_ROWS_PER_TASK, Series
from closecast.settings import BATCH, LABEL_COLUMN, Settings
from closecast.sources.tables import read_table


def load_daily_bars(spark: SparkSession, data_dir: str) -> Series:
    """Load `daily_prices` as per-ticker series of OHLCV bars."""
    return daily_series(read_table(spark, data_dir, "daily_prices"))


def load_daily_closes(spark: SparkSession, data_dir: str) -> Series:
    """Load `daily_prices` as per-ticker series of closing prices."""
    return daily_series(read_table(spark, data_dir, "daily_prices"), ["close"])


def load_daily_samples(
    spark: SparkSession, data_dir: str, settings: Settings = BATCH
) -> Samples:
    """Load `daily_prices` as labelled samples with a train/test split."""
    return build_samples(load_daily_bars(spark, data_dir), settings)


def load_forest_samples(
    spark: SparkSession, data_dir: str, settings: Settings = BATCH
) -> Samples:
    """Load the same samples as `load_daily_samples`, in partitions sized for random forest training."""
    return build_forest_samples(read_table(spark, data_dir, "daily_prices"), settings)


def build_forest_samples(prices: DataFrame, settings: Settings = BATCH) -> Samples:
    """Label and split daily bars in partitions sized for random forest training. Fewer trees allow more rows."""
    rows_per_task = min(
        FOREST_ROWS_PER_TASK * max(BATCH.trees // settings.trees, 1),
        WINDOW_ROWS_PER_TASK,
    )
    return build_samples(daily_series(prices, rows_per_task=rows_per_task), settings)


def actual_next_close() -> Column:
    """Return the label column, aliased as `actual_next_close` for output alongside predictions."""
    return col(LABEL_COLUMN).alias("actual_next_close")
