"""Jobs for inspecting the models' training data and forecast inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closecast.models import diagnostics
from closecast.operators.samples import (
    feature_array,
    check_history_thresholds,
    with_rows_to_latest,
)
from closecast.plans.inputs import load_daily_bars, load_daily_samples
from closecast.settings import BATCH, LABEL_COLUMN


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature rows with a chronological 80/20 train/test split per ticker."""
    labelled = load_daily_samples(spark, data_dir).series.rows.where(
        col(LABEL_COLUMN).isNotNull()
    )
    features = feature_array(BATCH.features).alias("features")
    return labelled.select(
        "row_id", "name", "date", "usable_no", features, LABEL_COLUMN, "is_train"
    )


def history_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers meet the minimum history thresholds and when their test period starts."""
    return check_history_thresholds(load_daily_bars(spark, data_dir))


def latest_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest row with no null features, which is the input to its forecast."""
    latest = with_rows_to_latest(load_daily_bars(spark, data_dir)).rows.where(
        col("rows_to_latest") == 0
    )
    return latest.select(
        "name",
        "row_id",
        col("date").alias("as_of_date"),
        *BATCH.features,
        "rows_behind"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ticker correlations between features (collinearity) and between each feature and the label."""
    return diagnostics.correlations(load_daily_samples(spark, data_dir))


def extrapolation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test labels outside the training range and the resulting MAE floor, as random forests cannot extrapolate."""
    return diagnostics.labels_outside_training_range(
        load_daily_samples(spark, data_dir)
    )
