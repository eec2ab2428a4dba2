"""Jobs that fit, persist and evaluate linear next-close models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from closecast.functions.dates import month_label
from closecast.models import diagnostics, forecasts, selection
from closecast.models.backtest import predict_linear_test_rows
from closecast.models.linear import fit_linear, score_linear
from closecast.models.pooled import compare_with_pooled_linear
from closecast.models.robust import build_robust_scorecard
from closecast.models.trading import compute_trading_returns
from closecast.operators.sketches import approx_quantile_columns
from closecast.plans.inputs import (
    actual_next_close,
    load_daily_bars,
    load_daily_samples,
)
from closecast.settings import DRILLDOWN
from closecast.sources.files import save_parquet
from closecast.sources.tables import read_table
from closecast.sources.workspace import resolve_output_folder


def linear_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one least-squares model per ticker and return its coefficients.

    Writes `linear_models`.
    """
    samples = load_daily_samples(spark, data_dir)
    models = save_parquet(
        fit_linear(samples),
        f"{resolve_output_folder(spark, output_dir, 'linear')}/linear_models",
    )
    slopes = [
        col("slopes")[index].alias(f"slope_{feature}")
        for index, feature in enumerate(samples.features)
    ]
    return models.select(
        "name",
        col("fitted_rows").alias("train_rows"),
        "intercept",
        *slopes,
        "train_rmse",
    )


def linear_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist each ticker's linear model and score the test rows with the saved models.

    Writes `linear_models`.
    """
    samples = load_daily_samples(spark, data_dir)
    models = save_parquet(
        fit_linear(samples),
        f"{resolve_output_folder(spark, output_dir, 'linear')}/linear_models",
    )
    scored = score_linear(samples.where(col("is_test")), models).rows
    return scored.select("row_id", "name", "date", actual_next_close(), "pred_lr")


def naive_baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's linear model with a naive baseline that predicts the last close."""
    return diagnostics.skill_over_last_close(load_daily_samples(spark, data_dir))


def error_by_sector_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the linear backtest's errors by sector and month."""
    listings = read_table(spark, data_dir, "listings")
    return diagnostics.errors_by_sector_and_month(
        load_daily_samples(spark, data_dir), listings
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 linear predictions with the largest relative error."""
    largest_errors = diagnostics.largest_relative_errors(
        load_daily_samples(spark, data_dir)
    )
    return largest_errors.select(
        "place",
        "row_id",
        "name",
        "date",
        actual_next_close(),
        "pred_lr",
        "relative_error",
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the linear backtest's absolute errors by month."""
    by_month = predict_linear_test_rows(load_daily_samples(spark, data_dir)).groupBy(
        month_label(col("date")).alias("bar_month")
    )
    return by_month.agg(
        count("*").alias("test_rows"), *approx_quantile_columns(F.abs("error"))
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest over five expanding-window folds, refitting each ticker's linear model for each fold."""
    return selection.evaluate_walk_forward(load_daily_samples(spark, data_dir))


def ridge_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a ridge penalty per ticker on held-out training rows, to regularize the collinear price features."""
    return selection.select_ridge_penalty(load_daily_samples(spark, data_dir))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top three features for each ticker's linear model by greedy forward selection."""
    return selection.select_features(load_daily_samples(spark, data_dir))


def robust_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations model per ticker, for robustness to data entry errors and stock splits."""
    return build_robust_scorecard(load_daily_samples(spark, data_dir))


def pooled_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled linear model across all tickers and compare it with the per-ticker models."""
    return compare_with_pooled_linear(load_daily_samples(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each ticker's linear forecast from its test errors."""
    return forecasts.forecast_bands(load_daily_samples(spark, data_dir, DRILLDOWN))


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the tickers predicted to rise each test day, comparing compounded returns with holding all."""
    return compute_trading_returns(
        predict_linear_test_rows(load_daily_samples(spark, data_dir))
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five trading days ahead by feeding each linear prediction back in as a new bar."""
    return forecasts.forecast_steps_ahead(load_daily_bars(spark, data_dir))
