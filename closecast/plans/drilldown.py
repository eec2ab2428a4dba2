"""Jobs that feed the analysts' drill-down: the ticker picker, charts, metrics and forecasts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from closecast.models import forecasts
from closecast.models.backtest import build_default_models, get_model_by_name, predict
from closecast.models.linear import fit_linear, linear_prediction
from closecast.operators.bars import clean_bars, daily_series
from closecast.operators.indicators import with_indicators_and_label
from closecast.operators.quality import list_tickers
from closecast.operators.replay import get_point_in_time_features
from closecast.operators.samples import build_samples
from closecast.operators.trading_days import with_open_days
from closecast.partitioning import KeySet, broadcast_if_small
from closecast.plans.inputs import (
    actual_next_close,
    load_forest_samples,
    build_forest_samples,
)
from closecast.settings import DRILLDOWN, PREDICTION_COLUMNS, Settings
from closecast.sources.files import save_parquet
from closecast.sources.tables import read_table
from closecast.sources.workspace import resolve_output_folder, stage

DEFAULT_TICKER = "ZUVO"


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tickers, numbered in ascending order, with their row counts and date ranges."""
    return list_tickers(read_table(spark, data_dir, "daily_prices"))


def single_ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Return one ticker's price history with its indicators and next-close labels."""
    return with_indicators_and_label(
        daily_series(_load_prices(spark, data_dir, ticker))
    ).rows


def backtest_series(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    settings: Settings = DRILLDOWN,
) -> DataFrame:
    """Return the actual next close and both models' predictions per test day, for one ticker or all."""
    predictions = predict(
        build_forest_samples(_load_prices(spark, data_dir, ticker), settings),
        build_default_models(settings),
    ).rows
    return predictions.select(
        "row_id", "name", "date", actual_next_close(), *PREDICTION_COLUMNS.values()
    )


def model_report(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    settings: Settings = DRILLDOWN,
) -> DataFrame:
    """Report both models' test errors, next-day forecast and forecast date, for one ticker or all."""
    samples = build_forest_samples(_load_prices(spark, data_dir, ticker), settings)
    return forecasts.report_models(forecasts.predict_test_and_latest(samples))


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DRILLDOWN,
) -> DataFrame:
    """Publish both models' forecasts for every ticker, dated with the next trading day.

    Writes `forecasts`.
    """
    calendar = read_table(spark, data_dir, "trading_calendar")
    latest = forecasts.next_close_forecasts(
        load_forest_samples(spark, data_dir, settings)
    )
    dated = with_open_days(latest, calendar, "as_of_date").withColumnRenamed(
        "next_open", "forecast_date"
    )
    output_df = dated.select(
        "name",
        "as_of_date",
        "forecast_date",
        "last_close",
        "forecast_lr",
        "forecast_rf",
    )
    return save_parquet(
        output_df, f"{resolve_output_folder(spark, output_dir, 'forecasts')}/forecasts"
    )


def drilldown_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DRILLDOWN
) -> DataFrame:
    """Return both forecasts for each request's ticker, with a status that explains missing forecasts.

    Models are fitted only for the requested tickers, once per distinct ticker.
    """
    prices, requests = (
        read_table(spark, data_dir, table)
        for table in ("daily_prices", "drill_requests")
    )
    requested_tickers = KeySet.of(requests, "name")
    bars = requested_tickers.select(clean_bars(prices))
    latest = forecasts.next_close_forecasts(build_forest_samples(bars, settings))
    status = when(col("as_of_date").isNull(), "too_short").otherwise("ok")
    ticker_forecasts = (
        bars.select("name")
        .distinct()
        .join(latest, "name", "left")
        .withColumn("status", status)
    )
    return (
        requests.join(
            broadcast_if_small(ticker_forecasts, requested_tickers.count),
            "name",
            "left",
        )
        .fillna({"status": "unknown_ticker"})
        .select(
            "request_id", "name", "status", "as_of_date", "forecast_lr", "forecast_rf"
        )
    )


def drilldown_series(
    spark: SparkSession, data_dir: str, settings: Settings = DRILLDOWN
) -> DataFrame:
    """Return chart data for each requested ticker and model: actual and predicted next close by test day.

    Each model is fitted only for the tickers that it is requested for.
    """
    prices, requests = (
        read_table(spark, data_dir, table)
        for table in ("daily_prices", "drill_requests")
    )

    def build_chart_data(model_name: str) -> DataFrame:
        model = get_model_by_name(model_name, settings)
        tickers = KeySet.of(requests.where(col("model") == model_name), "name")
        predictions = predict(
            build_forest_samples(tickers.select(prices), settings), [model]
        ).rows
        prediction_col = col(model.columns[0]).alias("prediction")
        return predictions.select(
            "name",
            lit(model_name).alias("model"),
            "row_id",
            "date",
            actual_next_close(),
            prediction_col,
        )

    return reduce(DataFrame.union, map(build_chart_data, PREDICTION_COLUMNS))


def point_in_time_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DRILLDOWN
) -> DataFrame:
    """Replay the change feed up to each request's timestamp and forecast from the prices known at that time.

    The linear models are fitted on the stored panel, without the changes.
    """
    requests = read_table(spark, data_dir, "drill_requests")
    requested_tickers = KeySet.of(requests, "name")
    prices, updates = (
        requested_tickers.select(read_table(spark, data_dir, table))
        for table in ("daily_prices", "bar_updates")
    )
    models = stage(fit_linear(build_samples(daily_series(prices), settings)), "models")
    features = get_point_in_time_features(requests, prices, updates, settings)
    joined = features.join(
        broadcast_if_small(models, requested_tickers.count), "name", "left"
    )
    output_columns = [
        "known_bars",
        "as_of_date",
        "close",
        settings.sma_column,
        settings.rsi_column,
    ]
    forecast = linear_prediction(settings.features).alias("forecast_lr")
    return joined.select(
        "request_id", "name", "requested_at", *output_columns, forecast
    )


def _load_prices(spark: SparkSession, data_dir: str, ticker: str | None) -> DataFrame:
    prices = read_table(spark, data_dir, "daily_prices")
    return prices if ticker is None else prices.where(col("name") == ticker)
