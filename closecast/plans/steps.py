"""Individual steps of the larger jobs, each run on its full input table, for tracing a result back to its source."""

from dataclasses import replace
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from closecast.functions.dates import start_of_day
from closecast.functions.indicators import relative_strength_index
from closecast.models.backtest import (
    get_model_by_name,
    predict,
    build_scorecard,
    build_scorecards_by_variant,
    summarize_scores,
)
from closecast.models.linear import LinearModel, fit_linear, score_linear
from closecast.operators import storage
from closecast.operators.bars import with_finite_prices
from closecast.operators.grouped import Carry, Record, reduce_series, transform_series
from closecast.operators.indicators import (
    for_each_rsi_variant,
    with_gains_and_losses,
    with_indicators,
    with_indicators_and_label,
)
from closecast.operators.samples import (
    all_not_null,
    feature_array,
    check_history_thresholds,
)
from closecast.plans.drilldown import DEFAULT_TICKER
from closecast.plans.inputs import (
    actual_next_close,
    load_daily_bars,
    load_daily_closes,
    load_daily_samples,
    load_forest_samples,
)
from closecast.plans.training import latest_feature_rows, training_set
from closecast.settings import BATCH, DRILLDOWN, LABEL_COLUMN, LINEAR, ZERO_FILL
from closecast.sources import deliveries
from closecast.sources.files import (
    BYTES_PER_MIB,
    list_data_files,
    save_csv,
    save_parquet,
)
from closecast.sources.tables import SCHEMAS, read_table, table_path
from closecast.sources.workspace import resolve_output_folder

_KEY_COLUMNS = ("row_id", "name", "date")


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored panel with its declared schema."""
    return read_table(spark, data_dir, "daily_prices")


def parquet_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the panel unchanged to Snappy-compressed Parquet.

    Writes `copy`.
    """
    return save_parquet(
        parquet_scan(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir, 'copy')}/copy",
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the intraday bars to CSV with microsecond precision and read them back.

    Writes `ticks`.
    """
    ticks = with_finite_prices(read_table(spark, data_dir, "tick_bars"))
    return save_csv(
        ticks, f"{resolve_output_folder(spark, output_dir, 'export')}/ticks"
    )


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, size on disk, row count and bytes per row of each input table."""

    def compute_table_stats(table: str) -> DataFrame:
        num_rows = read_table(spark, data_dir, table).select(count("*")).scalar()
        files = list_data_files(spark, table_path(data_dir, table))
        file_stats = files.agg(
            count("*").alias("file_count"), zeroifnull(F.sum("length")).alias("bytes")
        )
        return file_stats.select(
            lit(table).alias("table_name"),
            "file_count",
            (col("bytes") / BYTES_PER_MIB).alias("size_mib"),
            num_rows.alias("row_count"),
            try_divide("bytes", num_rows).alias("bytes_per_row"),
        )

    return reduce(DataFrame.union, map(compute_table_stats, SCHEMAS))


def replicate(spark: SparkSession, data_dir: str, copies: int = 10) -> DataFrame:
    """Replicate the panel `copies` times, as the format report does."""
    return storage.replicate(parquet_scan(spark, data_dir), copies)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the panel by ticker, date and load order, with null keys last."""
    return parquet_scan(spark, data_dir).orderBy(*storage.panel_order())


def filter_ticker(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Return the raw stored rows for one ticker."""
    return parquet_scan(spark, data_dir).where(col("name") == ticker)


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct tickers in ascending order."""
    return (
        parquet_scan(spark, data_dir).select("name").dropna().distinct().orderBy("name")
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows per ticker, including rows with a null ticker."""
    return (
        parquet_scan(spark, data_dir).groupBy("name").agg(count("*").alias("row_count"))
    )


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's column headers as parsed by the loader."""
    files = deliveries.with_headers(read_table(spark, data_dir, "price_files"))
    headers = files.select("file_id", posexplode("headers").alias("index", "header"))
    return headers.select("file_id", (col("index") + 1).alias("column_no"), "header")


def alias_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and header (`name` or `Name`) of each delivery's ticker column."""
    files = deliveries.with_headers(read_table(spark, data_dir, "price_files"))
    column_no = col("name_at").alias("column_no")
    return files.select(
        "file_id", column_no, element_at("headers", col("name_at")).alias("header")
    )


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every loadable line, returning null for unparseable dates."""
    lines = deliveries.split_lines(read_table(spark, data_dir, "price_files"))
    return deliveries.typed_bars(lines).select(*deliveries.DELIVERY_ORDER, "date")


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every line accepted by a strict load, using the parser that raises on invalid dates."""
    return deliveries.accepted_dates(
        deliveries.split_lines(read_table(spark, data_dir, "price_files"))
    )


def date_timestamp_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored date to a midnight timestamp and cast it back to a date."""
    timestamps = parquet_scan(spark, data_dir).select(
        "row_id", start_of_day(col("date")).alias("midnight")
    )
    return timestamps.withColumn("date", col("midnight").cast("date"))


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-period simple moving average of the close."""
    return with_indicators(load_daily_closes(spark, data_dir)).rows.select(
        *_KEY_COLUMNS, "sma20"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period RSI, requiring all 14 price changes to be non-null."""
    return with_indicators(load_daily_closes(spark, data_dir)).rows.select(
        *_KEY_COLUMNS, "rsi14"
    )


def rsi_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period RSI, treating null price changes as zero."""
    settings = replace(BATCH, rsi_variant=ZERO_FILL)
    return with_indicators(load_daily_closes(spark, data_dir), settings).rows.select(
        *_KEY_COLUMNS, "rsi14"
    )


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's price change from the previous close."""
    return _load_gains_and_losses(spark, data_dir).select(*_KEY_COLUMNS, "delta")


def clip_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each price change into gain and loss, preserving nulls."""
    return _load_gains_and_losses(spark, data_dir).select(*_KEY_COLUMNS, "gain", "loss")


def case_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each price change into gain and loss, filling nulls with zero."""
    return _load_gains_and_losses(spark, data_dir).select(
        *_KEY_COLUMNS, "gain_filled", "loss_filled"
    )


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period average gain and average loss."""
    return _load_gains_and_losses(spark, data_dir).select(
        *_KEY_COLUMNS, "avg_gain", "avg_loss"
    )


def rsi_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's average gain, average loss and the RSI derived from them."""
    return avg_gain_loss(spark, data_dir).withColumn(
        "rsi14", relative_strength_index(col("avg_gain"), col("avg_loss"))
    )


def tag_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both RSI variants for each row, with the variant name in the `engine` column."""
    series = load_daily_closes(spark, data_dir)
    return for_each_rsi_variant(
        lambda settings: with_indicators(series, settings).rows.select(
            *_KEY_COLUMNS, "rsi14"
        )
    )


def next_close_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's close and its label, the next row's close."""
    return with_indicators_and_label(load_daily_closes(spark, data_dir)).rows.select(
        *_KEY_COLUMNS, "close", LABEL_COLUMN
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null feature or label, without applying a minimum history threshold."""
    return with_indicators_and_label(load_daily_bars(spark, data_dir)).rows.where(
        all_not_null([*BATCH.features, LABEL_COLUMN])
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature array and label for every usable row."""
    return drop_incomplete(spark, data_dir).select(
        *_KEY_COLUMNS, feature_array(BATCH.features).alias("features"), LABEL_COLUMN
    )


def min_history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that have enough usable rows for the batch backtest."""
    return (
        check_history_thresholds(load_daily_bars(spark, data_dir))
        .where("passes_batch")
        .select("name", "usable_rows")
    )


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable row's assignment in its ticker's chronological train/test split."""
    return training_set(spark, data_dir).select(*_KEY_COLUMNS, "usable_no", "is_train")


def latest_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ID and as-of date of each ticker's forecast origin."""
    return latest_feature_rows(spark, data_dir).select("name", "row_id", "as_of_date")


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per ticker and return its intercept and slopes without saving them."""
    return fit_linear(load_daily_samples(spark, data_dir)).select(
        "name", "intercept", "slopes"
    )


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable row, including training rows, by joining it with its ticker's coefficients."""
    samples = load_daily_samples(spark, data_dir)
    scored = score_linear(
        samples.where(col(LABEL_COLUMN).isNotNull()), fit_linear(samples)
    )
    return scored.rows.select(*_KEY_COLUMNS, "is_train", actual_next_close(), "pred_lr")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's mean absolute error on the test set for each ticker."""
    return _build_linear_scorecard(spark, data_dir).select("name", "lr_mae")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's root mean squared error on the test set for each ticker."""
    return _build_linear_scorecard(spark, data_dir).select("name", "lr_rmse")


def sqrt_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the square root of the linear model's test RMSE for each ticker."""
    return _build_linear_scorecard(spark, data_dir).select("name", "lr_sqrt_rmse")


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the linear scorecards of both RSI variants."""
    return build_scorecards_by_variant(
        load_daily_bars(spark, data_dir), models=[LinearModel()]
    )


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the linear model's test errors across tickers for each RSI variant."""
    return summarize_scores(union_results(spark, data_dir), ["engine"])


def select_model_series(
    spark: SparkSession, data_dir: str, model: str = LINEAR
) -> DataFrame:
    """Return the actual and predicted next close for every test day, fitting only the selected model."""
    selected_model = get_model_by_name(model, DRILLDOWN)
    predictions = predict(
        load_forest_samples(spark, data_dir, DRILLDOWN), [selected_model]
    ).rows
    return predictions.select(
        *_KEY_COLUMNS,
        actual_next_close(),
        col(selected_model.columns[0]).alias("prediction"),
    )


def lookup_model_forecast(
    spark: SparkSession, data_dir: str, model: str = LINEAR
) -> DataFrame:
    """Return each ticker's next-day forecast, fitting only the selected model."""
    selected_model = get_model_by_name(model, DRILLDOWN)
    forecasts = predict(
        load_forest_samples(spark, data_dir, DRILLDOWN),
        [selected_model],
        col("is_latest"),
    ).rows
    return forecasts.select(
        "name",
        col("date").alias("as_of_date"),
        col(selected_model.columns[0]).alias("forecast"),
    )


def grouped_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-period rolling median of the close by applying a pandas function to each series."""
    window = BATCH.sma_window
    return transform_series(
        load_daily_closes(spark, data_dir),
        lambda closes: closes.rolling(window).median(),
        {f"median{window}": "close"},
        Carry.last(window - 1),
    ).rows


def grouped_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first and last non-null close via a pandas aggregation, omitting tickers with none."""

    def get_first_and_last_close(pdf: pd.DataFrame) -> Record:
        closes = pdf["close"].dropna()
        return (
            {"first_close": closes.iloc[0], "last_close": closes.iloc[-1]}
            if len(closes)
            else {}
        )

    def merge_partials(partials: list[Record]) -> Record | None:
        non_empty = [
            partial for partial in partials if partial.get("first_close") is not None
        ]
        return (
            {**non_empty[-1], "first_close": non_empty[0]["first_close"]}
            if non_empty
            else None
        )

    return reduce_series(
        load_daily_closes(spark, data_dir),
        get_first_and_last_close,
        merge_partials,
        "first_close double, last_close double",
    )


def _load_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_gains_and_losses(load_daily_closes(spark, data_dir)).rows


def _build_linear_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_scorecard(load_daily_samples(spark, data_dir), [LinearModel()])
