"""Trading signals and screens based on close prices and their indicators."""

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lit,
    nullifzero,
    row_number,
    signum,
    when,
)

from closecast.functions.dates import start_of_day
from closecast.functions.indicators import round_for_comparison, rsi_zone
from closecast.operators.asof import asof_join
from closecast.operators.bars import clean_bars, get_last_row_per_day
from closecast.operators.grouped import Record, reduce_series
from closecast.operators.indicators import add_indicator_columns, with_indicators
from closecast.operators.series import Series, previous_non_null, running_max
from closecast.settings import BATCH, Settings

DRAWDOWN_SCHEMA = "rows_used bigint, max_drawdown double, trough_date date, trough_close double, peak_close double"
DRAWDOWN_DECIMALS = 9


def find_crossovers(series: Series, settings: Settings = BATCH) -> DataFrame:
    """Return the rows where the close crosses its moving average, with the crossover `direction`."""
    side = col("side")
    with_side = with_indicators(series, settings).with_columns(
        side=signum(round_for_comparison(col("close") - col(settings.sma_column)))
    )
    return (
        with_side.accumulate(previous_side=previous_non_null(nullifzero(side)))
        .rows.where(side * col("previous_side") < 0)
        .withColumn("direction", when(side > 0, "up").otherwise("down"))
        .drop("side", "previous_side")
    )


def find_rsi_zone_entries(series: Series, settings: Settings = BATCH) -> DataFrame:
    """Return the rows where the RSI enters the overbought or oversold `zone`."""

    def add_zone_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        with_zone = add_indicator_columns(df, window, settings).withColumn(
            "zone", rsi_zone(col(settings.rsi_column))
        )
        return with_zone.withColumn(
            "stays", lag("zone").over(window).eqNullSafe(col("zone"))
        )

    with_zone = series.rolling(add_zone_columns, settings.lookback + 1).rows
    return with_zone.where(col("zone").isNotNull() & ~col("stays")).drop("stays")


def compute_end_of_day_indicators(
    series: Series, settings: Settings = BATCH
) -> DataFrame:
    """Compute the indicators over all rows and return the last row per ticker and date."""
    return get_last_row_per_day(with_indicators(series, settings)).rows


def compute_market_breadth(series: Series, settings: Settings = BATCH) -> DataFrame:
    """Count, per date, the tickers that are above their moving average, overbought and oversold."""
    sma = col(settings.sma_column)
    rsi = col(settings.rsi_column)
    return (
        compute_end_of_day_indicators(series, settings)
        .withColumn("zone", rsi_zone(rsi))
        .groupBy("date")
        .agg(
            count("*").alias("tickers"),
            count(sma).alias("with_sma"),
            count(rsi).alias("with_rsi"),
            count_if(round_for_comparison(col("close") - sma) > 0).alias("above_sma"),
            count_if(col("zone") == "overbought").alias("overbought"),
            count_if(col("zone") == "oversold").alias("oversold"),
            avg(rsi).alias("mean_rsi"),
        )
    )


def rank_rsi_leaders(
    series: Series, top_n: int = 10, settings: Settings = BATCH
) -> DataFrame:
    """Return the tickers with the highest and lowest RSI per date. Each task shuffles only its local top N."""
    rsi_col = settings.rsi_column
    candidates = compute_end_of_day_indicators(series, settings).where(
        col(rsi_col).isNotNull()
    )
    sort_key = when(col("side") == "high", -col("level")).otherwise(col("level"))
    rank_window = Window.partitionBy("date", "side").orderBy(sort_key, "name")
    return (
        candidates.withColumn("level", round_for_comparison(col(rsi_col)))
        .withColumn("side", explode(lit(["high", "low"])))
        .select(
            "date",
            "side",
            row_number().over(rank_window).alias("place"),
            "name",
            rsi_col,
        )
        .where(col("place") <= top_n)
    )


def compute_max_drawdowns(series: Series, min_rows: int = BATCH.min_rows) -> DataFrame:
    """Compute the maximum drawdown of each ticker that has at least `min_rows` positive closes."""

    def compute_partial_drawdown(pdf: pd.DataFrame) -> Record:
        closes = pdf["close"].to_numpy()
        peaks = pdf["peak"].to_numpy()
        drawdowns = 1 - closes / peaks
        trough_idx = drawdowns.round(DRAWDOWN_DECIMALS).argmax()
        return {
            "rows_used": len(pdf),
            "max_drawdown": drawdowns[trough_idx],
            "trough_date": pdf["date"].iloc[trough_idx],
            "trough_close": closes[trough_idx],
            "peak_close": peaks[trough_idx],
        }

    def merge_drawdowns(partials: list[Record]) -> Record | None:
        rows_used = sum(record["rows_used"] for record in partials)
        max_record = max(
            partials,
            key=lambda record: round(record["max_drawdown"], DRAWDOWN_DECIMALS),
        )
        return {**max_record, "rows_used": rows_used} if rows_used >= min_rows else None

    with_peaks = series.where(col("close") > 0).accumulate(
        peak=running_max(col("close"))
    )
    return reduce_series(
        with_peaks, compute_partial_drawdown, merge_drawdowns, DRAWDOWN_SCHEMA
    )


def with_prior_day_indicators(
    ticks: DataFrame, daily: Series, settings: Settings = BATCH
) -> DataFrame:
    """As-of join each distinct intraday bar to the date, close and indicators of the last daily row before its day."""
    prior_cols = ["prior_date", "prior_close", settings.sma_column, settings.rsi_column]
    daily_indicators = with_indicators(daily, settings).rows.withColumns(
        {
            "ts": start_of_day(date_add("date", 1)),
            "bar_id": col("row_id"),
            "prior_date": col("date"),
            "prior_close": col("close"),
        }
    )
    bars = clean_bars(ticks.select("bar_id", "name", "ts"), "ts")
    joined = asof_join(
        bars,
        daily_indicators,
        on="ts",
        row_id="bar_id",
        carry=prior_cols,
        drop_copies=True,
    )
    return joined.rows.select(*bars.columns, *prior_cols)
