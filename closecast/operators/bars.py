"""Cleaning, ordering, deduplicating and resampling bars."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    max_by,
    min_by,
    struct,
    try_sum,
    when,
)

from closecast.functions.cleaning import finite_or_null
from closecast.operators.series import WINDOW_ROWS_PER_TASK, Series
from closecast.settings import OHLCV_COLUMNS, PRICE_COLUMNS

DAILY_ORDER = ("date", "row_id")
TICK_ORDER = ("ts", "bar_id")

# Grouping by day holds a few hundred bytes of aggregation state for almost every row in a task.
GROUPED_ROWS_PER_TASK = 250_000


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns(
        {
            price: finite_or_null(col(price))
            for price in PRICE_COLUMNS
            if price in bars.columns
        }
    )


def clean_bars(bars: DataFrame, time_col: str = "date") -> DataFrame:
    """Drop bars with a null `name` or `time_col`, and replace non-finite prices with null."""
    return with_finite_prices(
        bars.where(col("name").isNotNull() & col(time_col).isNotNull())
    )


def daily_series(
    prices: DataFrame,
    values: Sequence[str] = OHLCV_COLUMNS,
    rows_per_task: int = WINDOW_ROWS_PER_TASK,
) -> Series:
    """Build each ticker's daily series, ordered by date and then load order. Duplicate dates are kept."""
    bars = clean_bars(prices.select("row_id", "name", "date", *values))
    return Series.of(bars, DAILY_ORDER, rows_per_task=rows_per_task)


def tick_series(
    ticks: DataFrame,
    values: Sequence[str] = OHLCV_COLUMNS,
    rows_per_task: int = WINDOW_ROWS_PER_TASK,
) -> Series:
    """Build each ticker's intraday series, ordered by timestamp and then ID. Redelivered bars are deduplicated."""
    bars = clean_bars(ticks.select("bar_id", "name", "ts", *values), "ts")
    return Series.of(bars, TICK_ORDER, drop_copies=True, rows_per_task=rows_per_task)


def get_last_row_per_day(series: Series) -> Series:
    """Return the last row per date. Unlike `latest_bars`, this preserves per-ticker partitioning and ordering."""

    def flag_last_row(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "_ends_day", ~lead("date").over(window).eqNullSafe(col("date"))
        )

    return (
        series.rolling(flag_last_row, before=0, after=1)
        .where(col("_ends_day"))
        .drop("_ends_day")
    )


def latest_bars(
    bars: DataFrame,
    recency: Sequence[str] = ("row_id",),
    keep: Sequence[str] = OHLCV_COLUMNS,
) -> DataFrame:
    """Return the `keep` columns of the latest cleaned bar per name and date, as ordered by `recency`."""
    per_day = clean_bars(bars).groupBy("name", "date")
    if len(recency) == 1:
        # Primitive columns use hash aggregation, whereas structs fall back to sort aggregation.
        return per_day.agg(
            *[max_by(column, recency[0]).alias(column) for column in keep]
        )
    return per_day.agg(max_by(struct(*keep), struct(*recency)).alias("bar")).select(
        "name", "date", "bar.*"
    )


def deduplicate(prices: DataFrame) -> DataFrame:
    """Keep the last loaded bar per name and date, adding the row count (`copies`) and an `is_conflict` flag.

    Most days have one bar, so partial aggregation before the shuffle would only waste memory. Rows are first
    repartitioned into tasks of bounded size, except for long series, which have far fewer days than rows.
    """
    row_count = count("*")
    conflict_checks = [
        (count(column) > 0)
        & ((count(column) < row_count) | (F.min(column) != F.max(column)))
        for column in OHLCV_COLUMNS
    ]
    return daily_series(prices, rows_per_task=GROUPED_ROWS_PER_TASK).per_part(
        lambda df: df.groupBy("name", "date").agg(
            F.max("row_id").alias("row_id"),
            *[max_by(column, "row_id").alias(column) for column in OHLCV_COLUMNS],
            row_count.alias("copies"),
            reduce(or_, conflict_checks).alias("is_conflict"),
        )
    )


def resample(bars: DataFrame, period: Column, order: Sequence[str]) -> DataFrame:
    """Aggregate each ticker's bars into one bar per value of the aliased column `period`, ignoring nulls.

    `bar_count` is the number of input bars. A volume that overflows 64 bits becomes null, since raising an error
    would fail a streaming query on the same corrupt bar after every restart.
    """

    def sort_key(price_col: str) -> Column:
        return when(
            col(price_col).isNotNull(),
            struct(*order) if len(order) > 1 else col(order[0]),
        )

    return bars.groupBy("name", period).agg(
        min_by("open", sort_key("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", sort_key("close")).alias("close"),
        try_sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )
