"""Simple moving average (SMA) and relative strength index (RSI) over closing prices."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, when, zeroifnull

from closecast.functions.dates import week_start
from closecast.functions.indicators import (
    lag_diff,
    gain,
    loss,
    rolling_mean,
    rolling_sum,
    relative_strength_index,
)
from closecast.operators.bars import latest_bars, resample
from closecast.operators.series import Series, running_count
from closecast.settings import (
    BATCH,
    LABEL_COLUMN,
    RSI_VARIANTS,
    STRICT,
    ZERO_FILL,
    Settings,
)


def with_indicators(series: Series, settings: Settings = BATCH) -> Series:
    """Add the SMA and RSI columns, by default `sma20` and `rsi14`."""
    return series.rolling(
        partial(add_indicator_columns, settings=settings), settings.lookback
    )


def with_indicators_and_label(series: Series, settings: Settings = BATCH) -> Series:
    """Add both indicators and the label `target_next_close`, which is the next row's close."""

    def add_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        # Compute the next close first so that it shares a window pass with the SMA.
        rows = add_indicator_columns(
            rows.withColumn("_next_close", lead("close").over(window)), window, settings
        )
        return rows.withColumn(LABEL_COLUMN, col("_next_close")).drop("_next_close")

    return series.rolling(add_columns, settings.lookback, after=1)


def with_indicator_sweep(
    series: Series, sma_windows: Sequence[int], rsi_windows: Sequence[int]
) -> Series:
    """Add `sma<N>` and `rsi<N>` for several window lengths in one pass.

    Spark recomputes a sliding frame's sum for every row, so where possible a long SMA is derived by averaging
    shorter, non-overlapping SMAs that cover the same window.
    """

    def compute_sma(length: int, window: WindowSpec) -> Column:
        sub_length = max(
            (n for n in sma_windows if n < length <= n * n and length % n == 0),
            default=None,
        )
        if sub_length is None:
            return rolling_mean(col("close"), window, length)
        return sum(
            F.lag(f"sma{sub_length}", lag).over(window)
            for lag in range(0, length, sub_length)
        ) / (length // sub_length)

    def add_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        for length in sorted(sma_windows):
            rows = rows.withColumn(f"sma{length}", compute_sma(length, window))
        return _add_rsi(rows, window, {f"rsi{n}": (n, STRICT) for n in rsi_windows})

    return series.rolling(add_columns, max([*sma_windows, *rsi_windows]))


def with_gains_and_losses(series: Series, length: int = BATCH.rsi_window) -> Series:
    """Add the intermediate RSI columns: the price delta, gain and loss, and the rolling mean gain and loss."""

    def add_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        gain_loss_cols = {"gain": gain(col("delta")), "loss": loss(col("delta"))}
        filled_cols = {f"{name}_filled": zeroifnull(name) for name in gain_loss_cols}
        mean_cols = {
            f"avg_{name}": rolling_mean(col(name), window, length)
            for name in gain_loss_cols
        }
        rows = rows.withColumn("delta", lag_diff(col("close"), window))
        return rows.withColumns(gain_loss_cols).withColumns(filled_cols | mean_cols)

    return series.rolling(add_columns, length)


def find_rsi_mismatches(series: Series, length: int = BATCH.rsi_window) -> DataFrame:
    """Return rows where only the zero-fill RSI is non-null, adding `series_no`, `rsi_zero_fill` and `cause`."""
    variants = {"rsi_strict": (length, STRICT), "rsi_zero_fill": (length, ZERO_FILL)}
    rsi_series = series.rolling(
        lambda rows, window: _add_rsi(rows, window, variants), length
    )
    cause = when(col("series_no") == length, "warm_up").otherwise("missing_close")
    return (
        rsi_series.accumulate(series_no=running_count())
        .rows.where(col("rsi_strict").isNull() & col("rsi_zero_fill").isNotNull())
        .withColumn("cause", cause)
        .drop("rsi_strict")
    )


def resample_weekly_with_indicators(
    series: Series, settings: Settings = BATCH
) -> DataFrame:
    """Resample the last loaded bar of each day to weekly bars and compute the indicators on them."""

    def compute_weekly(daily_df: DataFrame) -> DataFrame:
        weekly_df = resample(
            latest_bars(daily_df), week_start(col("date")).alias("week_start"), ["date"]
        )
        weekly_df = weekly_df.withColumnRenamed("bar_count", "bar_days")
        return with_indicators(Series.by_day(weekly_df, "week_start"), settings).rows

    return series.per_part(compute_weekly)


def for_each_rsi_variant(
    build_df: Callable[[Settings], DataFrame], settings: Settings = BATCH
) -> DataFrame:
    """Call `build_df` for each RSI variant and union the results, with the variant name in `engine`."""
    dfs = [
        build_df(replace(settings, rsi_variant=name)).withColumn("engine", lit(name))
        for name in RSI_VARIANTS
    ]
    return reduce(DataFrame.unionByName, dfs)


def add_indicator_columns(
    rows: DataFrame, window: WindowSpec, settings: Settings
) -> DataFrame:
    """Add the SMA and RSI columns. Use in `Series.rolling` callbacks that add other columns over the same window."""
    rows = rows.withColumn(
        settings.sma_column, rolling_mean(col("close"), window, settings.sma_window)
    )
    return _add_rsi(
        rows, window, {settings.rsi_column: (settings.rsi_window, settings.rsi_variant)}
    )


def _add_rsi(
    rows: DataFrame, window: WindowSpec, rsi_specs: dict[str, tuple[int, str]]
) -> DataFrame:
    """Add an RSI column for each `name: (length, variant)` in `rsi_specs`, in one pass over the price deltas."""
    sum_cols, rsi_cols = {}, {}
    for name, (length, variant) in rsi_specs.items():
        delta = zeroifnull("_delta") if variant == ZERO_FILL else col("_delta")
        gains_col = f"_gains_{name}"
        losses_col = f"_losses_{name}"
        sum_cols[gains_col] = rolling_sum(gain(delta), window, length)
        sum_cols[losses_col] = rolling_sum(loss(delta), window, length)
        rsi_cols[name] = relative_strength_index(col(gains_col), col(losses_col))
    rows = rows.withColumn("_delta", lag_diff(col("close"), window))
    return rows.withColumns(sum_cols).withColumns(rsi_cols).drop("_delta", *sum_cols)
