"""Column expressions for moving averages and the relative strength index (RSI). Periods are measured in rows."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, try_divide, when

OVERBOUGHT_THRESHOLD = 70
OVERSOLD_THRESHOLD = 30

# Indicators are rounded before comparison so that floating-point noise does not trigger a signal.
COMPARISON_DECIMALS = 6


def lag_diff(value: Column, window: WindowSpec) -> Column:
    """Return the difference from the previous row's value, or null if either is null."""
    return value - lag(value).over(window)


def gain(delta: Column) -> Column:
    """Return the delta if positive, otherwise 0. Unlike `greatest`, this preserves nulls."""
    return when(delta <= 0, 0.0).otherwise(delta)


def loss(delta: Column) -> Column:
    """Return the absolute delta if negative, otherwise 0. Nulls are preserved."""
    return when(delta >= 0, 0.0).otherwise(-delta)


def rolling_sum(value: Column, window: WindowSpec, period: int) -> Column:
    """Sum the trailing `period` rows, including the current one. Null unless there are `period` non-null values."""
    frame = window.rowsBetween(1 - period, 0)
    return when(count(value).over(frame) == period, F.sum(value).over(frame))


def rolling_mean(value: Column, window: WindowSpec, period: int) -> Column:
    """Average the trailing `period` rows, including the current one. Null unless there are `period` non-null values."""
    return rolling_sum(value, window, period) / period


def relative_strength_index(gains: Column, losses: Column) -> Column:
    """Compute RSI (0 to 100) as gains over gains plus losses. Returns null if both are zero."""
    return 100 * try_divide(gains, gains + losses)


def round_for_comparison(value: Column) -> Column:
    """Round to the precision used for thresholds and rankings."""
    return F.round(value, COMPARISON_DECIMALS)


def rsi_zone(rsi: Column) -> Column:
    """Classify RSI as 'overbought' or 'oversold', or return null between the thresholds."""
    rounded_rsi = round_for_comparison(rsi)
    return when(rounded_rsi > OVERBOUGHT_THRESHOLD, "overbought").when(
        rounded_rsi < OVERSOLD_THRESHOLD, "oversold"
    )
