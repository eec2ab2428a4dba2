"""Backtest of a trading strategy based on the forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    nanvl,
    product,
    when,
    zeroifnull,
)

from closecast.functions.indicators import round_for_comparison
from closecast.operators.bars import latest_bars
from closecast.settings import LABEL_COLUMN


def compute_trading_returns(
    predictions_df: DataFrame, prediction_column: str = "pred_lr"
) -> DataFrame:
    """Compute daily mean and compounded returns for the tickers predicted to rise and for all tickers.

    Uses each ticker's last row of the day, provided its close and label are positive. Transaction costs are ignored,
    and a day with no holdings has a zero return. The unpartitioned window only sees one aggregated row per date.
    """
    daily_bars_df = latest_bars(
        predictions_df, keep=["close", LABEL_COLUMN, prediction_column]
    ).where((col("close") > 0) & (col(LABEL_COLUMN) > 0))
    is_held = round_for_comparison(nanvl(prediction_column, "close") / col("close")) > 1
    realized_return = col(LABEL_COLUMN) / col("close") - 1
    daily_returns_df = daily_bars_df.groupBy("date").agg(
        count("*").alias("tickers"),
        count_if(is_held).alias("held_tickers"),
        zeroifnull(avg(when(is_held, realized_return))).alias("strategy_return"),
        avg(realized_return).alias("market_return"),
    )
    cumulative_window = Window.orderBy("date")
    return daily_returns_df.withColumns(
        {
            f"{portfolio}_value": product(1 + col(f"{portfolio}_return")).over(
                cumulative_window
            )
            for portfolio in ("strategy", "market")
        }
    )
