"""Data quality checks and profiling for a price panel."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from closecast.functions.cleaning import finite_or_null, null_if_empty
from closecast.functions.dates import month_label
from closecast.functions.indicators import round_for_comparison
from closecast.operators.bars import DAILY_ORDER
from closecast.operators.ordering import with_global_row_number
from closecast.operators.series import Series, last_non_null
from closecast.operators.trading_days import with_is_open
from closecast.settings import OHLCV_COLUMNS, BATCH, PRICE_COLUMNS

JUMP_RATIO = 1.5


def with_rule_violations(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `rules`, an array of the validation rules that each bar violates. It is empty for valid bars."""
    open_, high, low, close = price_cols = [
        finite_or_null(col(price)) for price in PRICE_COLUMNS
    ]
    volume = col("volume")
    rules = {
        "missing_key": null_if_empty(col("name")).isNull() | col("date").isNull(),
        "missing_value": reduce(
            or_, [column.isNull() for column in (*price_cols, volume)]
        ),
        "non_positive_price": least(*price_cols) <= 0,
        "negative_volume": volume < 0,
        "outside_range": (greatest(open_, low, close) > high)
        | (least(open_, close) < low),
        "closed_day": col("date").isNotNull() & ~col("is_open"),
    }
    violations = array(
        *[when(is_violated, rule).otherwise("") for rule, is_violated in rules.items()]
    )
    return with_is_open(prices, calendar).select(
        *prices.columns, array_remove(violations, "").alias("rules")
    )


def profile_by_month(prices: DataFrame) -> DataFrame:
    """Profile each OHLCV column by month: row, null and non-finite counts, and min, max and mean of finite values."""

    def profile_column(column: str) -> Column:
        finite_value = finite_or_null(col(column).cast("double"))
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            (count(column) - count(finite_value)).alias("non_finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
        )

    per_month = prices.groupBy(month_label(col("date")).alias("bar_month"))
    return per_month.agg(
        array(*map(profile_column, OHLCV_COLUMNS)).alias("columns")
    ).select("bar_month", inline("columns"))


def list_tickers(prices: DataFrame) -> DataFrame:
    """Return each ticker's row count, day count and date range, numbered by name in code point order."""
    daily_counts_df = _count_rows_per_day(prices)
    aggregations = {
        "row_count": F.sum("count"),
        "bar_days": count("date"),
        "first_date": F.min("date"),
        "last_date": F.max("date"),
    }
    tickers_df = daily_counts_df.groupBy("name").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return with_global_row_number(tickers_df, ["name"], "ticker_no").select(
        "name", "ticker_no", *aggregations
    )


def find_flat_runs(series: Series, min_rows: int = BATCH.rsi_window + 1) -> DataFrame:
    """Find maximal runs of at least `min_rows` consecutive rows with the same close."""

    def flag_unchanged_close(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "continues", lag("close").over(window).eqNullSafe(col("close"))
        )

    runs_df = (
        series.rolling(flag_unchanged_close, before=1)
        .accumulate(first_row_id=last_non_null(when(~col("continues"), col("row_id"))))
        .where(col("close").isNotNull())
        .per_part(
            lambda df: df.groupBy("first_row_id", "name").agg(
                F.min("date").alias("start_date"),
                F.max("date").alias("end_date"),
                count("*").alias("run_rows"),
                F.min("close").alias("close"),
            )
        )
    )
    return runs_df.where(col("run_rows") >= min_rows)


def find_price_jumps(series: Series, min_ratio: float = JUMP_RATIO) -> DataFrame:
    """Find positive closes that differ from the previous positive close by a factor of at least `min_ratio`.

    `reverts` is true if the next positive close is back within that factor of the close before the jump.
    """
    close = col("close")
    previous_close = col("previous_close")

    def is_jump(left: Column, right: Column) -> Column:
        return round_for_comparison(greatest(left / right, right / left)) >= min_ratio

    def add_adjacent_closes(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "previous_close": lag(close).over(window),
                "next": lead(close).over(window),
            }
        )

    return (
        series.where(close > 0)
        .rolling(add_adjacent_closes, before=1, after=1)
        .rows.where(is_jump(close, previous_close))
        .withColumns(
            {
                "ratio": close / previous_close,
                "reverts": ~is_jump(col("next"), previous_close),
            }
        )
        .drop("next")
    )


def compute_listing_coverage(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """For each ticker in either input, return its match `status` and count its days outside the listing period."""
    listing_periods_df = listings.select(
        "name", "listed_on", "delisted_on", lit(True).alias("is_listed")
    )
    status = (
        when(count("is_listed") == 0, "unlisted")
        .when(count("is_priced") == 0, "no_prices")
        .otherwise("matched")
    )
    return (
        _count_rows_per_day(prices)
        .withColumn("is_priced", lit(True))
        .join(listing_periods_df, "name", "full")
        .groupBy("name")
        .agg(
            status.alias("status"),
            count("date").alias("bar_days"),
            count_if(col("date") < col("listed_on")).alias("days_before_listing"),
            count_if(col("date") > col("delisted_on")).alias("days_after_delisting"),
        )
    )


def reconcile(delivered_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """For each delivered ticker, count the days on which the two panels match, differ or have a bar on one side only.

    Both inputs must be unique on name and date.
    """
    delivered_bar = col("delivered")
    stored_bar = col("stored")

    def nest_ohlcv(bars: DataFrame, struct_col: str) -> DataFrame:
        return bars.select("name", "date", struct(*OHLCV_COLUMNS).alias(struct_col))

    counts_df = (
        nest_ohlcv(delivered_df, "delivered")
        .join(nest_ohlcv(stored_df, "stored"), ["name", "date"], "full")
        .groupBy("name")
        .agg(
            count_if(delivered_bar == stored_bar).alias("equal_days"),
            count_if(delivered_bar != stored_bar).alias("different_days"),
            count_if(stored_bar.isNull()).alias("delivered_only_days"),
            count_if(delivered_bar.isNull()).alias("stored_only_days"),
        )
    )
    return counts_df.where(
        col("equal_days") + col("different_days") + col("delivered_only_days") > 0
    )


def _count_rows_per_day(prices: DataFrame) -> DataFrame:
    """Count rows per name and date, including null dates. A ticker's rows stay co-located for the next aggregation."""
    series = Series.of(prices.where(col("name").isNotNull()), DAILY_ORDER)
    return series.per_part(lambda df: df.groupBy("name", "date").count())
