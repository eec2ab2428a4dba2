"""Date operations based on the exchange's trading calendar.

A calendar has one row per day, about 37,000 for a century, regardless of the panel's size. It is therefore safe to
sort in an unpartitioned window. It is broadcast only after its row count has been checked.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from closecast.operators.series import Series
from closecast.partitioning import broadcast_if_small


def with_is_open(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `is_open`, which flags trading days. Dates missing from the calendar are treated as closed."""
    return df.join(
        broadcast_if_small(calendar, calendar.count()), "date", "left"
    ).fillna({"is_open": False})


def with_open_days(
    df: DataFrame, calendar: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Add trading calendar columns for each row's date, which may lie outside the calendar's range.

    Adds `previous_open` and `next_open`, the nearest trading days strictly before and after the date, and
    `opens_before` and `opens_through`, the numbers of trading days before it and up to and including it.
    """
    trading_days = calendar.where("is_open").select(
        col("date").alias("_day"), col("date").alias("_open")
    )
    start_date, end_date = trading_days.agg(
        date_sub(F.min("_day"), 1), date_add(F.max("_day"), 1)
    ).first()
    day_count = (end_date - start_date).days + 1 if start_date else 0
    start_date = lit(start_date).cast("date")
    end_date = lit(end_date).cast("date")
    date_spine = df.sparkSession.range(1).select(
        explode(sequence(start_date, end_date)).alias("_day")
    )
    preceding_window = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(desc("_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    date_lookup = date_spine.join(trading_days, "_day", "left").select(
        "_day",
        F.max("_open").over(preceding_window).alias("previous_open"),
        F.min("_open").over(following_window).alias("next_open"),
        count("_open").over(preceding_window).alias("opens_before"),
        count("_open").over(Window.orderBy("_day")).alias("opens_through"),
    )
    clamped = df.withColumn("_day", least(greatest(date_col, start_date), end_date))
    return clamped.join(
        broadcast_if_small(date_lookup, day_count), "_day", "left"
    ).drop("_day")


def find_calendar_gaps(series: Series, calendar: DataFrame) -> DataFrame:
    """Find the maximal runs of trading days without a bar between each ticker's first and last date."""
    window = Window.partitionBy("name").orderBy("date")
    is_first_or_last = (
        lag("date").over(window).isNull() | lead("date").over(window).isNull()
    )

    def find_gaps(bars: DataFrame) -> DataFrame:
        days = with_open_days(
            bars.select("name", "date").distinct(), calendar
        ).withColumn("is_end", is_first_or_last)
        gap_bounds = days.where(
            col("is_end") | (col("opens_through") > col("opens_before"))
        )
        return gap_bounds.select(
            "name",
            lag("next_open").over(window).alias("gap_start"),
            col("previous_open").alias("gap_end"),
            (col("opens_before") - lag("opens_through").over(window)).alias(
                "missing_days"
            ),
        )

    return series.per_part(find_gaps).where(col("missing_days") > 0)
