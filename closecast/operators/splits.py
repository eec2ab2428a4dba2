"""Detect stock splits in an unadjusted price panel and back-adjust the bars that precede them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from closecast.functions.indicators import round_for_comparison
from closecast.operators.quality import JUMP_RATIO
from closecast.operators.series import Series
from closecast.partitioning import broadcast_if_fits
from closecast.settings import PRICE_COLUMNS

SPLIT, REVERSE_SPLIT = "split", "reverse_split"


def find_splits(series: Series, min_ratio: float = JUMP_RATIO) -> DataFrame:
    """Return the `name`, `date`, `direction` and whole-number ratio (`size`) of each split in daily series.

    A split is detected where both preceding closes are at least `min_ratio` times the current and next close, and a
    reverse split in the opposite case. Requiring two closes on each side distinguishes a split from a single
    mistyped close. Only positive closes are considered.
    """

    def add_adjacent_closes(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_offsets = {"earlier": 2, "previous": 1, "next": -1}
        return df.withColumns(
            {
                name: lag("close", offset).over(window)
                for name, offset in lag_offsets.items()
            }
        )

    def meets_min_ratio(higher: tuple[str, str], lower: tuple[str, str]) -> Column:
        return round_for_comparison(least(*higher) / greatest(*lower)) >= min_ratio

    before = ("earlier", "previous")
    after = ("close", "next")
    direction = when(meets_min_ratio(before, after), SPLIT).when(
        meets_min_ratio(after, before), REVERSE_SPLIT
    )
    ratio = F.round(
        round_for_comparison(greatest("previous", "close") / least("previous", "close"))
    )
    bars = (
        series.where(col("close") > 0)
        .rolling(add_adjacent_closes, before=2, after=1)
        .rows
    )
    classified = bars.dropna(subset=["earlier", "next"]).withColumn(
        "direction", direction
    )
    return classified.where(col("direction").isNotNull()).select(
        "name", "date", "direction", ratio.alias("size")
    )


def adjust_for_splits(series: Series, splits: DataFrame) -> Series:
    """Back-adjust each bar for all later splits, and add the cumulative `split_factor` that was applied.

    `splits` is a materialized table with the schema of `find_splits` and at most one row per name and date. Prices
    are divided by the factor and volumes are multiplied by it, without rounding.
    """
    split_lookup = splits.groupBy("name").agg(
        collect_list(struct("date", "direction", "size")).alias("_splits")
    )
    split_lookup = broadcast_if_fits(
        split_lookup.withColumn("_splits", sort_array("_splits"))
    )

    def cumulative_ratio(direction: str) -> Column:
        later_splits = F.filter(
            "_splits",
            lambda split: (split["date"] > col("date"))
            & (split["direction"] == direction),
        )
        return aggregate(later_splits, lit(1.0), lambda acc, split: acc * split["size"])

    factor = col("split_factor")
    return (
        series.map_rows(lambda bars: bars.join(split_lookup, "name", "left"))
        .with_columns(
            split_factor=coalesce(
                cumulative_ratio(SPLIT) / cumulative_ratio(REVERSE_SPLIT), lit(1.0)
            )
        )
        .with_columns(
            **{price: try_divide(price, factor) for price in PRICE_COLUMNS},
            volume=col("volume") * factor
        )
        .drop("_splits")
    )
