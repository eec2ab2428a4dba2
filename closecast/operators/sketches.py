"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from closecast.functions.dates import floor_minutes, start_of_day, week_start
from closecast.operators.bars import clean_bars
from closecast.operators.series import Series

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2^14 names, and have a standard error of 0.8% above that.
LOG2_SKETCH_ENTRIES = 14


def approx_quantile_columns(value: Column) -> list[Column]:
    """Return the `p50`, `p90` and `p99` aggregate columns, computed from one shared sketch."""
    estimates = percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(QUANTILES)
    ]


def estimate_volume_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute each ticker's bar count, maximum volume and volume quantiles over distinct bars with a valid volume."""
    valid_bars = ticks.where(col("name").isNotNull() & (col("volume") >= 0)).select(
        "name", "bar_id", "volume"
    )
    return Series.of(valid_bars, ["bar_id"], drop_copies=True).per_part(
        lambda bars: bars.groupBy("name").agg(
            count("*").alias("bar_count"),
            F.max("volume").alias("max_volume"),
            *approx_quantile_columns(col("volume")),
        )
    )


def active_tickers(ticks: DataFrame) -> DataFrame:
    """Count rows and estimate distinct names per hour, day and week. Days and weeks merge the hourly sketches."""
    hour = col("hour")
    # Hash the name first, because the sketch ignores empty strings.
    name_sketch = theta_sketch_agg(xxhash64("name"), LOG2_SKETCH_ENTRIES)
    hourly = (
        clean_bars(ticks, "ts")
        .groupBy(floor_minutes(col("ts"), 60).alias("hour"))
        .agg(count("*").alias("rows"), name_sketch.alias("names"))
    )
    starts = {
        "hour": hour,
        "day": start_of_day(hour),
        "week": start_of_day(week_start(hour)),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        hourly.select(inline(array(*periods)), "rows", "names")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("names", LOG2_SKETCH_ENTRIES)).alias(
                "active_tickers"
            ),
        )
    )
