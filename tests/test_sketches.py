"""Compare approximate aggregates with exact results."""

import pytest
from pyspark.sql.functions import col, lit

from closecast.operators.sketches import active_tickers
from tests.support import records


def test_active_ticker_estimate_handles_high_cardinality_and_duplicates(spark):
    timestamp = lit("2023-12-01 10:00:00").cast("timestamp_ntz")
    ticks = spark.range(200_000).select(
        col("id").cast("string").alias("name"), timestamp.alias("ts")
    )
    (estimate,) = {
        row.active_tickers
        for df in (ticks, ticks.union(ticks))
        for row in active_tickers(df).collect()
    }
    assert estimate == pytest.approx(200_000, rel=0.03)
