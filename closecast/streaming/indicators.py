"""Streaming indicators over the intraday feed. Late bars are applied in event-time order, with no lateness limit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    min_by,
    row_number,
    struct,
)

from closecast.operators.bars import TICK_ORDER, clean_bars
from closecast.operators.indicators import with_indicators
from closecast.operators.series import Series
from closecast.operators.signals import find_rsi_zone_entries
from closecast.settings import BATCH, Settings
from closecast.sources.versioned import VersionedTable
from closecast.streaming.archive import HOUR, TickArchive
from closecast.streaming.consumer import Consumer


class LatestIndicators(Consumer):
    """Maintains one row per ticker: the latest bar, its SMA and RSI, and the lookback bars needed to compute them."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = BATCH
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        schema = (
            f"name string, bar_id bigint, ts timestamp_ntz, close double, {settings.sma_column} double, "
            f"{settings.rsi_column} double, recent array<struct<bar_id: bigint, ts: timestamp_ntz, close: double>>"
        )
        self.latest = VersionedTable(spark, f"{folder}/latest", schema, ["name"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bar_cols = ["bar_id", "ts", "close"]
        new_df = clean_bars(batch_df, "ts").select("name", *bar_cols)
        stored_df = self.latest.read_matching(new_df, "name").select(
            "name", inline("recent")
        )
        # Spark applies this window limit in each task before the shuffle, so a high-volume ticker doesn't cause skew.
        recency_rank = (
            row_number().over(
                Window.partitionBy("name").orderBy(*map(desc, TICK_ORDER))
            )
            - 1
        )
        recent_df = (
            new_df.union(stored_df)
            .distinct()
            .withColumn("age", recency_rank)
            .where(col("age") <= self.settings.lookback)
        )
        latest_aggs = [
            min_by(c, "age").alias(c)
            for c in (*bar_cols, self.settings.sma_column, self.settings.rsi_column)
        ]
        by_ticker = with_indicators(
            Series(recent_df, TICK_ORDER), self.settings
        ).rows.groupBy("name")
        self.latest.merge(
            batch_id,
            by_ticker.agg(
                *latest_aggs, collect_list(struct(*bar_cols)).alias("recent")
            ),
        )

    def result(self) -> DataFrame:
        return self.latest.read().drop("recent")


class RsiAlerts(Consumer):
    """Maintains one alert per bar on which the RSI enters a zone, recomputing only the hours around new bars."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = BATCH
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.archive = TickArchive(spark, f"{folder}/archive")
        schema = (
            f"bar_id bigint, name string, ts timestamp_ntz, zone string, {settings.rsi_column} double, "
            "hour timestamp_ntz"
        )
        self.alerts = VersionedTable(spark, f"{folder}/alerts", schema, HOUR)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_hours = self.archive.add(batch_df, batch_id)
        series, revised_hours = self.archive.around(
            updated_hours, before=self.settings.rsi_window + 1
        )
        self.alerts.merge(
            batch_id,
            find_rsi_zone_entries(series, self.settings).where("is_revised"),
            revised_hours,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("hour")
