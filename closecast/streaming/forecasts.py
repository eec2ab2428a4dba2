"""Streaming forecasts from stored linear models."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from closecast.functions.metrics import mae_and_rmse
from closecast.models.backtest import prediction_error
from closecast.models.linear import MODEL_SCHEMA, fit_linear, linear_prediction
from closecast.operators.bars import clean_bars, daily_series
from closecast.operators.indicators import with_indicators_and_label
from closecast.operators.samples import all_not_null, build_samples
from closecast.operators.series import Series
from closecast.partitioning import KeySet
from closecast.settings import DRILLDOWN, LABEL_COLUMN, Settings
from closecast.sources.versioned import VersionedTable
from closecast.streaming.ingest import CurrentBars


class LiveScores(CurrentBars):
    """Scores live daily bars with models that are fitted once, and maintains one summary row per ticker."""

    schema: str

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DRILLDOWN
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.models = VersionedTable(
            spark, f"{folder}/models", f"{MODEL_SCHEMA}, stored_until date", ["name"]
        )
        self.summaries = VersionedTable(
            spark, f"{folder}/summaries", self.schema, ["name"]
        )

    def start_from(self, prices_df: DataFrame) -> "LiveScores":
        """Fit and store the models, then load the historical prices. Skips steps completed by an earlier run."""
        if not self.models.has(0):
            models_df = fit_linear(
                build_samples(daily_series(prices_df), self.settings)
            )
            last_dates_df = (
                clean_bars(prices_df)
                .groupBy("name")
                .agg(F.max("date").alias("stored_until"))
            )
            self.models.overwrite(0, models_df.join(last_dates_df, "name"))
        self.store.load(prices_df)
        return self

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.store.refresh(self.summaries, self._score)

    def result(self) -> DataFrame:
        return self.summaries.read()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        super().catch_up(stream_df)
        # No micro-batch runs until the feed's first file arrives, so score the stored bars here as well.
        self.store.refresh(self.summaries, self._score)
        return self.result()

    @abstractmethod
    def summarize(self, scored_df: DataFrame) -> DataFrame:
        """Aggregate scored bars, which have all features, `pred_lr` and the model's `stored_until`, into `schema`."""

    def _score(self, series: Series, tickers: KeySet | None) -> DataFrame:
        features = self.settings.features
        models_df = self.models.read(tickers)
        complete_bars = with_indicators_and_label(series, self.settings).where(
            all_not_null(features)
        )
        return self.summarize(
            complete_bars.join(models_df).rows.withColumn(
                "pred_lr", linear_prediction(features)
            )
        )


class LatestForecast(LiveScores):
    """Maintains each ticker's forecast from its latest live bar with no null features."""

    schema = "name string, as_of_date date, forecast_lr double"

    def summarize(self, scored_df: DataFrame) -> DataFrame:
        latest_aggs = [
            F.max("date").alias("as_of_date"),
            max_by("pred_lr", "date").alias("forecast_lr"),
        ]
        return scored_df.groupBy("name").agg(*latest_aggs)


class ErrorMonitor(LiveScores):
    """Tracks each ticker's out-of-sample MAE and RMSE on dates after its model's training data."""

    schema = "name string, scored_rows bigint, live_mae double, live_rmse double"

    def summarize(self, scored_df: DataFrame) -> DataFrame:
        out_of_sample_df = scored_df.where(
            (col("date") > col("stored_until")) & col(LABEL_COLUMN).isNotNull()
        )
        error_metrics = mae_and_rmse(prediction_error("pred_lr"), "live_")
        return out_of_sample_df.groupBy("name").agg(
            count("*").alias("scored_rows"), *error_metrics
        )
