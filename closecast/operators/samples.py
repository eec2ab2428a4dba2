"""Build labelled feature rows from bar series, with a chronological train/test split.

The order of the steps matters: compute indicators, add the label, drop rows with null features, filter tickers by
minimum history, then split. A label may therefore come from a row that is itself dropped for null features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, when

from closecast.operators.indicators import with_indicators, with_indicators_and_label
from closecast.operators.series import (
    Series,
    over_whole_series,
    running_count,
    running_max,
)
from closecast.partitioning import KeySet
from closecast.settings import BATCH, DRILLDOWN, LABEL_COLUMN, Settings


@dataclass(frozen=True)
class Samples:
    """Rows for model training and scoring, for every ticker with enough history.

    In addition to the bar, features and label, each row of `series` has:

    * `usable_no`, `usable_rows`: the row number among the ticker's rows with all features and a label, and the
      total count of those rows;
    * `train_rows`, `is_train`, `is_test`: the chronological train/test split of those rows;
    * `is_latest`: true for the last row with all features, which is used to forecast the next close. If that row
      has no label, it is in neither the training set nor the test set.
    """

    series: Series
    settings: Settings

    @property
    def features(self) -> tuple[str, ...]:
        return self.settings.features

    def where(self, condition: Column) -> Samples:
        """Filter rows without recomputing row numbers or the train/test split."""
        return replace(self, series=self.series.where(condition))

    def with_columns(self, **columns: Column) -> Samples:
        """Add or replace columns."""
        return replace(self, series=self.series.with_columns(**columns))

    def of_tickers(self, tickers: KeySet) -> Samples:
        """Filter to the given tickers."""
        return replace(self, series=self.series.map_rows(tickers.select))

    def for_validation(self) -> Samples:
        """Split the training rows into training and validation sets, so that model selection never sees test data."""
        train_series = self.series.where(col("is_train")).with_columns(
            usable_rows=col("train_rows")
        )
        return replace(self, series=_with_train_test_split(train_series, self.settings))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return reduce(and_, [col(column).isNotNull() for column in columns])


def build_samples(series: Series, settings: Settings = BATCH) -> Samples:
    """Add features and labels, drop tickers with too little history, and assign the train/test split."""
    has_label = col(LABEL_COLUMN).isNotNull()
    numbered_series = (
        with_indicators_and_label(series, settings)
        .where(all_not_null(settings.features))
        .accumulate(
            usable_no=running_count(has_label),
            usable_rows=over_whole_series(running_count(has_label)),
            complete_no=running_count(),
            complete_rows=over_whole_series(running_count()),
        )
        .with_columns(is_latest=col("complete_no") == col("complete_rows"))
        .drop("complete_no", "complete_rows")
    )
    eligible_series = numbered_series.where(
        (col("usable_rows") >= settings.min_rows) & (has_label | col("is_latest"))
    )
    return Samples(_with_train_test_split(eligible_series, settings), settings)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return array(*features).cast("array<double>")


def with_rows_to_latest(series: Series, settings: Settings = BATCH) -> Series:
    """Add the indicators and locate each ticker's last row with all features.

    `rows_to_latest` is the offset from the current row to that row, and `rows_behind` is the number of rows after
    that row. Both are null if the ticker has no such row.
    """
    row_number = col("series_no")
    return (
        with_indicators(series, settings)
        .accumulate(
            series_no=running_count(), series_rows=over_whole_series(running_count())
        )
        .accumulate(
            latest_no=over_whole_series(
                running_max(when(all_not_null(settings.features), row_number))
            )
        )
        .with_columns(
            rows_to_latest=col("latest_no") - row_number,
            rows_behind=col("series_rows") - col("latest_no"),
        )
    )


def check_history_thresholds(
    series: Series, batch: Settings = BATCH, drilldown: Settings = DRILLDOWN
) -> DataFrame:
    """Return each ticker's total and usable row counts, minimum history check results and first test date."""
    is_usable = all_not_null([*batch.features, LABEL_COLUMN])
    numbered_series = with_indicators_and_label(series, batch).accumulate(
        usable_no=running_count(is_usable),
        usable_rows=over_whole_series(running_count(is_usable)),
    )
    passes_batch = col("usable_rows") >= batch.min_rows
    train_rows = when(passes_batch, _train_row_count(batch))
    is_first_test_row = is_usable & (col("usable_no") == train_rows + 1)
    ticker_stats_df = numbered_series.per_part(
        lambda df: df.groupBy("name", "usable_rows").agg(
            count("*").alias("series_rows"),
            F.min(when(is_first_test_row, col("date"))).alias("first_test_date"),
        )
    )
    return ticker_stats_df.select(
        "name",
        "series_rows",
        "usable_rows",
        passes_batch.alias("passes_batch"),
        (col("usable_rows") >= drilldown.min_rows).alias("passes_drilldown"),
        train_rows.alias("train_rows"),
        "first_test_date",
    )


def _train_row_count(settings: Settings) -> Column:
    return floor(col("usable_rows") * settings.train_fraction)


def _with_train_test_split(series: Series, settings: Settings) -> Series:
    train_rows = _train_row_count(settings)
    has_label = col(LABEL_COLUMN).isNotNull()
    return series.with_columns(
        train_rows=train_rows,
        is_train=has_label & (col("usable_no") <= train_rows),
        is_test=has_label & (col("usable_no") > train_rows),
    )
