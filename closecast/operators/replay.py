"""Point-in-time feature lookups, computed by replaying the change feed over the stored price panel.

Requests that fall between the same two changes share a snapshot, which is built once. Snapshots also skip older
history: a bar that has all features and no changed date in its lookback window has all features at every point in
time, so only a count of the bars before that window is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from closecast.operators.asof import asof_join
from closecast.operators.bars import latest_bars
from closecast.operators.indicators import with_indicators
from closecast.operators.samples import all_not_null, with_rows_to_latest
from closecast.operators.series import Series
from closecast.operators.updates import DELETE, STORED, filter_valid_changes
from closecast.partitioning import shuffle_partition_count
from closecast.settings import OHLCV_COLUMNS, BATCH, Settings
from closecast.sources.workspace import stage

_SNAPSHOT_KEY = ("name", "moment")


def get_point_in_time_features(
    requests: DataFrame,
    prices: DataFrame,
    updates: DataFrame,
    settings: Settings = BATCH,
) -> DataFrame:
    """Add the ticker's bar count (`known_bars`) and latest complete features as of each request's `requested_at`.

    `as_of_date` is the date of the latest bar with all features. It and the features are null if no such bar exists.
    """
    stored_df = stage(
        latest_bars(prices).withColumn("kind", lit(STORED)), "stored-bars"
    )
    changes_df = filter_valid_changes(updates).withColumnRenamed("sent_at", "moment")
    lookups_df = stage(_with_last_change(requests, changes_df), "requests")
    snapshots_df = (
        lookups_df.select(*_SNAPSHOT_KEY)
        .distinct()
        .join(
            stage(_get_snapshot_dates(stored_df, changes_df, settings), "days"), "name"
        )
    )
    snapshots_df = snapshots_df.repartition(
        shuffle_partition_count(requests.sparkSession), *_SNAPSHOT_KEY
    )
    dates_df = snapshots_df.withColumn("date", explode("dates")).drop("dates")

    versions_df = changes_df.unionByName(stored_df, allowMissingColumns=True)
    bars = asof_join(
        dates_df,
        versions_df,
        "moment",
        "update_id",
        ["kind", *OHLCV_COLUMNS],
        key=("name", "date"),
    )
    snapshot_series = Series(
        bars.rows.where(col("kind") != DELETE), ("date",), _SNAPSHOT_KEY
    )
    feature_date = when(all_not_null(settings.features), col("date"))
    per_snapshot = with_indicators(snapshot_series, settings).rows.groupBy(
        *_SNAPSHOT_KEY
    )
    features_df = per_snapshot.agg(
        (count("*") + F.max("settled_bars")).alias("known_bars"),
        F.max(feature_date).alias("as_of_date"),
        *(
            max_by(feature, feature_date).alias(feature)
            for feature in settings.features
        ),
    )

    # Use a struct as a null-safe join key: two structs compare equal even when `moment` is null in both.
    features_df = stage(
        features_df.withColumn("snapshot", struct(*_SNAPSHOT_KEY)).drop(*_SNAPSHOT_KEY),
        "snapshots",
    )
    result_df = lookups_df.withColumn("snapshot", struct(*_SNAPSHOT_KEY)).join(
        features_df, "snapshot", "left"
    )
    return result_df.drop("snapshot", "moment").fillna({"known_bars": 0})


def _with_last_change(requests: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add `moment`, the timestamp of the ticker's latest change as of each request, or null if there is none."""
    change_times_df = changes_df.select(
        "name", "moment", col("moment").alias("requested_at")
    ).distinct()
    joined = asof_join(
        requests.where(col("name").isNotNull()),
        change_times_df,
        "requested_at",
        "request_id",
        ["moment"],
    )
    return joined.rows.unionByName(
        requests.where(col("name").isNull()), allowMissingColumns=True
    )


def _get_snapshot_dates(
    stored_df: DataFrame, changes_df: DataFrame, settings: Settings
) -> DataFrame:
    """For each ticker, return the `dates` a snapshot must include and the count of other bars (`settled_bars`)."""
    changed_dates_df = changes_df.select(
        "name", "date", lit(True).alias("is_changed")
    ).distinct()
    is_changed = col("is_changed").isNotNull()
    daily_df = stored_df.join(changed_dates_df, ["name", "date"], "full").withColumn(
        "close", when(~is_changed, col("close"))
    )
    is_settled = ~is_changed & coalesce(
        col("rows_to_latest") > settings.lookback, lit(False)
    )
    per_ticker = with_rows_to_latest(Series.by_day(daily_df), settings).rows.groupBy(
        "name"
    )
    required_dates = collect_list(when(~is_settled, col("date")))
    return per_ticker.agg(
        required_dates.alias("dates"), count_if(is_settled).alias("settled_bars")
    )
