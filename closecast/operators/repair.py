"""Replace invalid bars and backfill missing days in the price panel from a secondary source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, size, struct, when

from closecast.operators.bars import latest_bars
from closecast.operators.quality import with_rule_violations
from closecast.operators.updates import CHANGE_ORDER, DELETE, filter_valid_changes
from closecast.settings import OHLCV_COLUMNS

MERGED, DELIVERED = "merged", "delivered"


def candidates(
    prices: DataFrame, updates: DataFrame, delivered_df: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the candidate bars per name and date, each with its `source` and violated `rules`.

    The candidates are the merged bar (`prices` with the change feed applied) and the delivered bar. `delivered_df`
    must be unique on name and date. `is_withdrawn` flags bars deleted by the feed. `is_merged` and `is_sound`
    reduce `source` and `rules` to the boolean flags needed to choose between candidates.
    """
    versions_df = prices.unionByName(
        filter_valid_changes(updates), allowMissingColumns=True
    )
    merged_df = latest_bars(
        versions_df, [*CHANGE_ORDER, "row_id"], [*OHLCV_COLUMNS, "kind"]
    ).withColumn("source", lit(MERGED))
    df = merged_df.unionByName(
        delivered_df.withColumn("source", lit(DELIVERED)), allowMissingColumns=True
    )
    df = df.withColumns(
        {
            "is_withdrawn": col("kind").eqNullSafe(DELETE),
            "is_merged": col("source") == MERGED,
        }
    )
    return with_rule_violations(df.drop("kind"), calendar).withColumn(
        "is_sound", size("rules") == 0
    )


def filter_invalid_bars(candidates_df: DataFrame) -> DataFrame:
    """Return the candidates that violate a validation rule, excluding deleted bars."""
    return candidates_df.where(~col("is_withdrawn") & ~col("is_sound")).drop(
        "is_withdrawn", "is_merged", "is_sound"
    )


def select_first_valid_bars(candidates_df: DataFrame) -> DataFrame:
    """Select one valid bar per name and date, preferring the merged bar and falling back to the delivered one.

    `status` is 'kept', 'replaced' or 'filled'. Days that were deleted or have no valid candidate are dropped.
    """
    is_merged = col("is_merged")
    priority = when(col("is_sound"), is_merged)
    status = (
        when(F.max(priority), "kept")
        .when(bool_or(is_merged), "replaced")
        .otherwise("filled")
    )
    # A struct aggregates with a single sort, whereas primitive columns would fill two hash tables with nearly every row.
    daily_df = candidates_df.groupBy("name", "date").agg(
        max_by(struct(*OHLCV_COLUMNS), priority).alias("bar"),
        when(F.max(priority).isNotNull() & ~bool_or("is_withdrawn"), status).alias(
            "status"
        ),
    )
    return daily_df.where(col("status").isNotNull()).select(
        "name", "date", "bar.*", "status"
    )
