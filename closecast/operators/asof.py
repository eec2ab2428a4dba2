"""As-of join: match each row to its ticker's latest lookup row, using one sort instead of a pairwise range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from closecast.operators.series import Series, last_non_null


def asof_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    row_id: str,
    carry: Sequence[str],
    drop_copies: bool = False,
    key: Sequence[str] = ("name",),
) -> Series:
    """Add the `carry` columns of the latest lookup row with the same key and an `on` value at or before each row's.

    All `carry` values come from that single lookup row, including nulls, and are null if there is no match. Ties
    between lookup rows are broken by their own `row_id` column.
    """
    sort_columns = [*key, on, *([row_id] if row_id in lookup_df.columns else [])]
    tagged_lookup_df = lookup_df.select(
        *sort_columns, lit(False).alias("_is_row"), struct(*carry).alias("_lookup")
    )
    unioned_df = df.withColumn("_is_row", lit(True)).unionByName(
        tagged_lookup_df, allowMissingColumns=True
    )
    return (
        Series.of(unioned_df, [on, "_is_row", row_id], key, drop_copies=drop_copies)
        .accumulate(_match=last_non_null(col("_lookup")))
        .where(col("_is_row"))
        .with_columns(**{column: col("_match")[column] for column in carry})
        .drop("_lookup", "_match")
    )
