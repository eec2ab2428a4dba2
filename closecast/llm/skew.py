"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a per-key aggregate so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both join sides come directly from a shuffle, but would otherwise reuse the
    aggregate's existing partitioning. Recomputing the join key forces one extra shuffle, of the aggregate only.
    """
    return df.join(
        agg_df.withColumn(join_key, greatest(join_key, join_key)), join_key, how
    )
