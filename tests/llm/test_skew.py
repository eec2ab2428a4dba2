from pyspark.sql.functions import col, spark_partition_id, when

from closecast.llm.skew import skew_join_aggregate
from tests.support import session_settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def test_skew_join_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(90_000, numPartitions=9).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        joined_df = skew_join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).withColumn("task", spark_partition_id())
        hot_key_rows = [
            row for row in joined_df.toArrow().to_pylist() if row["key"] == 0
        ]
    assert len(hot_key_rows) == hot_key_rows[0]["count"] == 30_000
    assert len({row["task"] for row in hot_key_rows}) > 3
