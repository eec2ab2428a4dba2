import pytest
from pyspark.sql.functions import array, lit, repeat, struct

from closecast import partitioning
from closecast.partitioning import broadcast_if_fits
from tests.support import session_settings


@pytest.mark.parametrize(
    "rows, length, expected",
    [(0, 1, True), (3, 10, True), (3, 5_000, False), (101, 1, False)],
)
def test_broadcasts_only_within_row_and_byte_limits(
    spark, monkeypatch, capsys, rows, length, expected
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(rows).withColumn(
        "nested", struct(array(repeat(lit("x"), length)))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.range(200).join(broadcast_if_fits(lookup_df), "id")
        joined_df.explain()
        assert joined_df.count() == rows
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == expected
