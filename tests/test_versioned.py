"""Tests for the shuffle and staging cost of updating a versioned table."""

from closecast.plans import updates, updates_sql
from closecast.sources import versioned
from closecast.sources.versioned import VersionedTable
from tests.support import assert_matches_sql, get_physical_plan, session_settings


def test_refresh_shuffles_bars_once_per_table_written(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = {}
    staged_columns = []
    original_commit = VersionedTable._commit
    original_stage = versioned.stage

    def spy_commit(table, version, df, *args):
        plans[table.path.rpartition("/")[2], version] = get_physical_plan(df)
        original_commit(table, version, df, *args)

    def spy_stage(df, label):
        staged_columns.extend(df.columns)
        return original_stage(df, label)

    monkeypatch.setattr(VersionedTable, "_commit", spy_commit)
    monkeypatch.setattr(versioned, "stage", spy_stage)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        refreshed_df = updates.refresh_indicators(spark, awkward_dir, str(tmp_path))
    assert "sma20" not in staged_columns
    assert [
        plans[commit_key].count("Exchange")
        for commit_key in [("indicators", 0), ("bars", 1)]
    ] == [1, 1]
    assert_matches_sql(refreshed_df, awkward_dir, updates_sql.MERGED_INDICATORS)
