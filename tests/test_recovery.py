"""Tests for crash recovery, job reruns and missing inputs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from closecast.operators.storage import CHUNK_ROWS_SETTING
from closecast.partitioning import KeySet
from closecast.plans import drilldown, updates, updates_sql
from closecast.sources.files import create_small_dataframe
from closecast.sources.progress import Progress
from closecast.sources.versioned import BUCKETS_SETTING, VersionedTable
from closecast.sources.workspace import MissingInputError, stage
from tests import market
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    count_scanned_rows,
    session_settings,
)


class SimulatedCrash(Exception):
    pass


def crash_after_call(
    monkeypatch: pytest.MonkeyPatch, target, function_name: str, call_no: int
) -> None:
    """Patch a function to raise after call `call_no` completes, before the job can record its progress."""
    original = getattr(target, function_name)
    results = []

    def wrapper(*args):
        results.append(original(*args))
        if len(results) == call_no:
            raise SimulatedCrash
        return results[-1]

    monkeypatch.setattr(target, function_name, wrapper)


def list_files(directory: Path) -> set[Path]:
    """List part files. Spark uses unique file names per write, so unchanged names mean nothing was rewritten."""
    return set(directory.rglob("part-*"))


def get_completed_chunk_files(output_dir: Path, table: str) -> set[Path]:
    """Return the files of an interrupted job's completed chunks, asserting that some but not all are marked complete."""
    markers = list(output_dir.glob(f"_progress/{table}-lot=*"))
    chunks = [
        marker.name.removeprefix(f"{table}-")
        for marker in markers
        if marker.read_text() != "started"
    ]
    assert 0 < len(chunks) < len(markers)
    return {file for chunk in chunks for file in list_files(output_dir / table / chunk)}


@pytest.mark.parametrize(
    "job",
    [
        drilldown.drilldown_forecasts,
    ],
)
def test_missing_input_fails_before_any_write(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        args = (
            [] if job is drilldown.drilldown_forecasts else [str(tmp_path / "output")]
        )
        job(spark, str(tmp_path / "nowhere"), *args)
    assert not list(tmp_path.iterdir())


def test_steps_rerun_when_input_or_settings_change(spark, tmp_path):
    source, runs = tmp_path / "input.txt", []

    def run(settings: str) -> None:
        Progress.of(spark, f"{tmp_path}/output", str(source), settings).run(
            "step", lambda: runs.append(settings)
        )

    source.write_text("first")
    for settings in ("a", "a", "b"):
        run(settings)
    source.write_text("second")
    run("b")
    assert runs == ["a", "b", "b"]


def test_update_feeds_are_order_independent_and_idempotent(
    spark, awkward_tables, awkward_dir, tmp_path
):
    feed = awkward_tables["bar_updates"]
    output_dir = str(tmp_path / "output")
    for batch_id, batch in enumerate([feed[1::2], feed[::2]]):
        tables = {"daily_prices": awkward_tables["daily_prices"], "bar_updates": batch}
        refreshed_df = updates.refresh_indicators(
            spark, market.write_market(tmp_path / str(batch_id), tables), output_dir
        )
    assert_matches_sql(refreshed_df, awkward_dir, updates_sql.MERGED_INDICATORS)
    assert_matches_sql(
        updates.merge_bar_updates(spark, awkward_dir, output_dir),
        awkward_dir,
        updates_sql.MERGED_PANEL,
    )


def test_resumed_refresh_refits_only_updated_tickers(
    spark, awkward_tables, awkward_dir, tmp_path, monkeypatch
):
    expected = records(updates.refresh_scorecard(spark, awkward_dir))
    crash_after_call(monkeypatch, updates.BarStore, "apply", 1)
    with pytest.raises(SimulatedCrash):
        updates.refresh_scorecard(spark, awkward_dir, str(tmp_path))

    fitted_tickers = set()
    original_build_samples = updates.build_samples

    def spy_build_samples(series):
        fitted_tickers.update(row.name for row in series.rows.select("name").collect())
        return original_build_samples(series)

    monkeypatch.setattr(updates, "build_samples", spy_build_samples)
    assert_same_rows(
        updates.refresh_scorecard(spark, awkward_dir, str(tmp_path)), expected
    )
    assert (
        {"ZUVO", "NEW"}
        <= fitted_tickers
        <= {update["name"] for update in awkward_tables["bar_updates"]}
    )
    assert {row["name"] for row in expected} - fitted_tickers


def test_only_affected_buckets_are_read_and_written(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "name string, step bigint", ["name", "step"]
    )
    with session_settings(spark, {BUCKETS_SETTING: 16}):
        table.overwrite(
            0, spark.range(40_000).selectExpr("string(id % 4000) AS name", "id AS step")
        )
    keys_df = create_small_dataframe(
        spark, [(str(i),) for i in range(3)], "name string"
    )
    matched_df = table.read(KeySet.of(keys_df, "name"))
    assert matched_df.count() == 30 and count_scanned_rows(matched_df) < 40_000 / 4

    table.merge(1, matched_df.where("step < 3"), keys_df)
    assert (
        0 < len(list(tmp_path.glob("commit=1/bucket=*"))) <= 3
        and len(table.read().inputFiles()) == 16
    )
    assert (
        table.read().count() == 40_000 - 27
        and table.written_after(0).count() < 40_000 / 4
    )


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), "key string, value bigint", ["key"])
    table.overwrite(
        0, create_small_dataframe(spark, [("a", 1), ("b", 2), ("b", 3)], table.schema)
    )
    return table


def test_failed_commit_leaves_table_unchanged(spark, table):
    changes_df = create_small_dataframe(spark, [("a", 10)], table.schema)
    with pytest.raises(PySparkException):
        table.merge(
            1,
            changes_df.withColumn(
                "value", raise_error(lit("power cut")).cast("bigint")
            ),
        )
    assert (table.version, sorted(table.read().collect())) == (
        0,
        [("a", 1), ("b", 2), ("b", 3)],
    )
    table.merge(1, changes_df)
    table.merge(1, changes_df.withColumn("value", lit(99)))
    assert (table.version, sorted(table.read().collect())) == (
        1,
        [("a", 10), ("b", 2), ("b", 3)],
    )


def test_commit_succeeds_with_success_markers_disabled(spark, table):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    ):
        table.merge(1, create_small_dataframe(spark, [("a", 10)], table.schema))
    assert table.version == 1


def test_merge_replaces_all_rows_for_each_changed_key(spark, table):
    initial_df = table.read()
    steps = [
        ([("b", 4)], [("a", 0)], [("b", 4)]),
        ([("a", 5), ("c", 6)], [("c", 0)], [("a", 5), ("b", 4), ("c", 6)]),
        ([], [("b", 0)], [("a", 5), ("c", 6)]),
        ([("b", 7)], [], [("a", 5), ("b", 7), ("c", 6)]),
    ]
    for version, (upserts, deletes, expected) in enumerate(steps, 1):
        table.merge(
            version,
            create_small_dataframe(spark, upserts, table.schema),
            create_small_dataframe(spark, deletes, table.schema),
        )
        assert sorted(table.read().collect()) == expected
    assert initial_df.count() == 3
