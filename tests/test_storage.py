"""Tests for job output files and storage reports."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from closecast.operators import storage as measuring
from closecast.operators.storage import StorageCost
from closecast.plans import quality, steps
from closecast.sources.files import load_report, create_small_dataframe
from closecast.sources.tables import read_table
from closecast.sources.workspace import (
    exists,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
    stage,
)
from tests.support import records, session_settings, track_storage_costs


def test_chunks_are_deleted_incrementally_and_sum_to_unchunked_totals(
    spark, awkward_dir, tmp_path, monkeypatch
):
    prices = read_table(spark, awkward_dir, "daily_prices")
    unchunked = measuring.compare_formats(prices, f"{tmp_path}/kept", [7]).first()
    assert len(list(tmp_path.glob("kept/*/_SUCCESS"))) == 2

    measurements = track_storage_costs(monkeypatch, tmp_path / "scratch")
    row_count = prices.count()
    with session_settings(spark, {measuring.CHUNK_ROWS_SETTING: 3 * row_count}):
        chunked = measuring.compare_formats(prices, scales=[7]).first()
    assert [cost.row_count for cost, _ in measurements] == [
        3 * row_count,
        3 * row_count,
        row_count,
    ] * 2
    assert all(disk_mib == cost.size_mib for cost, disk_mib in measurements)
    assert chunked.row_count == unchunked.row_count == 7 * row_count
    assert (chunked.csv_mib, chunked.parquet_mib) == pytest.approx(
        (unchunked.csv_mib, unchunked.parquet_mib)
    )


def test_table_exceeding_chunk_size_is_fully_measured_in_chunks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    prices = measuring.replicate(read_table(spark, awkward_dir, "daily_prices"), 2)
    unchunked = measuring.compare_formats(prices, f"{tmp_path}/kept", [2]).first()
    row_id_counts = defaultdict(Counter)
    original_store_and_measure = measuring.store_and_measure

    def spy_store_and_measure(table, path, file_format, codec):
        written_df, cost = original_store_and_measure(table, path, file_format, codec)
        row_id_counts[file_format].update(written_df.select("row_id").collect())
        return written_df, cost

    monkeypatch.setattr(measuring, "store_and_measure", spy_store_and_measure)
    measurements = track_storage_costs(monkeypatch, tmp_path / "scratch")
    chunk_rows = prices.count() * 2 // 3
    with session_settings(spark, {measuring.CHUNK_ROWS_SETTING: chunk_rows}):
        chunked = measuring.compare_formats(prices, scales=[2]).first()
    assert max(cost.row_count for cost, _ in measurements) <= chunk_rows
    assert (
        row_id_counts["csv"]
        == row_id_counts["parquet"]
        == Counter(prices.select("row_id").collect() * 2)
    )
    assert (chunked.row_count, chunked.csv_mib) == (
        unchunked.row_count,
        pytest.approx(unchunked.csv_mib, rel=0.01),
    )
    assert not list(tmp_path.glob("scratch/**/part-*"))


@pytest.mark.parametrize("bar_ids", [[7, 7, None, None, -1], []])
def test_compare_codecs_scans_once_per_output_and_counts_null_and_duplicate_ids(
    spark, tmp_path, bar_ids
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ticks = create_small_dataframe(
        spark, [(bar_id, None) for bar_id in bar_ids], "bar_id bigint, name string"
    )
    report = measuring.compare_codecs(
        ticks.mapInArrow(count_rows, ticks.schema), str(tmp_path)
    ).collect()
    format_codec_pairs = [
        (file_format, codec)
        for file_format, codecs in measuring.CODECS.items()
        for codec in codecs
    ]
    assert [row[:4] for row in report] == [
        (*pair, len(bar_ids), len(set(bar_ids))) for pair in format_codec_pairs
    ]
    assert rows_read.value == len(format_codec_pairs) * len(bar_ids)


def test_csv_outputs_have_one_file_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    ticks = spark.range(
        cores * (measuring.MIN_CSV_FILE_ROWS + 1), numPartitions=1
    ).toDF("bar_id")
    measuring.compare_codecs(ticks, str(tmp_path))
    assert [
        len(list(output_dir.glob("part-*"))) for output_dir in tmp_path.glob("*.csv")
    ] == [cores, cores]


def test_table_sizes(spark, awkward_tables, awkward_dir):
    expected = set()
    for table, rows in awkward_tables.items():
        size = (Path(awkward_dir) / f"{table}.parquet").stat().st_size
        expected.add((table, 1, size / 2**20, len(rows), size / len(rows)))
    assert set(steps.dataset_size(spark, awkward_dir).collect()) == expected


def test_every_bar_is_either_clean_or_quarantined(
    spark, awkward_tables, awkward_dir, tmp_path
):
    invalid_ids = {
        row["row_id"]
        for row in records(quality.bar_validation(spark, awkward_dir, str(tmp_path)))
    }
    clean_ids = pq.read_table(tmp_path / "clean_bars")["row_id"].to_pylist()
    quarantined_ids = pq.read_table(tmp_path / "quarantined_bars")["row_id"].to_pylist()
    assert sorted(clean_ids + quarantined_ids) == sorted(
        row["row_id"] for row in awkward_tables["daily_prices"]
    )
    assert set(quarantined_ids) == invalid_ids


def test_missing_report_logs_message_and_returns_empty_dataframe(
    spark, tmp_path, caplog
):
    report = load_report(spark, f"{tmp_path}/scores", "name string, lr_mae double")
    assert (report.columns, report.count()) == (["name", "lr_mae"], 0)
    assert f"No report at {tmp_path}/scores" in caplog.text


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_scope_exit(spark):
    outer_dir = create_scratch_folder(spark, "outer")
    with scratch_scope(spark):
        (file,) = stage(spark.range(3).coalesce(1), "inner").inputFiles()
        assert urlparse(file).path.startswith(urlparse(shared_folder(spark)).path)
        assert exists(spark, file)
    assert exists(spark, outer_dir) and not exists(spark, file)
