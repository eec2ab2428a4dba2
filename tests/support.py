"""Helpers for comparing tables."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closecast.operators import storage
from closecast.sources import workspace
from closecast.sources.tables import SCHEMAS


class Dataset:
    """A data directory with cached job results. Each job runs once, and jobs can run concurrently."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder, self.spark = folder, spark
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._results = {}

    def start(self, jobs: Iterable[Callable]) -> None:
        for job in jobs:
            if job not in self._results:
                self._results[job] = self._pool.submit(self._run, job)

    def result(self, job: Callable) -> pa.Table:
        self.start([job])
        return self._results[job].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, job: Callable) -> pa.Table:
        return job(self.spark, self.folder).toArrow()


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def records(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pylist() if isinstance(table, pa.Table) else table


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles within `tolerance`."""
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(expected)
    if expected:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_quantiles(row: dict, values: list[float]) -> None:
    """Assert that each approximate quantile has a rank error of at most 0.5%."""
    sorted_values = sorted(values)
    for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        lower_bound = sorted_values[
            max(math.floor((quantile - 0.005) * len(sorted_values)), 1) - 1
        ]
        upper_bound = sorted_values[
            min(
                math.ceil((quantile + 0.005) * len(sorted_values)),
                len(sorted_values) - 1,
            )
        ]
        assert lower_bound - 1e-7 <= row[column] <= upper_bound + 1e-7


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its scan nodes. The plan must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def track_storage_costs(
    monkeypatch, scratch_dir: Path
) -> list[tuple[storage.StorageCost, float]]:
    """Redirect scratch space to `scratch_dir`, recording each measured copy's cost and the MiB in use at that point."""
    measurements = []
    store_and_measure = storage.store_and_measure

    def store_and_record_cost(*args):
        stored_copy, cost = store_and_measure(*args)
        measurements.append(
            (
                cost,
                sum(file.stat().st_size for file in scratch_dir.rglob("part-*"))
                / 2**20,
            )
        )
        return stored_copy, cost

    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(scratch_dir))
    monkeypatch.setattr(storage, "store_and_measure", store_and_record_cost)
    return measurements


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
