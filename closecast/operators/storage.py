"""Benchmarks of a table's storage size, write time and read time in each file format."""

import math
import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, regexp_extract

from closecast.functions.dates import month_label
from closecast.sources.files import (
    BYTES_PER_MIB,
    MAX_CSV_FILE_ROWS,
    list_data_files,
    read_csv,
    read_parquet,
    size_mib,
    create_small_dataframe,
    write_csv,
    write_parquet,
)
from closecast.sources.workspace import list_names, create_scratch_folder, scratch_scope

SCALES = (1, 10, 100)
COMPARED_FORMATS = {"csv": "none", "parquet": "snappy"}
CODECS = {"csv": ("none", "gzip"), "parquet": ("none", "snappy", "gzip", "zstd")}

FORMAT_REPORT_SCHEMA = (
    "scale string, row_count bigint, csv_mib double, parquet_mib double, "
    "csv_read_s double, parquet_read_s double, csv_write_s double, parquet_write_s double"
)
CODEC_REPORT_SCHEMA = (
    "file_format string, codec string, row_count bigint, distinct_bars bigint, "
    "size_mib double, write_s double, read_s double"
)

MIN_CSV_FILE_ROWS = 20_000

CHUNK_ROWS_SETTING = "spark.closecast.formats.portionRows"
DEFAULT_CHUNK_ROWS_PER_CORE = 750_000


@dataclass(frozen=True)
class StorageCost:
    """The row count, size and write and read times of one stored copy of a table."""

    row_count: int
    size_mib: float
    write_s: float
    read_s: float


def replicate(table: DataFrame, num_copies: int) -> DataFrame:
    """Return the union of `num_copies` copies of the table, without a shuffle.

    Copies are concatenated. Repeating each row in place would let Parquet's run-length encoding compress the
    duplicates to almost nothing, which would not be representative of a real table of that size.
    """
    if num_copies < 1:
        raise ValueError("copies must be at least 1")
    if num_copies == 1:
        return table
    half = replicate(table, num_copies // 2)
    return half.union(half).union(table) if num_copies % 2 else half.union(half)


def store_and_measure(
    table: DataFrame,
    path: str,
    file_format: str,
    codec: str,
    row_count: int | None = None,
) -> tuple[DataFrame, StorageCost]:
    """Write the table, read it back, and return the stored copy and its cost.

    CSV output gets one file per core, unless the files would be too small. Sizing them requires an extra pass over
    the table, unless `row_count` is given.
    """
    write, read = write_parquet, read_parquet
    if file_format == "csv":
        row_count = table.count() if row_count is None else row_count
        rows_per_core = math.ceil(
            row_count / table.sparkSession.sparkContext.defaultParallelism
        )
        write = partial(
            write_csv,
            file_rows=min(max(rows_per_core, MIN_CSV_FILE_ROWS), MAX_CSV_FILE_ROWS),
        )
        read = read_csv
    spark = table.sparkSession
    start = time.perf_counter()
    write(table, path, codec)
    write_end = time.perf_counter()
    stored_df = read(spark, path, table.schema)
    rows_read = force_full_scan(stored_df)
    read_end = time.perf_counter()
    return stored_df, StorageCost(
        rows_read, size_mib(spark, path), write_end - start, read_end - write_end
    )


def force_full_scan(table: DataFrame) -> int:
    """Read every column of every row, which `count()` would not do, and return the row count."""
    observation = Observation()
    table.observe(observation, count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["rows"]


def compare_formats(
    table: DataFrame, folder: str | None = None, scales: Sequence[int] = SCALES
) -> DataFrame:
    """Write the table at each scale as CSV and as Snappy Parquet, read it back in full, and report the costs.

    If `folder` is given, all output is kept there. Otherwise each scale goes through scratch space in *chunks* of
    bounded size: several copies of a small table, or part of one copy of a large table. Each chunk is written, read
    and deleted before the next, and the measured costs are summed.
    """
    if any(scale < 1 for scale in scales):
        raise ValueError("scales must be at least 1")
    copies_per_chunk = None if folder else _copies_per_chunk(table)

    def measure(
        parts: list[DataFrame], scale: int, file_format: str, codec: str
    ) -> StorageCost:
        if folder:
            return store_and_measure(
                replicate(table, scale),
                f"{folder}/{scale}x.{file_format}",
                file_format,
                codec,
            )[1]
        copy_counts = [
            min(copies_per_chunk, scale - offset)
            for offset in range(0, scale, copies_per_chunk)
        ]
        chunks = (
            replicate(part, num_copies) for num_copies in copy_counts for part in parts
        )
        costs = [
            astuple(_measure_in_scratch(chunk, file_format, codec)) for chunk in chunks
        ]
        return StorageCost(*map(sum, zip(*costs)))

    rows = []
    with scratch_scope(table.sparkSession):
        parts = [table] if folder else _split_into_chunks(table)
        for scale in scales:
            csv, parquet = (
                measure(parts, scale, file_format, codec)
                for file_format, codec in COMPARED_FORMATS.items()
            )
            if csv.row_count != parquet.row_count:
                raise RuntimeError(
                    f"At {scale}x, CSV gave {csv.row_count} rows back and Parquet {parquet.row_count}"
                )
            rows.append(_build_format_report_row(scale, csv, parquet))
    return create_small_dataframe(table.sparkSession, rows, FORMAT_REPORT_SCHEMA)


def estimate_formats(
    table: DataFrame, folder: str, scales: Sequence[int] = SCALES[1:]
) -> DataFrame:
    """Estimate `compare_formats` from one *wave* of tasks per format: the fewest copies that keep every core busy.

    For a large table that is a single copy. Size scales linearly with the row count. Time is a fixed per-job
    overhead, measured on an empty table, plus the rest of the measured time for each wave of tasks. A task running
    alone is faster than one in a full wave, so extrapolating from it would underestimate the time.
    """
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(table.rdd.getNumPartitions(), 1)
    num_copies = max(min(num_cores // num_tasks, min(scales) - 1), 1)

    def estimate_costs(file_format: str, codec: str) -> list[StorageCost]:
        # The first run only warms up the JVM, since most of a larger job would run on a warm JVM.
        store_and_measure(table, f"{folder}/1x.{file_format}", file_format, codec)
        _, overhead = store_and_measure(
            table.limit(0), f"{folder}/0x.{file_format}", file_format, codec
        )
        _, wave_cost = store_and_measure(
            replicate(table, num_copies),
            f"{folder}/wave.{file_format}",
            file_format,
            codec,
        )

        def extrapolate_seconds(overhead_s: float, wave_s: float, scale: int) -> float:
            num_waves = math.ceil(num_tasks * scale / num_cores) / math.ceil(
                num_tasks * num_copies / num_cores
            )
            return wave_s + max(0.0, wave_s - overhead_s) * (num_waves - 1)

        return [
            StorageCost(
                wave_cost.row_count // num_copies * scale,
                wave_cost.size_mib / num_copies * scale,
                extrapolate_seconds(overhead.write_s, wave_cost.write_s, scale),
                extrapolate_seconds(overhead.read_s, wave_cost.read_s, scale),
            )
            for scale in scales
        ]

    estimates = [
        estimate_costs(file_format, codec)
        for file_format, codec in COMPARED_FORMATS.items()
    ]
    return create_small_dataframe(
        spark,
        list(map(_build_format_report_row, scales, *estimates)),
        FORMAT_REPORT_SCHEMA,
    )


def compare_codecs(ticks: DataFrame, folder: str) -> DataFrame:
    """Write intraday bars to the folder in each format and codec, and report the costs.

    Parquet is measured first, because reading it back gives the row count used to size the CSV files.
    Distinct bars are counted outside the timed read, so that `read_s` does not include a shuffle.
    """
    rows, row_count = [], None
    for file_format in ("parquet", "csv"):
        for codec in CODECS[file_format]:
            stored_df, cost = store_and_measure(
                ticks, f"{folder}/{codec}.{file_format}", file_format, codec, row_count
            )
            row_count = cost.row_count
            distinct_bars = stored_df.select("bar_id").distinct().count()
            rows.append(
                (
                    file_format,
                    codec,
                    row_count,
                    distinct_bars,
                    cost.size_mib,
                    cost.write_s,
                    cost.read_s,
                )
            )
    return create_small_dataframe(
        ticks.sparkSession, sorted(rows, key=lambda row: row[0]), CODEC_REPORT_SCHEMA
    )


def panel_order() -> list[Column]:
    """Return the sort columns for the panel: ticker, date and load order, with null keys last."""
    return [asc_nulls_last("name"), asc_nulls_last("date"), asc("row_id")]


def write_by_month(prices: DataFrame, path: str) -> None:
    """Write Snappy Parquet partitioned by month, overwriting only the partitions present in `prices`."""
    with_month = prices.withColumn("bar_month", month_label(col("date"))).hint(
        "rebalance", "bar_month"
    )
    writer = with_month.write.partitionBy("bar_month").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", compression="snappy")


def measure_month_partitions(stored_df: DataFrame, path: str) -> DataFrame:
    """Return the row count, ticker count, file count and size of each partition written by `write_by_month`."""
    counts_by_month = (
        stored_df.groupBy("bar_month", "name").count().groupBy("bar_month")
    )
    partition_value = regexp_extract("path", r"/bar_month=([^/]+)/[^/]+\z", 1).alias(
        "bar_month"
    )
    files_by_month = list_data_files(stored_df.sparkSession, path).groupBy(
        partition_value
    )
    return counts_by_month.agg(
        F.sum("count").alias("row_count"), count("name").alias("tickers")
    ).join(
        files_by_month.agg(
            count("*").alias("file_count"),
            (F.sum("length") / BYTES_PER_MIB).alias("size_mib"),
        ),
        "bar_month",
    )


def _get_chunk_rows(spark: SparkSession) -> int:
    default = DEFAULT_CHUNK_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(int(spark.conf.get(CHUNK_ROWS_SETTING, str(default))), 1)


def _split_into_chunks(table: DataFrame) -> list[DataFrame]:
    """Split the table into disjoint DataFrames that each fit within the chunk size.

    A larger table is first written to compressed scratch files, so that each chunk scans only its own rows.
    Adjacent rows stay together, because Parquet's size depends on row order.
    """
    spark = table.sparkSession
    max_rows = _get_chunk_rows(table.sparkSession)
    if table.count() <= max_rows:
        return [table]
    files_per_chunk = min(spark.sparkContext.defaultParallelism, max_rows)
    path = f"{create_scratch_folder(spark, 'pieces')}/rows"
    table.write.option("maxRecordsPerFile", max_rows // files_per_chunk).parquet(
        path, compression="zstd"
    )
    files = [
        f"{path}/{name}" for name in list_names(spark, path) if name.startswith("part-")
    ]
    reader = spark.read.schema(table.schema)
    return [
        reader.parquet(*files[start : start + files_per_chunk])
        for start in range(0, len(files), files_per_chunk)
    ]


def _copies_per_chunk(table: DataFrame) -> int:
    """Return how many copies fit in a chunk (at least one), rounded down to full task waves if a wave fits."""
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_copies = max(_get_chunk_rows(spark) // max(table.count(), 1), 1)
    copies_per_wave = max(num_cores // max(table.rdd.getNumPartitions(), 1), 1)
    return max_copies // copies_per_wave * copies_per_wave or max_copies


def _measure_in_scratch(table: DataFrame, file_format: str, codec: str) -> StorageCost:
    spark = table.sparkSession
    with scratch_scope(spark):
        return store_and_measure(
            table, f"{create_scratch_folder(spark, 'copies')}/rows", file_format, codec
        )[1]


def _build_format_report_row(
    scale: int, csv: StorageCost, parquet: StorageCost
) -> tuple:
    timings = (csv.read_s, parquet.read_s, csv.write_s, parquet.write_s)
    return (f"{scale}x", csv.row_count, csv.size_mib, parquet.size_mib, *timings)
