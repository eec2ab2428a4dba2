"""CSV and Parquet I/O: lossless reads and writes, saved reports and dataset sizes."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.batches import spark_to_arrow_schema
from closecast.session import session_defaults
from closecast.sources.workspace import (
    qualify_path,
    exists,
    is_committed,
    read_text_file,
    create_scratch_folder,
    write_text_file,
)

log = logging.getLogger(__name__)

BYTES_PER_MIB = 2**20

# With megabyte-sized rows, the default Parquet row group and Arrow batch sizes would strain task memory.
WIDE_BATCH_BYTES = 4 * BYTES_PER_MIB

# Quoted fields may span lines, so CSV files are not splittable and each is read by a single task.
MAX_CSV_FILE_ROWS = 2_000_000

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

# Spark's defaults would trim names, escape quotes with a backslash and truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# `is_committed` relies on the _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as metrics. Uses Arrow to avoid starting a Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, spark_to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return create_small_dataframe(spark, [], schema).limit(0)


def write_parquet(rows: DataFrame, path: str, codec: str = "snappy") -> None:
    """Write Parquet, creating the folder and overwriting existing output."""
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        path, mode="overwrite", compression=codec
    )


def write_wide_rows(rows: DataFrame, path: str) -> None:
    """Write a DataFrame with very wide rows to Parquet, overwriting existing output."""
    with _wide_row_writer(rows) as writer:
        writer.save(path)


def stage_wide_rows(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame with very wide rows to a scratch table and read it back."""
    path = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    write_wide_rows(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_bucketed(
    rows: DataFrame, path: str, bucket_column: str, num_buckets: int
) -> None:
    """Write very wide rows as a hash-bucketed table, overwriting existing output.

    If the input is already hash-partitioned by `bucket_column` into `num_buckets`, each task writes one file.
    """
    spark = rows.sparkSession
    num_buckets = min(num_buckets, MAX_BUCKETS)
    with _wide_row_writer(rows) as writer, _temp_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, path=qualify_path(spark, path), compression="zstd"
        )
    write_text_file(spark, f"{path}/_buckets", f"{bucket_column} {num_buckets}")


def read_bucketed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_bucketed` so that a join on the bucket column shuffles only the other side."""
    bucket_column, num_buckets = read_text_file(spark, f"{path}/_buckets").split()
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({bucket_column}) INTO {int(num_buckets)} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet, or return an empty DataFrame if the path doesn't exist yet."""
    return (
        read_parquet(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Snappy-compressed Parquet and read it back."""
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_csv(
    rows: DataFrame, path: str, codec: str = "none", file_rows: int = MAX_CSV_FILE_ROWS
) -> None:
    """Write CSV with a header and at most `file_rows` rows per file, creating or overwriting the folder."""
    writer = rows.write.options(
        **CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, timestampNTZFormat=_CSV_TIMESTAMP
    )
    writer.option("maxRecordsPerFile", file_rows).csv(
        path, mode="overwrite", compression=codec
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. Supports multiline fields and fails on records that violate the schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV and read it back. Empty strings become null in the round trip."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def load_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Load a CSV report, or log a warning and return an empty DataFrame if it hasn't been written.

    A report's string columns are non-null keys, so empty cells in them are read as empty strings.
    """
    if not is_committed(spark, path):
        log.warning("No report at %s; run the job that saves it", path)
        return empty_table(spark, schema)
    return read_csv(spark, path, schema).fillna("")


def save_report(rows: DataFrame, path: str) -> DataFrame:
    """Save a report as CSV with a header and read it back."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema).fillna("")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of a dataset's files, excluding markers and checksums.

    Reads only file metadata, never the contents.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "length", "modificationTime")


def size_mib(spark: SparkSession, path: str) -> float:
    """Return the total size of a dataset's files in MiB."""
    return (
        list_data_files(spark, path).agg(F.sum("length")).first()[0] or 0
    ) / BYTES_PER_MIB


@contextmanager
def _wide_row_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    options = {
        "parquet.block.size": WIDE_BATCH_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    options |= {"parquet.page.size.row.check.max": 4, **SUCCESS_MARKER_OPTIONS}
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(WIDE_BATCH_BYTES)},
    ):
        yield rows.write.format("parquet").mode("overwrite").options(**options)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table is external, so dropping it keeps its files.
    """
    name = f"closecast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
