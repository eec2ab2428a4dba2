"""Schemas and readers for the input tables, each stored at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from closecast.sources.workspace import require_path

_BAR_FIELDS = (
    "open double, high double, low double, close double, volume bigint, name string"
)

SCHEMAS = {
    "daily_prices": f"row_id bigint, date date, {_BAR_FIELDS}",
    "tick_bars": f"bar_id bigint, ts timestamp_ntz, {_BAR_FIELDS}",
    "bar_updates": f"update_id bigint, sent_at timestamp_ntz, kind string, date date, {_BAR_FIELDS}",
    "price_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, body string",
    "drill_requests": "request_id bigint, requested_at timestamp_ntz, name string, model string",
    "listings": "name string, company string, sector string, listed_on date, delisted_on date",
    "trading_calendar": "date date, is_open boolean",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Raises `MissingInputError` if it doesn't exist."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        require_path(spark, table_path(data_dir, table))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    require_path(spark, table_path(data_dir, table))
    # By default, Spark silently skips files whose timestamp is more than a week older than the newest file's.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source rejects a path to a single file, but accepts a glob that matches a file or a folder.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))
