"""Commands that import CSV files as Parquet tables. Existing input tables are never overwritten."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, substring_index

from closecast.operators.conversion import convert_and_profile, import_losslessly
from closecast.operators.ordering import with_global_row_number
from closecast.sources.csv_dialect import Dialect
from closecast.sources.files import read_parquet, save_parquet, save_report
from closecast.sources.price_csv import parse_price_panel, read_price_records
from closecast.sources.tables import table_path
from closecast.sources.workspace import resolve_source_path, scratch_scope

log = logging.getLogger(__name__)


def import_price_csv(
    spark: SparkSession,
    csv_path: str,
    data_dir: str,
    date_format: str | None = None,
    strict_dates: bool = True,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Create the `daily_prices` table from a CSV file, or from a directory of files with the same columns.

    Rows from later files get higher IDs, and extra columns are kept as strings. Malformed records, such as those
    with the wrong field count, are quarantined in `rejected_prices` with their location, reason and raw fields.
    """
    with scratch_scope(spark):
        csv_table = read_price_records(spark, csv_path, dialect)
        rejected_path = table_path(data_dir, "rejected_prices")
        prices = _create_table(
            parse_price_panel(csv_table, date_format, strict_dates),
            data_dir,
            "daily_prices",
        )
        rejected_count = save_parquet(csv_table.rejected, rejected_path).count()
    if rejected_count:
        log.warning(
            "%d malformed record(s) of %s were left out; see %s",
            rejected_count,
            csv_path,
            rejected_path,
        )
    return prices


def import_deliveries(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Create the `price_files` table from a directory of CSV files with any schema, numbered in arrival order."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(resolve_source_path(spark, folder))
    )
    deliveries = with_global_row_number(
        files, ["modificationTime", "path"], "file_id"
    ).select(
        "file_id",
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
    return _create_table(deliveries, data_dir, "price_files")


def import_csv(
    spark: SparkSession, csv_path: str, output_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Losslessly import any CSV file or directory and return its columns with their original headers.

    Writes `records`, `quarantine` (the malformed records) and `columns`.
    """
    return import_losslessly(spark, csv_path, output_dir, dialect).columns


def convert_csv(
    spark: SparkSession, csv_path: str, output_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Convert any CSV file or directory to Snappy Parquet as is, and report its columns, sizes and timings.

    Writes `converted`, and `conversion_profile` as CSV. Fails on malformed records; `import_csv` quarantines them.
    """
    profile = convert_and_profile(spark, csv_path, f"{output_dir}/converted", dialect)
    return save_report(profile, f"{output_dir}/conversion_profile")


def _create_table(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    df.write.parquet(
        table_path(data_dir, table_name), mode="errorifexists", compression="snappy"
    )
    return read_parquet(df.sparkSession, table_path(data_dir, table_name), df.schema)
