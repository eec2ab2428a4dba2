"""Read price panels from CSV files that share the same columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    get,
    lit,
    lower,
    size,
    transform,
)

from closecast.functions.cleaning import null_if_empty
from closecast.functions.csv_text import parse_price, parse_volume, trim_blanks, unquote
from closecast.functions.dates import parse_date, parse_date_or_fail
from closecast.operators.series import Series, running_sum
from closecast.partitioning import broadcast_if_fits
from closecast.settings import OHLCV_COLUMNS, PRICE_COLUMNS
from closecast.sources.csv_dialect import Dialect
from closecast.sources.csv_records import MalformedCsvError
from closecast.sources.csv_table import CsvTable, unique_names
from closecast.sources.deliveries import REQUIRED_COLUMNS
from closecast.sources.workspace import stage

REPEATED_HEADER = "repeated_header"


def read_price_csv(
    spark: SparkSession,
    path: str,
    date_format: str | None = None,
    strict_dates: bool = True,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read a file or folder and parse it with `parse_price_panel`, failing on any malformed record."""
    table = read_price_records(spark, path, dialect)
    table.require_sound()
    return parse_price_panel(table, date_format, strict_dates)


def read_price_records(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> CsvTable:
    """Read raw price records using each file's own header, allowing any column order and whitespace padding.

    A repeated header, as found in concatenated files, is rejected as 'repeated_header'. If its column order differs,
    an error is raised instead, since the values below it would map to the wrong columns.
    """
    table = CsvTable.read(spark, path, dialect, normalize_headers)
    missing = [column for column in REQUIRED_COLUMNS if column not in table.names]
    if missing:
        raise MalformedCsvError(f"{path} lacks the columns {', '.join(missing)}")
    return _drop_repeated_headers(table)


def parse_price_panel(
    table: CsvTable, date_format: str | None = None, strict_dates: bool = True
) -> DataFrame:
    """Parse the accepted records into the `daily_prices` schema, followed by any extra columns as strings.

    Invalid numbers become null. Invalid dates raise an error, or become null if `strict_dates` is false. `row_id` is
    the zero-based index of the lines after the headers, across files ordered by modification time and then path.
    """
    raw_cols = {name: table.cell(index) for index, name in enumerate(table.names)}
    numeric_cols = {
        name: table.dialect.with_point(trim_blanks(raw_cols[name]))
        for name in OHLCV_COLUMNS
    }
    date_parser = parse_date_or_fail if strict_dates else parse_date
    return table.accepted.join(_compute_row_id_offsets(table.files), "file").select(
        (F.col("line_no") + F.col("id_shift")).alias("row_id"),
        date_parser(trim_blanks(raw_cols["date"]), date_format).alias("date"),
        *[parse_price(numeric_cols[name]).alias(name) for name in PRICE_COLUMNS],
        parse_volume(numeric_cols["volume"]).alias("volume"),
        null_if_empty(raw_cols["name"]).alias("name"),
        *[
            null_if_empty(col).alias(name)
            for name, col in raw_cols.items()
            if name not in REQUIRED_COLUMNS
        ],
    )


def normalize_headers(headers: Sequence[str]) -> list[str]:
    """Trim headers into unique column names, using `Name` if `name` is missing and renaming the reserved `row_id`."""
    names = [header.strip() for header in headers]
    if "name" not in names and "Name" in names:
        names[names.index("Name")] = "name"
    return unique_names(
        [f"{name}_in_file" if name.lower() == "row_id" else name for name in names]
    )


def _drop_repeated_headers(table: CsvTable) -> CsvTable:
    cells = transform(
        "places", lambda index: trim_blanks(unquote(get("fields", index)))
    )
    missing_names = array_except(
        lit(list(REQUIRED_COLUMNS)), transform(cells, lambda cell: lower(cell))
    )
    table = table.rejecting(
        F.col("text").contains("close") & (size(missing_names) == 0), REPEATED_HEADER
    )

    headers = [header.strip() for header in table.headers]
    # If only one of `name` and `Name` is present, each file may use either spelling.
    aliases = [] if {"name", "Name"} <= set(headers) else ["name", "Name"]
    valid_headers = [
        [alias if header in aliases else header for header in headers]
        for alias in aliases
    ] or [headers]
    is_mismatched = (F.col("reason") == REPEATED_HEADER) & ~array_contains(
        lit(valid_headers), cells
    )
    if mismatch := table.records.where(is_mismatched).select("file", "line_no").first():
        raise MalformedCsvError(
            f"Line {mismatch.line_no} of {mismatch.file} is a header that differs from the file's own"
        )
    return table


def _compute_row_id_offsets(files_df: DataFrame) -> DataFrame:
    """Compute each file's offset from line number to `row_id`, using one running total over all files."""
    files_df = stage(files_df.withColumn("panel", lit(0)), "csv-files")
    cumulative_lines = Series.of(files_df, ["modified", "file"], ["panel"]).accumulate(
        end=running_sum(F.col("lines") - F.col("header_line"))
    )
    offsets_df = cumulative_lines.rows.select(
        "file", (F.col("end") - F.col("lines") - 1).alias("id_shift")
    )
    return broadcast_if_fits(offsets_df)
