"""Global row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from closecast.partitioning import broadcast_if_small
from closecast.sources.files import read_parquet, create_small_dataframe
from closecast.sources.workspace import create_scratch_folder


def write_sorted(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str],
    row_number_col: str,
    num_files: int | None = None,
) -> DataFrame:
    """Write sorted, range-partitioned Snappy Parquet files, overwriting any existing output.

    Returns the data read back from `path` with a 1-based global row number in `row_number_col`, computed from
    each row's position in its file plus the row count of all preceding files.
    """
    partitioned_df = (
        df.repartitionByRange(num_files, *order)
        if num_files
        else df.repartitionByRange(*order)
    )
    writer = partitioned_df.sortWithinPartitions(*order).write.option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(path, mode="overwrite", compression="snappy")
    stored_df = read_parquet(df.sparkSession, path, df.schema).select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    joined_df = stored_df.join(_get_file_start_numbers(stored_df), "_file")
    return joined_df.select(
        *df.columns, (col("_first") + col("_index")).alias(row_number_col)
    )


def with_global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    row_number_col: str,
    num_files: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given sort order."""
    return write_sorted(
        df,
        f"{create_scratch_folder(df.sparkSession, 'sorted')}/rows",
        order,
        row_number_col,
        num_files,
    )


def _get_file_start_numbers(df: DataFrame) -> DataFrame:
    """Return each file's first row number. Files are named `part-<partition>-...`, one per range partition."""
    row_counts = dict(df.groupBy("_file").count().collect())
    file_names = sorted(row_counts, key=lambda name: int(name.split("-")[1]))
    offsets = list(
        zip(
            file_names, accumulate((row_counts[name] for name in file_names), initial=1)
        )
    )
    return broadcast_if_small(
        create_small_dataframe(df.sparkSession, offsets, "_file string, _first bigint"),
        len(file_names),
    )
