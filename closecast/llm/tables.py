"""Read corpus tables and stage intermediate results in scratch tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from closecast.session import session_defaults
from closecast.sources import workspace
from closecast.sources.files import read_parquet, save_parquet, write_parquet
from closecast.sources.tables import table_path

_STAGING_CONF = {
    # Once a result is materialized, its upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Converting a completed shuffle to a broadcast join saves little, and each conversion costs the driver a job,
    # a thread and a hash table. Operators broadcast explicitly when a row count shows it is worthwhile.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    # Each batch of texts is copied several times off-heap on its way to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**23),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its files. Raises `MissingInputError` if it does not exist."""
    return spark.read.parquet(
        workspace.require_path(spark, table_path(data_dir, table))
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder and let Spark clean up its upstream shuffle files."""
    with session_defaults(df.sparkSession, _STAGING_CONF):
        return workspace.stage(df, label)


def stage_sequentially(dfs: Iterable[DataFrame], label: str) -> DataFrame:
    """Stage one or more DataFrames as a single table, writing each before requesting the next."""
    folder = None
    for index, df in enumerate(dfs):
        folder = folder or workspace.create_scratch_folder(df.sparkSession, label)
        with session_defaults(df.sparkSession, _STAGING_CONF):
            write_parquet(df, f"{folder}/{index}")
    return read_parquet(df.sparkSession, f"{folder}/*", df.schema)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of `compute` and delete the intermediate scratch tables it created."""
    path = f"{workspace.create_scratch_folder(spark, label)}/rows"
    with workspace.scratch_scope(spark), session_defaults(spark, _STAGING_CONF):
        return save_parquet(compute(), path)
