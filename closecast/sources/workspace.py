"""File system helpers and scratch folders on shared storage, so that data survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


class MissingInputError(FileNotFoundError):
    """Raised when a required input is missing."""


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise `MissingInputError` if it doesn't exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def resolve_source_path(spark: SparkSession, path: str) -> str:
    """Validate an external input path and escape glob characters such as `[` and `*` for Spark's readers.

    Spark reads a file whose name starts with `_` or `.` as empty, so such a path raises `MissingInputError`.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, require_path(spark, path))
    if (
        hadoop_path.getName().startswith(("_", "."))
        and fs.getFileStatus(hadoop_path).isFile()
    ):
        raise MissingInputError(
            f"Spark skips files whose names start with '_' or '.'; rename {path}"
        )
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to the folder has been committed."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def shared_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closecast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return `chosen` if given, otherwise a unique path under the shared folder."""
    return chosen or f"{shared_folder(spark)}/closecast/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for intermediate data, deleted when the enclosing `scratch_scope` or the application exits."""
    folder = f"{shared_folder(spark)}/closecast/scratch/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scratch_folders = _scope_folders.get()
    if scratch_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. DataFrames that read them must not outlive it."""
    scratch_folders: list[str] = []
    token = _scope_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = _get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to a scratch table, so later reads can use column pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
