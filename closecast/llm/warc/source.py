"""The `warc` Python data source.

Each WARC header maps to a column named by `records.column_name`; a schema may also include extension headers. Five
columns are not headers: `path` and `offset` locate a record, `http_headers` and `payload` hold its content block, and
`coding_left` names any HTTP encoding left undecoded because it is unknown, corrupt or exceeds the decompression limit.

**Reading.** Partitions are planned from the directory listing alone. Small files are packed into shared partitions.
A large file is split evenly if it has a `.splits` index, created by this writer or by `index_archives`, and each task
aligns its split to the indexed record offsets; guessing record boundaries would fail when a payload is itself an
archive. Header predicates are pushed down to the scan, so the blocks of filtered-out records are neither read nor
decoded. If the schema omits `http_headers`, `payload` and `coding_left`, no blocks are read at all.

**Writing.** Tasks write to hidden files, and only the files from committed task attempts are made visible, so a lost
executor leaves no duplicates.

Paths are resolved as in Spark and opened through `pyarrow.fs`, which supports local files, HDFS and S3.
"""

import io
import operator
import os
import posixpath
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from closecast.batches import spark_to_arrow_schema
from closecast.llm.warc import records
from closecast.sources.workspace import qualify_path

HEADER_COLUMNS = (
    "record_type string, record_id string, target_uri string, date string, content_type string, "
    "content_length bigint, payload_digest string, refers_to string, path string, offset bigint"
)
ALL_COLUMNS = (
    f"{HEADER_COLUMNS}, http_headers string, payload binary, coding_left string"
)

PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 2**30
SPLIT_BYTES = 2**22

_BLOCK_COLUMNS = ("http_headers", "payload", "coding_left")
_DERIVED_COLUMNS = ("path", "offset", "content_length")
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_ROWS, _BATCH_BYTES = 4096, 2**23
_COMMIT_THREADS = 32

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = ALL_COLUMNS,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read the records matching `where` from an archive, or recursively from a directory of archives.

    Headers that are missing or can't be cast to their column's type are null. A corrupt archive fails the job with an
    error that includes its path. Supported option: `partitionBytes`.

    Only `where` is pushed down; later filters run after the scan. Spark keeps one set of pushed predicates per loaded
    source, so a query that filtered the result in two ways would otherwise get the same records for both.
    """
    _register_data_source(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    df = reader.options(**options).load(qualify_path(spark, path)).where(where)
    # Block further pushdown: the optimizer never moves a filter past a nondeterministic one.
    return df.where(spark_partition_id() >= 0)


def write_warc(rows: DataFrame, path: str, **options: object) -> None:
    """Append one record per row to a directory of archives, with a header for each non-null column.

    `record_type`, `record_id` and `date` default to `resource`, a random UUID and the current time. Supported options:
    `compression` (`gzip` or `none`), `level`, `fileBytes` and `splitBytes`. Existing files are never overwritten.
    """
    _register_data_source(rows.sparkSession)
    rows.write.format("warc").options(**options).save(
        qualify_path(rows.sparkSession, path), mode="append"
    )


def index_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> None:
    """Write a `.splits` index next to each unindexed archive, so that later reads can split it across tasks.

    This takes one pass over the headers. An archive compressed as a single gzip stream remains unsplittable.
    """
    location = qualify_path(spark, path)
    offsets_df = read_warc(spark, path, "path string, offset bigint")
    splits_df = offsets_df.groupBy("path", floor(col("offset") / split_bytes)).agg(
        F.min("offset").alias("offset")
    )

    def write_indexes(archives: Iterable[tuple[str, list[int]]]) -> None:
        file_system, _ = _resolve_filesystem(location)
        for archive, offsets in archives:
            if not file_system.get_file_info(_splits_path(archive)).is_file:
                temp_path = f"{posixpath.dirname(archive)}/_{uuid.uuid4().hex}"
                file_system.move(
                    _write_split_index(file_system, temp_path, offsets),
                    _splits_path(archive),
                )

    splits_df.groupBy("path").agg(sort_array(collect_list("offset"))).foreachPartition(
        write_indexes
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark looks up the data source in the thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ALL_COLUMNS

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives can only be added to: write with mode 'append'")
        return WarcWriter(self.options)


@dataclass(frozen=True)
class FileSplit:
    """A byte range within a file."""

    path: str
    start: int
    end: int
    file_bytes: int

    def record_bounds(self, file_system: fs.FileSystem) -> tuple[int, int]:
        """Return start and end rounded up to indexed record offsets, so each record belongs to exactly one split."""
        offsets = [0, self.file_bytes]
        if self.end - self.start < self.file_bytes:
            with file_system.open_input_stream(_splits_path(self.path)) as index_file:
                offsets[1:1] = map(int, index_file.read().split())
        return (
            offsets[bisect_left(offsets, self.start)],
            offsets[bisect_left(offsets, self.end)],
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self._schema = schema
        self._location = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        int_cols = [
            field for field in schema if isinstance(field.dataType, IntegralType)
        ]
        self._number_bits = {
            field.name: field.type.bit_width
            for field in spark_to_arrow_schema(StructType(int_cols))
        }
        string_cols = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        if unsupported_cols := set(schema.names) - {
            *self._number_bits,
            *string_cols,
            "payload",
        }:
            raise ValueError(
                f"Headers are read as strings or integers, unlike {sorted(unsupported_cols)}"
            )
        self._tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        header_cols = set(self._schema.names) - set(_BLOCK_COLUMNS)
        predicates = [
            _compile_header_predicate(condition, header_cols) for condition in filters
        ]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        files = self._files()
        bytes_per_task = sum(file.size for file, _ in files) // self._min_partitions
        max_bytes = min(self._partition_bytes, max(bytes_per_task, SPLIT_BYTES))
        groups, group_bytes = [[]], 0
        for split in (
            split
            for file, can_split in files
            for split in _plan_file_splits(file, can_split, max_bytes)
        ):
            if group_bytes and group_bytes + split.end - split.start > max_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.end - split.start
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = spark_to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for row in (row for split in partition.value for row in self._rows(split)):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _files(self) -> list[tuple[fs.FileInfo, bool]]:
        """List the archives and whether each is splittable. As in Spark, skip names starting with `.` or `_`."""
        file_system, path = _resolve_filesystem(self._location)
        root_info = file_system.get_file_info(path)
        if root_info.is_file:
            return [(root_info, file_system.get_file_info(_splits_path(path)).is_file)]
        entries = {
            entry.path: entry
            for entry in file_system.get_file_info(
                fs.FileSelector(path, recursive=True)
            )
        }
        return [
            (entry, _splits_path(name) in entries)
            for name, entry in sorted(entries.items())
            if entry.is_file
            and name.endswith(_ARCHIVE_SUFFIXES)
            and not _is_hidden(posixpath.relpath(name, path))
        ]

    def _rows(self, split: FileSplit) -> Iterator[dict]:
        block_cols = set(_BLOCK_COLUMNS) & set(self._schema.names)
        file_system, _ = _resolve_filesystem(self._location)
        try:
            with io.BufferedReader(
                file_system.open_input_file(split.path), 2**18
            ) as file:
                for record in records.read_records(
                    file, *split.record_bounds(file_system)
                ):
                    row = {
                        **record.headers,
                        "path": split.path,
                        "offset": record.offset,
                    }
                    row.update(
                        {
                            name: _parse_int(row.get(name), bits)
                            for name, bits in self._number_bits.items()
                        }
                    )
                    if all(predicate(row) for predicate in self._tests):
                        yield (
                            {
                                **row,
                                **_parse_block_columns(
                                    record, block_cols != {"http_headers"}
                                ),
                            }
                            if block_cols
                            else row
                        )
        except (records.WarcFormatError, zlib.error) as error:
            raise records.WarcFormatError(f"{split.path}: {error}") from error


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """Paths of the uncommitted archives and split indexes written by one task attempt."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        compression = options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError(f"compression must be gzip or none, not {compression!r}")
        self._location = options["path"]
        self._gzip = compression == "gzip"
        self._level = int(options.get("level", 3))
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self._split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self._date = records.format_date(datetime.now())

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = _resolve_filesystem(self._location)
        file_system.create_dir(output_dir)
        encoded_records = self._encoded(iterator)
        paths = []
        while record := next(encoded_records, None):
            path = f"{output_dir}/_part-{uuid.uuid4().hex}.warc" + ".gz" * self._gzip
            with file_system.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as file:
                bytes_written, split_offsets = file.write(record), [0]
                while bytes_written < self._file_bytes and (
                    record := next(encoded_records, None)
                ):
                    if bytes_written - split_offsets[-1] >= self._split_bytes:
                        split_offsets.append(bytes_written)
                    bytes_written += file.write(record)
            paths += [_write_split_index(file_system, path, split_offsets), path]
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, output_dir = _resolve_filesystem(self._location)
        file_system.create_dir(output_dir)
        temp_paths = _get_written_paths(messages)
        final_paths = [
            f"{output_dir}/{posixpath.basename(path).removeprefix('_')}"
            for path in temp_paths
        ]
        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            list(pool.map(file_system.move, temp_paths, final_paths))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, _ = _resolve_filesystem(self._location)
        for path in _get_written_paths(messages):
            file_system.delete_file(path)

    def _encoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            columns = [
                name
                for name in batch.column_names
                if name not in _BLOCK_COLUMNS + _DERIVED_COLUMNS
            ]
            header_map = {
                column: records.column_to_header_name(column) for column in columns
            }
            for row in (
                row
                for start in range(0, len(batch), 64)
                for row in batch.slice(start, 64).to_pylist()
            ):
                http_headers = (
                    f"{row['http_headers']}\r\n\r\n".encode()
                    if row.get("http_headers")
                    else b""
                )
                headers = self._mandatory_headers()
                headers.update(
                    (name, row[column])
                    for column, name in header_map.items()
                    if row[column] is not None
                )
                record = records.encode_record(
                    headers, http_headers + (row.get("payload") or b"")
                )
                yield (
                    records.encode_gzip_member(record, self._level)
                    if self._gzip
                    else record
                )

    def _mandatory_headers(self) -> dict[str, object]:
        return {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self._date,
        }


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a file system and a path within it."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    if "://" in location:
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), os.path.abspath(location)


def _get_written_paths(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _is_hidden(relative_path: str) -> bool:
    return any(name.startswith((".", "_")) for name in relative_path.split("/"))


def _splits_path(archive_path: str) -> str:
    return f"{archive_path}.splits"


def _write_split_index(
    file_system: fs.FileSystem, archive_path: str, offsets: list[int]
) -> str:
    """Write record offsets to an archive's `.splits` index and return the index path."""
    with file_system.open_output_stream(_splits_path(archive_path)) as file:
        file.write("\n".join(map(str, offsets)).encode())
    return _splits_path(archive_path)


def _plan_file_splits(
    file: fs.FileInfo, can_split: bool, max_bytes: int
) -> list[FileSplit]:
    """Divide a file into equal splits of at most `max_bytes`, or return a single split if it is unsplittable."""
    count = -(-file.size // max_bytes) if can_split else 1
    return [
        FileSplit(
            file.path, file.size * i // count, file.size * (i + 1) // count, file.size
        )
        for i in range(count)
    ]


def _compile_header_predicate(
    condition: datasource.Filter, columns: set[str]
) -> Callable[[dict], bool | None] | None:
    """Compile a filter into a predicate on a record's headers, or return None if it can't be pushed down.

    The predicate follows SQL three-valued logic, returning None for unknown.
    """
    if isinstance(condition, datasource.Not):
        child_predicate = _compile_header_predicate(condition.child, columns)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    name = condition.attribute[0]
    if name not in columns:
        return None
    match condition:
        case datasource.IsNull():
            return lambda row: row.get(name) is None
        case datasource.IsNotNull():
            return lambda row: row.get(name) is not None
        case datasource.EqualNullSafe(value=value):
            return lambda row: row.get(name) == value
        case datasource.In(value=values) if None not in values:
            return lambda row: None if row.get(name) is None else row[name] in values
    compare = _FILTER_OPERATORS.get(type(condition))
    if compare is None or condition.value is None:
        return None
    return lambda row: (
        None if row.get(name) is None else compare(row[name], condition.value)
    )


def _parse_block_columns(record: records.WarcRecord, decode_payload: bool) -> dict:
    block = record.read_block()
    if not record.headers.get("content_type", "").startswith("application/http"):
        return {"http_headers": None, "payload": block}
    http_headers, body = records.split_http_message(block)
    payload, remaining_encoding = (
        records.decode_body(http_headers, body) if decode_payload else (b"", None)
    )
    return {
        "http_headers": http_headers,
        "payload": payload,
        "coding_left": remaining_encoding,
    }


def _parse_int(value: str | int | None, bits: int) -> int | None:
    """Parse a header value as a signed integer of the given bit width; return None if invalid or out of range."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return None
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None
