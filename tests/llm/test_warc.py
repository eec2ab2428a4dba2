import base64
import gzip
import hashlib
import io
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from closecast.llm import jobs, jobs_sql
from closecast.llm.warc import records
from closecast.llm.warc.archive import archive_pages, read_page_index, restore_pages
from closecast.llm.warc.source import (
    ALL_COLUMNS,
    HEADER_COLUMNS,
    WarcReader,
    WarcWriter,
    index_archives,
    read_warc,
)
from tests.llm.corpus import index_by_id, make_dataframe, generate_prose, run_sql
from tests.support import assert_same_rows, count_scanned_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (-4, None, "<p>same</p>"),
    (2, "http://c.example/é", None),
    (3, "http://d.example/", ""),
    (
        5,
        "http://e.example/",
        "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n😀",
    ),
    (6, "http://f.example/", generate_prose(1, 200_000)),
    *((100 + n, f"http://g.example/{n}", generate_prose(n, 200)) for n in range(30)),
]


def make_third_party_records() -> list[bytes]:
    compressed = gzip.compress(b"<p>hello</p>")
    chunked = b"4\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:4],
        len(compressed) - 4,
        compressed[4:],
    )
    http_response = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        + chunked
    )
    return [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Type: text/\r\n plain\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
        records.encode_record(
            {"WARC-Type": "resource"}, generate_prose(3, 5000).encode()
        ),
        records.encode_record(
            {"WARC-Type": "response", "Content-Type": "application/http"}, http_response
        ),
    ]


LAYOUTS = {
    "plain.warc": b"".join,
    "members.warc.gz": lambda raw_records: b"".join(map(gzip.compress, raw_records)),
    "whole.warc.gz": lambda raw_records: gzip.compress(b"".join(raw_records)),
    "sized.warc.gz": lambda raw_records: b"".join(
        records.encode_gzip_member(record, 1) for record in raw_records
    ),
}


def read_without_spark(
    path: Path, schema: str, *filters: datasource.Filter
) -> list[dict]:
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(path)})
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    pages = make_dataframe(
        spark, [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[1], (None, None, None)], PAGE_SCHEMA
    ).withColumn("payload", lit(1))
    archive_pages(pages, archive_dir, splitBytes=2000, fileBytes=10_000)
    return archive_dir


def test_round_trip(spark, archive):
    pages = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[1], (None, None, None)]
    expected = [(page_id, url, html or "") for page_id, url, html in pages]
    assert sorted(
        map(tuple, restore_pages(spark, archive).collect()), key=str
    ) == sorted(expected, key=str)


def test_job_matches_sql(spark, sample_dir, tmp_path):
    header_injection_page = (7, "http://h.example/\r\nWARC-Type: revisit\r\n\r\n", "x")
    pq.write_table(
        make_dataframe(
            spark, [*EDGE_CASE_PAGES, header_injection_page], PAGE_SCHEMA
        ).toArrow(),
        tmp_path / "pages.parquet",
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            jobs.archived_pages(spark, data_dir),
            run_sql(data_dir, "pages", jobs_sql.RESPONSES_AND_REVISITS_SQL),
        )


def test_job_matches_python_reference(spark, tmp_path):
    pq.write_table(
        make_dataframe(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).toArrow(),
        tmp_path / "pages.parquet",
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES}
    expected = []
    for page_id, payload in payloads.items():
        response_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert sorted(
        map(tuple, jobs.archived_pages(spark, str(tmp_path)).collect())
    ) == sorted(expected)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive_pages(
        make_dataframe(spark, EDGE_CASE_PAGES[:5], PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=1,
        compression="none",
    )
    actual = index_by_id(
        read_page_index(spark, str(tmp_path)), lambda row: row["refers_to"], "page_id"
    )
    assert actual == {1: 9, 9: None, -4: 9, 2: None, 3: None}


def test_splitting_and_predicate_pushdown_preserve_results(spark, archive):
    schema = f"{HEADER_COLUMNS}, page_id bigint"
    split_df = read_warc(spark, archive, schema, partitionBytes=3000)
    assert split_df.select(spark_partition_id()).distinct().count() > len(
        list(Path(archive).glob("*.gz"))
    )
    baseline_df = spark.createDataFrame(read_warc(spark, archive, schema).toArrow())
    for predicate in (
        "record_type = 'revisit' AND page_id >= 1",
        "NOT startswith(target_uri, 'http://g') AND record_type IN ('response', 'request')",
        "target_uri IS NULL OR page_id % 2 = 0",
        "true",
    ):
        assert_same_rows(
            read_warc(spark, archive, schema, predicate, partitionBytes=3000),
            baseline_df.where(predicate),
        )


def test_scan_returns_only_matching_records_and_is_reusable_with_different_filters(
    spark, archive
):
    revisits = read_warc(spark, archive, where="record_type = 'revisit'")
    assert count_scanned_rows(revisits) == 4
    assert (
        revisits.where("target_uri IS NULL")
        .union(revisits.where("target_uri LIKE '%a.example%'"))
        .count()
        == 3
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_reads_third_party_layouts_and_skips_decoding_unused_payloads(
    spark, tmp_path, monkeypatch, name
):
    (tmp_path / name).write_bytes(LAYOUTS[name](make_third_party_records()))
    rows = read_without_spark(tmp_path, ALL_COLUMNS)
    assert [row["payload"] for row in rows] == [
        b"hi",
        generate_prose(3, 5000).encode(),
        b"<p>hello</p>",
    ]
    assert rows[0]["content_type"] == "text/ plain"
    assert (
        read_without_spark(
            tmp_path, ALL_COLUMNS, datasource.EqualTo(("record_type",), "response")
        )
        == rows[2:]
    )

    monkeypatch.setattr(
        records,
        "decode_body",
        lambda *_: pytest.fail("An unwanted payload was decoded"),
    )
    assert (
        read_without_spark(
            tmp_path, ALL_COLUMNS, datasource.LessThan(("content_length",), 3)
        )
        == rows[:1]
    )
    assert len(read_without_spark(tmp_path, HEADER_COLUMNS)) == 3


@pytest.mark.parametrize("name", LAYOUTS)
def test_truncated_archive_raises_format_error(name):
    # Truncate the archive on purpose.
    data = LAYOUTS[name](make_third_party_records()[:2])[:-40]
    with pytest.raises(records.WarcFormatError):
        list(records.read_records(io.BytesIO(data), 0, len(data)))


def test_indexing_makes_third_party_archives_splittable(spark, tmp_path):
    for name, layout in LAYOUTS.items():
        (tmp_path / name).write_bytes(layout(make_third_party_records() * 6))
    expected = read_without_spark(tmp_path, ALL_COLUMNS)
    index_archives(spark, str(tmp_path), split_bytes=1000)

    for partition_bytes in (700, 20_000):
        reader = WarcReader(
            StructType.fromDDL(ALL_COLUMNS),
            {"path": str(tmp_path), "partitionBytes": partition_bytes},
        )
        rows_by_partition = [
            [row for batch in reader.read(partition) for row in batch.to_pylist()]
            for partition in reader.partitions()
        ]
        assert [row for rows in rows_by_partition for row in rows] == expected
        tasks_per_file = {
            name: sum(
                any(Path(row["path"]).name == name for row in rows)
                for rows in rows_by_partition
            )
            for name in LAYOUTS
        }
        assert (
            tasks_per_file.pop("whole.warc.gz") == 1
            and min(tasks_per_file.values()) > 2
        )


def test_partition_planning_opens_no_files_and_skips_hidden_paths(spark, tmp_path):
    # The dummy content is neither a valid archive nor a valid split index, so reading it as either would fail.
    for name in ("a.warc", "a.warc.splits", "_temporary/b.warc", ".c.warc"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"?" * 1000)
    reader = WarcReader(
        StructType.fromDDL(ALL_COLUMNS), {"path": f"{tmp_path}/", "partitionBytes": 250}
    )
    planned_splits = [
        (Path(split.path).name, split.start, split.end)
        for partition in reader.partitions()
        for split in partition.value
    ]
    assert planned_splits == [
        ("a.warc", start, start + 250) for start in range(0, 1000, 250)
    ]


def test_out_of_range_or_invalid_integer_is_null(spark, tmp_path):
    values = [2**31 - 1, 2**31, -(2**31), 10**30, "many"]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records.encode_record({"Hops": value}, b"") for value in values)
    )
    assert [row["hops"] for row in read_without_spark(tmp_path, "hops int")] == [
        2**31 - 1,
        None,
        -(2**31),
        None,
        None,
    ]


@pytest.mark.parametrize(
    "framing", [16 + zlib.MAX_WBITS, zlib.MAX_WBITS, -zlib.MAX_WBITS]
)
def test_bodies_are_decompressed_unless_truncated_or_too_large(monkeypatch, framing):
    monkeypatch.setattr(records, "MAX_INFLATED_BYTES", 10_000)
    compressed_page, decompression_bomb = (
        zlib.compress(b"<p>" * count, wbits=framing) for count in (1000, 10**6)
    )
    assert records.decode_body("Content-Encoding: deflate", compressed_page) == (
        b"<p>" * 1000,
        None,
    )
    for body in (decompression_bomb, compressed_page[:-5], b"not coded at all"):
        assert records.decode_body("Content-Encoding: deflate", body) == (
            body,
            "deflate",
        )


def test_undecoded_payload_reports_remaining_encoding(tmp_path, monkeypatch):
    monkeypatch.setattr(records, "MAX_INFLATED_BYTES", 100)
    bodies = [
        ("Content-Encoding: gzip", gzip.compress(b"x" * count)) for count in (50, 500)
    ]
    bodies += [
        (f"Content-Encoding: {encoding}", b"?") for encoding in ("br", "identity")
    ]
    bodies += [("Transfer-Encoding: chunked", b"?")]
    blocks = (
        f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + body
        for header, body in bodies
    )
    archive = b"".join(
        records.encode_record({"Content-Type": "application/http"}, block)
        for block in blocks
    )
    (tmp_path / "coded.warc").write_bytes(archive)
    actual = [
        row["coding_left"] for row in read_without_spark(tmp_path, "coding_left string")
    ]
    assert actual == [None, "gzip", "br", None, "chunked"]


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "bad.warc").write_bytes(b"not an archive")
    with pytest.raises(PythonException, match="bad.warc"):
        read_warc(spark, str(tmp_path)).collect()


def test_output_files_are_standard_gzip(archive):
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(archive).glob("*.gz")
    )


def test_only_committed_task_attempt_is_visible(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    batches = (
        make_dataframe(
            spark, [("resource", b"x")], "record_type string, payload binary"
        )
        .toArrow()
        .to_batches()
    )
    _ = writer.write(iter(batches))
    retry_commit_message = writer.write(iter(batches))
    assert read_without_spark(tmp_path, ALL_COLUMNS) == []
    writer.commit([retry_commit_message])
    assert [row["payload"] for row in read_without_spark(tmp_path, ALL_COLUMNS)] == [
        b"x"
    ]


def test_archives_empty_table_from_another_thread(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            archive_pages,
            make_dataframe(spark, [], PAGE_SCHEMA),
            str(tmp_path / "none"),
        ).result()
    assert read_page_index(spark, str(tmp_path / "none")).isEmpty()
