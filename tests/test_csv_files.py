"""Tests for lossless reading of arbitrary CSV layouts. All inputs, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from closecast.cli import main
from closecast.functions.csv_text import ends_inside_quotes
from closecast.plans.imports import convert_csv
from closecast.sources.files import create_small_dataframe
from closecast.sources.workspace import MissingInputError, stage
from tests.support import records

TINY_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 4000}


def write(path, content: str | bytes) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


def to_csv_text(rows: list[list], **options) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **options).writerows(rows)
    return buffer.getvalue()


def get_record_start_lines(text: str) -> list[int]:
    """Return the 1-based line number where each record starts, according to Python's `csv.reader`."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    start_lines = []
    lines_read = 0
    for fields in reader:
        start_lines += [lines_read + 1] * bool(fields)
        lines_read = reader.line_num
    return start_lines


def test_quote_state_matches_python_csv_reader(spark):
    rng = random.Random(0)
    lines = sorted(
        {"".join(rng.choices('"",a', k=rng.randrange(9))) for _ in range(3000)}
    )
    df = create_small_dataframe(spark, [(line,) for line in lines], "line string")
    actual = df.select(
        *(
            ends_inside_quotes(col("line"), starts_in_quotes)
            for starts_in_quotes in (False, True)
        )
    ).collect()
    assert actual == [
        tuple(
            2 not in get_record_start_lines(f"{prefix}{line}\nx\n")
            for prefix in ("", '"a')
        )
        for line in lines
    ]


def test_conversion_is_lossless_or_fails_without_overwriting_output(
    spark, tmp_path, capsys
):
    path = write(tmp_path / "in.csv", 'name,Name,,x\n1,"two\nlines",,2.5\n3,b,c,\n')
    profile = convert_csv(spark, path, str(tmp_path))
    assert [row.column_name for row in profile.collect()] == [
        "name",
        "Name_2",
        "unnamed",
        "x",
    ]

    assert (
        main(
            [
                "convert_csv",
                write(tmp_path / "in.csv", "a,b\n1,2\n\n1,2,3\n4\n"),
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "2 malformed record(s), the first in line 4 of" in capsys.readouterr().err
    existing_df = spark.read.parquet(f"{tmp_path}/converted")
    assert sorted(existing_df.collect()) == [
        (1, "two\nlines", None, 2.5),
        (3, "b", "c", None),
    ]


def test_file_name_is_not_treated_as_glob_and_hidden_file_raises(spark, tmp_path):
    write(tmp_path / "in/p2.csv", "other\n1\n")
    (column_profile,) = convert_csv(
        spark, write(tmp_path / "in/p[2020]*.csv", "a\n1\n2\n"), f"{tmp_path}/out"
    ).collect()
    assert (
        column_profile.column_name,
        column_profile.row_count,
        column_profile.csv_mib,
    ) == ("a", 2, 6 / 2**20)
    with pytest.raises(MissingInputError, match="rename"):
        convert_csv(
            spark, write(tmp_path / "in/_export.csv", "a\n1\n"), f"{tmp_path}/out"
        )
