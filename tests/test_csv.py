"""Tests for parsing CSV numbers, dates and headers. All inputs, valid or malformed, are synthetic."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import col, transform

from closecast.cli import main
from closecast.functions.csv_text import (
    parse_price,
    parse_volume,
    split_fields,
    unquote,
)
from closecast.plans.imports import import_price_csv
from closecast.plans.quality import dedupe_bars
from closecast.sources.files import save_csv, create_small_dataframe
from closecast.sources.price_csv import read_price_csv
from closecast.sources.tables import read_table
from tests.support import session_settings


def assert_parses(spark, parse, cases: dict) -> None:
    df = create_small_dataframe(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", parse(col("text"))).collect()) == cases


def test_parse_price(spark):
    valid_cases = {
        "1": 1.0,
        "+1.50": 1.5,
        "-.5": -0.5,
        "2.": 2.0,
        "1.2E+2": 120.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "",
        ".",
        "e1",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "1,2",
        "1\n",
        "١",
    ]
    assert_parses(spark, parse_price, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_volume_accepts_only_exact_integers(spark):
    valid_cases = {
        "+007": 7,
        "1200.0": 1200,
        "1.2e3": 1200,
        "12000e-1": 1200,
        "0.0012e6": 1200,
        "-0e-999999999": 0,
    }
    valid_cases |= {"9007199254740993.0": 2**53 + 1, "-9223372036854775808": -(2**63)}
    valid_cases |= {"9.223372036854775807e18": 2**63 - 1, "5." + "0" * 60: 5}
    invalid_inputs = [
        "1200.5",
        "12e-1",
        "1." + "0" * 60 + "1",
        str(2**63),
        "1e19",
        "1e999999999",
        "1e-999999999",
    ]
    assert_parses(spark, parse_volume, valid_cases | dict.fromkeys(invalid_inputs))


def test_splits_and_unquotes_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","","c""d",': ["a,b", "", 'c"d', ""],
        '""",""", x ': ['","', " x "],
        '"' + 'x"",' * 200_000 + '",1': ['x",' * 200_000, "1"],
    }
    assert_parses(spark, lambda line: transform(split_fields(line), unquote), cases)


def test_round_trip_preserves_strings_and_numeric_precision(spark, tmp_path):
    names = [
        "NA",
        "null",
        " a ",
        'a"b',
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
    ]
    names += ["#a", "\t", "é😀", "x" * 50_000]
    rows = [
        (name, 0.1 + 0.2 + index * 1e-16, 2**63 - 1) for index, name in enumerate(names)
    ] + [(None, None, None)]
    df = create_small_dataframe(spark, rows, "name string, price double, volume bigint")
    assert save_csv(df, str(tmp_path)).collect() == rows


@pytest.mark.parametrize(
    ("header", "line"),
    [
        ("date,open,high,low,close,volume,Name", "2013-02-08,1,2,NA,4.5,5,NA"),
        (
            "\ufeff Name , close,,date ,open,high,low,volume",
            "NA, 4.5,0,2013-02-08,1,2,inf,5.0",
        ),
        (
            "Name,date,open,high,low,close,volume,name,Close",
            '"Some, Ltd",2013-02-08,1,2,,4.5,5,NA,9',
        ),
    ],
)
def test_price_columns_are_resolved_by_header_name(spark, tmp_path, header, line):
    (tmp_path / "prices.csv").write_text(f"{header}\n{line}\n")
    prices = read_price_csv(spark, f"{tmp_path}/prices.csv")
    assert [row[:8] for row in prices.collect()] == [
        (0, date(2013, 2, 8), 1.0, 2.0, None, 4.5, 5, "NA")
    ]


def test_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,open,high,low,close,volume,name,Name\n2013-02-08,1,2,3,4,5,A,Acme\n"
    )
    (tmp_path / "b.csv").write_text(
        "date,close,high,low,open,volume,Name,name\n2013-02-08,4,2,3,1,5,Acme,A\n"
    )
    first, second = read_price_csv(spark, str(tmp_path)).drop("row_id").collect()
    assert first == second == (date(2013, 2, 8), 1, 2, 3, 4, 5, "A", "Acme")

    (tmp_path / "c.csv").write_text("date,open,high,low,close,volume,name,x,y\n")
    with pytest.raises(ValueError, match="c.csv has other columns"):
        read_price_csv(spark, str(tmp_path))


@pytest.mark.parametrize("lengths", [(3, 400), (400, 3)])
def test_latest_file_takes_precedence_regardless_of_size(spark, tmp_path, lengths):
    input_dir = tmp_path / "inbox"
    closes = iter(range(sum(lengths)))
    input_dir.mkdir()
    for mtime_rank, (name, length) in enumerate(zip(["z.csv", "a.csv"], lengths), 1):
        lines = [f"2013-02-08,1,1,1,{next(closes)},1,A" for _ in range(length)]
        (input_dir / name).write_text(
            "\n".join(["date,open,high,low,close,volume,name", *lines])
        )
        os.utime(input_dir / name, (0, mtime_rank * 1000))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        prices = import_price_csv(spark, str(input_dir), str(tmp_path))
    assert sorted(prices.select("row_id", "close").collect()) == [
        (n, n) for n in range(sum(lengths))
    ]
    assert dedupe_bars(spark, str(tmp_path)).first().close == sum(lengths) - 1


def test_import_and_indicators_preserve_extra_columns(spark, tmp_path):
    lines = [
        f"{date.fromordinal(735000 + n)},1,1,1,{n},1,A,note {n},9,old"
        for n in range(20)
    ]
    header = "date,open,high,low,close,volume,Name,a.note,row_id,sma20"
    (tmp_path / "prices.csv").write_text("\n".join([header, *lines]))
    assert main(["import_price_csv", f"{tmp_path}/prices.csv", str(tmp_path)]) == 0
    assert (
        main(
            [
                "add_indicators",
                str(tmp_path),
                "--keep-other-columns",
                "--save",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    last_row = spark.read.parquet(f"{tmp_path}/out").where("row_id = 19").first()
    assert (last_row["sma20"], last_row["a.note"], last_row["row_id_in_file"]) == (
        9.5,
        "note 19",
        "9",
    )


def test_generic_csv_conversion_preserves_columns_and_values(spark, tmp_path, capsys):
    lines = [
        "Name,a.b, count,day,padded",
        'NA,1.5,+7,2013-02-08," 1"',
        f",{2**63},-1,,2",
        "NA,1.5,7,2013-02-08,",
    ]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    assert main(["convert_csv", f"{tmp_path}/none.csv", str(tmp_path)]) == 1
    assert main(["convert_csv", f"{tmp_path}/any.csv", str(tmp_path)]) == 0
    assert "parquet_write_s" in capsys.readouterr().out
    converted_df = spark.read.parquet(f"{tmp_path}/converted")
    assert converted_df.columns == lines[0].split(",")
    assert converted_df.collect()[:2] == [
        ("NA", 1.5, 7, "2013-02-08", " 1"),
        (None, 2.0**63, -1, None, "2"),
    ]
    profile = spark.read.csv(
        f"{tmp_path}/conversion_profile", header=True, inferSchema=True
    )
    expected = [
        ("string", 1, 1),
        ("double", 0, 2),
        ("long", 0, 2),
        ("string", 1, 1),
        ("string", 1, 2),
    ]
    assert (
        profile.select("stored_type", "null_count", "distinct_count").collect()
        == expected
    )


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("date,open,high,low,close\n")
    with pytest.raises(ValueError, match="volume, name"):
        read_price_csv(spark, str(tmp_path))
