"""Tests for parsing delivered text files. Inputs are synthetic and often deliberately malformed."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.functions.csv import format_line
from landfall.plans.ingest import arrivals_csv_ingest, temperature_load
from landfall.sources import deliveries
from tests.compare import assert_rows
from tests.made_up import frame, make_line_rows, write_sources

SCHEMA = (
    StructType()
    .add("note", "string")
    .add("id", "long")
    .add("size", "integer")
    .add("weight", "double")
    .add("day", "date")
)
STRING_SCHEMA = StructType().add("a", "string").add("b", "string").add("c", "string")


def decode(spark, lines: list[str], schema: StructType = SCHEMA, separator: str = ","):
    lines_df = frame(spark, schemas.LINES, make_line_rows("a.csv", ["header", *lines]))
    return deliveries.decode_csv(lines_df, schema, separator)


def test_parses_supported_value_formats(spark):
    cases = {
        '" a,""b"" ", 9007199254740993.0 ," 7",1e2,1500-03-01': (
            ' a,"b" ',
            9007199254740993,
            7,
            100.0,
            date(1500, 3, 1),
        ),
        '#\\,+1,-2, .5 ,"2016-02-29"': ("#\\", 1, -2, 0.5, date(2016, 2, 29)),
        '\uffff,1.0, 2 ," 3.5",': ("\uffff", 1, 2, 3.5, None),
        'The "Old" Town,"1",,,': ('The "Old" Town', 1, None, None, None),
        '"A"B"C",,,,': ('"A"B"C"', None, None, None, None),
        ",,,,": (None,) * 5,
        '"","","","",""': (None,) * 5,
        "NaN,NaN,NaN,NaN,": ("NaN", None, None, None, None),
        " , nan , nan , nan ,": (" ", None, None, None, None),
        "spaces, , , ,2016-01-01": ("spaces", None, None, None, date(2016, 1, 1)),
    }
    accepted_df = deliveries.filter_accepted(decode(spark, list(cases)))
    assert_rows(accepted_df.select(SCHEMA.names), cases.values())


def test_rejected_lines_include_rejection_reason(spark):
    reasons = {
        "": "wrong field count",
        "a,1,2,3,,": "wrong field count",
        '"cut,1,2,3,': "unclosed quote",
        'The "Old Town,1,2,3,': "unclosed quote",
        "a,1.5,2,3,": "unreadable id",
        f"a,{'9' * 20},2,3,": "unreadable id",
        "a,1,2.0,3,": "unreadable size",
        "a,1,3000000000,3,": "unreadable size",
        "a,1,2,12d,": "unreadable weight",
        "a,1,2,3,2015-02-29": "unreadable day",
        "a,1,2,3,1/6/15": "unreadable day",
    }
    assert_rows(
        decode(spark, list(reasons)).select("line_text", "problem"), reasons.items()
    )


def edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    chars = 'ab ,;"\\#\t\r\n\0\ufeff\uffffé😀'
    values = ["".join(rng.choices(chars, k=rng.randrange(5))) for _ in range(3000)]
    return [
        *zip(values[0::3], values[1::3], values[2::3]),
        ('x",' * 100_000, "y" * 100_000, ""),
    ]


@pytest.mark.parametrize("separator", [",", ";"])
def test_python_csv_writer_output_round_trips(spark, separator):
    def to_csv_line(row: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    decoded_df = decode(
        spark, [to_csv_line(row) for row in edge_case_rows()], STRING_SCHEMA, separator
    )
    expected = [(*(value or None for value in row), None) for row in edge_case_rows()]
    assert_rows(decoded_df.select("a", "b", "c", "problem"), expected)


def test_format_line_distinguishes_null_from_empty_string(spark):
    df = frame(
        spark, SCHEMA, [("", None, 1, 2.5, None), (' "a",b', 7, None, None, None), {}]
    )
    expected = [('"",,1,2.5,',), ('" ""a"",b",7,,,',), (",,,,",)]
    assert_rows(df.select(format_line(SCHEMA)), expected)


def test_each_file_is_parsed_with_its_own_header(spark):
    line_rows = [
        *make_line_rows("a.csv", [",SIZE,extra,Note", '0,5,x,"one,two"', "0,5,x"]),
        *make_line_rows("b.csv", ['"note",id', "three,8.0", "note,id"]),
        *make_line_rows("c.csv", ["four,9"], first=2),
    ]
    decoded_df = deliveries.decode_csv_by_header(
        frame(spark, schemas.LINES, line_rows), SCHEMA, ","
    )
    assert_rows(
        decoded_df.select("note", "id", "size", "problem"),
        [
            ("one,two", None, 5, None),
            ("three", 8, None, None),
            (None, None, None, "wrong field count"),
            (None, None, None, "unreadable id"),
            (None, None, None, "no header"),
        ],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 3000)]
    (tmp_path / "long.txt").write_text("\n".join(lines))
    (tmp_path / "short.txt.gz").write_bytes(gzip.compress(b"first\r\nsecond\r\n"))
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    expected = make_line_rows("long.txt", lines) + make_line_rows(
        "short.txt.gz", ["first", "second"]
    )
    lines_df = deliveries.read_lines(spark, str(tmp_path))
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    assert_rows(lines_df, expected)


def test_distinguishes_same_named_files_across_partition_directories(spark, tmp_path):
    paths = ["month=3/part.csv", "month=4/part.csv"]
    for path in paths:
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_text(path)
    assert_rows(
        deliveries.read_lines(spark, str(tmp_path)), [(path, 1, path) for path in paths]
    )


def test_loads_delivery_from_directory_of_text_files(spark, tmp_path, log_lines):
    delivery_dir = tmp_path / "temperature_csv_lines"
    delivery_dir.mkdir()
    (delivery_dir / "1.csv").write_text(
        "header\n2000-01-01,,,A,X,,\n2000-01-01,5,,A,X,,\nbroken\n"
    )
    (delivery_dir / "2.csv").write_text(
        "header\n2000-01-01,1,,A,X,,\n2000-01-01,2,,A,Y,,\n"
    )
    loaded_df = temperature_load(spark, str(tmp_path))
    assert_rows(
        loaded_df.select("country", "average_temperature"), [("X", 5.0), ("Y", 2.0)]
    )
    assert log_lines() == [
        "temperature_csv_lines: 5 lines read, 4 accepted (1 removed),"
        " 3 complete (1 removed), 2 unique (1 removed)"
    ]


def test_rejected_arrival_lines_are_quarantined_with_raw_text(spark, tmp_path):
    line_rows = make_line_rows("may.csv", ["cicid,gender", "1,F", "one,M", ""])
    source_dir = write_sources(tmp_path / "in", arrival_csv_lines=line_rows)
    ingested_df = arrivals_csv_ingest(spark, source_dir, f"{tmp_path}/out")
    assert_rows(
        ingested_df.select("file_name", "cicid", "gender"), [("may.csv", 1, "F")]
    )
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/arrival_extracts/verdict=quarantined"
    )
    assert_rows(
        quarantine_df.select(*schemas.LINES.names, "problem"),
        [
            ("may.csv", 3, "one,M", "unreadable cicid"),
            ("may.csv", 4, "", "wrong field count"),
        ],
    )
