"""Test source readers and table storage on synthetic data, including edge-case strings."""

import json
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall import schemas
from landfall.plans.ingest import sas_file_ingest
from landfall.sources import files
from landfall.sources.catalog import (
    AIRPORTS,
    ARRIVALS,
    COUNTRY_CODES,
    TEMPERATURES,
    get_source,
)
from landfall.sources.sas import read_sas
from landfall.sources.storage import VersionedTable, write_csv, write_table
from tests.compare import assert_rows
from tests.made_up import frame
from tests.sas_writer import PAGE_SIZE, SasWriter

SAS_COLUMNS = {"CICID": float, "ArrDate": float, "GENDER": str, "UNKNOWN": str}
SAS_ROWS = [
    (cicid, None if cicid % 5 == 0 else 20545.5 + cicid, [" Fé", None][cicid % 2], "x")
    for cicid in range(1500)
]
SAS_RESULT_COLUMNS = ("cicid", "arrdate", "gender", "visatype")
SAS_WRITERS = [
    SasWriter(),
    SasWriter(word_size=4, encoding="latin1"),
    SasWriter(byte_order=">"),
    SasWriter(compressed=True),
    SasWriter(word_size=4, byte_order=">", compressed=True),
]


@pytest.mark.parametrize("writer", SAS_WRITERS)
@pytest.mark.parametrize("bytes_per_range", [5000, 3 * PAGE_SIZE, 10**9])
def test_read_sas_returns_each_row_once_across_splits(
    spark, tmp_path, writer, bytes_per_range
):
    path = writer.write(tmp_path / "april 2016.sas7bdat", SAS_COLUMNS, SAS_ROWS)
    assert list(pd.read_sas(path)["CICID"]) == [row[0] for row in SAS_ROWS]
    arrivals_df = read_sas(spark, path, schemas.ARRIVALS, bytes_per_range)
    assert arrivals_df.schema == schemas.ARRIVALS
    assert_rows(
        arrivals_df.select(*SAS_RESULT_COLUMNS), [(*row[:3], None) for row in SAS_ROWS]
    )


def test_sas_ingest_output_is_readable_as_source(spark, tmp_path):
    for month, rows in {"jan": SAS_ROWS[:2], "feb": SAS_ROWS[2:], "mar": []}.items():
        SasWriter().write(tmp_path / "sas" / f"{month}.sas7bdat", SAS_COLUMNS, rows)
    (tmp_path / "sas" / "labels.txt").write_text("not a SAS file")
    sas_file_ingest(spark, f"{tmp_path}/sas", f"{tmp_path}/out")
    arrivals_df = ARRIVALS.read(spark, f"{tmp_path}/out")
    assert_rows(
        arrivals_df.select(*SAS_RESULT_COLUMNS), [(*row[:3], None) for row in SAS_ROWS]
    )


def test_sas_ingest_without_input_files_fails_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no .sas7bdat file"):
        sas_file_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_read_sas_raises_on_truncated_file(spark, tmp_path):
    path = Path(SasWriter().write(tmp_path / "cut.sas7bdat", SAS_COLUMNS, SAS_ROWS))
    path.write_bytes(path.read_bytes()[:-PAGE_SIZE])
    with pytest.raises(PySparkException, match="is cut off"):
        read_sas(spark, str(path), schemas.ARRIVALS).count()


def test_reads_country_codes_csv_in_any_column_order(spark, tmp_path):
    (tmp_path / "country_codes.csv").write_text(
        'Name,code\n"Coldia, Upper",101\n,102\n'
    )
    codes_df = COUNTRY_CODES.read(spark, str(tmp_path))
    assert_rows(codes_df, [("101", "Coldia, Upper"), ("102", None)])


@pytest.mark.parametrize("indent", [None, 2])
def test_reads_airports_from_json_array(spark, tmp_path, indent):
    records = [{"ident": "A", "elevation_ft": 12}, {"ident": "B", "runways": 2}]
    (tmp_path / "airport_codes.json").write_text(json.dumps(records, indent=indent))
    airports_df = AIRPORTS.read(spark, tmp_path.as_uri())
    assert_rows(airports_df.select("ident", "elevation_ft"), [("A", "12"), ("B", None)])


def test_json_lines_types_are_enforced_when_first_line_is_array(spark, tmp_path):
    lines = [
        "[]",
        '{"dt": "2016-02-29", "average_temperature": 1.5}',
        '{"dt": "2016-02-31"}',
    ]
    path = tmp_path / "city_temperatures.json"
    path.write_text("\n".join([*lines, '{"average_temperature": "12d"}']))
    assert_rows(
        TEMPERATURES.read_path(spark, str(path)).select("average_temperature"), [(1.5,)]
    )
    assert_rows(
        TEMPERATURES.rejected_lines(spark, str(path)).select("line_no", "problem"),
        [
            (1, "not one JSON object"),
            (3, "unreadable dt"),
            (4, "unreadable average_temperature"),
        ],
    )


def test_csv_is_scanned_directly_and_rejects_include_line_numbers(
    spark, settings, tmp_path
):
    lines = ["cicid,gender", *(f"{cicid},F" for cicid in range(2, 2000))]
    lines[999], lines[1499] = "n/a,M", lines[0]
    (path := tmp_path / "i94_arrivals.csv").write_text("\n".join(lines))
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    df = ARRIVALS.read(spark, str(tmp_path))
    assert (df.count(), df.inputFiles()) == (1996, [path.as_uri()])
    assert_rows(
        ARRIVALS.rejected_lines(spark, str(path)),
        [
            (path.name, 1000, "n/a,M", "unreadable cicid"),
            (path.name, 1500, "cicid,gender", "repeated header"),
        ],
    )


def test_sas_decoder_is_imported_lazily():
    script = "import sys, landfall.jobs; sys.exit('landfall.sources.sas_pages' in sys.modules)"
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )


def test_missing_and_unknown_sources_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="i94_arrivals.parquet"):
        ARRIVALS.read(spark, str(tmp_path))
    with pytest.raises(ValueError, match="city_temperatures"):
        get_source("weather")


def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path
):
    values = [
        None,
        "",
        " ",
        "007",
        ' "a", b ',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#",
        "é😀",
    ]
    values += ['\0",', "\ufeff", "\uffff"]
    rows = [(first, second) for first in values for second in values]
    assert_rows(
        write_csv(frame(spark, "a string, b string", rows), f"{tmp_path}/csv"), rows
    )


def test_partition_path_escapes_special_characters(spark, tmp_path):
    name = "../a=b: 50% é*"
    write_table(
        spark.range(1), files.partition_folder(f"{tmp_path}/table", delivery=name)
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/table"), [(0, name)])


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    schema = spark.range(0).schema
    assert table.read(schema) is None
    table.write(spark.range(2))
    failing_df = spark.range(9).where(
        F.assert_true(F.col("id") < 8, "stopped halfway").isNull()
    )
    with pytest.raises(PySparkException, match="stopped halfway"):
        table.write(failing_df)
    assert_rows(table.read(schema), [(0,), (1,)])
    table.write(spark.range(1))
    assert_rows(table.read(schema), [(0,)])
