"""Test building the star schema from small synthetic source files in their native formats."""

import shutil

import pytest

from landfall import schemas
from landfall.profiling.missing import sparse_column_drop
from landfall.quality.dictionary import arrival_dictionary_check
from landfall.reports.destinations import arrivals_by_state_demographics
from landfall.reports.home_climate import arrivals_by_climate
from tests.compare import assert_rows
from tests.made_up import sas_day, write_sources
from tests.sas_writer import SasWriter

ARRIVAL_COLUMNS = {
    "CICID": float,
    "I94RES": float,
    "I94ADDR": str,
    "ARRDATE": float,
    "OCCUP": str,
}
ARRIVALS = [
    (1, 101, "AA", sas_day("2016-01-01"), None),
    (1, 101, "AA", sas_day("2016-01-01"), None),
    (2, 102, "AA", sas_day("2016-04-30"), "cook"),
    (3, 999, "BB", 0, None),
    (None, None, None, None, "cook"),
]
TEXT_FILES = {
    "country_codes.csv": """\
code,Name
101,Coldia
102,"Warmia, Upper"
103,Unvisited
""",
    "city_temperatures.csv": """\
dt,AverageTemperature,Uncertainty,City,Country,Latitude,Longitude
1743-11-01,2.0,1.0,Frost,Coldia,50.00N,10.00E
1743-11-01,2.0,1.0,Frost,Coldia,50.00N,10.00E
1743-12-01,,,Frost,Coldia,50.00N,10.00E
1744-01-01,5.0,1.0,Frost,Coldia,50.00N,10.00E
1744-01-01,25.0,1.0,Edge,"Warmia, Upper",0.50S,179.90E
""",
    "city_demographics.csv": """\
City;State;Median Age;M;F;Total;Veterans;Foreign;Size;Code;Race;Count
Aton;Astate;30.0;40;60;100;5;10;2.5;AA;One;70
Aton;Astate;30.0;40;60;100;5;10;2.5;AA;Two;50
Aton;Astate;30.0;40;60;100;5;10;2.5;AA;Two;50
Burg;Astate;40.0;150;150;300;7;20;2.0;AA;One;300
Gap;Bstate;35.0;;50;100;1;1;2.0;BB;One;100
""",
    "airport_codes.json": """\
{"ident": "A1", "gps_code": "G", "elevation_ft": 12, "iata_code": "AAA"}
{"ident": "A2", "gps_code": "G", "elevation_ft": "13"}
{"ident": "B1", "iso_country": "US", "iso_region": "US-AA", "elevation_ft": "high"}
""",
}
EXPECTED_CHECKS = [
    ("t_immigration_fact", 4, "passed"),
    ("t_immigration_calendar", 3, "passed"),
    ("t_country", 3, "passed"),
    ("t_us_demographics", 3, "passed"),
    ("t_air_traffic", 2, "passed"),
]


@pytest.fixture(scope="module")
def native_dir(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("native")
    SasWriter().write(source_dir / "i94_arrivals.sas7bdat", ARRIVAL_COLUMNS, ARRIVALS)
    for name, text in TEXT_FILES.items():
        (source_dir / name).write_text(text)
    return str(source_dir)


def test_arrivals_are_counted_by_home_climate(spark, native_dir):
    expected = [("cold", 2, 1, 0.5), ("warm", 1, 1, 0.25), ("unknown", 1, 1, 0.25)]
    assert_rows(arrivals_by_climate(spark, native_dir), expected)


def test_state_report_does_not_double_count_cities_or_arrivals(spark, native_dir):
    expected = [("AA", 3, 2, 400, 30, 12, 37.5, 7.5), ("BB", 1, 0, *[None] * 5)]
    assert_rows(arrivals_by_state_demographics(spark, native_dir), expected)


def test_arrivals_violating_data_dictionary_are_quarantined(
    spark, native_dir, tmp_path
):
    assert_rows(
        arrival_dictionary_check(spark, native_dir, str(tmp_path)),
        [(3, None, "arrdate")],
    )
    checked_df = spark.read.parquet(f"{tmp_path}/checked_arrivals").select(
        "i94addr", "verdict"
    )
    assert_rows(checked_df, [("AA", "accepted")] * 3 + [("BB", "quarantined")])


def test_quarantine_preserves_all_raw_values(spark, tmp_path):
    values_by_type = {"string": "x", "double": 1.5, "bigint": 7}
    row = tuple(
        values_by_type[field.dataType.simpleString()] for field in schemas.ARRIVALS
    )
    arrival_dictionary_check(
        spark, write_sources(tmp_path, i94_arrivals=[row]), f"{tmp_path}/out"
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/checked_arrivals/verdict=quarantined"
    )
    assert quarantined_df.columns == [*schemas.ARRIVALS.names, "broken_rules"]
    assert_rows(quarantined_df.drop("broken_rules"), [row])


def test_sparse_column_drop_respects_threshold(spark, native_dir, tmp_path):
    sparse_column_drop(spark, native_dir, str(tmp_path), threshold=0.6)
    reduced_df = spark.read.parquet(f"{tmp_path}/reduced/i94_arrivals.parquet")
    assert (reduced_df.columns, reduced_df.count()) == (
        ["cicid", "i94res", "arrdate", "i94addr"],
        4,
    )
