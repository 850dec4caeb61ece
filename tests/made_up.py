"""Synthetic source tables for tests. Many rows are intentionally malformed."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from landfall import schemas
from landfall.sources.catalog import DATA_SETS, SOURCES

NAN = float("nan")
INFINITY = float("inf")

SCHEMAS = {source.name: source.schema for source in SOURCES} | {
    source.delivery: schemas.LINES for source in DATA_SETS
}

Rows = Iterable[Mapping | Sequence]


def sas_day(iso_date: str) -> float:
    """Convert an ISO date string to a SAS date (days since 1960-01-01)."""
    return float((date.fromisoformat(iso_date) - date(1960, 1, 1)).days)


def arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``rows`` and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Rows) -> str:
    """Write ``rows`` to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_sources(source_dir: Path, **tables: Rows) -> str:
    """Write all source tables to ``source_dir``. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(source_dir / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(source_dir)


def make_line_rows(file_name: str, lines: Iterable[str], first: int = 1) -> list[tuple]:
    """Build (file name, line number, text) rows for one delivered file."""
    return [
        (file_name, line_number, line) for line_number, line in enumerate(lines, first)
    ]


def make_dirty_tables() -> dict[str, list]:
    """Generate a small table per source, mixing valid, missing and malformed values."""
    rng = random.Random(2016)
    return {
        "i94_arrivals": _dirty_arrivals(rng),
        "country_codes": _DIRTY_COUNTRY_CODES,
        "city_temperatures": _dirty_temperatures(rng),
        "city_demographics": _random_rows(rng, _DEMOGRAPHICS_VALUES, 150),
        "airport_codes": _random_rows(rng, _AIRPORT_VALUES, 120),
        "arrival_csv_lines": _dirty_arrival_lines(rng),
        "temperature_csv_lines": _dirty_csv(rng, schemas.TEMPERATURES, ","),
        "demographics_csv_lines": _dirty_csv(rng, schemas.DEMOGRAPHICS, ";"),
        "airport_json_lines": _dirty_airport_lines(rng),
    }


_TEXTS = [None, "", " padded ", 'say "hi", twice', "line\r\nbreak", "Żółć 😀", "back\\"]
_DAYS = [
    sas_day(text) for text in ("2016-01-01", "2016-04-30", "2016-09-30", "2016-10-01")
] + [
    sas_day("2015-12-20"),
    sas_day("2016-04-30") + 0.9,
    sas_day("2016-12-03"),
    sas_day("2016-12-31"),
    sas_day("2017-01-01"),
]
_INVALID_DAYS = [None, NAN, 0.0, 3e6, -8e5]
_RESIDENCES = [
    101.0,
    102.0,
    103.0,
    104.0,
    105.0,
    106.0,
    107.0,
    108.0,
    999.0,
    101.5,
    None,
    NAN,
]
_STATES = ["AA", "BB", "CC", "DD", "aa", "", None]
_COUNTRIES = ["Coldia", "Mildia", "Warmia", "warmia ", "Øst", "", None]

_ARRIVAL_VALUES = {
    "cicid": [*range(1, 250), *[None] * 10],
    "i94yr": [2016.0] * 12 + [16.0, 2016.5, None, NAN],
    "i94mon": [1.0, 3.0, 4.0, 4.0, 5.0, 6.0, 7.0, 12.0, 13.0, 4.5, None, NAN],
    "i94cit": _RESIDENCES,
    "i94res": _RESIDENCES,
    "i94port": ["AAA", "BBB", "L1", "aaa", "", None],
    "arrdate": _DAYS * 3
    + _INVALID_DAYS
    + [-1.5, 0.5, sas_day("0001-01-01"), sas_day("9999-12-31")],
    "i94mode": [1.0, 1.0, 1.0, 2.0, 3.0, 9.0, 1.5, None, NAN],
    "i94addr": [*_STATES, "ZZ"],
    "depdate": _DAYS + _INVALID_DAYS + [sas_day("9999-12-31")],
    "i94bir": [0.0, 9.9, 10.0, 47.0, 120.0, 120.5, -1.0, 1e19, None, NAN],
    "i94visa": [1.0, 2.0, 3.0, 4.0, None, NAN],
    "count": [1.0, 1.0, 0.0, None, NAN],
    "dtadfile": ["20160430", "20160501", "20160630", "20160701", "20160231", "00000101"]
    + ["2016-07-09", "20160430 ", "", None],
    "occup": [None] * 20 + ["cook"],
    "biryear": [1970.0, 205.0, 1970.5, None],
    "dtaddto": [
        "04302016",
        "12312016",
        "01012017",
        "02302016",
        "01010000",
        "D/S",
        "1",
        None,
    ],
    "gender": ["F", "M", "f", "", None],
    "airline": ["XA", "XB", "", None],
    "admnum": [*range(1, 90), 0, 0, 0, -5, None, 2**40],
    "fltno": ["42", "00042", "7", "000", "LAND", *_TEXTS],
    "visatype": ["B1", "B2", "b2", "", None],
}

_DIRTY_COUNTRY_CODES = [
    ("101", "Coldia"),
    ("101", "Coldia"),
    (" 102 ", "Mildia"),
    ("0103", "Warmia"),
    ("103.0", "Atlantis"),
    ("104", " WARMIA"),
    ("104", None),
    ("105", None),
    ("106", ""),
    ("107", "Ost"),
    ("107", "Mildia"),
    ("107", "Coldia"),
    ("108", "The very long name of a country that nobody has measured " * 5),
    ("200", "Unvisited"),
    ("999d", "Not a number"),
    ("NaN", "Not a number either"),
    ("", "Blank"),
    (None, "Øst"),
]

_DEMOGRAPHICS_VALUES = {
    "city": ["Aton", "Beeville", " aton", "Çity", "Long" * 20, None],
    "state": ["State", "Other", None],
    "median_age": [30.5, 41.0, None, NAN],
    "male_population": [40, 50, 2_000_000_000, 50, None],
    "female_population": [50, 60, 2_000_000_000, 50, None],
    "total_population": [100, 100, 370, 2_100_000_000, 0, None],
    "number_of_veterans": [5, 7, 101, None],
    "foreign_born": [10, 20, 30, 500, None],
    "average_household_size": [2.5, 2.7, 3.1, 1.9, None, NAN],
    "state_code": [*_STATES, "YY"],
    "race": ["One", "Two", None],
    "count": [0, 30, 70, 400, None],
}

_AIRPORT_VALUES = {
    "ident": [*(f"ID{number}" for number in range(90)), "", None, None],
    "type": ["large_airport", "heliport", "closed", None],
    "name": ["Field", "Strip", "N" * 70, *_TEXTS],
    "elevation_ft": ["12", "-3.5", "1,250 ft", "1e3", "12d", "NaN", "", None],
    "continent": ["NA", "EU"],
    "iso_country": ["US", "US", "XX", "", None],
    "iso_region": ["US-AA", "US-BB", "US-aa", "US-", "XX-1", None],
    "municipality": ["Aton", " ATON ", "çity", "Beeville", None],
    "gps_code": [*(f"G{number}" for number in range(40)), *["", None] * 15],
    "iata_code": [None] * 12 + ["AAA", ""],
    "local_code": [
        *(f"L{number}" for number in range(15)),
        "AAA",
        "BBB",
        *["", None] * 6,
    ],
    "coordinates": [
        "10.5, 50.2",
        "10,50",
        "-179.9, -0.5",
        " 0 , 89.9",
        "10, 49.5",
        "60, 60",
    ]
    + ["181, 0", "0, 91", "10, 50, 3", "1e1, 50", "unplaced", "", None],
}

_FIELD_TEXTS = {
    "string": [
        "Aton",
        "Coldia",
        "",
        '""',
        " x ",
        '"a,b;c"',
        '"say ""hi"""',
        '""""',
        "Øst",
    ]
    + ['The "Old" Town', '"Old" "Town"'],
    "double": ["1.5", "-3", " 2.5 ", '"7"', "1e2", ".5"] * 5
    + ["", "NaN", "12d", "inf", "?"],
    "int": ["10", " 20 ", '"30"', "-4"] * 15 + ["", "NaN", "1.0", "3000000000", "n/a"],
    "bigint": ["7", "8.0", " 9 ", "9007199254740993.0"] * 3
    + ["", "NaN", "7.5", "9" * 20],
    "date": ["2000-01-01", "2001-02-01", "1500-03-01"] * 3
    + ["", "2001-02-30", "1/6/15", "2001"],
}


def _random_rows(
    rng: random.Random, value_pools: Mapping[str, list], count: int
) -> list[dict]:
    rows = [
        {name: rng.choice(pool) for name, pool in value_pools.items()}
        for _ in range(count)
    ]
    return rows + rows[:10]


def _dirty_arrivals(rng: random.Random) -> list[dict]:
    blank_rows = [{}, {"occup": "cook"}, {"arrdate": NAN, "insnum": "1"}]
    nearly_blank_rows = [{"matflag": ""}, {"count": 0.0}]
    zero_rows = [
        {
            "i94yr": 2016.0,
            "i94mon": 4.0,
            "i94res": zero,
            "i94mode": zero,
            "biryear": NAN,
        }
        for zero in (0.0, -0.0)
    ]
    return (
        _random_rows(rng, _ARRIVAL_VALUES, 500)
        + blank_rows
        + nearly_blank_rows
        + zero_rows
    )


def _dirty_temperatures(rng: random.Random) -> list:
    locations = [
        ("Frost", "Coldia", -2.0, "50.00N", "10.00E"),
        ("Frost", "Mildia", 11.0, "49.00N", "10.00E"),
        ("Twin", "Coldia", 3.0, "50.00N", "10.00E"),
        ("Edge", "Warmia", 25.0, "0.50S", "179.90E"),
        ("Pole", "Øst", -20.0, "89.50N", "170.00W"),
        ("Lost", "warmia ", 20.0, "95.00N", "10.00E"),
    ]
    monthly_readings = [
        (
            date(year, month, 1),
            mean + rng.gauss(0, 3),
            0.5,
            city,
            country,
            latitude,
            longitude,
        )
        for city, country, mean, latitude, longitude in locations
        for year in (1799, 1999, 2000, 2001, 2003)
        for month in range(1, 13)
        if rng.random() > 0.02
    ]
    dirty_values = {
        "dt": [
            date(2000, 1, 1),
            date(2000, 1, 15),
            date(2001, 2, 1),
            date(1500, 3, 1),
            None,
        ],
        "average_temperature": [4.0, 12.0, 30.0, None, NAN],
        "city": ["Frost", "Aton", None],
        "country": _COUNTRIES,
        "latitude": ["50.00N", "10.00S", "-5N", "north", None],
        "longitude": ["10.00E", "11.00E", "10.00N", None],
    }
    return monthly_readings + _random_rows(rng, dirty_values, 120)


def _dirty_records(rng: random.Random, dtypes: list[str], separator: str) -> list[str]:
    records = [
        separator.join(rng.choice(_FIELD_TEXTS[dtype]) for dtype in dtypes)
        for _ in range(60)
    ]
    malformed = ["", "   ", records[0] + separator, records[1] + ' "cut', "too few"]
    return records + records[:3] + malformed + [separator * (len(dtypes) - 1)]


def _dirty_csv(rng: random.Random, schema: StructType, separator: str) -> list[tuple]:
    header = separator.join(f'"{name.title()}"' for name in schema.names)
    dtypes = [field.dataType.simpleString() for field in schema]
    return [
        *make_line_rows(
            "b.csv", [header, *_dirty_records(rng, dtypes, separator), header]
        ),
        *make_line_rows("a.csv", [header, *_dirty_records(rng, dtypes, separator)]),
        *make_line_rows(
            "clean.csv",
            [header, separator.join(_FIELD_TEXTS[dtype][0] for dtype in dtypes)],
        ),
        *make_line_rows("only_header.csv", [header]),
        *make_line_rows(
            "no_header.csv", _dirty_records(rng, dtypes, separator), first=2
        ),
    ]


def _dirty_arrival_lines(rng: random.Random) -> list[tuple]:
    dtypes = ["int", "string", "double", "string", "bigint"]
    return [
        *_dirty_csv(rng, schemas.ARRIVALS, ","),
        *make_line_rows(
            "few.csv",
            [",GENDER,ArrDate,extra,cicid", *_dirty_records(rng, dtypes, ",")],
        ),
        *make_line_rows("one_column.csv", ["gender", "F", "", "gender"]),
        *make_line_rows("cut_header.csv", ['cicid,"gender', "1,F"]),
    ]


def _dirty_airport_lines(rng: random.Random) -> list[tuple]:
    records = [
        json.dumps({name: value for name, value in row.items() if rng.random() > 0.1})
        for row in _random_rows(
            rng, _AIRPORT_VALUES | {"elevation_ft": ["12", 12, -3.5, "x"]}, 80
        )
    ]
    edge_cases = [
        "{}",
        ' {"IDENT": "upper", "ident": 7, "gps_code": "N7", "more": {"ident": [1]}} ',
    ]
    malformed = [
        "",
        " ",
        "[]",
        "null",
        "12",
        records[0][:-1],
        records[1] + " junk",
        records[2] * 2,
    ]
    malformed += [
        f"[{records[3]}]",
        f"{records[4]},{records[5]}",
        records[6] + "]",
        "{'ident': 'x'}",
    ]
    return make_line_rows("b.json", records[:50] + malformed) + make_line_rows(
        "a.json", edge_cases + records[50:]
    )
