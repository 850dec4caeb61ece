"""Edge-case tests for column expressions. Inputs are synthetic and often deliberately malformed."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from landfall.functions import dates, geo, missing, numbers, text
from landfall.functions.columns import fingerprint
from landfall.operators.climate import climate_band
from tests.made_up import INFINITY, NAN, sas_day, frame


def assert_maps(spark, dtype: str, func, cases: list[tuple]) -> None:
    """Check ``func`` against (input, expected) pairs whose inputs have type ``dtype``."""
    input_df = frame(spark, f"value {dtype}", [case[:1] for case in cases])
    actual = input_df.select(func("value")).toArrow()[0].to_pylist()
    assert actual == [expected for _, expected in cases]


def test_day_numbers_are_rounded_down_and_placeholders_are_null(spark):
    cases = [
        (20574.0, date(2016, 4, 30)),
        (20574.9, date(2016, 4, 30)),
        (-1.5, date(1959, 12, 30)),
        (0.5, date(1960, 1, 1)),
        (sas_day("0001-01-01"), date.min),
        (sas_day("9999-12-31") + 0.9, date.max),
    ]
    invalid = [
        None,
        NAN,
        0.0,
        -0.0,
        INFINITY,
        sas_day("0001-01-01") - 0.1,
        sas_day("9999-12-31") + 1,
    ]
    assert_maps(
        spark, "double", dates.day_number_to_date, cases + [(v, None) for v in invalid]
    )


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    cases = [("02292016", date(2016, 2, 29)), ("10101582", date(1582, 10, 10))]
    cases += [
        (v, None)
        for v in ("02292015", "D/S", "4302016", " 04302016", "04302016\n", None)
    ]
    assert_maps(
        spark, "string", lambda v: dates.parse_compact_date(v, "MMddyyyy"), cases
    )


def test_parse_iso_date_is_strict(spark):
    cases = [("1743-11-01", date(1743, 11, 1))]
    cases += [
        (v, None)
        for v in ("2016-2-1", "2016-02-30", "0000-01-01", "2016-01-01T00", "2016")
    ]
    assert_maps(spark, "string", dates.parse_iso_date, cases)


def test_parse_decimal_is_stricter_than_cast(spark):
    cases = [(" 0123 ", 123.0), ("-12.5", -12.5), (".5", 0.5)]
    cases += [
        (v, None) for v in ("12d", "0x1p4", "inf", "NaN", "1e3", "1,250", "", None)
    ]
    assert_maps(spark, "string", numbers.parse_decimal, cases)


def test_floor_to_long_returns_null_on_overflow(spark):
    cases = [
        (-1.5, -2),
        (-(2.0**63), -(2**63)),
        (2.0**63, None),
        (NAN, None),
        (-INFINITY, None),
    ]
    assert_maps(spark, "double", numbers.floor_to_long, cases)


def test_correlation_with_a_constant_is_null(spark):
    df = frame(
        spark, "x double, y double, c double", [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1)]
    )
    actual = df.agg(
        numbers.correlation("x", "y"), numbers.correlation("x", "c")
    ).first()
    assert tuple(actual) == (pytest.approx(-1), None)


def test_climate_bands_include_their_lower_bound(spark):
    cases = [
        (7.99, "cold"),
        (8.0, "mild"),
        (15.99, "mild"),
        (16.0, "warm"),
        (None, "unknown"),
    ]
    assert_maps(spark, "double", climate_band, cases)


def test_parse_coordinates_expects_longitude_first(spark):
    cases = [("-179.5, 12", {"latitude": 12.0, "longitude": -179.5})]
    cases += [(v, None) for v in ("181, 0", "0, 91", "1, 2, 3", "12", "", None)]
    assert_maps(spark, "string", geo.parse_coordinates, cases)


def test_great_circle_distance_wraps_across_antimeridian(spark):
    west = geo.parse_compass_position(F.lit("0N"), F.lit("179.5W"))
    east = geo.parse_compass_position(F.lit("0S"), F.lit("179.5E"))
    distance = spark.range(1).select(geo.great_circle_km(west, east)).first()[0]
    assert distance == pytest.approx(111.195, abs=0.001)


def test_parse_json_object_preserves_number_formatting(spark):
    literals = ["12", "-0", "1.50", "1e3", "-0.0E+2", "123456789012345678901234567890"]
    cases = [(f'{{"height" : {number} }}', number) for number in literals]
    cases += [(r'{"height": "a\": 1.50, b"}', 'a": 1.50, b'), ('{"HEIGHT": 1}', None)]
    assert_maps(
        spark,
        "string",
        lambda v: text.parse_json_object(v, ["height"])["height"],
        cases,
    )


def test_parse_json_object_requires_exactly_one_object(spark):
    malformed = [
        "",
        "[]",
        "null",
        "{",
        "{} junk",
        "{}{}",
        "{},{}",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    cases = [(" {} ", True), ('{"b": [{"a": 1}]}', True)] + [
        (line, False) for line in malformed
    ]
    assert_maps(
        spark, "string", lambda v: text.parse_json_object(v, ["a"]).isNotNull(), cases
    )


def test_null_and_nan_are_missing_but_empty_string_and_zero_are_not(spark):
    df = frame(
        spark,
        "a double, `b c` string",
        [(0, ""), (NAN, "NaN"), (1, None), (None, None)],
    )
    actual = df.select(missing.missing_masks(df)[0], missing.all_missing(df)).collect()
    assert [tuple(row) for row in actual] == [
        (0, False),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_missing_masks_support_more_than_64_columns(spark):
    null_columns = ["c0", "c63", "c64", "c129"]
    columns = [f"c{i}" for i in range(130)]
    df = spark.range(1).selectExpr(
        *(f"if({n in null_columns}, NULL, id) AS {n}" for n in columns)
    )
    masks_df = df.select(missing.missing_masks(df).alias("masks"))
    assert (
        masks_df.select(missing.decode_missing_masks("masks", columns)).first()[0]
        == null_columns
    )


def test_fingerprint_distinguishes_null_positions(spark):
    df = frame(spark, "a string, b string", [("x", None), (None, "x")])
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 2
