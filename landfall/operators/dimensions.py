"""Star schema dimensions. Ids are derived from natural keys, so they are stable across reloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions.columns import fingerprint
from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import parse_decimal
from landfall.functions.text import normalize_name
from landfall.operators import climate
from landfall.operators.dedupe import keep_first
from landfall.operators.frames import or_zero

CALENDAR_COLUMNS = """
    arrdate string, arrival_day int, arrival_week int, arrival_month int, arrival_year int,
    arrival_weekday int, id bigint
"""
CALENDAR_PARTITIONS = ("arrival_year", "arrival_month", "arrival_week")

VISA_TYPE_KEY = ("visatype", "i94visa")

# Mappings from source column names to dimension column names.
_DEMOGRAPHICS_RENAMES = {
    "number_of_veterans": "num_of_veterans",
    "average_household_size": "avg_household_size",
}
_AIRPORT_RENAMES = {"ident": "id", "iso_country": "country", "iso_region": "region"}

_COLLISION_BITS = 8


def with_surrogate_id(df: DataFrame, key: Sequence[str], name: str = "id") -> DataFrame:
    """Add a non-negative surrogate id to rows that are unique by ``key``, without a global sort.

    The high bits are a hash of the key. The low bits enumerate the keys that share a hash, so the
    ids are unique even if a dimension is large enough for hashes to collide.
    """
    hashed_df = df.withColumn(
        name, F.shiftrightunsigned(fingerprint(key), _COLLISION_BITS + 1)
    )
    collision_index = F.row_number().over(Window.partitionBy(name).orderBy(*key)) - 1
    return hashed_df.withColumn(
        name, F.shiftleft(name, _COLLISION_BITS) + collision_index
    )


def calendar_id(day: Column) -> Column:
    """Return the calendar dimension id for a date: yyyyMMdd as a number, or 0 for a null date."""
    date_key = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(date_key, F.lit(0)).cast("bigint")


def build_calendar_dimension(arrivals: DataFrame) -> DataFrame:
    """Build one row per distinct ``arrdate`` (a date or ISO string), including null.

    ``arrival_week`` is the ISO week and ``arrival_year`` the calendar year, so 2016-01-01 has
    week 53 of 2016. ``arrival_weekday`` runs from 1 for Sunday to 7 for Saturday.
    """
    dates = arrivals.select("arrdate").distinct()
    day = F.col("arrdate").cast("date")
    return dates.select(
        day.cast("string").alias("arrdate"),
        F.dayofmonth(day).alias("arrival_day"),
        F.weekofyear(day).alias("arrival_week"),
        F.month(day).alias("arrival_month"),
        F.year(day).alias("arrival_year"),
        F.dayofweek(day).alias("arrival_weekday"),
        calendar_id(day).alias("id"),
    )


def residence_code(column: str = "i94res") -> Column:
    """Return ``column`` as the country dimension key, ``country_code``, converting NaN to null."""
    return nan_to_null(column).alias("country_code")


def get_residence_codes(fact_df: DataFrame) -> DataFrame:
    """Return the distinct ``country_code`` values in the fact table."""
    return fact_df.select(residence_code("country_residence_code")).distinct()


def build_country_dimension(
    residences: DataFrame, codes: DataFrame, means: DataFrame
) -> DataFrame:
    """Join each distinct ``country_code`` in ``residences`` to all of its names in the code list.

    ``average_temperature`` is joined from ``means`` on the exact country name.
    An unmatched code keeps one row with a null name.
    """
    return (
        residences.join(climate.country_names(codes).distinct(), "country_code", "left")
        .join(means, "country_name", "left")
        .select("country_code", "country_name", "average_temperature")
    )


def deduplicate_countries(countries: DataFrame) -> DataFrame:
    """Keep one row per country code, preferring rows with a temperature, then the first by name."""
    names = countries.withColumn("unmeasured", F.isnull("average_temperature"))
    return keep_first(names, ["country_code"], ["unmeasured", "country_name"]).drop(
        "unmeasured"
    )


def build_normalized_country_dimension(
    residences: DataFrame, codes: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build one row per ``country_code``, joining on trimmed, uppercased country names."""
    normalized_name = F.nullif(normalize_name("country_name"), F.lit(""))
    names = climate.deduplicate_country_names(
        climate.country_names(codes).withColumn("country_name", normalized_name)
    )
    totals_by_raw_name = readings.groupBy(F.col("country").alias("country_name")).agg(
        F.count("*").alias("readings"), F.sum("average_temperature").alias("degrees")
    )
    country_stats = totals_by_raw_name.groupBy(
        normalized_name.alias("country_name")
    ).agg(
        F.sum("readings").alias("readings"),
        (F.sum("degrees") / F.sum("readings")).alias("average_temperature"),
    )
    return (
        residences.join(names, "country_code", "left")
        .join(country_stats, "country_name", "left")
        .select(
            "country_code", "country_name", or_zero("readings"), "average_temperature"
        )
    )


def build_demographics_dimension(clean_df: DataFrame) -> DataFrame:
    """Map clean demographics (one row per city and race) to the star schema and add an ``id``."""
    df = clean_df.select(schemas.DEMOGRAPHICS.names).withColumnsRenamed(
        _DEMOGRAPHICS_RENAMES
    )
    return with_surrogate_id(df, schemas.DEMOGRAPHICS_KEY)


def build_air_traffic_dimension(clean_df: DataFrame) -> DataFrame:
    """Map clean airports to the star schema, parsing ``elevation_ft`` where it is numeric."""
    df = clean_df.select(
        [name for name in schemas.AIRPORTS.names if name in clean_df.columns]
    )
    parsed_df = df.withColumn("elevation_ft", parse_decimal("elevation_ft"))
    return parsed_df.withColumnsRenamed(_AIRPORT_RENAMES)


def build_visa_type_dimension(visa_types: DataFrame) -> DataFrame:
    """Add a ``visa_type_id`` to already distinct (class of admission, visa category) pairs."""
    return with_surrogate_id(visa_types, VISA_TYPE_KEY, "visa_type_id")
