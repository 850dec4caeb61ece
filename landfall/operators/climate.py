"""Derive the climate of each country of residence from city temperatures and the code list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, as_column
from landfall.functions.numbers import parse_double
from landfall.operators.cleaning import TEMPERATURE_RULE
from landfall.operators.dedupe import keep_first
from landfall.operators.frames import rebalance_by_key
from landfall.operators.ranges import KeySpread, RangePartitioner

# Minimum mean temperatures, in degrees Celsius, for a country to be classified as mild or warm.
MILD_MIN_TEMPERATURE = 8.0
WARM_MIN_TEMPERATURE = 16.0

# Range partitioning co-locates each city's time series, which improves compression. An uncompressed
# row has a header, four 8-byte fields and two short names.
SERIES_RANGES = RangePartitioner(("city", "country", "dt"), row_bytes=64)


def deduplicate_readings(
    temperatures: DataFrame, has_duplicates: bool = True, part: Column | None = None
) -> DataFrame:
    """One measured ``average_temperature`` per (dt, city, country): the lowest.

    These are the values that cleaning keeps, without carrying the other columns through the
    shuffle. ``temperatures`` may be a stream. For a table that has each key only once, such as the
    stored history, ``has_repeats=False`` saves the shuffle.

    Readings that are to be stored in parts can be given their ``part``, which must follow from the
    key. One shuffle into sorted ranges then both removes the repeats and leaves each task with few
    parts. Finding the ranges takes two more scans of ``temperatures``, which can't be a stream.
    """
    key = TEMPERATURE_RULE.key
    readings = TEMPERATURE_RULE.complete_rows(temperatures).select(
        *key, "average_temperature"
    )
    if not has_duplicates:
        return readings
    return (
        _min_temperature_per_key(readings)
        if part is None
        else _min_temperature_range_partitioned(readings, part)
    )


def _min_temperature_per_key(readings: DataFrame) -> DataFrame:
    key = TEMPERATURE_RULE.key
    min_temperature = F.min("average_temperature").alias("average_temperature")
    return rebalance_by_key(readings, key).groupBy(*key).agg(min_temperature)


def _min_temperature_range_partitioned(readings: DataFrame, part: Column) -> DataFrame:
    # All rows of a key go to one range partition, so pre-aggregate possible hot keys to avoid skew.
    key_stats = KeySpread.of(readings, TEMPERATURE_RULE.key)
    hot_df = readings.where(key_stats.is_crowded)
    other_df = readings.where(~key_stats.is_crowded)
    reduced_df = other_df.unionByName(_min_temperature_per_key(hot_df)).withColumn(
        "_part", part
    )
    partitioned_df = SERIES_RANGES.deal(reduced_df, "_part", key_stats.row_count)
    return keep_first(partitioned_df, [*SERIES_RANGES.columns, "_part"]).drop("_part")


def city_readings(temperatures: DataFrame) -> DataFrame:
    """Return the deduplicated readings with a non-null date, city and country."""
    return deduplicate_readings(temperatures.dropna(subset=TEMPERATURE_RULE.key))


def monthly_means() -> Column:
    """Aggregate readings into an array of means per calendar month, null for empty months."""
    means = (
        f"avg(if(month(dt) = {month}, average_temperature, NULL))"
        for month in range(1, 13)
    )
    return F.expr(f"array({', '.join(means)})")


def annual_mean(monthly_col: str) -> Column:
    """Average the twelve ``monthly_means`` in ``monthly_col``; null if any month is missing."""
    return F.expr(
        f"({' + '.join(f'{monthly_col}[{month}]' for month in range(12))}) / 12"
    )


def countries_with_readings(temperatures: DataFrame) -> DataFrame:
    """Return the distinct ``country_name`` values that have at least one reading."""
    readings = TEMPERATURE_RULE.complete_rows(temperatures).where("country IS NOT NULL")
    return readings.selectExpr("country AS country_name").distinct()


def country_means(readings: DataFrame) -> DataFrame:
    """The unweighted ``average_temperature`` of the ``measured`` readings per ``country_name``."""
    by_country = readings.groupBy(F.col("country").alias("country_name"))
    return by_country.agg(F.avg("average_temperature").alias("average_temperature"))


def country_names(codes: DataFrame) -> DataFrame:
    """Parse the code list to numeric ``country_code`` and ``country_name``, keeping duplicates."""
    parsed_df = codes.select(parse_double("code").alias("country_code"), codes["name"])
    return parsed_df.withColumnRenamed("name", "country_name").dropna(
        subset="country_code"
    )


def deduplicate_country_names(names: DataFrame) -> DataFrame:
    """Keep the lexicographically first name per code to prevent join fan-out."""
    return names.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )


def map_to_country_codes(codes: DataFrame, country_metrics: DataFrame) -> DataFrame:
    """Map metrics from ``country_name`` to ``country_code``, with one row per listed code.

    Joins on the exact name. If a code has several names, prefer those with metrics, then the
    lexicographically first.
    """
    flagged_df = country_metrics.withColumn("_matched", F.lit(True))
    candidates = country_names(codes).join(flagged_df, "country_name", "left")
    return keep_first(candidates, ["country_code"], ["_matched", "country_name"]).drop(
        "_matched"
    )


def mean_temperature_by_country_code(
    codes: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """``country_name`` and mean ``average_temperature`` for each listed ``country_code``."""
    return map_to_country_codes(
        codes, country_means(deduplicate_readings(temperatures))
    )


def climate_band(temperature: ColumnOrName) -> Column:
    """Bucket a mean temperature into a ``climate`` of cold, mild or warm, or unknown if null."""
    temperature = as_column(temperature)
    return (
        F.when(temperature < MILD_MIN_TEMPERATURE, "cold")
        .when(temperature < WARM_MIN_TEMPERATURE, "mild")
        .when(temperature.isNotNull(), "warm")
        .otherwise("unknown")
        .alias("climate")
    )
