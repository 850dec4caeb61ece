"""Consistency checks within and across sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import climate
from landfall.operators.cleaning import TEMPERATURE_RULE
from landfall.operators.components import find_connected_components
from landfall.operators.frames import count_by, or_zero
from landfall.operators.lookup import Lookup
from landfall.operators.population import CITY_KEY
from landfall.operators.spelling import find_closest_spellings
from landfall.sources.catalog import (
    AIRPORTS,
    ARRIVALS,
    COUNTRY_CODES,
    DEMOGRAPHICS,
    TEMPERATURES,
)


def country_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the closest known spelling for residence countries with no temperature match.

    Use the result to correct the country code lookup; ``arrivals`` shows the impact of each fix.
    ``distance`` is the edit distance, and is 0 when only case or surrounding whitespace differs.
    """
    known_names = Lookup.of(
        climate.countries_with_readings(TEMPERATURES.read(spark, source_dir))
    )
    country_names = climate.country_names(
        COUNTRY_CODES.read(spark, source_dir)
    ).dropna()
    unmatched = known_names.attach_to(country_names, ["country_name"], "anti")
    arrivals = count_by(
        ARRIVALS.read(spark, source_dir), F.col("i94res").alias("country_code")
    )
    return (
        find_closest_spellings(unmatched, "country_name", known_names)
        .join(arrivals, "country_code")
        .select("country_code", "country_name", "arrivals", "suggestion", "distance")
    )


def demographics_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cities with inconsistent population values and count the affected rows.

    ``problem`` is "sex_total" if the male and female populations don't sum to the total,
    "part_exceeds_total" if a subgroup exceeds the total, and "totals_disagree" if the city's rows
    have different totals.
    """
    problem_counts_expr = """map(
        'sex_total',
        count_if(bigint(male_population) + female_population != total_population),
        'part_exceeds_total',
        count_if(greatest(number_of_veterans, foreign_born, count) > total_population),
        'totals_disagree',
        if(min(total_population) < max(total_population), count(total_population), 0)
    )"""
    demographics = DEMOGRAPHICS.read(spark, source_dir).dropna(subset=CITY_KEY)
    return (
        demographics.groupBy(*CITY_KEY)
        .agg(F.expr(problem_counts_expr).alias("problems"))
        .select(*CITY_KEY, F.explode("problems").alias("problem", "row_count"))
        .where("row_count > 0")
    )


def temperature_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cities where deduplicating by date would drop conflicting temperature readings.

    Multiple ``positions`` suggest different cities with the same name; a single position suggests
    revised readings.
    """
    key = ["city", "country"]
    complete_rows = TEMPERATURE_RULE.complete_rows(TEMPERATURES.read(spark, source_dir))
    readings = complete_rows.dropna(subset=TEMPERATURES.key)
    conflicts = (
        readings.groupBy(*key, "dt")
        .agg(
            F.min("average_temperature").alias("low"),
            F.max("average_temperature").alias("high"),
        )
        .where("low < high")
        .groupBy(*key)
        .agg(
            F.count("*").alias("conflicting_dates"),
            F.min("dt").alias("first_date"),
            F.max("dt").alias("last_date"),
            F.max(F.col("high") - F.col("low")).alias("widest_spread"),
        )
    )
    locations = readings.select(*key, "latitude", "longitude").dropna().distinct()
    positions = count_by(locations, *key, name="positions")
    return conflicts.join(positions, key, "left").select(
        *conflicts.columns, or_zero("positions")
    )


def airport_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster duplicate airport records using connected components over shared codes.

    Two idents are linked if they share a GPS code, or a local code within the same country. The
    cluster ID is the smallest ident in the cluster. An unlinked ident forms a singleton cluster.
    """
    airports = AIRPORTS.read(spark, source_dir).where("ident IS NOT NULL")
    gps_key = "if(gps_code != '', array(gps_code), NULL)"
    local_key = "if(local_code != '' AND iso_country != '', array(local_code, iso_country), NULL)"
    tags = airports.selectExpr(
        "ident AS item", f"stack(2, {gps_key}, {local_key}) AS tag"
    ).dropna()
    members = find_connected_components(tags).withColumnRenamed("item", "ident")
    clusters = members.groupBy("root").agg(
        F.min("ident").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    cluster_assignments = Lookup.of(clusters).attach_to(members, ["root"])
    return (
        airports.select("ident")
        .distinct()
        .join(cluster_assignments, "ident", "left")
        .selectExpr(
            "ident",
            "coalesce(cluster_id, ident) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
