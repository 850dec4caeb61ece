"""Reports that join airports to ports of admission and to cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.geo import parse_compass_position, parse_coordinates
from landfall.functions.text import normalize_name
from landfall.operators import population
from landfall.operators.dedupe import keep_first
from landfall.operators.frames import count_by, or_zero
from landfall.operators.lookup import Lookup
from landfall.operators.nearest import find_nearest_site
from landfall.settings import BY_AIR
from landfall.sources.catalog import AIRPORTS, ARRIVALS, DEMOGRAPHICS, TEMPERATURES

_LOCATION_COLUMNS = ("country", "city", "latitude", "longitude")


def port_airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count air arrivals per port and match its US airport by IATA code, then by local code.

    ``same_state`` counts the arrivals whose destination is the airport's state.
    """
    us_airports = AIRPORTS.read(spark, source_dir).where("iso_country = 'US'")
    candidates = us_airports.selectExpr(
        "posexplode(array(iata_code, local_code)) AS (preference, port)",
        "ident AS airport_id",
        "name AS airport_name",
        "iso_region AS region",
    )
    airports = keep_first(candidates.where("port IS NOT NULL"), ["port"])

    air_arrivals = ARRIVALS.read(spark, source_dir).where(F.col("i94mode") == BY_AIR)
    counts = count_by(
        air_arrivals.where("i94port IS NOT NULL"),
        F.col("i94port").alias("port"),
        "i94addr",
    )
    return (
        counts.join(airports, "port", "left")
        .groupBy("port", "airport_id", "airport_name", "region")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.expr("sum(if('US-' || i94addr = region, arrivals, 0)) AS same_state"),
        )
    )


def city_airport_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open airports per US city and compute the population per airport.

    Airports are joined to cities on state and municipality name, ignoring case and surrounding
    whitespace. Duplicate records for an ident are counted once.
    """
    join_keys = ["region", "town"]
    is_open = "iso_region LIKE 'US-%' AND ident IS NOT NULL AND type IS DISTINCT FROM 'closed'"
    airport_counts = (
        AIRPORTS.read(spark, source_dir)
        .where(is_open)
        .withColumns(
            {"region": F.col("iso_region"), "town": normalize_name("municipality")}
        )
        .groupBy(*join_keys, "ident")
        .agg(F.expr("bool_or(type = 'large_airport') AS is_large"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("airports"),
            F.count_if("is_large").alias("large_airports"),
        )
    )
    cities = population.cities(DEMOGRAPHICS.read(spark, source_dir)).withColumns(
        {"region": F.expr("'US-' || state_code"), "town": normalize_name("city")}
    )
    return cities.join(airport_counts, join_keys, "left").select(
        *population.CITY_KEY,
        "population",
        or_zero("airports"),
        or_zero("large_airports"),
        F.try_divide("population", "airports").alias("people_per_airport"),
    )


def airport_nearest_city(
    spark: SparkSession, source_dir: str, radius_km: float = 250.0
) -> DataFrame:
    """Match each airport to the nearest city with temperature readings within ``radius_km``.

    This lets airports be enriched with climate data. Matches may cross borders. Airports with
    unparseable coordinates or no city in range are kept, with nulls.
    """
    airport_coords = (
        AIRPORTS.read(spark, source_dir).select("ident", "coordinates").distinct()
    )
    airports = airport_coords.withColumn("position", parse_coordinates("coordinates"))
    # Aggregate first to parse coordinates once per location. A null minimum means no readings.
    by_location = TEMPERATURES.read(spark, source_dir).groupBy(*_LOCATION_COLUMNS)
    locations = by_location.agg(F.min("average_temperature").alias("lowest")).dropna()
    sites = locations.select(
        parse_compass_position("latitude", "longitude").alias("position"),
        F.struct("country", "city").alias("label"),
    )
    nearest_sites = Lookup.of(find_nearest_site(airports, sites, radius_km))
    return nearest_sites.attach_to(airports, ["position"]).select(
        "ident", "coordinates", "label.city", "label.country", "distance_km"
    )
