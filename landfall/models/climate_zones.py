"""Cluster cities into climate zones by their seasonal temperature profiles."""

import json
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import climate
from landfall.operators.quantiles import ValueRange, values_at_ranks
from landfall.sources.catalog import TEMPERATURES
from landfall.workspace import materialize

MONTHS = range(12)

# Round means to this many decimals so floating-point summation order can't change zone assignments.
_DECIMALS = 9

Centroids = dict[int, list[float]]


def seasonal_profiles(temperatures: DataFrame) -> DataFrame:
    """Return the monthly means (``profile``) and annual mean of cities with data for all months."""
    return (
        climate.city_readings(temperatures)
        .groupBy("city", "country")
        .agg(F.transform(climate.monthly_means(), _round_mean).alias("profile"))
        .withColumn("annual_mean", climate.annual_mean("profile"))
        .where("annual_mean IS NOT NULL")
    )


def cluster_profiles(
    profiles: DataFrame, zones: int, tolerance: float = 0.01
) -> DataFrame:
    """Run k-means, adding ``zone`` (1 is the coldest) and the ``distance`` to its centroid.

    Clusters are initialized from quantiles of the annual mean, so no random seed is needed and the
    result is independent of partitioning. Each iteration is one aggregation returning a row per
    zone. There is no iteration limit: it converges when at most a ``tolerance`` fraction of cities
    would be reassigned. Raises ``RuntimeError`` if rounding causes a cycle.
    """
    profiles = materialize(profiles)
    zone = _initial_zone(profiles, zones)
    centroids, num_cities, _ = _compute_centroids(profiles, zone, zone)
    if not num_cities:
        return profiles.withColumns({"zone": F.lit(1), "distance": F.lit(0.0)})

    history: list[tuple[Centroids, Centroids]] = []
    for iteration in count():
        seeds = _reseed_empty_clusters(profiles, centroids, zones)
        next_zone = _nearest_centroid(seeds)
        next_centroids, _, num_reassigned = _compute_centroids(
            profiles, next_zone, zone
        )
        if (
            iteration
            and num_reassigned <= tolerance * num_cities
            and len(seeds) == len(centroids)
        ):
            break
        if (centroids, next_centroids) in history[1:]:
            raise RuntimeError(
                f"The zones don't settle: step {iteration} repeats an earlier one"
            )
        history.append((centroids, next_centroids))
        zone, centroids = next_zone, next_centroids

    sorted_labels = sorted(
        centroids, key=lambda label: (sum(centroids[label]), centroids[label])
    )
    squared_distances = _squared_distances(
        [centroids[label] for label in sorted_labels]
    )
    clustered_df = profiles.withColumn(
        "zone", F.array_position(F.lit(sorted_labels), zone).cast("int")
    )
    return clustered_df.withColumn(
        "distance", F.sqrt(F.element_at(squared_distances, F.col("zone")))
    )


def _round_mean(mean: Column) -> Column:
    return F.round(mean, _DECIMALS)


def _initial_zone(profiles: DataFrame, zones: int) -> Column:
    """Assign each city to one of ``zones`` quantile buckets by annual mean."""
    num_cities, min_temp, max_temp = profiles.selectExpr(
        "count(*)", "min(annual_mean)", "max(annual_mean)"
    ).first()
    ranks = sorted({num_cities * bucket // zones for bucket in range(1, zones)})
    ranks_by_range = (
        {ValueRange("annual_mean", min_temp, max_temp): ranks}
        if num_cities and ranks
        else {}
    )
    thresholds = values_at_ranks(profiles, ranks_by_range).values()
    return sum(
        ((F.col("annual_mean") >= threshold).cast("int") for threshold in thresholds),
        F.lit(0),
    )


def _compute_centroids(
    profiles: DataFrame, zone: Column, prev_zone: Column
) -> tuple[Centroids, int, int]:
    """Return each zone's centroid, the total city count and the number of reassigned cities."""
    means_sql = ", ".join(
        f"round(avg(profile[{month}]), {_DECIMALS})" for month in MONTHS
    )
    rows = (
        profiles.select("profile", zone.alias("zone"), prev_zone.alias("before"))
        .groupBy("zone")
        .agg(
            F.expr(f"array({means_sql}) AS centre"),
            F.expr("count(*) AS cities"),
            F.expr("count_if(zone != before) AS moved"),
        )
        .collect()
    )
    centroids = {row.zone: row.centre for row in rows}
    return centroids, sum(row.cities for row in rows), sum(row.moved for row in rows)


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, zones: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid.

    Stops early if every profile already coincides with a centroid.
    """
    centroids = dict(centroids)
    for label in sorted(set(range(zones)) - set(centroids)):
        nearest_distance = F.array_min(_squared_distances(centroids.values()))
        max_distance, profile = profiles.agg(
            F.max(F.struct(nearest_distance, "profile"))
        ).first()[0]
        if not max_distance > 0:
            break
        centroids[label] = profile
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    squared_distances = _squared_distances(centroids.values()).alias("gap")
    return F.array_min(
        F.arrays_zip(squared_distances, F.lit(list(centroids)).alias("label"))
    )["label"]


def _squared_distances(centroids: Iterable[list[float]]) -> Column:
    """Return an array of squared Euclidean distances from ``profile`` to each centroid.

    Centroids are passed as a single literal, so every iteration has the same small query plan and
    reuses its generated code.
    """

    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with("profile", centroid, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    centroids_literal = F.from_json(
        F.lit(json.dumps(list(centroids))), "array<array<double>>"
    )
    return F.transform(centroids_literal, squared_distance)


def city_climate_clusters(
    spark: SparkSession, source_dir: str, zones: int = 5
) -> DataFrame:
    """Cluster cities into climate zones by their twelve monthly mean temperatures.

    Unlike bucketing by mean temperature, this separates stable climates from strongly seasonal ones.
    Zones are numbered from coldest to warmest, and ``distance`` measures how atypical a city is for
    its zone.
    """
    profiles = seasonal_profiles(TEMPERATURES.read(spark, source_dir))
    return cluster_profiles(profiles, zones).drop("profile")
