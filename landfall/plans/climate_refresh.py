"""Refresh the country dimension of an existing star schema from a temperature delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators.frames import null_safe_join, or_zero
from landfall.plans.layout import COUNTRY, temperature_history
from landfall.plans.merges import (
    prepare_temperature_history,
    temperature_delivery_merge,
)
from landfall.plans.star import StarLoad
from landfall.sources import files
from landfall.sources.catalog import TEMPERATURES
from landfall.workspace import materialize, output_folder

# Smaller differences are floating-point error caused by summation order, not real changes.
_ROUNDING_TOLERANCE = 1e-10


def refresh_countries(
    spark: SparkSession, star_dir: str, merged_df: DataFrame
) -> DataFrame:
    """Update each country's mean temperature from ``merged_df``; return before and after values.

    The means are compared with the stored ones rather than derived from the merge's changes, so a
    run interrupted after its merge is completed by the next run.
    """
    key = ["country_code", "country_name"]
    country_stats = merged_df.groupBy(F.col("country").alias("country_name")).agg(
        F.count_if(F.col("action") != "inserted").alias("readings_before"),
        F.count("*").alias("readings_after"),
        F.avg("average_temperature").alias("mean"),
    )
    countries = COUNTRY.read(spark, star_dir).toDF(*key, "temperature_before")
    comparison = materialize(countries.join(country_stats, "country_name", "left"))
    old_mean = F.col("temperature_before")
    new_mean = F.col("mean")
    mean = F.when(F.abs(new_mean - old_mean) < _ROUNDING_TOLERANCE, old_mean).otherwise(
        new_mean
    )
    updated = COUNTRY.store(
        comparison.select(*key, mean.alias("average_temperature")), star_dir
    )
    return null_safe_join(comparison, updated, key).select(
        *key,
        or_zero("readings_before"),
        or_zero("readings_after"),
        "temperature_before",
        F.col("average_temperature").alias("temperature_after"),
    )


def country_climate_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered temperatures into the history table and update the country means.

    Returns each country's reading count and mean before and after. The refresh is idempotent,
    reads no arrivals and modifies no other tables. If the history or the country dimension is
    missing, however, it is first initialized from the raw sources.
    """
    loader = StarLoad(spark, source_dir, output_folder(spark, output_dir))
    history = temperature_history(spark, loader.output_dir)
    if history.read(schemas.READINGS) is None:
        readings = prepare_temperature_history(
            loader.read(TEMPERATURES), source_dir, history
        )
        history.write(readings, is_arranged=True)
    if not files.list_names(spark, COUNTRY.path(loader.output_dir)):
        loader.extend_country(loader.residences())
    merged_df = temperature_delivery_merge(spark, source_dir, loader.output_dir)
    return refresh_countries(spark, loader.output_dir, merged_df)
