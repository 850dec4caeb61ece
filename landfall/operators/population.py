"""Aggregate city demographics to state level.

The source has one row per city and race, with the city-level metrics repeated in each. Joining
arrivals directly to it would duplicate them, and summing it would overcount the population.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.missing import nan_to_null
from landfall.operators.cleaning import DEMOGRAPHICS_RULE

CITY_KEY = ("city", "state_code")


def cities(demographics: DataFrame) -> DataFrame:
    """Return one row per non-null city and state, with each metric's maximum over complete rows."""
    valid_df = DEMOGRAPHICS_RULE.complete_rows(demographics).dropna(subset=CITY_KEY)
    return valid_df.groupBy(*CITY_KEY).agg(
        F.max("total_population").alias("population"),
        F.max("foreign_born").alias("foreign_born"),
        F.max("number_of_veterans").alias("veterans"),
        F.max(nan_to_null("median_age")).alias("median_age"),
        F.max("average_household_size").alias("household_size"),
    )


def aggregate_by_state(cities_df: DataFrame) -> DataFrame:
    """Aggregate ``cities`` output into sums and population-weighted means per ``state_code``."""
    return cities_df.groupBy("state_code").agg(
        F.count("*").alias("cities"),
        F.sum("population").alias("population"),
        F.sum("foreign_born").alias("foreign_born"),
        F.sum("veterans").alias("veterans"),
        _population_weighted_mean("median_age").alias("mean_age"),
        _population_weighted_mean("household_size").alias("household_size"),
    )


def _population_weighted_mean(column: str) -> Column:
    weight = F.when(F.col(column).isNotNull(), F.col("population"))
    return F.try_divide(F.sum(F.col(column) * weight), F.sum(weight))
