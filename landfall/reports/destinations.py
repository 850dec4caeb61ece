"""Reports on arrivals and the demographics of their destination states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import arrival_date
from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import correlation
from landfall.operators import population
from landfall.operators.cleaning import DEMOGRAPHICS_RULE
from landfall.operators.frames import count_by, or_zero, share_within
from landfall.reports.inputs import (
    read_arrivals,
    read_country_temperatures,
    read_states,
)
from landfall.sources.catalog import ARRIVALS, DEMOGRAPHICS

# State-level features to correlate with arrival counts.
STATE_FEATURES = {
    "population": "double(population)",
    "foreign_born_share": "foreign_born / population",
    "veteran_share": "veterans / population",
    "household_size": "household_size",
}


def _count_by_state(arrivals: DataFrame) -> DataFrame:
    return count_by(arrivals, F.col("i94addr").alias("state_code"))


def arrivals_by_state_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join arrival counts to state demographics without double-counting arrivals or cities.

    Totals cover only the cities in the source, not the whole state, and ``mean_age`` is the
    population-weighted mean of their median ages. Unknown states are kept, so the counts sum to
    total arrivals.
    """
    arrivals = _count_by_state(read_arrivals(spark, source_dir))
    return arrivals.join(read_states(spark, source_dir), "state_code", "left").select(
        "state_code",
        "arrivals",
        or_zero("cities"),
        "population",
        "foreign_born",
        "veterans",
        "mean_age",
        F.try_divide(F.col("arrivals") * 1000.0, "population").alias(
            "arrivals_per_1000"
        ),
    )


def state_arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arrivals by month, state and visa category, with mean residence country temperature.

    ``home_temperature`` is averaged over the arrivals whose country has temperature data.
    ``arrivals_per_1000`` is based on the population of the state's cities in the source.
    """
    keys = ["arrival_month", "state_code", "i94visa"]
    counts = count_by(
        read_arrivals(spark, source_dir),
        F.trunc(arrival_date(), "month").alias("arrival_month"),
        F.col("i94addr").alias("state_code"),
        nan_to_null("i94visa"),
        nan_to_null("i94res").alias("country_code"),
    )
    weight = F.when(F.col("average_temperature").isNotNull(), F.col("arrivals"))
    weighted_mean = F.try_divide(
        F.sum(F.col("average_temperature") * weight), F.sum(weight)
    )
    return (
        counts.join(
            read_country_temperatures(spark, source_dir), "country_code", "left"
        )
        .groupBy(*keys)
        .agg(
            F.sum("arrivals").alias("arrivals"), weighted_mean.alias("home_temperature")
        )
        .join(read_states(spark, source_dir), "state_code", "left")
        .selectExpr(
            "left(string(arrival_month), 7) AS arrival_month",
            *keys[1:],
            "arrivals",
            "home_temperature",
            "try_divide(arrivals * 1000D, population) AS arrivals_per_1000",
        )
    )


def state_race_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate city populations by state and race, and join each state's arrival count.

    Race categories overlap, so ``share`` is relative to their sum rather than to the population.
    """
    demographics = DEMOGRAPHICS_RULE.complete_rows(DEMOGRAPHICS.read(spark, source_dir))
    race_totals = (
        demographics.dropna(subset=[*population.CITY_KEY, "race", "count"])
        .groupBy(*population.CITY_KEY, "race")
        .agg(F.max("count").alias("people"))
        .groupBy("state_code", "race")
        .agg(F.count("*").alias("cities"), F.sum("people").alias("people"))
    )
    arrivals = _count_by_state(ARRIVALS.read(spark, source_dir))
    return race_totals.join(arrivals, "state_code", "left").select(
        *race_totals.columns,
        share_within("people", "state_code").alias("share"),
        or_zero("arrivals").alias("state_arrivals"),
    )


def demographic_arrival_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate four demographic features with arrival counts across populated states."""
    cities = population.cities(DEMOGRAPHICS.read(spark, source_dir)).where(
        "population > 0"
    )
    state_stats = (
        population.aggregate_by_state(cities)
        .join(_count_by_state(ARRIVALS.read(spark, source_dir)), "state_code", "left")
        .withColumn("arrivals", or_zero("arrivals"))
    )
    correlations = [
        F.struct(
            F.lit(feature_name).alias("measure"),
            F.count("*").alias("states"),
            correlation(F.expr(feature_expr), "arrivals").alias("pearson"),
        )
        for feature_name, feature_expr in STATE_FEATURES.items()
    ]
    return state_stats.agg(F.array(*correlations).alias("measures")).select(
        F.inline("measures")
    )
