"""Reports on arrivals by the climate of their residence country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import arrival_date, is_in_date_range
from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import correlation, has_variance
from landfall.operators import climate
from landfall.operators.frames import count_by, share_within
from landfall.reports.inputs import (
    read_arrivals,
    read_filings,
    read_country_temperatures,
)
from landfall.sources.catalog import ARRIVALS, COUNTRY_CODES, TEMPERATURES
from landfall.workspace import materialize


def _count_by_residence(arrivals: DataFrame, *extra_keys: str) -> DataFrame:
    return count_by(arrivals, nan_to_null("i94res").alias("country_code"), *extra_keys)


def arrivals_by_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arrivals and residence countries by climate band: cold, mild, warm or unknown.

    The mild band starts at a mean land temperature of 8 degrees Celsius, and warm at 16. Countries
    whose code or name matches no readings are classed as unknown, so the shares cover all arrivals.
    """
    counts = _count_by_residence(read_arrivals(spark, source_dir))
    return (
        counts.join(
            read_country_temperatures(spark, source_dir), "country_code", "left"
        )
        .groupBy(climate.climate_band("average_temperature"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.count("country_code").alias("countries"),
        )
        .withColumn("share", F.col("arrivals") / counts.agg(F.sum("arrivals")).scalar())
    )


def climate_arrival_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate residence country temperatures with arrival counts.

    Returns one row with the Pearson and Spearman correlations and the regression ``slope`` in
    arrivals per degree.
    """
    temps = read_country_temperatures(spark, source_dir).where(
        "average_temperature IS NOT NULL"
    )
    country_stats = _count_by_residence(read_filings(spark, source_dir)).join(
        temps, "country_code"
    )

    # Each window partition has at most one row per country code. Ties get their average rank.
    rank_window = Window.partitionBy("axis").orderBy("value")
    ranked = country_stats.selectExpr(
        "country_code",
        "stack(2, 'x', average_temperature, 'y', double(arrivals)) AS (axis, value)",
    ).withColumn(
        "rank", (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    )
    pivoted = (
        ranked.groupBy("country_code")
        .pivot("axis", ["x", "y"])
        .agg(F.max("value").alias("value"), F.max("rank").alias("rank"))
    )
    slope = F.try_divide(F.covar_pop("x_value", "y_value"), F.var_pop("x_value"))
    return pivoted.agg(
        F.count("*").alias("countries"),
        correlation("x_value", "y_value").alias("pearson"),
        F.when(has_variance("x_value"), correlation("x_rank", "y_rank")).alias(
            "spearman"
        ),
        F.when(has_variance("x_value"), slope).alias("slope"),
    )


def state_origin_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the mean residence country temperature of each state's arrivals to the overall mean.

    Arrivals counted in ``with_temperature`` are weighted equally. An ``origin_temperature`` above
    the overall mean indicates that the state's visitors come from warmer countries than average.
    """
    counts = _count_by_residence(read_filings(spark, source_dir), "i94addr")
    state_totals = materialize(
        counts.join(
            read_country_temperatures(spark, source_dir), "country_code", "left"
        )
        .groupBy(F.col("i94addr").alias("state_code"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.expr(
                "sum(if(average_temperature IS NULL, 0, arrivals)) AS with_temperature"
            ),
            F.expr("sum(average_temperature * arrivals) AS degrees"),
        )
    )
    overall_mean = state_totals.agg(
        F.try_divide(F.sum("degrees"), F.sum("with_temperature"))
    )
    return state_totals.where("state_code IS NOT NULL").select(
        "state_code",
        "arrivals",
        "with_temperature",
        F.try_divide("degrees", "with_temperature").alias("origin_temperature"),
        overall_mean.scalar().alias("overall_temperature"),
    )


def home_season_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arrivals per residence country and calendar month, with that month's mean temperature.

    This shows whether people travel during their local winter or summer. ``share`` is relative to
    the country's arrivals with a valid date, across all years.
    """
    raw = ARRIVALS.read(spark, source_dir)
    arrivals = raw.where(is_in_date_range("arrdate")).dropna(subset="i94res")
    counts = _count_by_residence(
        arrivals.withColumn("month", F.month(arrival_date())), "month"
    )

    normals = (
        climate.deduplicate_readings(TEMPERATURES.read(spark, source_dir))
        .groupBy(F.col("country").alias("country_name"))
        .agg(climate.monthly_means().alias("normals"))
    )
    normals_by_code = climate.map_to_country_codes(
        COUNTRY_CODES.read(spark, source_dir), normals
    )
    return counts.join(normals_by_code, "country_code", "left").select(
        "country_code",
        F.col("month").alias("arrival_month"),
        "arrivals",
        share_within("arrivals", "country_code").alias("share"),
        F.element_at("normals", F.col("month")).alias("home_temperature"),
    )
