"""Reports on the temperature history: trends, outliers and coverage gaps.

A city has at most one reading per date, so per-city window partitions are bounded by the number
of dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators import climate
from landfall.operators.cleaning import TEMPERATURE_RULE
from landfall.sources.catalog import TEMPERATURES

CITY_KEY = ("city", "country")


def country_decade_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate land temperature by country and decade, with the decade-over-decade change.

    Readings are weighted equally, so check ``cities`` too: adding cities can also shift the mean.
    """
    readings_df = climate.city_readings(TEMPERATURES.read(spark, source_dir))
    decades_df = readings_df.groupBy(
        "country", F.expr("year(dt) - year(dt) % 10 AS decade")
    ).agg(
        F.count("*").alias("readings"),
        F.count_distinct("city").alias("cities"),
        F.avg("average_temperature").alias("average_temperature"),
        F.min("average_temperature").alias("coldest"),
        F.max("average_temperature").alias("warmest"),
    )
    prev_decade_window = (
        Window.partitionBy("country").orderBy("decade").rangeBetween(-10, -10)
    )
    change = F.col("average_temperature") - F.max("average_temperature").over(
        prev_decade_window
    )
    return decades_df.withColumn("decade_change", change)


def city_warming_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each city's warming rate from years with readings in every month.

    ``degrees_per_century`` is the least-squares slope over at least two complete years. Partial
    years are excluded because a missing winter would look like warming.
    """
    annual_df = (
        climate.city_readings(TEMPERATURES.read(spark, source_dir))
        .groupBy(*CITY_KEY, F.year("dt").alias("year"))
        .agg(climate.monthly_means().alias("months"))
        .withColumn("temperature", climate.annual_mean("months"))
        .where("temperature IS NOT NULL")
    )
    slope = F.try_divide(F.covar_pop("year", "temperature"), F.var_pop("year"))
    return (
        annual_df.groupBy(*CITY_KEY)
        .agg(
            F.count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (100 * slope).alias("degrees_per_century"),
        )
        .where("years >= 2")
    )


def city_temperature_outliers(
    spark: SparkSession, source_dir: str, limit: float = 5.0, min_readings: int = 3
) -> DataFrame:
    """Find readings more than ``limit`` degrees from the median for their city and calendar month.

    These outliers distort country means. The median is robust to them, but is only considered
    reliable for groups with at least ``min_readings`` values.
    """
    city_month_window = Window.partitionBy(*CITY_KEY, F.month("dt"))
    with_median_df = climate.city_readings(
        TEMPERATURES.read(spark, source_dir)
    ).withColumns(
        {
            "usual_temperature": F.median("average_temperature").over(
                city_month_window
            ),
            "readings": F.count("*").over(city_month_window),
        }
    )
    deviation = F.abs(F.col("average_temperature") - F.col("usual_temperature"))
    return with_median_df.where(
        (F.col("readings") >= min_readings) & (deviation > limit)
    )


def temperature_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ranges of consecutive months without a measurement within each city's history.

    Missing rows and missing temperatures both count as gaps. ``gap_start`` and ``gap_end`` are
    truncated to the first day of the month.
    """
    measured_df = TEMPERATURE_RULE.complete_rows(TEMPERATURES.read(spark, source_dir))
    months_df = (
        measured_df.select(*CITY_KEY, F.trunc("dt", "month").alias("month"))
        .dropna()
        .distinct()
    )
    next_measured_month = F.lead("month").over(
        Window.partitionBy(*CITY_KEY).orderBy("month")
    )
    return (
        months_df.withColumn("following", next_measured_month)
        .selectExpr(
            *CITY_KEY,
            "add_months(month, 1) AS gap_start",
            "add_months(following, -1) AS gap_end",
            "int(months_between(following, month)) - 1 AS months",
        )
        .where("months > 0")
    )


def approx_temperature_quartiles(
    spark: SparkSession, source_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the quartiles of each country's raw temperatures using mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    measured_df = TEMPERATURE_RULE.complete_rows(TEMPERATURES.read(spark, source_dir))
    quartiles = F.percentile_approx(
        "average_temperature", [0.25, 0.5, 0.75], int(1 / rank_error)
    )
    return measured_df.groupBy("country").agg(
        F.count("*").alias("n"),
        F.min("average_temperature").alias("minimum"),
        quartiles[0].alias("p25"),
        quartiles[1].alias("p50"),
        quartiles[2].alias("p75"),
        F.max("average_temperature").alias("maximum"),
    )
