"""Reports on visitors' countries of origin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import arrival_date, is_in_date_range, year_bounds
from landfall.operators import climate
from landfall.operators.frames import count_by, share_within
from landfall.operators.series import fill_gaps
from landfall.settings import REPORTING_YEAR
from landfall.sources.catalog import ARRIVALS, COUNTRY_CODES


def _read_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return climate.deduplicate_country_names(
        climate.country_names(COUNTRY_CODES.read(spark, source_dir))
    )


def top_origins_per_state(
    spark: SparkSession, source_dir: str, top: int = 5
) -> DataFrame:
    """Return each state's top residence countries by arrivals, breaking ties by lowest code.

    ``share`` is relative to all of the state's visitors with a known residence, not just the top N.
    """
    raw_df = ARRIVALS.read(spark, source_dir)
    state_country_df = raw_df.selectExpr(
        "i94addr AS state_code", "i94res AS country_code"
    ).dropna()
    rank_window = Window.partitionBy("state_code").orderBy(
        F.desc("arrivals"), "country_code"
    )
    return (
        count_by(state_country_df, "state_code", "country_code")
        .withColumn("share", share_within("arrivals", "state_code"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top)
        .join(_read_country_names(spark, source_dir), "country_code", "left")
        .select(
            "state_code",
            "position",
            "country_code",
            "country_name",
            "arrivals",
            "share",
        )
    )


def country_monthly_growth(
    spark: SparkSession, source_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute monthly arrivals, growth and year-to-date totals per residence country.

    Months without arrivals are zero-filled. ``growth`` is the relative month-over-month change,
    and is null in January and after a month with no arrivals.
    """
    arrivals_df = ARRIVALS.read(spark, source_dir).where(
        is_in_date_range("arrdate", *year_bounds(year))
    )
    counts_df = count_by(
        arrivals_df.dropna(subset="i94res"),
        F.col("i94res").alias("country_code"),
        F.month(arrival_date()).alias("arrival_month"),
    )
    country_window = Window.partitionBy("country_code").orderBy("arrival_month")
    prev_arrivals = F.lag("arrivals").over(country_window)
    return fill_gaps(counts_df, ["country_code"], "arrival_month", 1, 12).withColumns(
        {
            "growth": F.try_divide(F.col("arrivals") - prev_arrivals, prev_arrivals),
            "year_to_date": F.sum("arrivals").over(country_window),
        }
    )


def birth_residence_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arrivals by birth country and residence country where the two differ.

    ``share`` is relative to all arrivals born in that country, including those who still live there.
    """
    raw_df = ARRIVALS.read(spark, source_dir)
    country_pairs_df = raw_df.selectExpr(
        "i94cit AS birth_code", "i94res AS residence_code"
    ).dropna()
    names_df = _read_country_names(spark, source_dir)
    return (
        count_by(country_pairs_df, "birth_code", "residence_code")
        .withColumn("share", share_within("arrivals", "birth_code"))
        .where("birth_code != residence_code")
        .join(names_df.toDF("birth_code", "birth_name"), "birth_code", "left")
        .join(
            names_df.toDF("residence_code", "residence_name"), "residence_code", "left"
        )
        .select(
            "birth_code",
            "residence_code",
            "birth_name",
            "residence_name",
            "arrivals",
            "share",
        )
    )
