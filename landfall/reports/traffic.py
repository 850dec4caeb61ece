"""Reports on arrival traffic by date, port and airline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import arrival_date, is_in_date_range, year_bounds
from landfall.operators.frames import count_by, share_within
from landfall.operators.series import fill_gaps
from landfall.reports.inputs import read_arrivals, read_filings
from landfall.settings import BY_AIR, REPORTING_YEAR


def arrivals_by_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arrivals by year, month and weekday, grouping undated arrivals under null keys.

    Each weekday occurs four or five times a month, so compare ``arrivals_per_day`` rather than
    the totals.
    """
    daily_df = count_by(read_arrivals(spark, source_dir), arrival_date())
    return (
        daily_df.groupBy(
            F.year("arrival_date").alias("arrival_year"),
            F.month("arrival_date").alias("arrival_month"),
            F.dayofweek("arrival_date").alias("arrival_weekday"),
        )
        .agg(F.sum("arrivals").alias("arrivals"), F.count("arrival_date").alias("days"))
        .withColumn("arrivals_per_day", F.try_divide("arrivals", "days"))
    )


def port_daily_traffic(
    spark: SparkSession, source_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build a gap-filled daily series per port with a 7-day rolling mean and a surge ratio.

    ``surge_ratio`` is the day's arrivals divided by the mean of the preceding 28 days.
    """
    start_date, end_date = year_bounds(year)
    filings_df = read_filings(spark, source_dir)
    arrivals_df = filings_df.where(
        is_in_date_range("arrdate", start_date, end_date)
    ).where("i94port IS NOT NULL")
    counts_df = count_by(arrivals_df, F.col("i94port").alias("port"), arrival_date())

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        port_window = Window.partitionBy("port").orderBy("arrival_date")
        mean = F.avg("arrivals").over(port_window.rowsBetween(start_offset, end_offset))
        return F.when(F.dayofyear("arrival_date") > -start_offset, mean)

    return fill_gaps(
        counts_df, ["port"], "arrival_date", start_date, end_date
    ).withColumns(
        {
            "mean_7_days": rolling_mean(-6, 0),
            "surge_ratio": F.try_divide("arrivals", rolling_mean(-28, -1)),
        }
    )


def airline_port_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each airline's flight count, share of air arrivals and rank per port.

    A flight is identified by its date and flight number, ignoring leading zeros.
    """
    air_arrivals_df = read_filings(spark, source_dir).where(F.col("i94mode") == BY_AIR)
    per_flight_df = count_by(
        air_arrivals_df.where("i94port IS NOT NULL AND airline IS NOT NULL"),
        F.col("i94port").alias("port"),
        "airline",
        arrival_date(),
        F.ltrim("fltno", F.lit("0")).alias("flight"),
    )
    per_airline_df = per_flight_df.groupBy("port", "airline").agg(
        F.sum("arrivals").alias("arrivals"),
        F.expr("count_if(arrival_date IS NOT NULL AND flight IS NOT NULL) AS flights"),
    )
    rank_window = Window.partitionBy("port").orderBy(F.desc("arrivals"))
    return per_airline_df.withColumns(
        {
            "share": share_within("arrivals", "port"),
            "port_rank": F.rank().over(rank_window),
        }
    )


def frequent_routes(
    spark: SparkSession, source_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find (residence country, port, state) routes with at least ``min_share`` of arrivals.

    Counts are exact. Route cardinality is bounded by three code lists, so it levels off as
    arrivals grow, and the total reuses the same shuffle as the counts.
    """
    filings_df = read_filings(spark, source_dir)
    routes_df = filings_df.selectExpr(
        "i94res AS country_code", "i94port AS port", "i94addr AS state_code"
    )
    counts_df = count_by(routes_df.dropna(), *routes_df.columns)
    return counts_df.where(
        F.col("arrivals") / counts_df.agg(F.sum("arrivals")).scalar() >= min_share
    )
