"""Reports on visitor demographics, length of stay and repeat entries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import dates
from landfall.functions.missing import nan_to_null
from landfall.operators.frames import count_by, share_within
from landfall.operators.quantiles import weighted_percentile, with_cumulative_weight
from landfall.operators.series import fill_gaps
from landfall.reports.inputs import read_arrivals, read_filings
from landfall.settings import REPORTING_YEAR

MAX_PLAUSIBLE_AGE = 120


def arrival_dates_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each arrival's numeric and string dates and derive durations.

    ``stay_days`` counts days from arrival to departure, and ``allowed_days`` from arrival to the
    end of the admission. Unparseable dates become null; no rows are dropped because of them.
    """
    decoded_df = read_arrivals(spark, source_dir).select(
        "cicid",
        dates.arrival_date(),
        dates.departure_date(),
        dates.filing_date(),
        dates.admitted_until(),
    )
    return decoded_df.withColumns(
        {
            "stay_days": F.datediff("departure_date", "arrival_date"),
            "allowed_days": F.datediff("admitted_until", "arrival_date"),
        }
    )


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize length of stay by admission class, with the exact median and 90th percentile.

    Percentiles use a histogram of whole days, whose size doesn't grow with the number of visitors.
    """
    dated_df = read_filings(spark, source_dir).where(dates.is_in_date_range("arrdate"))
    stay_counts_df = count_by(dated_df, "visatype", dates.stay_days(), name="n")
    histogram_df = stay_counts_df.withColumn(
        "stays", F.expr("if(stay_days >= 0, n, 0)")
    )
    return (
        with_cumulative_weight(histogram_df, ["visatype"], "stay_days", "stays")
        .groupBy("visatype")
        .agg(
            F.sum("stays").alias("stays"),
            F.expr("sum(if(stay_days IS NULL, n, 0)) AS no_departure"),
            F.expr("sum(if(stay_days < 0, n, 0)) AS reversed"),
            F.expr("try_divide(sum(stay_days * stays), sum(stays)) AS mean_days"),
            weighted_percentile("stay_days", 50).alias("median_days"),
            weighted_percentile("stay_days", 90).alias("p90_days"),
        )
    )


def overstay_rates(
    spark: SparkSession, source_dir: str, as_of: date = date(REPORTING_YEAR, 12, 31)
) -> DataFrame:
    """Compute the share of visitors due to leave by ``as_of`` who left late or have no departure.

    Rates are per residence country and visa category, excluding open-ended admissions. They are
    upper bounds, since some departures may not have been recorded.
    """
    visits_df = read_filings(spark, source_dir).select(
        nan_to_null("i94res").alias("country_code"),
        nan_to_null("i94visa"),
        dates.departure_date(),
        dates.admitted_until(),
    )
    return (
        visits_df.where(F.col("admitted_until") <= as_of)
        .groupBy("country_code", "i94visa")
        .agg(
            F.count("*").alias("due"),
            F.expr("count_if(departure_date > admitted_until) AS left_late"),
            F.expr("count_if(departure_date IS NULL) AS no_departure"),
        )
        .withColumn("overstay_rate", F.expr("(left_late + no_departure) / due"))
    )


def visitors_present_daily(
    spark: SparkSession, source_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count visitors present per state and day; ``unclosed`` counts those without a departure.

    To avoid exploding stays into one row per day, each stay emits +1 on arrival and -1 the day
    after departure, and a running sum of these deltas gives the daily counts. Deltas before the
    year are clamped to its first day, and those after it to the first day of the next year.
    """
    start_date, end_date = dates.year_bounds(year)
    stays_df = (
        read_filings(spark, source_dir)
        .where(F.col("i94addr").isNotNull() & dates.is_in_date_range("arrdate"))
        .select(
            F.col("i94addr").alias("state_code"),
            dates.arrival_date(),
            dates.departure_date(),
        )
        .where("departure_date IS NULL OR departure_date >= arrival_date")
        .withColumn("closed", F.expr("int(departure_date IS NOT NULL)"))
    )
    deltas_df = stays_df.selectExpr(
        "state_code",
        "stack(2, arrival_date, closed, 1 - closed, date_add(departure_date, 1), -closed, 0)"
        " AS (day, present, unclosed)",
    )
    clamped_date = F.least(
        F.greatest("day", F.lit(start_date)), F.lit(end_date + timedelta(days=1))
    )
    daily_df = deltas_df.groupBy("state_code", clamped_date.alias("stay_date")).agg(
        F.sum("present").alias("present"), F.sum("unclosed").alias("unclosed")
    )
    cumulative_window = Window.partitionBy("state_code").orderBy("stay_date")
    return fill_gaps(
        daily_df, ["state_code"], "stay_date", start_date, end_date
    ).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("present", "unclosed")}
    )


def visitor_age_gender_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count visitors per visa category by ten-year age bucket and gender.

    Implausible ages are grouped under a null ``age_from``. Shares sum to 1 within each category.
    """
    arrivals_df = read_arrivals(spark, source_dir)
    age = F.when(
        F.col("i94bir").between(0, MAX_PLAUSIBLE_AGE), F.floor("i94bir").cast("int")
    )
    age_bucket = (age - age % 10).alias("age_from")
    counts_df = count_by(arrivals_df, nan_to_null("i94visa"), age_bucket, "gender")
    return counts_df.withColumn("share", share_within("arrivals", "i94visa"))


def repeat_entry_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find admission numbers with multiple entry dates and compute the gaps between entries.

    Map-side aggregation reduces each admission number to sets of dates and ports before the single
    shuffle. The sets are bounded by the number of distinct dates and ports, even for skewed keys.
    """
    filings_df = read_filings(spark, source_dir)
    repeat_entries_df = (
        filings_df.where((F.col("admnum") > 0) & dates.is_in_date_range("arrdate"))
        .groupBy("admnum")
        .agg(
            F.sort_array(F.collect_set(dates.arrival_date())).alias("days"),
            F.size(F.collect_set("i94port")).cast("bigint").alias("ports"),
        )
        .where("size(days) >= 2")
    )
    gaps = F.transform(
        "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
    )
    return repeat_entries_df.withColumn("gaps", gaps).select(
        "admnum",
        F.size("days").cast("bigint").alias("entries"),
        F.array_min("days").alias("first_entry"),
        F.array_max("days").alias("last_entry"),
        F.array_min("gaps").alias("shortest_gap"),
        F.array_max("gaps").alias("longest_gap"),
        "ports",
    )
