"""Daily arrival forecasts for each port."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.functions.dates import arrival_date, is_in_date_range
from landfall.operators.frames import count_by, or_zero
from landfall.operators.series import fill_gaps
from landfall.reports.inputs import read_filings
from landfall.settings import REPORTING_YEAR
from landfall.workspace import materialize

# Half-lives, in days, of the exponential decay weights for weekly seasonality and for the level.
PATTERN_HALF_LIFE = 56
LEVEL_HALF_LIFE = 14

# Prior weight of the weekly seasonality pooled across all ports, as a pseudo-count of arrivals.
POOLED_PATTERN_WEIGHT = 2000.0


def fit_weekly_model(
    daily_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Fit a ``forecast`` per ``port`` and ``weekday`` from the daily counts in a date range.

    The forecast is a weekly level times the weekday's share of the week. Small ports have too few
    arrivals to separate seasonality and trend from noise, so both shrink towards pooled estimates:

    - The share is a weighted average of the port's share and the pooled share.
    - The level is the port's weekly baseline, scaled by the last week's trend across all ports.
      It is then adjusted towards the port's own last week by any residual beyond sampling noise.

    All days are used, with exponentially decaying weights and dampened outliers.
    """
    history = _dampen_outliers(
        fill_gaps(daily_df, ["port"], "arrival_date", start_date, end_date)
    )
    days_ago = F.datediff(F.lit(end_date), "arrival_date")
    pattern_weight, level_weight = (
        F.pow(0.5, days_ago / n) for n in (PATTERN_HALF_LIFE, LEVEL_HALF_LIFE)
    )
    weekday_stats = materialize(
        history.groupBy("port", F.dayofweek("arrival_date").alias("weekday")).agg(
            F.sum(pattern_weight * F.col("arrivals")).alias("arrivals"),
            (F.sum(level_weight * F.col("arrivals")) / F.sum(level_weight)).alias(
                "usual"
            ),
            F.sum(F.when(days_ago < 7, F.col("arrivals"))).alias("latest"),
        )
    )
    weekday_sums = [
        F.sum(F.when(F.col("weekday") == day, F.col("arrivals"))) for day in range(1, 8)
    ]
    shares = F.array(
        *[F.try_divide(arrivals, F.sum("arrivals")) for arrivals in weekday_sums]
    )
    trend = F.try_divide(F.sum("latest"), F.sum("usual"))
    pooled_stats = weekday_stats.agg(
        F.struct(shares.alias("shares"), trend.alias("trend"))
    )

    port_window = Window.partitionBy("port")
    totals = weekday_stats.withColumn("pooled", pooled_stats.scalar()).withColumns(
        {
            "port_arrivals": F.sum("arrivals").over(port_window),
            "expected": F.sum("usual").over(port_window) * F.col("pooled.trend"),
            "last_week": F.sum("latest").over(port_window),
        }
    )
    prior_count = POOLED_PATTERN_WEIGHT * F.element_at(
        "pooled.shares", F.col("weekday")
    )
    share = (F.col("arrivals") + prior_count) / (
        F.col("port_arrivals") + POOLED_PATTERN_WEIGHT
    )
    # Counts are roughly Poisson (variance equals mean); soft-threshold at two standard errors.
    residual = F.col("last_week") - F.col("expected")
    adjustment = F.greatest(
        F.abs(residual) - 2 * F.sqrt(F.col("expected") + 1), F.lit(0.0)
    )
    level = F.col("expected") + F.signum(residual) * adjustment
    return totals.select(
        "port", "weekday", F.coalesce(level * share, F.lit(0.0)).alias("forecast")
    )


def _dampen_outliers(history: DataFrame) -> DataFrame:
    """Shrink spikes towards a daily baseline so they don't repeat in every forecast week.

    The baseline is the higher of two rolling medians: one over adjacent days and one over the same
    weekday in adjacent weeks. Any excess is smoothly down-weighted once it goes beyond sampling
    noise and normal variation.
    """

    def rolling_median(window: WindowSpec, radius: int) -> Column:
        rolling_window = window.orderBy("arrival_date").rowsBetween(-radius, radius)
        values = F.collect_list("arrivals").over(rolling_window)
        return F.get(F.sort_array(values), F.shiftright(F.size(values), 1))

    port_window = Window.partitionBy("port")
    weekday_window = Window.partitionBy("port", F.dayofweek("arrival_date"))
    baseline_df = history.withColumn(
        "normal",
        F.greatest(rolling_median(port_window, 3), rolling_median(weekday_window, 2)),
    )
    excess = F.greatest(F.col("arrivals") - F.col("normal"), F.lit(0))
    weight = 1 / (
        1 + F.pow(excess / (4 * F.sqrt(F.col("normal") + 1) + F.col("normal") / 2), 4)
    )
    return baseline_df.withColumn("arrivals", F.col("arrivals") - (1 - weight) * excess)


def daily_arrivals_forecast(
    spark: SparkSession,
    source_dir: str,
    last_training_day: date = date(REPORTING_YEAR, 12, 3),
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast each port's daily arrivals after ``last_training_day``, alongside the actuals.

    Every port with arrivals in that year up to that day gets a forecast. Later data never leaks
    into training.
    """
    year_start = last_training_day.replace(month=1, day=1)
    start_date = min(year_start, last_training_day - timedelta(days=6))
    horizon = last_training_day + timedelta(days=1), last_training_day + timedelta(
        days=days_ahead
    )
    raw_df = read_filings(spark, source_dir)
    arrivals = raw_df.where(is_in_date_range("arrdate", start_date, horizon[1])).where(
        "i94port IS NOT NULL"
    )
    daily_df = materialize(
        count_by(arrivals, F.col("i94port").alias("port"), arrival_date())
    )

    is_training = F.col("arrival_date") <= last_training_day
    forecasts = (
        fit_weekly_model(daily_df.where(is_training), start_date, last_training_day)
        .withColumn("arrival_date", F.explode(F.sequence(*map(F.lit, horizon))))
        .where("dayofweek(arrival_date) = weekday")
    )
    return forecasts.join(
        daily_df.where(~is_training), ["port", "arrival_date"], "left"
    ).select(
        "port",
        F.col("arrival_date").alias("forecast_date"),
        or_zero("arrivals").alias("actual"),
        "forecast",
    )
