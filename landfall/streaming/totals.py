"""Streaming jobs for running totals and open records.

All use built-in streaming aggregations, whose partial aggregation before the shuffle limits skew:
a hot key that makes up a third of a batch is shuffled as just one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import admitted_until, arrival_date, is_in_date_range
from landfall.operators import climate
from landfall.operators.cleaning import clean_arrivals
from landfall.operators.frames import count_by
from landfall.operators.lookup import Lookup
from landfall.settings import TRAVEL_MODES
from landfall.sources.catalog import ARRIVALS, COUNTRY_CODES, TEMPERATURES
from landfall.sources.storage import VersionedTable
from landfall.streaming.runner import (
    FILES_PER_BATCH,
    SMALL_STATE_SETTINGS,
    ChangeLog,
    large_state_settings,
    read_landing,
)


def stream_weekly_port_arrivals(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally count arrivals per port and week, with weeks starting on Monday.

    Weeks are never finalized: late rows count toward their arrival week, so past counts may rise.
    """
    arrivals_df = read_landing(spark, ARRIVALS, landing_dir, files_per_batch).where(
        is_in_date_range("arrdate")
    )
    mode_counts = [
        F.count_if(F.col("i94mode") == code).alias(f"by_{mode.lower()}")
        for code, mode in TRAVEL_MODES.items()
    ]
    weekly_df = arrivals_df.groupBy(
        F.trunc(arrival_date(), "week").alias("week_start"),
        F.col("i94port").alias("port"),
    ).agg(F.count("*").alias("arrivals"), *mode_counts)
    change_log = ChangeLog(f"{output_dir}/weekly_port_arrivals", ["week_start", "port"])
    return change_log.follow(weekly_df, SMALL_STATE_SETTINGS)


def stream_climate_arrivals(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    source_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally count arrivals per destination state and home-country climate band.

    The climate lookup is built once per run from the country codes and temperatures in
    ``source_dir``. Arrivals that were already counted are not reclassified.
    """
    country_means_df = climate.mean_temperature_by_country_code(
        COUNTRY_CODES.read(spark, source_dir), TEMPERATURES.read(spark, source_dir)
    )
    temperature_lookup = Lookup.of(
        country_means_df.selectExpr("country_code AS i94res", "average_temperature")
    )
    arrivals_df = clean_arrivals(
        read_landing(spark, ARRIVALS, landing_dir, files_per_batch)
    )
    counts_df = count_by(
        temperature_lookup.attach_to(arrivals_df, ["i94res"]),
        F.col("i94addr").alias("state_code"),
        climate.climate_band("average_temperature"),
    )
    change_log = ChangeLog(f"{output_dir}/climate_arrivals", ["state_code", "climate"])
    return change_log.follow(counts_df, SMALL_STATE_SETTINGS)


def stream_country_temperature(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each country's mean temperature from incoming readings.

    The state holds the minimum per city and date, so duplicates count once and a lower revision
    replaces the previous value however late it arrives. A sum and count are kept per country and
    year. Each batch recomputes them only for the affected years, then writes the means.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    """
    year = F.coalesce(F.year("dt"), F.lit(0)).alias("year")
    raw_df = read_landing(spark, TEMPERATURES, landing_dir, files_per_batch)
    deduped_df = climate.deduplicate_readings(raw_df).withColumn(
        "decade", (year / 10).cast("int")
    )
    key_cols = [*TEMPERATURES.key, "decade"]
    readings_log = ChangeLog(
        f"{output_dir}/readings", key_cols, partition_by=["decade"]
    )
    totals_log = ChangeLog(f"{output_dir}/yearly_temperatures", ["country", "year"])

    def aggregate_by_year(df: DataFrame) -> DataFrame:
        return df.groupBy("country", year).agg(
            F.count("*").alias("readings"),
            F.sum("average_temperature").alias("degrees"),
            F.max("dt").alias("latest_date"),
        )

    def compute_country_means() -> DataFrame:
        by_country = totals_log.current(
            spark, aggregate_by_year(deduped_df).schema
        ).groupBy("country")
        return by_country.agg(
            F.sum("readings").alias("readings"),
            (F.sum("degrees") / F.sum("readings")).alias("average_temperature"),
            F.max("latest_date").alias("latest_date"),
        )

    def refresh_totals(batch_id: int) -> None:
        years = (
            readings_log.changes(spark, deduped_df.schema, batch_id)
            .agg(F.collect_set(year))
            .first()[0]
        )
        is_affected = year.isin(years) & F.col("decade").isin([y // 10 for y in years])
        totals_log.add(
            aggregate_by_year(
                readings_log.current(spark, deduped_df.schema).where(is_affected)
            ),
            batch_id,
        )
        VersionedTable(spark, f"{output_dir}/country_temperatures").write(
            compute_country_means()
        )

    readings_log.follow(
        deduped_df, large_state_settings(spark, state_partitions), refresh_totals
    )
    return compute_country_means()


def stream_open_records(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track arrival records that do not yet have a departure date in any filing.

    Closed records stay in the state store because their earlier filings may arrive out of order.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    """
    filings_df = read_landing(spark, ARRIVALS, landing_dir, files_per_batch).where(
        "cicid IS NOT NULL"
    )
    records_df = filings_df.groupBy("cicid").agg(
        F.count("*").alias("filings"),
        F.min(arrival_date()).alias("arrival_date"),
        F.max(admitted_until()).alias("admitted_until"),
        F.count_if(is_in_date_range("depdate")).alias("departures"),
    )
    change_log = ChangeLog(f"{output_dir}/record_status", ["cicid"])
    current_df = change_log.follow(
        records_df, large_state_settings(spark, state_partitions)
    )
    return current_df.where("departures = 0").drop("departures")
