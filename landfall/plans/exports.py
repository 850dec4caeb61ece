"""Data exports for consumers outside the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.dates import arrival_date
from landfall.functions.missing import is_floating, nan_to_null
from landfall.functions.numbers import floor_to_long
from landfall.operators.cleaning import AIRPORT_RULE, WIDE_AIRPORT_KEY
from landfall.operators.dedupe import deduplicate_with_count
from landfall.operators.fact import FACT_RENAMES
from landfall.operators.lookup import Lookup
from landfall.operators.metrics import RowCountTracker
from landfall.operators.sampling import stratified_sample
from landfall.reports.inputs import (
    read_arrivals,
    read_country_temperatures,
    read_states,
)
from landfall.sources.catalog import AIRPORTS, ARRIVALS
from landfall.sources.storage import write_csv, write_table
from landfall.workspace import output_folder, run_concurrently


def arrivals_csv_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw arrivals to CSV with floats as integers, and return the data as read back.

    This is for tools that read neither SAS nor Parquet. Floats are rounded down, and become empty
    if they are NaN or overflow 64 bits. No rows are dropped and strings are unchanged.
    """
    raw_df = ARRIVALS.read(spark, source_dir)
    casts = {
        field.name: floor_to_long(field.name)
        for field in raw_df.schema
        if is_floating(field)
    }
    return write_csv(
        raw_df.withColumns(casts), f"{output_folder(spark, output_dir)}/arrivals_csv"
    )


def arrivals_sample(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible sample of ``fraction`` of each month's arrivals to CSV and return it.

    The sample is small enough to explore on a laptop. Its size is rounded up for each month, so
    even a month with a single row is represented.
    """
    raw_df = ARRIVALS.read(spark, source_dir)
    sample = stratified_sample(
        raw_df, ["i94yr", "i94mon"], fraction, seed, content=["cicid", "admnum"]
    )
    return write_csv(sample, f"{output_folder(spark, output_dir)}/arrivals_sample")


def arrivals_wide_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return arrivals denormalized with home-country temperature and state population.

    With one row per arrival, analysts can aggregate without joins that might duplicate rows. If a
    country code has several names, one with a temperature is preferred.
    """
    temperatures = read_country_temperatures(spark, source_dir)
    states = read_states(spark, source_dir)
    populations = states.selectExpr("state_code", "population AS state_population")
    lookup_tasks = [lambda: Lookup.of(temperatures), lambda: Lookup.of(populations)]
    country_lookup, state_lookup = run_concurrently(spark, lookup_tasks)

    arrivals = (
        read_arrivals(spark, source_dir)
        .withColumn("country_code", nan_to_null("i94res"))
        .select("cicid", "visatype", arrival_date(), "country_code", "i94addr")
        .withColumnsRenamed(FACT_RENAMES)
    )
    joined_df = state_lookup.attach_to(
        country_lookup.attach_to(arrivals, ["country_code"]), ["state_code"]
    )
    wide_df = joined_df.select(
        "immigrant_id",
        "visatype",
        "arrival_date",
        "country_code",
        "country_name",
        "average_temperature",
        "state_code",
        "state_population",
    )
    return write_table(wide_df, f"{output_folder(spark, output_dir)}/arrivals_wide")


def airports_dedupe_wide_key(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return airports deduplicated by codes, name and country, with a listing count.

    Unlike the air traffic dimension, this table preserves distinct airports that have no codes.
    """
    tracker = RowCountTracker(AIRPORTS.name)
    raw_df = tracker.count(AIRPORTS.read(spark, source_dir), "rows read")
    deduped_df = deduplicate_with_count(
        AIRPORT_RULE.complete_rows(raw_df), WIDE_AIRPORT_KEY, "listings"
    )
    path = f"{output_folder(spark, output_dir)}/distinct_airports"
    written_df = write_table(tracker.count(deduped_df, "unique"), path)
    tracker.report()
    return written_df
