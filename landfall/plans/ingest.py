"""Ingestion jobs for delivered CSV and JSON files and the monthly SAS files.

Deduplication keeps the first row for each key, ordered by file name and line number.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import dimensions, population
from landfall.operators.cleaning import (
    AIRPORT_RULE,
    DEMOGRAPHICS_RULE,
    TEMPERATURE_RULE,
)
from landfall.operators.metrics import RowCountTracker, ObservedMetrics
from landfall.plans.layout import AIR_TRAFFIC, US_DEMOGRAPHICS, US_STATES
from landfall.sources.catalog import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    TEMPERATURES,
    Source,
)
from landfall.sources.deliveries import LINE_ORDER, filter_accepted
from landfall.sources.sas import read_sas
from landfall.sources.storage import write_table, write_with_quarantine
from landfall.workspace import output_folder

log = logging.getLogger(__name__)


def read_valid_rows(
    spark: SparkSession, source_dir: str, source: Source, tracker: RowCountTracker
) -> DataFrame:
    """Return a delivery's successfully parsed rows, tracking the read and accepted counts."""
    parsed_df = tracker.count(
        source.decode(source.read_delivery(spark, source_dir)), "lines read"
    )
    return tracker.count(filter_accepted(parsed_df), "accepted")


def demographics_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean delivered city demographics, then write and return the demographics dimension.

    Keeps the first row per city and race that has all five required values. Also rebuilds the
    states table if the star schema has one.
    """
    tracker = RowCountTracker(DEMOGRAPHICS.delivery)
    valid_df = read_valid_rows(spark, source_dir, DEMOGRAPHICS, tracker)
    dimension_df = dimensions.build_demographics_dimension(
        DEMOGRAPHICS_RULE.apply(valid_df, LINE_ORDER, tracker)
    )
    stored_df = US_DEMOGRAPHICS.store_checked(dimension_df, output_dir, strict)
    tracker.report()
    if output_dir and US_STATES.exists(spark, output_dir):
        US_STATES.store(
            population.aggregate_by_state(population.cities(valid_df)), output_dir
        )
    return stored_df


def air_traffic_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate delivered airports, then write and return the air traffic dimension.

    Rows with the same GPS code and local code are duplicates, even when both codes are null.
    """
    tracker = RowCountTracker(AIRPORTS.delivery)
    valid_df = read_valid_rows(spark, source_dir, AIRPORTS, tracker)
    dimension_df = dimensions.build_air_traffic_dimension(
        AIRPORT_RULE.apply(valid_df, LINE_ORDER, tracker)
    )
    stored_df = AIR_TRAFFIC.store_checked(dimension_df, output_dir, strict)
    tracker.report()
    return stored_df


def temperature_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean delivered temperatures, then write and return one reading per city and date.

    Rows with a missing temperature are dropped before deduplication, so an earlier empty reading
    never displaces a later valid one.
    """
    tracker = RowCountTracker(TEMPERATURES.delivery)
    valid_df = read_valid_rows(spark, source_dir, TEMPERATURES, tracker)
    clean_df = TEMPERATURE_RULE.apply(valid_df, LINE_ORDER, tracker).drop(*LINE_ORDER)
    stored_df = write_table(
        clean_df, f"{output_folder(spark, output_dir)}/clean_temperatures"
    )
    tracker.report()
    return stored_df


def arrivals_csv_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load arrival extracts into one typed table, using each file's own header, and return it.

    Rejected lines are quarantined next to the table with their file, line number, text and error.
    """
    parsed_df = ARRIVALS.decode(ARRIVALS.read_delivery(spark, source_dir))
    is_rejected = F.col("problem").isNotNull()
    observed = ObservedMetrics(
        parsed_df, read=F.count("*"), rejected=F.count_if(is_rejected)
    )
    stored_df, _ = write_with_quarantine(
        observed.frame.withColumn("line_text", F.when(is_rejected, F.col("line_text"))),
        f"{output_folder(spark, output_dir)}/arrival_extracts",
        is_rejected,
    )
    log.info(
        "Arrival extracts: %(read)d lines read, %(rejected)d quarantined",
        observed.values(),
    )
    return stored_df.select("file_name", *ARRIVALS.schema.names)


def sas_file_ingest(
    spark: SparkSession, sas_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the monthly ``.sas7bdat`` arrival files to typed Parquet and return the result.

    Other jobs can use the output directory as their source to avoid decoding SAS again.
    """
    tracker = RowCountTracker("SAS files")
    arrivals_df = tracker.count(read_sas(spark, sas_dir, ARRIVALS.schema), "rows read")
    stored_df = write_table(
        arrivals_df, f"{output_folder(spark, output_dir)}/{ARRIVALS.name}.parquet"
    )
    tracker.report()
    return stored_df
