"""Incremental loads of the fact table and calendar dimension from incoming arrival files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import day_number_to_date, is_in_date_range
from landfall.functions.missing import nan_to_null
from landfall.operators.dimensions import build_calendar_dimension
from landfall.operators.fact import build_immigration_fact
from landfall.plans.layout import CALENDAR, STREAMED_FACT
from landfall.sources.catalog import ARRIVALS
from landfall.sources.storage import read_table
from landfall.streaming.runner import (
    FILES_PER_BATCH,
    process_available_files,
    read_landing,
)


def stream_fact_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new arrivals to a fact table exactly once, and return the table.

    Spark's file sink logs the files of each committed batch and readers see only those files, so
    this table uses a separate directory from the one that the batch load overwrites.
    """
    path = STREAMED_FACT.path(output_dir)
    fact_df = build_immigration_fact(
        read_landing(spark, ARRIVALS, landing_dir, files_per_batch)
    )
    process_available_files(
        spark, fact_df.writeStream.format("parquet").option("path", path), path
    )
    return read_table(spark, path, fact_df.schema, missing_ok=True)


def daily_totals(fact_df: DataFrame) -> DataFrame:
    """Count rows and distinct records per monthly file and arrival date, for source reconciliation."""
    return fact_df.groupBy(nan_to_null("i94yr"), nan_to_null("i94mon"), "arrdate").agg(
        F.count("*").alias("arrivals"),
        F.count_distinct("immigrant_id").alias("records"),
    )


def stream_calendar_upkeep(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new arrival dates to the calendar dimension, and return the dimension.

    The table itself is the state: each batch appends only missing dates, so reruns are
    idempotent. Existing rows, which may come from the batch load, are never rewritten.
    """
    path = CALENDAR.path(output_dir)
    arrivals_df = read_landing(spark, ARRIVALS, landing_dir, files_per_batch).where(
        is_in_date_range("arrdate")
    )
    dates_df = arrivals_df.select(day_number_to_date("arrdate").alias("arrdate"))
    schema = build_calendar_dimension(dates_df).schema

    def append_new_dates(batch_df: DataFrame, _: int) -> None:
        CALENDAR.add_unseen(build_calendar_dimension(batch_df), ["arrdate"], output_dir)

    process_available_files(
        spark, dates_df.writeStream.foreachBatch(append_new_dates), path
    )
    return read_table(spark, path, schema, missing_ok=True)
