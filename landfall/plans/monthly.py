"""Incremental loads that add or reload months of the fact table and keep dimensions in sync."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.checks import check_not_empty
from landfall.operators.dimensions import get_residence_codes
from landfall.plans.fact_table import MONTH_PARTITIONS, Months, filter_by_months
from landfall.plans.layout import CALENDAR, COUNTRY, FACT, VISA_TYPE
from landfall.plans.star import StarLoad
from landfall.plans.stored import read_star, stored_star_check
from landfall.sources.catalog import ARRIVALS
from landfall.workspace import materialize, output_folder, run_concurrently

# Maps each table maintained by the monthly load to its row count column in the summary.
_ROW_COUNT_COLUMNS = {
    FACT.name: "fact_rows",
    CALENDAR.name: "calendar_rows",
    VISA_TYPE.name: "visa_type_rows",
    COUNTRY.name: "country_rows",
}


def create_monthly_load(
    spark: SparkSession, source_dir: str, star_dir: str, visa_key: bool = False
) -> StarLoad:
    """Create a monthly load that quarantines rejected lines under the source directory's name."""
    delivery = source_dir.rstrip("/").rpartition("/")[2]
    return StarLoad(
        spark,
        source_dir,
        star_dir.rstrip("/"),
        {},
        MONTH_PARTITIONS,
        visa_key,
        delivery,
    )


def update_star(
    load: StarLoad,
    raw_df: DataFrame,
    months: Months | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load ``months`` (default: all in ``raw_df``), validate the tables and return row counts."""
    spark, star_dir = load.spark, load.output_dir
    written_df = load.fact_table().replace_months(raw_df, months)
    extend_country = partial(load.extend_country, get_residence_codes(written_df))
    run_concurrently(spark, [partial(load.extend_calendar, written_df), extend_country])

    tables = {
        name: df
        for name, df in read_star(spark, star_dir).items()
        if name in _ROW_COUNT_COLUMNS
    }
    check_integrity = partial(stored_star_check, spark, star_dir, strict)
    counts_df, _ = run_concurrently(
        spark, [partial(check_not_empty, tables, strict), check_integrity]
    )
    count_cols = [
        F.lit(count).cast("long").alias(_ROW_COUNT_COLUMNS[name])
        for name, count, _ in counts_df.collect()
    ]
    temperature_count = F.count("average_temperature").alias(
        "countries_with_temperature"
    )
    summary_df = tables[COUNTRY.name].agg(temperature_count, *count_cols)
    return materialize(
        summary_df.select(*_ROW_COUNT_COLUMNS.values(), "countries_with_temperature")
    )


def reload_month(load: StarLoad, raw_df: DataFrame, year: int, month: int) -> DataFrame:
    """Overwrite one month with its rows from ``raw_df`` and extend the existing dimensions.

    Returns each stored month's row counts before and after the reload, and its arrival date range.
    """
    fact_table = load.fact_table()
    fact_table.convert()
    rows_before = filter_by_months(
        fact_table.read(missing_ok=True), [(year, month)]
    ).count()
    written_df = fact_table.replace_months(raw_df, [(year, month)])
    if CALENDAR.exists(load.spark, load.output_dir):
        load.extend_calendar(written_df)
    if COUNTRY.exists(load.spark, load.output_dir):
        load.extend_country(get_residence_codes(written_df))

    arrival_date = F.col("arrdate").cast("date")
    is_reloaded = (F.col("file_year") == str(year)) & (
        F.col("file_month") == str(month)
    )
    by_month = fact_table.read().groupBy(*MONTH_PARTITIONS)
    return by_month.agg(
        F.col("file_year").cast("double").alias("i94yr"),
        F.col("file_month").cast("double").alias("i94mon"),
        F.when(is_reloaded, rows_before).otherwise(F.count("*")).alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.min(arrival_date).alias("first_arrival"),
        F.max(arrival_date).alias("last_arrival"),
    ).drop(*MONTH_PARTITIONS)


def star_monthly_update(
    spark: SparkSession,
    source_dir: str,
    star_dir: str,
    months: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add or reload months of the fact table and extend the calendar, countries and visa types.

    This is the regular monthly job. ``months`` is a comma-separated list such as
    ``2016-03,2016-04`` and defaults to every month in the source. Loaded months are overwritten;
    other partitions and existing IDs are unchanged. The star schema may be new or built by any
    load job. It is then checked for empty tables and referential integrity violations, which fail
    the job if ``strict`` is set.
    """
    parsed_months = None
    if months is not None:
        if not re.fullmatch(r"\d+-\d+(,\d+-\d+)*", months):
            raise ValueError(f"Give months like 2016-03,2016-04, not {months}")
        parsed_months = [
            (int(year), int(month))
            for year, month in re.findall(r"(\d+)-(\d+)", months)
        ]
    load = create_monthly_load(spark, source_dir, star_dir, visa_key=True)
    return update_star(load, load.read(ARRIVALS), parsed_months, strict)


def fact_monthly_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all arrivals to the fact table, partitioned by monthly source file, and return it."""
    return StarLoad(
        spark, source_dir, output_folder(spark, output_dir), {}, MONTH_PARTITIONS
    ).fact()


def fact_monthly_reload(
    spark: SparkSession, source_dir: str, output_dir: str, year: int, month: int
) -> DataFrame:
    """Load or overwrite one month of the fact table and return row counts for every month.

    Records can be filed weeks after their month ends. Reloading picks up this late-arriving data
    without rewriting other months, and is idempotent. Existing dimensions are kept in sync.
    """
    load = create_monthly_load(spark, source_dir, output_dir)
    return reload_month(load, load.read(ARRIVALS), year, month)
