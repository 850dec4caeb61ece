"""Readers for report inputs, from a directory of either raw sources or a persisted star schema.

Both return the same rows. The star schema is much cheaper to read: blank rows are already dropped,
which allows column pruning, and the country and state dimensions are precomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import SAS_EPOCH
from landfall.operators import climate, population
from landfall.operators.cleaning import clean_arrivals
from landfall.operators.dimensions import deduplicate_countries
from landfall.operators.fact import FACT_RENAMES
from landfall.plans.fact_table import FactTable
from landfall.plans.layout import COUNTRY, FACT, US_STATES
from landfall.sources.catalog import ARRIVALS, COUNTRY_CODES, DEMOGRAPHICS, TEMPERATURES


def read_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read arrivals in the raw schema, excluding blank rows."""
    if FACT.exists(spark, source_dir):
        return _to_raw_schema(FactTable.at(spark, source_dir).read())
    return clean_arrivals(ARRIVALS.read(spark, source_dir))


def read_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like ``read_arrivals``, but may include blank rows; for jobs that filter out nulls anyway."""
    if FACT.exists(spark, source_dir):
        return read_arrivals(spark, source_dir)
    return ARRIVALS.read(spark, source_dir)


def read_country_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ``country_name`` and its mean ``average_temperature`` per ``country_code``."""
    if FACT.exists(spark, source_dir):
        return deduplicate_countries(COUNTRY.read(spark, source_dir))
    codes = COUNTRY_CODES.read(spark, source_dir)
    return climate.mean_temperature_by_country_code(
        codes, TEMPERATURES.read(spark, source_dir)
    )


def read_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read population statistics per ``state_code``."""
    if FACT.exists(spark, source_dir):
        return US_STATES.read(spark, source_dir)
    return population.aggregate_by_state(
        population.cities(DEMOGRAPHICS.read(spark, source_dir))
    )


def _to_raw_schema(fact: DataFrame) -> DataFrame:
    """Restore raw column names and SAS arrival dates, offset to noon because 0 means "no date"."""
    converted = fact.withColumn(
        "arrdate", F.datediff("arrdate", F.lit(SAS_EPOCH)) + 0.5
    )
    return converted.withColumnsRenamed(
        {renamed: raw for raw, renamed in FACT_RENAMES.items()}
    )
