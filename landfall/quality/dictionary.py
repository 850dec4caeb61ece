"""Validation of source values against the data dictionary."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import is_in_date_range
from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import is_whole_between
from landfall.operators.checks import DataQualityError
from landfall.operators.cleaning import ARRIVAL_RULE
from landfall.operators.frames import with_table_name, union_all
from landfall.operators.metrics import ObservedMetrics
from landfall.sources.catalog import AIRPORTS, ARRIVALS, DEMOGRAPHICS
from landfall.sources.storage import write_with_quarantine
from landfall.workspace import output_folder, run_concurrently

log = logging.getLogger(__name__)

# Maximum string column lengths, in characters, as declared in the data dictionary.
DECLARED_LENGTHS = {
    DEMOGRAPHICS.name: {"city": 50, "state": 50, "state_code": 30, "race": 40},
    AIRPORTS.name: {
        "continent": 50,
        "coordinates": 50,
        "gps_code": 40,
        "ident": 30,
        "iso_country": 30,
        "iso_region": 30,
        "local_code": 30,
        "municipality": 50,
        "name": 60,
        "type": 40,
    },
}

# Non-nullable arrival columns.
REQUIRED_COLUMNS = ("cicid", "arrdate")


def arrival_rules() -> dict[str, Column]:
    """Return validation predicates keyed by raw arrival column."""
    departs_before_arrival = is_in_date_range("arrdate") & (
        F.floor("depdate") < F.floor("arrdate")
    )
    return {
        "cicid": F.col("cicid").isNotNull(),
        "i94yr": is_whole_between("i94yr", 1000, 9999),
        "i94mon": is_whole_between("i94mon", 1, 12),
        "i94cit": is_whole_between("i94cit", 100, 999),
        "i94res": is_whole_between("i94res", 100, 999),
        "arrdate": is_in_date_range("arrdate"),
        "i94mode": F.col("i94mode").isin(1, 2, 3, 9),
        "depdate": is_in_date_range("depdate")
        & ~departs_before_arrival.eqNullSafe(True),
        "i94visa": is_whole_between("i94visa", 1, 3),
        "biryear": is_whole_between("biryear", 1000, 9999),
    }


def broken_rules() -> Column:
    """Return a raw arrival's invalid column names, comma-separated; empty if the row is valid."""
    violations = []
    for column, is_valid in arrival_rules().items():
        is_invalid = ~is_valid.eqNullSafe(True)
        if column not in REQUIRED_COLUMNS:
            is_invalid &= nan_to_null(column).isNotNull()
        violations.append(F.when(is_invalid, column))
    return F.concat_ws(",", *violations)


def check_column_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Report the longest length and count of oversized values per column in ``max_lengths``."""
    stats_structs = ", ".join(f"""struct(
            '{name}' AS column_name,
            {max_length} AS declared_length,
            max(length({name})) AS longest,
            count_if(length({name}) > {max_length}) AS too_long
        )""" for name, max_length in max_lengths.items())
    return df.selectExpr(f"array({stats_structs}) AS cells").select(F.inline("cells"))


def arrival_dictionary_check(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid arrivals, quarantine invalid ones, and return each invalid row's violations.

    Both outputs keep all raw columns, so a quarantined row can be corrected and redelivered.
    Raises ``DataQualityError`` if the written row counts don't sum to the number of arrivals.
    """
    raw = ARRIVALS.read(spark, source_dir)
    metrics = ObservedMetrics(
        raw.where(~ARRIVAL_RULE.is_incomplete(raw)), rows=F.count("*")
    )
    valid, quarantined = write_with_quarantine(
        metrics.frame.withColumn("broken_rules", broken_rules()),
        f"{output_folder(spark, output_dir)}/checked_arrivals",
        F.col("broken_rules") != "",
    )
    total = metrics.values()["rows"]
    valid_count, invalid_count = run_concurrently(
        spark, [valid.count, quarantined.count]
    )
    log.info("%d arrivals: %d valid, %d quarantined", total, valid_count, invalid_count)
    if valid_count + invalid_count != total:
        raise DataQualityError(
            f"Stored {valid_count} + {invalid_count} rows for {total} arrivals"
        )
    return quarantined.select("cicid", "admnum", "broken_rules")


def declared_length_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect strings that exceed their declared column length before a warehouse rejects them.

    Lengths are in characters, including leading and trailing whitespace.
    """
    return union_all(
        with_table_name(
            check_column_lengths(s.read(spark, source_dir), DECLARED_LENGTHS[s.name]),
            s.name,
        )
        for s in (DEMOGRAPHICS, AIRPORTS)
    )
