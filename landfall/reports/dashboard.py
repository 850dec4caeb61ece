"""Precomputed aggregates for tourism dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import arrival_date
from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import is_whole_between
from landfall.operators.cube import cube_with_distinct
from landfall.operators.frames import or_zero
from landfall.reports.inputs import read_arrivals, read_filings
from landfall.settings import TRAVEL_MODES
from landfall.sources.storage import write_table
from landfall.workspace import output_folder

CUBE_DIMENSIONS = ("arrival_month", "country_code", "state_code", "travel_mode")

# A sketch retains 2^13 hashes: exact up to that cardinality, with about 1.1% error above it.
SKETCH_BITS = 13


def _travel_mode() -> Column:
    labels = [
        F.when(F.col("i94mode") == code, name) for code, name in TRAVEL_MODES.items()
    ]
    return F.coalesce(*labels, F.lit("Not reported"))


def tourism_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of arrivals and exact distinct admissions by month, origin, state and mode.

    Distinct counts aren't additive, so every grouping set is precomputed. Dashboards filter on
    ``grouped_by``, which also distinguishes a rolled-up dimension from a null value.
    """
    arrivals = read_arrivals(spark, source_dir).select(
        F.trunc(arrival_date(), "month").alias("arrival_month"),
        nan_to_null("i94res").alias("country_code"),
        F.col("i94addr").alias("state_code"),
        _travel_mode().alias("travel_mode"),
        F.when(F.col("admnum") > 0, F.col("admnum")).alias("admission"),
    )
    return cube_with_distinct(arrivals, CUBE_DIMENSIONS, "admission").selectExpr(
        "if(grouped_by = '', 'total', grouped_by) AS grouped_by",
        "left(string(arrival_month), 7) AS arrival_month",
        *CUBE_DIMENSIONS[1:],
        "rows AS arrivals",
        "members AS admissions",
    )


def approx_distinct_admissions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct admissions per residence country and monthly file; month 0 is all months.

    All estimates come from theta sketches persisted per country and month, so any range of months
    can be merged later without rescanning arrivals. A merged sketch depends only on the set of
    values and is unaffected by ordering or duplicates.
    """
    raw = read_filings(spark, source_dir)
    admissions = raw.where((F.col("admnum") > 0) & is_whole_between("i94mon", 1, 12))
    keys = [
        F.col("i94res").alias("country_code"),
        F.col("i94mon").cast("int").alias("file_month"),
    ]
    sketches = (
        admissions.dropna(subset="i94res")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("arrivals"),
            F.theta_sketch_agg("admnum", SKETCH_BITS).alias("sketch"),
        )
    )
    sketch_table = write_table(
        sketches, f"{output_folder(spark, output_dir)}/admission_sketches"
    )

    monthly_keys = ["country_code", "file_month"]
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return (
        sketch_table.groupingSets([monthly_keys, ["country_code"]], *monthly_keys)
        .agg(F.sum("arrivals").alias("arrivals"), estimate.alias("admissions"))
        .withColumn("file_month", or_zero("file_month"))
    )
