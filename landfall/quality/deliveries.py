"""Delivery checks: file structure, late-arriving data and month-over-month drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.csv import split_fields
from landfall.functions.dates import arrival_date, filing_date, is_in_date_range
from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import is_whole_between
from landfall.functions.text import parse_json_object
from landfall.operators.frames import with_table_name, share_within, union_all
from landfall.operators.lookup import Lookup
from landfall.settings import REPORTING_YEAR
from landfall.sources.catalog import ARRIVALS, DATA_SETS, Source
from landfall.sources.deliveries import csv_headers, is_header
from landfall.workspace import run_concurrently

# Categorical arrival columns monitored for distribution drift.
DRIFT_COLUMNS = ("i94res", "i94port", "i94mode", "i94addr", "gender", "visatype")

_LINE_CLASSES = ("blank", "repeated_headers", "malformed", "well_formed")


def audit_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Count each file's non-header lines by class, assigning each to its first matching class."""
    is_blank = F.trim("line_text") == ""
    if source.text_format == "json":
        is_object = parse_json_object("line_text", []).isNotNull()
        line_class = F.when(is_blank, "blank").when(is_object, "well_formed")
    else:
        lines = Lookup.of(csv_headers(lines, source.separator)).attach_to(
            lines, ["file_name"]
        )
        field_count = F.array_size(split_fields("line_text", source.separator))
        line_class = (
            F.when(is_header(), "header")
            .when(is_blank, "blank")
            .when(F.col("line_text") == F.col("header_text"), "repeated_headers")
            .when(field_count == F.array_size("names"), "well_formed")
        )
    classified = lines.select(
        "file_name", line_class.otherwise("malformed").alias("class")
    )
    return classified.groupBy("file_name").agg(
        F.count_if(F.col("class") != "header").alias("lines"),
        *[F.count_if(F.col("class") == name).alias(name) for name in _LINE_CLASSES],
    )


def delivery_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count blank, repeated-header, malformed and well-formed lines in every delivered file.

    Run this before loading to catch truncated or concatenated files. Only the structure is
    validated: a well-formed line may still contain an unparseable value.
    """

    def audit(source: Source) -> DataFrame:
        lines = source.read_delivery(spark, source_dir)
        return with_table_name(audit_lines(lines, source), source.delivery)

    return union_all(
        run_concurrently(spark, [partial(audit, source) for source in DATA_SETS])
    )


def filing_delay_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report filing delays per arrival month, to help decide when a month must be reloaded.

    Delays are in days from arrival to filing. ``undated`` counts rows with no parseable filing
    date, and ``in_other_file`` counts rows whose file month differs from their arrival month.
    """
    dated_arrivals = ARRIVALS.read(spark, source_dir).where(is_in_date_range("arrdate"))
    filings = dated_arrivals.select("i94yr", "i94mon", arrival_date(), filing_date())
    matches_file_month = (
        "i94yr <=> year(arrival_date) AND i94mon <=> month(arrival_date)"
    )
    delay_days = F.datediff("filed_on", "arrival_date")
    return filings.groupBy(F.trunc("arrival_date", "month").alias("arrival_month")).agg(
        F.count("*").alias("arrivals"),
        F.count_if(F.isnull("filed_on")).alias("undated"),
        F.count_if(F.col("filed_on") > F.last_day("arrival_date")).alias(
            "filed_after_month"
        ),
        F.count_if(~F.expr(matches_file_month)).alias("in_other_file"),
        F.avg(delay_days).alias("mean_delay"),
        F.max(delay_days).alias("longest_delay"),
    )


def monthly_delivery_drift(
    spark: SparkSession, source_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Measure drift in categorical columns between each monthly file and the previous month's.

    ``distance`` is the total variation distance between the two distributions: 0 if they are
    identical, 1 if they are disjoint. Null is treated as its own category.
    """
    raw = ARRIVALS.read(spark, source_dir)
    arrivals = raw.where(
        (F.col("i94yr") == year) & is_whole_between("i94mon", 1, 12)
    ).withColumns(
        {
            "month": F.col("i94mon").cast("int"),
            "i94res": nan_to_null("i94res"),
            "i94mode": nan_to_null("i94mode"),
        }
    )
    column_name = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in DRIFT_COLUMNS]
    )
    counts = arrivals.groupingSets(
        [["month", name] for name in DRIFT_COLUMNS], "month", *DRIFT_COLUMNS
    ).agg(column_name.alias("column_name"), F.count("*").alias("n"))
    shares = counts.withColumn("share", share_within("n", "month", "column_name"))

    # Each share is used in two comparisons: as "now" in its own month and "before" in the next.
    stacked_shares = shares.selectExpr(
        "column_name",
        *DRIFT_COLUMNS,
        "stack(2, month, share, 0D, month + 1, 0D, share) AS (file_month, now, before)",
    )
    shares_by_value = stacked_shares.groupBy(
        "file_month", "column_name", *DRIFT_COLUMNS
    ).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    drift = shares_by_value.groupBy("file_month", "column_name").agg(
        F.expr("sum(abs(now - before)) / 2 AS distance"),
        F.expr("count_if(before = 0) AS new_values"),
        F.expr("count_if(now = 0) AS lost_values"),
        F.expr("max(now) > 0 AND max(before) > 0 AS both_delivered"),
    )
    return drift.where("both_delivered").drop("both_delivered")
