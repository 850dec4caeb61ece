"""Infer column types from the data for comparison with the declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.csv import unquote
from landfall.functions.dates import parse_iso_date
from landfall.functions.missing import is_floating
from landfall.functions.numbers import is_whole
from landfall.operators.frames import with_table_name, or_zero, union_all
from landfall.operators.lookup import Lookup
from landfall.sources.catalog import ARRIVALS, DEMOGRAPHICS, TEMPERATURES
from landfall.sources.deliveries import csv_headers, with_fields

_VALUE_CATEGORIES = ("empties", "integers", "decimals", "dates", "others")


def infer_csv_types(lines_df: DataFrame, separator: str) -> DataFrame:
    """Count values by category for each file and column, and infer a type that fits them all.

    Skips repeated header lines and lines whose field count differs from the header's.
    """
    header_lookup = Lookup.of(csv_headers(lines_df, separator))
    data_lines_df = header_lookup.attach_to(lines_df, ["file_name"], "inner").where(
        "line_text != header_text"
    )
    values_df = (
        with_fields(data_lines_df, separator)
        .where("size(fields) = array_size(names)")
        .select("file_name", F.posexplode("fields").alias("place", "field"))
        .withColumn("value", unquote(F.col("field")))
    )
    value = F.col("value")
    category = (
        F.when(value == "", "empties")
        .when(value.rlike(r"\A-?\d+\z"), "integers")
        .when(value.rlike(r"\A(?:-?\d+\.\d+|NaN)\z"), "decimals")
        .when(parse_iso_date(value).isNotNull(), "dates")
        .otherwise("others")
    )
    counts_df = (
        values_df.withColumn("kind", category)
        .groupBy("file_name", "place")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(name)
                for name in _VALUE_CATEGORIES
            ]
        )
    )
    inferred_type = F.expr("""CASE
            WHEN others = 0 AND dates = 0 AND decimals > 0 THEN 'double'
            WHEN others = 0 AND dates = 0 AND integers > 0 THEN 'bigint'
            WHEN others = 0 AND dates > 0 AND integers + decimals = 0 THEN 'date'
            ELSE 'string'
        END""")
    columns_df = header_lookup.table.select(
        "file_name", F.posexplode("names").alias("place", "column_name")
    )
    return columns_df.join(counts_df, ["file_name", "place"], "left").select(
        "file_name",
        (F.col("place") + 1).alias("position"),
        "column_name",
        *map(or_zero, _VALUE_CATEGORIES),
        inferred_type.alias("inferred_type"),
    )


def infer_integer_columns(df: DataFrame) -> DataFrame:
    """Report whether each floating-point column's values all fit in a 64-bit integer."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(field.name).alias("values"),
            F.count_if(F.isnan(field.name)).alias("nans"),
            F.count_if(is_whole(field.name)).alias("whole"),
        )
        for field in df.schema
        if is_floating(field)
    ]
    return (
        df.agg(F.array(*column_stats).alias("cells"))
        .select(F.inline("cells"))
        .withColumn("n", F.expr("values - nans"))
        .selectExpr(
            "column_name",
            "n",
            "nans",
            "n - whole AS not_whole",
            "if(n > 0 AND n = whole, 'bigint', 'double') AS inferred_type",
        )
    )


def csv_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column types of each delivered temperature and demographics file.

    Scans all values without sampling. A file whose ``inferred_type`` differs from the declared type
    will have lines rejected, and its counts show how many values cause the mismatch.
    """
    return union_all(
        with_table_name(
            infer_csv_types(source.read_delivery(spark, source_dir), source.separator),
            source.delivery,
        )
        for source in (TEMPERATURES, DEMOGRAPHICS)
    )


def integer_column_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the floating-point arrival columns that can be cast to integers without loss.

    SAS stores codes and counts as doubles. A column stays ``double`` if it has even one
    non-integer value (counted in ``not_whole``).
    """
    return infer_integer_columns(ARRIVALS.read(spark, source_dir))
