"""Exact descriptive statistics and data previews."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from landfall.operators.frames import count_by, or_zero
from landfall.operators.quantiles import (
    ValueRange,
    unpivot_numeric_columns,
    values_at_ranks,
)
from landfall.sources.catalog import AIRPORTS, ARRIVALS, get_source

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_NUMERIC_SUMMARY_SCHEMA = pa.schema(
    [("column_name", pa.string()), ("n", pa.int64())]
    + [
        (name, pa.float64())
        for name in ("mean", "std", "minimum", *QUARTILES, "maximum")
    ]
)


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per numeric column.

    Nulls and NaN are ignored. Quartiles are linearly interpolated between the two nearest ranks.
    """
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    moments = _moments(df, columns) if columns else {}
    quartile_ranks = {
        name: {label: quantile * (stats.n - 1) for label, quantile in QUARTILES.items()}
        for name, stats in moments.items()
    }
    bounding_ranks = {
        ValueRange(name, moments[name].minimum, moments[name].maximum): sorted(
            {
                round_fn(rank)
                for rank in ranks.values()
                for round_fn in (math.floor, math.ceil)
            }
        )
        for name, ranks in quartile_ranks.items()
    }
    values = values_at_ranks(df, bounding_ranks)

    def interpolate(name: str, rank: float) -> float:
        lower = values[name, math.floor(rank)]
        upper = values[name, math.ceil(rank)]
        return lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)

    def get_column_stats(name: str) -> dict:
        if name not in moments:
            return {"n": 0}
        quartiles = {
            label: interpolate(name, rank)
            for label, rank in quartile_ranks[name].items()
        }
        return moments[name].asDict() | quartiles

    rows = [{"column_name": name, **get_column_stats(name)} for name in columns]
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _NUMERIC_SUMMARY_SCHEMA)
    )


def _moments(df: DataFrame, columns: list[str]) -> dict[str, Row]:
    """Compute count, mean, stddev, min and max per column, omitting columns with no values."""
    stats = F.struct(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    stats_df = (
        unpivot_numeric_columns(df, columns, "column")
        .dropna()
        .groupBy("column")
        .agg(stats)
    )
    return {columns[index]: moments for index, moments in stats_df.collect()}


def describe_text_columns(df: DataFrame) -> DataFrame:
    """Compute count, distinct count and mode (smallest value on ties) per string column."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = df.unpivot([], columns, "column_name", "value").where(
        "value IS NOT NULL"
    )
    mode = F.min(F.struct(-F.col("times"), "value"))["value"]
    stats_df = (
        count_by(unpivoted, "column_name", "value", name="times")
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("n"),
            F.count("*").alias("distinct_values"),
            mode.alias("top_value"),
            F.max("times").alias("top_count"),
        )
    )
    columns_df = df.sparkSession.tvf.explode(F.lit(columns)).toDF("column_name")
    return columns_df.join(stats_df, "column_name", "left").select(
        "column_name",
        or_zero("n"),
        or_zero("distinct_values"),
        "top_value",
        or_zero("top_count"),
    )


def first_rows(df: DataFrame, rows: int) -> DataFrame:
    """Return the first ``rows`` rows ordered by all columns, nulls last, without a full sort.

    An initial scan of only the first column finds an upper bound for it. Pushing that filter down
    lets the full-row scan skip nearly all of a Parquet table.
    """
    ordering = [F.asc_nulls_last(name) for name in df.columns]
    smallest_values = df.select(df[0]).orderBy(ordering[0]).take(rows)
    if smallest_values and (upper_bound := smallest_values[-1][0]) is not None:
        df = df.where(df[0] <= upper_bound)
    return df.orderBy(*ordering).limit(rows)


def numeric_summary(
    spark: SparkSession, source_dir: str, source: str = ARRIVALS.name
) -> DataFrame:
    """Profile every numeric column of a raw source, with exact quartiles.

    Implausible values are deliberately included so that they show up in the minimum and maximum.
    """
    return describe_numeric_columns(get_source(source).read(spark, source_dir))


def text_summary(
    spark: SparkSession, source_dir: str, source: str = AIRPORTS.name
) -> DataFrame:
    """Profile every string column of a raw source.

    ``n`` is the non-null count and ``top_value`` is the most frequent value. Comparisons are
    case- and whitespace-sensitive, so inconsistent spellings inflate ``distinct_values``.
    """
    return describe_text_columns(get_source(source).read(spark, source_dir))


def source_preview(
    spark: SparkSession, source_dir: str, source: str = ARRIVALS.name, rows: int = 5
) -> DataFrame:
    """Return a deterministic preview of a raw source, independent of its storage layout.

    Rows are ordered by all columns, left to right.
    """
    return first_rows(get_source(source).read(spark, source_dir), rows)
