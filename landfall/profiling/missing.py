"""Missing value profiling. These jobs run on raw data, including duplicate and blank rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName
from landfall.functions.dates import arrival_date
from landfall.functions.missing import (
    missing_counts,
    missing_masks,
    decode_missing_masks,
)
from landfall.operators.frames import count_by, with_table_name, union_all
from landfall.sources.catalog import ARRIVALS, DATA_SETS, Source
from landfall.sources.storage import write_table
from landfall.workspace import output_folder, run_concurrently


def missing_by_column(df: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute ``row_count``, ``missing`` and ``missing_share`` per group and ``column_name``.

    All columns are counted in a single pass and unpivoted only after the aggregation.
    """
    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), missing_counts(df).alias("cells")
    )
    return counts_df.select("*", F.inline("cells")).select(
        *counts_df.columns[: len(group_cols)],
        "column_name",
        "row_count",
        "missing",
        F.try_divide("missing", "row_count").alias("missing_share"),
    )


def sparse_columns(df: DataFrame, threshold: float) -> list[str]:
    """List the columns whose missing share is at least ``threshold`` (none if ``df`` is empty)."""
    sparse_df = missing_by_column(df).where(F.col("missing_share") >= threshold)
    sparse_cols = {row.column_name for row in sparse_df.collect()}
    return [name for name in df.columns if name in sparse_cols]


def missing_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing values in every column of the four datasets.

    This is the first profiling step for new data and the basis for the cleaning rules.
    """
    return union_all(
        with_table_name(missing_by_column(source.read(spark, source_dir)), source.name)
        for source in DATA_SETS
    )


def missing_value_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing arrival values by arrival date and column, for plotting as a heatmap.

    Distinguishes columns that are always sparse from those missing only on certain days.
    """
    return missing_by_column(ARRIVALS.read(spark, source_dir), arrival_date())


def missing_value_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the arrival rows for each combination of missing columns.

    Rows are grouped by bitmask, so only the distinct masks are decoded into column names.
    """
    raw_df = ARRIVALS.read(spark, source_dir)
    counts_df = count_by(raw_df, missing_masks(raw_df).alias("masks"), name="row_count")
    missing_cols = decode_missing_masks("masks", raw_df.columns)
    return counts_df.select(
        F.array_join(missing_cols, ",").alias("pattern"),
        F.size(missing_cols).alias("missing_columns"),
        "row_count",
        (F.col("row_count") / counts_df.agg(F.sum("row_count")).scalar()).alias(
            "share"
        ),
    )


def sparse_column_drop(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Write each dataset without its sparse columns and report what was dropped.

    Also drops rows where all remaining columns are missing.
    """
    output_dir = output_folder(spark, output_dir)

    def drop_sparse_columns(source: Source) -> DataFrame:
        raw_df = source.read(spark, source_dir)
        dropped_cols = sparse_columns(raw_df, threshold)
        reduced_df = raw_df.drop(*dropped_cols).dropna(how="all")
        if reduced_df.columns:
            reduced_df = write_table(
                reduced_df, f"{output_dir}/reduced/{source.name}.parquet"
            )
        return count_by(reduced_df, name="rows_out").select(
            F.lit(source.name).alias("table_name"),
            F.lit(",".join(dropped_cols)).alias("dropped_columns"),
            F.lit(",".join(reduced_df.columns)).alias("kept_columns"),
            count_by(raw_df).scalar().alias("rows_in"),
            "rows_out",
        )

    return union_all(
        run_concurrently(
            spark, [partial(drop_sparse_columns, source) for source in DATA_SETS]
        )
    )
