"""Deterministic deduplication by key.

Null keys are treated as equal. Rows are deduplicated on the map side before the shuffle, so the
duplicates of a hot key never all end up in one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per ``key`` by ``order`` (default: all non-key columns), nulls last."""
    return _keep_top(
        df, key, [F.asc_nulls_last(name) for name in order or _non_key_columns(df, key)]
    )


def keep_last(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the last row per ``key`` by ``order``, nulls first; non-key columns break ties."""
    sort_cols = [*order, *_non_key_columns(df, key)]
    return _keep_top(df, key, [F.desc_nulls_last(column) for column in sort_cols])


def deduplicate_with_count(
    df: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Deduplicate like ``keep_first`` and add each key's input row count as ``count_col``."""
    value_cols = _non_key_columns(df, key)
    nulls_last = F.struct(
        *[field for name in value_cols for field in (F.isnull(name), name)]
    )
    first_row = F.min_by(F.struct(*value_cols), nulls_last).alias("_survivor")
    output_cols = [name if name in key else f"_survivor.{name}" for name in df.columns]
    deduplicated_df = df.groupBy(*key).agg(first_row, F.count("*").alias(count_col))
    return deduplicated_df.select(*output_cols, count_col)


def _non_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in key]


def _keep_top(df: DataFrame, key: Sequence[str], sort_cols: list[Column]) -> DataFrame:
    # Spark recognises this filter and also applies it on the map side, as a WindowGroupLimit.
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
