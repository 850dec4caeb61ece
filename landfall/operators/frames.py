"""Common DataFrame helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    """Prepend a ``table_name`` column, for reports that cover several tables."""
    return df.select(F.lit(table_name).alias("table_name"), "*")


def count_by(df: DataFrame, *keys: ColumnOrName, name: str = "arrivals") -> DataFrame:
    """Count rows per key. Map-side partial aggregation prevents skew from hot keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def rebalance_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rebalance to Spark's advisory partition size before grouping by a near-unique ``key``.

    A task that aggregates during the scan holds every key from its files uncompressed, and highly
    compressed files can contain tens of millions. The key is salted with the source partition id,
    so a hot key is spread across partitions. Streaming input is returned unchanged because it is
    already processed in micro-batches.
    """
    if df.isStreaming:
        return df
    salted_df = df.withColumn("_origin", F.spark_partition_id()).hint(
        "rebalance", "_origin", *key
    )
    return salted_df.drop("_origin")


def share_within(column: str, *keys: str) -> Column:
    """Return ``column`` as a fraction of its sum per key. Intended for pre-aggregated rows."""
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*keys)))


def or_zero(name: str) -> Column:
    """Coalesce the count column ``name`` to 0, for rows left unmatched by an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared column names in ``keys``, treating null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
