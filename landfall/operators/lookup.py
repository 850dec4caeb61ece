"""Join a lookup table onto a large DataFrame, using a broadcast or salted join based on size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegralType, StringType

from landfall.functions.columns import quoted
from landfall.operators.frames import count_by, null_safe_join
from landfall.operators.metrics import ObservedMetrics
from landfall.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.landfall.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Number of hash buckets used to detect hot keys; this bounds the size of the hot-bucket table.
_HASH_BUCKETS = 65_536

_EXACT_TYPES = (IntegralType, StringType, BinaryType, DateType)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics.

    Spark can't estimate the size of an aggregate, so by default it shuffles the large side of
    such a join on a skewed key. The table is broadcast if its measured size is within
    ``spark.landfall.broadcastLimitBytes``; otherwise a shuffle join with salted hot keys is used.
    """

    table: DataFrame
    row_count: int
    is_small: bool

    @classmethod
    def of(
        cls, df: DataFrame, persist: Callable[[DataFrame], DataFrame] = materialize
    ) -> "Lookup":
        """Materialize ``df`` with ``persist``, measuring row count and size in the same pass."""
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
        observed = ObservedMetrics(df, rows=F.count("*"), size=size_bytes)
        table = persist(observed.frame)
        metrics = observed.values()
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return cls(table, metrics["rows"], (metrics["size"] or 0) <= int(limit))

    def where(self, condition: Column | str) -> "Lookup":
        """Filter the table, keeping the existing statistics as upper bounds."""
        return replace(self, table=self.table.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        """Project the table onto the given columns or SQL expressions."""
        projection = [
            F.expr(column) if isinstance(column, str) else column for column in columns
        ]
        return replace(self, table=self.table.select(*projection))

    def attach_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "left",
        nulls_equal: bool = False,
    ) -> DataFrame:
        """Join ``df`` with the table on ``join_keys``, whose types must match on both sides.

        ``how`` is inner, left, semi or anti.
        """
        lookup_df, join_keys = self.table, list(join_keys)
        if self.is_small:
            lookup_df = F.broadcast(lookup_df)
        elif not df.isStreaming:
            df, lookup_df = _salt_hot_keys(df, lookup_df, join_keys)
            join_keys.append("_salt")
        if nulls_equal:
            return null_safe_join(df, lookup_df, join_keys, how).drop("_salt")
        return df.join(lookup_df, join_keys, how).drop("_salt")


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, with one salt value per shuffle partition a key would fill.

    Only the lookup rows of hot keys are replicated. The salt hashes the row's exact-typed values,
    to distribute a key that comes from one task, and its partition ID, to distribute duplicate
    rows. Both are stable across task retries; floating-point values may not be and are excluded.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(_HASH_BUCKETS)).alias("_slot")
    counts = count_by(df, bucket, name="load")
    fanout = F.ceil(
        F.col("load") * num_partitions / counts.agg(F.sum("load")).scalar()
    ).cast("int")
    hot_buckets = F.broadcast(
        materialize(counts.select("_slot", fanout.alias("_ways")).where("_ways > 1"))
    )

    def with_fanout(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", bucket)
            .join(hot_buckets, "_slot", "left")
            .fillna({"_ways": 1})
        )

    hash_columns = [
        quoted(f.name) for f in df.schema if isinstance(f.dataType, _EXACT_TYPES)
    ]
    row_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_columns), F.col("_ways")
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    return (
        with_fanout(df).withColumn("_salt", row_salt).drop("_slot", "_ways"),
        with_fanout(lookup_df).withColumn("_salt", all_salts).drop("_slot", "_ways"),
    )
