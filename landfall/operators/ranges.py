"""Range partitioning helpers for choosing a partition count and detecting skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.frames import count_by

# Keys with at most this many rows are never treated as hot, however small the table is.
MAX_ROWS_PER_KEY = 1000

# Hash buckets per shuffle partition, so that each bucket is a small fraction of a task's input.
_SLOTS_PER_PARTITION = 16

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# A task that writes to more partitions than this buffers its rows in memory, so the threshold is
# exceeded only if the session is configured with more shuffle partitions.
_BYPASS_MERGE_SETTING = "spark.shuffle.sort.bypassMergeThreshold"


@dataclass(frozen=True)
class KeySpread:
    """A table's row count and a predicate matching rows whose key may be hot.

    Counting high-cardinality keys would buffer and shuffle all of them. Rows are counted per hash
    bucket instead, and ``is_crowded`` is true for buckets with over twice the average row count.
    """

    row_count: int
    is_crowded: Column

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeySpread":
        """Measure the key distribution of ``df`` in one scan."""
        num_buckets = _SLOTS_PER_PARTITION * int(
            df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        )
        bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
        counts = dict(count_by(df, bucket, name="load").collect())
        row_count = sum(counts.values())
        threshold = max(2 * row_count / num_buckets, MAX_ROWS_PER_KEY)
        return cls(
            row_count,
            bucket.isin([i for i, count in counts.items() if count > threshold]),
        )


@dataclass(frozen=True)
class RangePartitioner:
    """Range-partitions on ``columns``, assuming roughly ``row_bytes`` uncompressed bytes per row.

    By default Spark sizes partitions by compressed bytes, so the better rows compress, the more of
    them a task has to sort. This class applies Spark's settings to the uncompressed size instead.
    """

    columns: tuple[str, ...]
    row_bytes: int

    def deal(self, df: DataFrame, part: str, row_count: int) -> DataFrame:
        """Range-partition ``df`` by ``part`` and ``columns``, sized for ``row_count`` rows."""
        spark = df.sparkSession
        size = row_count * self.row_bytes
        num_by_size = size // _get_conf_bytes(spark, _ADVISORY_SIZE_SETTING) + 1
        num_by_cores = min(
            size // _get_conf_bytes(spark, _MIN_SIZE_SETTING),
            spark.sparkContext.defaultParallelism,
        )
        max_partitions = max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
            int(spark.conf.get(_BYPASS_MERGE_SETTING, "200")),
        )
        return df.repartitionByRange(
            min(max(num_by_size, num_by_cores), max_partitions), part, *self.columns
        )


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(setting))
