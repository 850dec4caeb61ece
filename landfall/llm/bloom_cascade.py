"""Exact membership testing over a known universe of keys, using a Bloom filter cascade.

The first filter holds the listed keys. The second holds the first filter's false positives from
the universe, the third the listed keys that pass the second, and so on until a filter has no false
positives (Larisch et al., IEEE S&P 2017). Construction and lookups use only SQL functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.scratch import scratch_tables


class CascadeTooLarge(ValueError):
    """Raised when the cascade would be too large to serialize with every task."""


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. ``words`` stores its bit array as signed 64-bit integers."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys_df: DataFrame, seed: int, probes: int, word_count: int
    ) -> "BloomFilter":
        """Build a filter from ``keys_df``. Each task pre-aggregates its bits before the shuffle."""
        word, bit = _bit_address(F.col("key"), seed, F.col("probe"), word_count)
        probes_df = keys_df.select(
            "key", F.explode(F.lit(list(range(probes)))).alias("probe")
        )
        bits_df = probes_df.select(word.alias("word"), bit.alias("bit"))
        words = dict(
            bits_df.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect()
        )
        return cls(
            seed, probes, tuple(words.get(index, 0) for index in range(word_count))
        )

    def may_contain(self, key: Column) -> Column:
        """Test ``key`` for membership, with occasional false positives but no false negatives."""
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            word, bit = _bit_address(key, self.seed, probe, len(self.words))
            return F.getbit(F.get(words, word), bit) == 1

        return F.forall(F.lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership filter over a known universe, using a few bytes per listed key."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        listed_df: DataFrame,
        universe_df: DataFrame,
        probes: int = 6,
        max_bytes: int = 16 << 20,
    ) -> "BloomCascade":
        """Build the cascade from two DataFrames of ``key``, ignoring null and duplicate keys.

        Each level has a false positive rate of 1 in 2 ** ``probes``, or lower if its excluded set
        is much larger, so size is linear in the list and logarithmic in the universe. The cascade
        is serialized with every task, so ``CascadeTooLarge`` is raised before collecting a level
        that would take it over ``max_bytes``. The default limit fits about five million keys.
        """
        flagged_df = listed_df.selectExpr("key", "true AS listed").union(
            universe_df.selectExpr("key", "false AS listed")
        )
        levels: list[BloomFilter] = []
        with scratch_tables(listed_df.sparkSession) as materialize:
            keys_df = materialize(
                flagged_df.dropna().groupBy("key").agg(F.max("listed").alias("listed"))
            )
            included_df, excluded_df = keys_df.where("listed"), keys_df.where(
                "NOT listed"
            )
            included_count, excluded_count = included_df.count(), excluded_df.count()
            while included_count:
                level_probes = probes + (excluded_count // included_count).bit_length()
                word_count = math.ceil(included_count * level_probes / math.log(2) / 64)
                if (
                    8 * (word_count + sum(len(level.words) for level in levels))
                    > max_bytes
                ):
                    raise CascadeTooLarge(
                        f"The list needs a cascade of over {max_bytes:,} bytes"
                    )
                levels.append(
                    BloomFilter.of(included_df, len(levels), level_probes, word_count)
                )
                included_df, excluded_df = (
                    materialize(
                        excluded_df.where(levels[-1].may_contain(F.col("key")))
                    ),
                    included_df,
                )
                included_count, excluded_count = included_df.count(), included_count
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether ``key`` is listed. Keys outside the universe may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return key.isNotNull() & is_member


def _bit_address(
    key: Column, seed: int, probe: Column, word_count: int
) -> tuple[Column, Column]:
    key_hash = F.xxhash64(F.lit(seed), probe, key)
    word = F.shiftrightunsigned(key_hash, 6) % word_count
    return word.cast("int"), key_hash.bitwiseAND(63).cast("int")
