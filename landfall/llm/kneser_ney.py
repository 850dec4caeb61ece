"""An n-gram language model with interpolated modified Kneser-Ney smoothing, trained on Spark.

Each language has its own byte-level model, which needs no vocabulary and suits scripts without
spaces. Following Chen and Goodman (1998), the probability of byte w given context h is

    p(w | h) = share(h w) + backoff(h) * p(w | h without its first byte)

where share is the discounted probability, and the recursion ends in a uniform distribution over
bytes. Unseen n-grams have share 0, and unseen contexts have backoff 1. Shares and backoffs are
stored as weights, sorted by key hash, and looked up by binary search.

The model scores its own training data, so gibberish would predict itself perfectly. To prevent
this, a higher-order n-gram with count 1 gives all its probability mass to the backoff, as in a
pruned model. Duplicates would likewise predict each other unless their sample weights sum to 1.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    Batches,
    factorize,
    sizes_to_offsets,
    release_memory,
    find_run_starts,
    iter_text_blocks,
    unpack_binary,
)
from landfall.llm.corpus import get_shuffle_partitions, count_text_bytes
from landfall.llm.scratch import Store, stored
from landfall.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    Lookup,
)

# Start-of-text and end-of-text sentinels. These bytes never occur in UTF-8.
_START, _END = b"\xff", b"\xfe"

# A key holds up to seven bytes. Its high byte is a tag encoding the n-gram order and weight type.
_TAG_SHIFT = 56
_SHARE, _BACKOFF = 0, 1

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Rounds halves down, regardless of floating-point summation order.
_NEARLY_HALF = 0.499_999

_MIN_PRUNED_ORDER = 3
_ENTRY_BYTES = 12
_MAX_BUFFERED_NGRAMS = 2_000_000
_TEXT_BYTES_PER_BUCKET = 32 << 20

BatchFinalizer = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model. ``entries`` is a materialized (hash, weight) table, ascending by hash."""

    order: int
    entries: DataFrame

    @classmethod
    def train(
        cls,
        df: DataFrame,
        order: int = 5,
        store: Store = stored,
        weight: str | None = None,
    ) -> "NgramModel":
        """Train a model of order 2 to 7 on every n-gram in ``df`` (lang, text; no nulls).

        If ``weight`` names a column, each occurrence is weighted by its row's value. Weighted
        counts are rounded to integers, with a minimum of 1 for any observed n-gram.
        """
        if not 2 <= order <= 7:
            raise ValueError("The order must be from 2 to 7")
        row_weight = (
            (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight")
        )
        partial_counts = _with_language_hash(
            df.select("lang", "text", row_weight)
        ).mapInArrow(
            partial(_count_ngrams, order=order), "language long, gram long, n double"
        )
        rounded_count = F.greatest(F.floor(F.sum("n") + _NEARLY_HALF), F.lit(1))
        max_order_counts = store(
            partial_counts.groupBy("language", "gram").agg(rounded_count.alias("n"))
        )
        counts = max_order_counts.withColumn("size", F.lit(order)).unionByName(
            store(_continuation_counts(max_order_counts, order))
        )
        weights = _weights(Lookup.of(_estimate_discounts(counts), store), counts)
        return cls(order, store(store(weights).orderBy("hash")))

    def score(self, df: DataFrame, finalize: BatchFinalizer, schema: str) -> DataFrame:
        """Score ``df`` (lang, text, ...), mapping each batch and its surprisals to ``schema`` rows.

        A text's surprisal is its negative log-likelihood in nats, including the end sentinel.
        The model is broadcast if it fits the broadcast limit. Otherwise, rows are hash-partitioned
        into buckets of bounded size, and each bucket receives only the entries its texts require.
        """
        spark = df.sparkSession
        order = self.order
        df = _with_language_hash(df)
        broadcast_limit = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        if self.entries.count() * _ENTRY_BYTES <= broadcast_limit:
            model_bc = spark.sparkContext.broadcast(
                _to_sorted_arrays(self.entries.toArrow())
            )
            return df.mapInArrow(
                lambda batches: _score_batches(
                    batches, *model_bc.value, order, finalize
                ),
                schema,
            )

        def get_bucket_hashes(texts: pa.Table) -> pa.Table:
            hashes = _collect_required_hashes(
                texts.combine_chunks().to_batches(), order
            )
            return pa.table(
                {"bucket": pa.repeat(texts["bucket"][0], len(hashes)), "hash": hashes}
            )

        def score_bucket(texts: pa.Table, entries: pa.Table) -> pa.Table:
            batches = texts.combine_chunks().to_batches()
            return pa.Table.from_batches(
                _score_batches(batches, *_to_sorted_arrays(entries), order, finalize)
            )

        num_buckets = max(
            get_shuffle_partitions(spark),
            count_text_bytes(df) // _TEXT_BYTES_PER_BUCKET,
        )
        bucketed_df = df.withColumn(
            "bucket", F.pmod(F.xxhash64(*df.columns), num_buckets)
        )
        by_bucket = bucketed_df.repartition(num_buckets, "bucket").groupBy("bucket")
        bucket_entries = by_bucket.applyInArrow(
            get_bucket_hashes, "bucket long, hash long"
        ).join(self.entries, "hash")
        return by_bucket.cogroup(bucket_entries.groupBy("bucket")).applyInArrow(
            score_bucket, schema
        )


def _with_language_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("language", F.xxhash64("lang"))


def _continuation_counts(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""
    suffixes = max_order_counts.select(
        "*", F.explode(F.lit(list(range(1, order)))).alias("size")
    ).selectExpr(
        "language",
        "size",
        "gram & (shiftleft(1L, 8 * size) - 1) AS gram",
        "shiftright(gram, 8 * size) & 255 AS previous",
    )
    return suffixes.groupBy("language", "size", "gram").agg(
        F.count_distinct("previous").alias("n")
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the counts-of-counts for 1 to 4."""
    count_of_counts = {k: F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)}
    base_discount = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    ratios = {
        k: F.try_divide(count_of_counts[k + 1], count_of_counts[k]) for k in (1, 2, 3)
    }
    estimates = F.array(*(k - (k + 1) * base_discount * ratios[k] for k in ratios))
    is_valid = F.forall(estimates, lambda discount: discount > 0)
    discounts = F.when(is_valid, estimates).otherwise(F.lit(list(_FALLBACK_DISCOUNTS)))
    return counts.groupBy("language", "size").agg(discounts.alias("discounts"))


def _weights(discounts: Lookup, counts: DataFrame) -> DataFrame:
    """Compute all share and backoff weights.

    A context has at most 256 n-grams, so the window partitions stay small.
    """

    def build_entry(key: Column, weight_type: int, weight: Column) -> Column:
        tag = F.shiftleft(F.col("size").cast("long") * 2 + weight_type, _TAG_SHIFT)
        key_hash = F.xxhash64((key + tag).bitwiseXOR(F.col("language")))
        return F.struct(key_hash.alias("hash"), weight.cast("float").alias("weight"))

    context = F.shiftright("gram", 8)
    discount = F.expr(
        f"if(n = 1 AND size >= {_MIN_PRUNED_ORDER}, 1, discounts[least(n, 3) - 1])"
    )
    window = Window.partitionBy("language", "size", context)
    total = F.sum("n").over(window)
    is_first = F.col("gram") == F.min("gram").over(window)
    entry_pair = F.array(
        build_entry(F.col("gram"), _SHARE, (F.col("n") - discount) / total),
        build_entry(
            context, _BACKOFF, F.when(is_first, F.sum(discount).over(window) / total)
        ),
    )
    entries = discounts.attach_to(counts, ["language", "size"]).select(
        entry_pair.alias("both")
    )
    return entries.select(F.inline("both")).where("weight > 0")


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to match Spark's ``xxhash64`` (XXH64 of their bytes, seed 42)."""
    # The five XXH64 primes.
    p1 = 0x9E3779B185EBCA87
    p2 = 0xC2B2AE3D27D4EB4F
    p3 = 0x165667B19E3779F9
    p4, p5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
    state = values.view(np.uint64) * p2
    state = (state << 31 | state >> 33) * p1 ^ (42 + p5 + 8)
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return (state ^ state >> 32).view(np.int64)


def _iter_language_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    release_memory()
    for batch in batches:
        for language in batch["language"].unique():
            for block in iter_text_blocks(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                yield language.as_py(), block


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end sentinel, along with per-text offsets."""
    padded = pc.binary_join_element_wise(
        _START * (order - 1), texts.cast(pa.binary()), _END, b""
    )
    data, offsets = unpack_binary(padded)
    windows = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, order)] = False
    ngrams = (windows >> (64 - 8 * order)).view(np.int64)[in_bounds]
    return ngrams, sizes_to_offsets(np.diff(offsets) - (order - 1))


def _count_ngrams(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing the buffer when full to bound memory."""
    buffer: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, (ngrams, n) = buffer.popitem()
            yield pa.record_batch(
                {"language": np.full(len(n), language), "gram": ngrams, "n": n}
            )

    for language, block in _iter_language_blocks(batches):
        ngrams, offsets = _extract_ngrams(block["text"], order)
        ngrams, codes = factorize(ngrams)
        counts = np.bincount(
            codes, np.repeat(block["weight"].to_numpy(), np.diff(offsets))
        )
        if language in buffer:
            ngrams, counts = map(np.append, buffer[language], (ngrams, counts))
            sort_idx = np.argsort(ngrams, kind="stable")
            starts = find_run_starts(ngrams[sort_idx])
            ngrams, counts = ngrams[sort_idx[starts]], np.add.reduceat(
                counts[sort_idx], starts
            )
        buffer[language] = ngrams, counts
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _MAX_BUFFERED_NGRAMS:
            yield from flush()
    yield from flush()


def _iter_lookup_keys(
    ngrams: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the share and backoff keys for each suffix of ``ngrams``, shortest first."""
    for size in range(1, order + 1):
        suffixes = ngrams & ((1 << 8 * size) - 1)
        share_tag, backoff_tag = (
            (2 * size + weight_type) << _TAG_SHIFT for weight_type in (_SHARE, _BACKOFF)
        )
        yield suffixes + share_tag, (suffixes >> 8) + backoff_tag


def _collect_required_hashes(batches: Batches, order: int) -> np.ndarray:
    def get_block_hashes(language: int, block: pa.RecordBatch) -> np.ndarray:
        keys = list(
            _iter_lookup_keys(
                factorize(_extract_ngrams(block["text"], order)[0])[0], order
            )
        )
        return _xxhash64(factorize(np.ravel(keys))[0] ^ language)

    block_hashes = (get_block_hashes(*pair) for pair in _iter_language_blocks(batches))
    return reduce(
        lambda acc, hashes: factorize(np.append(acc, hashes))[0], block_hashes
    )


def _to_sorted_arrays(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = entries["hash"].to_numpy()
    sort_idx = np.argsort(hashes, kind="stable")
    return hashes[sort_idx], entries["weight"].to_numpy()[sort_idx]


def _score_batches(
    batches: Batches,
    hashes: np.ndarray,
    weights: np.ndarray,
    order: int,
    finalize: BatchFinalizer,
) -> Iterator[pa.RecordBatch]:
    def lookup_weights(keys: np.ndarray, default: float) -> np.ndarray:
        if not len(hashes):
            return np.full(len(keys), default)
        unique_keys, codes = factorize(keys)
        key_hashes = _xxhash64(unique_keys)
        sort_idx = np.argsort(key_hashes)
        positions = np.empty(len(key_hashes), np.intp)
        positions[sort_idx] = np.searchsorted(hashes[:-1], key_hashes[sort_idx])
        return np.where(
            hashes[positions] == key_hashes, weights[positions], np.float64(default)
        )[codes]

    for language, block in _iter_language_blocks(batches):
        ngrams, offsets = _extract_ngrams(block["text"], order)
        ngrams, codes = factorize(ngrams)
        prob = 1 / 256
        for share_keys, backoff_keys in _iter_lookup_keys(ngrams, order):
            prob = (
                lookup_weights(share_keys ^ language, 0.0)
                + lookup_weights(backoff_keys ^ language, 1.0) * prob
            )
        yield finalize(block, -np.add.reduceat(np.log(prob).take(codes), offsets[:-1]))
