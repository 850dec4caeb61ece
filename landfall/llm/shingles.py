"""Compute document shingle sets and their bottom-k sketches."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import Batches, release_memory, iter_text_blocks
from landfall.llm.words import Words


def compute_shingle_sets(
    df: DataFrame, shingle_words: int, smallest: int | None = None
) -> DataFrame:
    """Replace ``text`` with the ``size``, ``digest`` and sorted ``hashes`` of its shingle set.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` words is a single shingle,
    and a text with no words has none. Set ``smallest`` to k to keep only the k smallest hashes
    (a bottom-k sketch).
    """
    schema = (
        df.drop("text").schema.toDDL()
        + ", size long, digest binary, hashes array<long>"
    )
    return df.mapInArrow(
        partial(_shingle_batches, width=shingle_words, smallest=smallest), schema
    )


def estimate_jaccard(left: Column, right: Column, sketch_size: int) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's sketch found in both sets.

    The k smallest values across both sketches form the union's sketch, a uniform sample of it.
    """
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, sketch_size)
    return F.size(F.array_intersect(union, F.array_intersect(left, right))) / F.size(
        union
    )


def similarity_lower_bound(
    similarity: float, sketch_size: int, miss_rate: float
) -> float:
    """Return a lower bound on the Jaccard estimate for a pair with the given true ``similarity``.

    The estimate falls below this bound with probability at most ``miss_rate``.
    """
    probabilities = (
        math.comb(sketch_size, hits)
        * similarity**hits
        * (1 - similarity) ** (sketch_size - hits)
        for hits in range(sketch_size)
    )
    return sum(tail <= miss_rate for tail in accumulate(probabilities)) / sketch_size


def _shingle_batches(
    batches: Batches, width: int, smallest: int | None
) -> Iterator[pa.RecordBatch]:
    release_memory()
    for block in iter_text_blocks(batches):
        shingle_sets = list(
            _iter_sorted_shingle_sets(Words(pc.ascii_lower(block["text"])), width)
        )
        yield (
            block.drop_columns("text")
            .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "digest",
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            )
            .append_column(
                "hashes",
                pa.array([s[:smallest] for s in shingle_sets], pa.list_(pa.int64())),
            )
        )


def _iter_sorted_shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    windows = words.windows(width)
    ends = np.searchsorted(windows.texts, np.arange(1, len(words.counts)))
    for hashes, offset, count in zip(
        np.split(windows.hashes, ends), words.offsets, words.counts
    ):
        if 0 < count < width:
            hashes = np.uint64(
                [xxhash.xxh3_64_intdigest(words.hashes[offset : offset + count])]
            )
        sorted_hashes = np.sort(hashes.view(np.int64))
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )
