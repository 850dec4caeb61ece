"""Vectorized word splitting and n-gram hashing for blocks of text."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from landfall.llm.arrays import splitmix64, segment_positions, unpack_binary

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per byte range, vectorized in 8-byte chunks. Ranges must be non-empty."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = stops - starts
    hashes = sizes.view(np.uint64) * _HASH_MULTIPLIER
    pending = np.arange(len(sizes))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        padding = offset + 8 - sizes[pending]
        chunk = uint64_view[starts[pending] + offset] << 8 * np.maximum(
            padding, 0
        ).view(np.uint64)
        hashes[pending] = splitmix64(hashes[pending] ^ chunk)
        pending = pending[padding < 0]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : stops[i]])
    return hashes


class Windows(NamedTuple):
    """Word n-grams, each with its hash, source text index and starting word position."""

    hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray


class Words:
    """The words in an array of texts, stored as byte ranges in ``data``.

    Text ``i`` contains the words from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = unpack_binary(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        prev_in_word = np.insert(in_word, 0, False)
        next_in_word = np.append(in_word, False)
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(next_in_word & is_boundary)
        self.stops = np.flatnonzero(prev_in_word & is_boundary)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.stops)

    def windows(self, size: int) -> Windows:
        """Return all n-grams of ``size`` words in order, without crossing text boundaries."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        text_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        positions = segment_positions(ngram_counts)
        rolling_hashes = np.zeros(max(len(self.starts) - size + 1, 0), np.uint64)
        for step in range(size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += self.hashes[step : step + len(rolling_hashes)]
        return Windows(
            splitmix64(rolling_hashes[self.offsets[text_indices] + positions]),
            text_indices,
            positions,
        )
