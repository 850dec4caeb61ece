"""Array helpers for the code that runs inside tasks."""

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Tasks work on this much text at a time, which bounds their memory and suits processor caches.
BLOCK_BYTES = 2 << 20


def release_memory() -> None:
    """Give back what earlier tasks left with this worker's allocators, so peaks don't add up."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of about ``BLOCK_BYTES`` of ``text``. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        firsts = find_run_starts(sizes_to_offsets(sizes)[:-1] // BLOCK_BYTES)
        for start, stop in pairwise([*firsts, len(batch)]):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... counted anew in each of the consecutive parts of these sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers or flags from each offset up to the next."""
    return np.diff(sizes_to_offsets(values)[offsets])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in any of ``columns``."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """For each value, whether another one equals it."""
    order = np.argsort(values)
    ranked = values[order]
    twins = np.flatnonzero(ranked[1:] == ranked[:-1])
    repeated = np.zeros(len(values), bool)
    repeated[order[twins]] = repeated[order[twins + 1]] = True
    return repeated


def sort_rows(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each row of ``keys`` sorted, with the int32 ``values`` of so many ``bits`` that go with them.

    Neither is negative. A pair is sorted as one number, which is far cheaper than through indexes.
    """
    pairs = keys.astype(
        np.uint32 if int(keys.max()).bit_length() + bits <= 32 else np.uint64
    )
    pairs <<= bits
    pairs |= values.view(np.uint32)
    pairs.sort()
    return pairs >> bits, pairs.astype(np.uint32, copy=False).view(np.int32) & (
        (1 << bits) - 1
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of first appearance, and each value's place among them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the raw ``values`` from each offset up to the next."""
    bounds = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a binary or text column without nulls; undoes ``packed``."""
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
