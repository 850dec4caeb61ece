"""Compress token ids with an adaptive context-mixing range coder.

Ids are encoded in blocks that each start from an empty model, so blocks decode independently.
A block consists of a header (id count, alphabet bytes, code bytes, CRC-32 of the ids), its alphabet
(the distinct ids, delta-encoded and deflated), and the range code.

Range coding is sequential within a block, so the coder is vectorised across blocks: each block is
one array lane and advances one id per step. Division uses floating point, which is exact below
2 ** 52. Symbol probabilities come from ``context_model``.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import sizes_to_offsets, sort_rows
from landfall.llm.context_model import (
    MAX_STEPS,
    STEP_BITS,
    TOTAL,
    TOTAL_BITS,
    ContextPredictor,
    Mixer,
    unpack_owners,
    precompute_predictions,
    iter_segments,
    get_match_states,
)
from landfall.llm.tokens import ID_DTYPE

BLOCK_IDS = MAX_STEPS
LANES = 3600

# Number of lanes the encoder models at a time, kept small enough to fit in the CPU cache.
_LANES_IN_CACHE = 20

_HEADER_FORMAT = "<HHHI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# The code is one long base-TOTAL number. A range narrower than this is renormalised by one digit.
_MIN_RANGE = 1 << 28
_WINDOW_MASK = _MIN_RANGE * TOTAL - 1


class _Block(NamedTuple):
    length: int
    checksum: int
    alphabet: np.ndarray
    code: bytes


def compress(ids: np.ndarray) -> bytes:
    """Compress ``ids`` into a sequence of blocks."""
    batch_size = BLOCK_IDS * LANES
    return b"".join(
        _encode(ids[start : start + batch_size])
        for start in range(0, len(ids), batch_size)
    )


def decompress(data: bytes) -> np.ndarray:
    """Decompress a sequence of complete blocks. Raises ``ValueError`` if a block is corrupt."""
    batches = map(_decode, batched(_parse_blocks(data), LANES))
    return np.concatenate(
        [np.empty(0, ID_DTYPE), *(ids for batch in batches for ids in batch)]
    )


def _encode(ids: np.ndarray) -> bytes:
    num_steps = min(BLOCK_IDS, len(ids))
    lanes = np.pad(ids, (0, -len(ids) % num_steps), "edge").reshape(-1, num_steps)
    ranges = np.empty((2, num_steps, len(lanes)), np.int32)
    alphabets = []
    for first_lane in range(0, len(lanes), _LANES_IN_CACHE):
        lane_slice = slice(first_lane, first_lane + _LANES_IN_CACHE)
        alphabet, bounds, symbols = _ids_to_symbols(lanes[lane_slice])
        alphabets += np.split(alphabet, bounds[1:-1])
        ranges[..., lane_slice] = _compute_symbol_ranges(symbols, bounds).swapaxes(1, 2)

    blocks = []
    for lane, (deltas, code) in enumerate(
        zip(alphabets, _propagate_carries(*_encode_ranges(*ranges)))
    ):
        lane_ids = ids[lane * num_steps : (lane + 1) * num_steps].astype(
            ID_DTYPE, copy=False
        )
        deltas[1:] -= deltas[:-1]
        compressor = zlib.compressobj(wbits=-9, memLevel=5, strategy=zlib.Z_RLE)
        alphabet_data = (
            compressor.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())
            + compressor.flush()
        )
        header = struct.pack(
            _HEADER_FORMAT,
            len(lane_ids),
            len(alphabet_data),
            len(code),
            zlib.crc32(lane_ids),
        )
        blocks += [header, alphabet_data, code]
    return b"".join(blocks)


def _ids_to_symbols(lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the ids in each lane.

    Returns the concatenated sorted alphabets, each lane's bounds in that array, and the symbols.
    """
    ids, positions = sort_rows(
        lanes, np.arange(lanes.shape[1], dtype=np.int32), STEP_BITS
    )
    is_first = np.ones(lanes.shape, bool)
    np.not_equal(ids[:, 1:], ids[:, :-1], out=is_first[:, 1:])
    dense_ranks = is_first.astype(np.int32).cumsum(dtype=np.int32).reshape(lanes.shape)
    _, symbols = sort_rows(positions, dense_ranks - 1, lanes.size.bit_length())
    alphabet = ids.take(np.flatnonzero(is_first)).astype(ID_DTYPE)
    return alphabet, np.append(0, dense_ranks[:, -1]), symbols


def _compute_symbol_ranges(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the start and size of each symbol's range, indexed by lane and step."""
    entries = precompute_predictions(symbols, bounds)
    mixer = Mixer(bounds)
    contexts = mixer.situation_tables[:, None] + get_match_states(entries)
    ranges = np.empty_like(entries)
    for start, stop in iter_segments(symbols.shape[1]):
        segment = ..., slice(start, stop)
        mixer.predict(entries[segment], contexts[segment])
        observed = symbols[segment]
        ranges[0][segment], ranges[1][segment], hits = mixer.ranges(
            observed, *mixer.frequencies(observed)
        )
        if stop < symbols.shape[1]:
            mixer.learn(observed, mixer.outcomes(hits))
    return ranges


def _encode_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the digits of each lane's final lower bound, with pending carries, and their count."""
    num_steps, num_lanes = starts.shape
    digits = np.zeros((num_steps + 2) * num_lanes, np.int64)
    cursor = num_lanes + np.arange(num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, TOTAL**2)
    for start, size in zip(starts, sizes):
        width >>= TOTAL_BITS
        low += width * start.astype(np.int64)
        width *= size.astype(np.int64)
        digits[cursor] = low
        renorm_mask = (width - _MIN_RANGE) >> 63
        low &= ~renorm_mask
        cursor += renorm_mask & num_lanes
        width <<= renorm_mask & TOTAL_BITS
    return digits.reshape(-1, num_lanes), cursor // num_lanes + 1


def _propagate_carries(digits: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
    """Propagate the pending carries in ``digits`` and return each lane's code as bytes."""
    digits = digits[: lengths.max()]
    for position in range(len(digits) - 1, 0, -1):
        digits[position - 1] += digits[position] >> TOTAL_BITS
    by_lane = np.ascontiguousarray(digits.astype("<u4").T).view(
        [("digit", "V3"), ("carry", "V1")]
    )
    return (
        lane[:length].tobytes()
        for lane, length in zip(by_lane["digit"].copy(), lengths)
    )


def _parse_blocks(data: bytes) -> Iterator[_Block]:
    offset = 0
    while offset < len(data):
        try:
            length, alphabet_bytes, code_bytes, checksum = struct.unpack_from(
                _HEADER_FORMAT, data, offset
            )
            code_start = offset + _HEADER_BYTES + alphabet_bytes
            alphabet_data = zlib.decompress(
                data[offset + _HEADER_BYTES : code_start], wbits=-9
            )
        except (struct.error, zlib.error) as error:
            raise ValueError(f"The block at byte {offset} is damaged") from error
        if not (0 < length <= BLOCK_IDS and alphabet_data and code_bytes):
            raise ValueError(f"The block at byte {offset} is damaged")
        deltas = (
            np.frombuffer(alphabet_data, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view(ID_DTYPE)
        )
        offset = code_start + code_bytes
        yield _Block(
            length, checksum, deltas.cumsum(dtype=ID_DTYPE), data[code_start:offset]
        )


def _decode(blocks: tuple[_Block, ...]) -> list[np.ndarray]:
    """Decode the ids of each block.

    Finished or corrupt lanes decode harmless garbage, which is truncated or fails the checksum.
    """
    alphabet = np.concatenate([block.alphabet for block in blocks])
    bounds = sizes_to_offsets([len(block.alphabet) for block in blocks])
    predictor = ContextPredictor(bounds)
    mixer = Mixer(bounds)
    codes = b"".join([*(block.code for block in blocks), bytes(3 * BLOCK_IDS + 7)])
    digits = np.ndarray(len(codes) // 3 - 1, "<u4", codes, strides=(3,)) & (TOTAL - 1)
    cursor = sizes_to_offsets([len(block.code) // 3 for block in blocks])[:-1] + 2
    remainder = digits[cursor - 2].astype(np.int64) << TOTAL_BITS | digits[cursor - 1]
    width = np.full(len(blocks), TOTAL**2)
    ids = np.empty((len(blocks), max(block.length for block in blocks)), ID_DTYPE)
    for first_step, stop in iter_segments(ids.shape[1]):
        shape = (stop - first_step, len(blocks))
        is_last = stop == ids.shape[1]
        segment_symbols = np.empty(shape, np.int16)
        outcomes = []
        symbol_table = mixer.owners()
        for step in range(len(segment_symbols)):
            entries = predictor.entries()
            mixer.predict(entries, mixer.situation_tables + get_match_states(entries))
            width >>= TOTAL_BITS
            targets = (remainder / width).astype(np.int64).astype(np.int32) & (
                TOTAL - 1
            )
            local_symbols, cumulative_counts, counts = unpack_owners(
                symbol_table.take(mixer.locate(targets))
            )
            start, size, hits = mixer.ranges(
                cumulative_counts, cumulative_counts, counts
            )
            predictor.advance(local_symbols, cumulative_counts, hits)
            segment_symbols[step] = local_symbols
            if not is_last:
                outcomes.append(mixer.outcomes(hits))
            remainder -= width * start.astype(np.int64)
            width *= size.astype(np.int64)
            renorm_mask = (width - _MIN_RANGE) >> 63
            shift = renorm_mask & TOTAL_BITS
            digit = digits.take(cursor & renorm_mask)
            remainder = (remainder << shift & _WINDOW_MASK) | (
                digit.astype(np.int64) & renorm_mask
            )
            width <<= shift
            cursor -= renorm_mask
        observed = []
        for first_lane in range(0, len(blocks), _LANES_IN_CACHE):
            lane_slice = slice(first_lane, first_lane + _LANES_IN_CACHE)
            symbols = (
                segment_symbols[:, lane_slice].copy().T.copy()
                + bounds[:-1][lane_slice, None]
            )
            ids[lane_slice, first_step:stop] = alphabet.take(symbols)
            if not is_last:
                observed.append(symbols)
        if not is_last:
            mixer.learn(np.concatenate(observed), np.concatenate(outcomes), predictor)

    decoded = [lane[: block.length] for block, lane in zip(blocks, ids)]
    if any(
        zlib.crc32(lane_ids) != block.checksum
        for block, lane_ids in zip(blocks, decoded)
    ):
        raise ValueError("A block is damaged: its ids don't match their checksum")
    return decoded
