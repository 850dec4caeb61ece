"""Adaptive context-mixing model that predicts token ids for the range coder.

Each block of ids is a *lane* with its own model, and operations are vectorized across lanes. Ids
are mapped to *symbols*, which number the distinct ids of each lane consecutively across all lanes.

A symbol's probability is a mixture of three models. Order 1 predicts the symbol that last followed
the previous symbol, and order 2 the one that last followed the previous two. Each prediction gets
a *weight*, a share of ``TOTAL``, and order 0 distributes the rest by frequency. Weights depend on
the *match state*: which of the two predictions were correct the last time their context occurred.

Predictions are updated after every symbol. Frequencies and weights are recomputed from all earlier
symbols at the start of each of a few *segments*. All arithmetic is exact on every machine.
Comparisons are branchless: shifting a difference down to its sign gives a mask of all 0s or all 1s.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from landfall.llm.arrays import sizes_to_offsets, sort_rows

TOTAL_BITS = 24
TOTAL = 1 << TOTAL_BITS

STEP_BITS = 11
MAX_STEPS = 1 << STEP_BITS

_SEGMENT_STARTS = (0, 64, 256, 768)
_PAIR_SLOTS = 512
_NUM_MATCH_STATES = 4

_COUNT_BITS = (_SEGMENT_STARTS[-1] + 1).bit_length()
_COUNT_MASK = (1 << _COUNT_BITS) - 1

# Pseudocounts for the outcomes of a step: neither, the first, the second or both predictions
# correct. Each observed outcome adds four on this scale.
_PRIOR_OUTCOMES = (12, 1, 1, 0)


def iter_segments(num_steps: int) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) of each segment in a block of ``num_steps`` symbols."""
    return pairwise(
        [*(start for start in _SEGMENT_STARTS if start < num_steps), num_steps]
    )


def get_match_states(entries: np.ndarray) -> np.ndarray:
    """Combine the hit bits of both orders' entries into match states.

    An *entry* is ``prediction << 1 | hit``, where ``hit`` is 1 if the last prediction was correct.
    """
    return (entries[0] & 1) | (entries[1] & 1) << 1


class ContextPredictor:
    """Order-1 and order-2 prediction tables, updated one step at a time as symbols are decoded.

    Decoding is memory-bound, so entries are compact and identify a predicted symbol by what its
    range depends on: its *cumulative count*, the total count of all lower symbols in its lane.
    """

    def __init__(self, bounds: np.ndarray):
        self._sizes = _PAIR_SLOTS + np.diff(bounds)
        offsets = sizes_to_offsets(self._sizes)
        self._tables = np.zeros(offsets[-1], np.int16)
        self._starts = np.stack([offsets[:-1] + _PAIR_SLOTS, offsets[:-1]])
        self._contexts, self._previous = self._starts.copy(), np.zeros(
            len(self._sizes), np.int32
        )

    def entries(self) -> np.ndarray:
        """Return the entries for the next step, indexed by order and lane."""
        return self._tables.take(self._contexts).astype(np.int32)

    def advance(
        self, local_symbols: np.ndarray, cum_counts: np.ndarray, hits: np.ndarray
    ) -> None:
        """Record this step's lane-local symbols and prediction hits, and advance the contexts."""
        self._tables[self._contexts.ravel()] = (
            ((cum_counts << 1) - hits).astype(np.int16).ravel()
        )
        self._contexts[0], self._contexts[1] = local_symbols, _pair_slot(
            self._previous, local_symbols
        )
        self._contexts += self._starts
        self._previous = local_symbols

    def rename(self, lane_offsets: np.ndarray, new_cum_counts: np.ndarray) -> None:
        """Remap predictions to ``new_cum_counts``, indexed by lane offset plus the old value."""
        indices = lane_offsets.repeat(self._sizes) + (self._tables >> 1)
        self._tables = new_cum_counts[indices] << 1 | self._tables & 1


def precompute_predictions(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute ``ContextPredictor``'s predictions by order, lane and step, given all the symbols.

    Sorting the steps by context puts each directly after the step its prediction comes from.
    """
    lane_starts = bounds[:-1, None].astype(np.int32)
    history = np.zeros((len(symbols), symbols.shape[1] + 2), np.int32)
    local_symbols = np.subtract(symbols, lane_starts, out=history[:, 2:])
    events = np.arange(symbols.shape[1], dtype=np.int32) << STEP_BITS | local_symbols
    entries = np.empty((2, *symbols.shape), np.int32)
    contexts_by_order = history[:, 1:-1], _pair_slot(history[:, :-2], history[:, 1:-1])
    for order_entries, contexts in zip(entries, contexts_by_order):
        contexts, sorted_events = sort_rows(contexts, events, 2 * STEP_BITS)
        steps = sorted_events >> STEP_BITS
        actual = (sorted_events & (MAX_STEPS - 1)) << 1
        same_context = contexts[:, 1:] == contexts[:, :-1]
        predicted = np.zeros_like(actual)
        np.multiply(actual[:, :-1], same_context, out=predicted[:, 1:])
        predicted[:, 1:] |= (predicted == actual)[:, :-1] & same_context
        np.add(
            sort_rows(steps, predicted, STEP_BITS + 1)[1],
            lane_starts << 1,
            out=order_entries,
        )
    return entries


class Mixer:
    """Combines each lane's symbol frequencies and prediction weights into ranges of ``TOTAL``."""

    def __init__(self, bounds: np.ndarray):
        self._bounds, num_lanes = bounds, len(bounds) - 1
        self._counts = np.ones(bounds[-1], np.int32)
        self._outcomes = np.zeros(
            num_lanes * _NUM_MATCH_STATES * len(_PRIOR_OUTCOMES), np.int64
        )
        self.situation_tables = np.arange(
            0, num_lanes * _NUM_MATCH_STATES, _NUM_MATCH_STATES, np.int32
        )
        self._settle()

    def learn(
        self,
        symbols: np.ndarray,
        outcomes: np.ndarray,
        predictor: ContextPredictor | None = None,
    ) -> None:
        """Update the model with a segment's symbols and outcomes; remap ``predictor`` if given."""
        old_counts = self._counts.copy()
        old_offsets = self._origins
        self._counts += np.bincount(symbols.ravel(), minlength=len(self._counts))
        self._outcomes += np.bincount(outcomes.ravel(), minlength=len(self._outcomes))
        self._settle()
        if predictor:
            predictor.rename(
                old_offsets, self._floors.astype(np.int16).repeat(old_counts)
            )

    def predict(self, entries: np.ndarray, match_states: np.ndarray) -> None:
        """Set the predictions and weights for one or more steps.

        ``match_states`` must already include the per-lane offsets in ``situation_tables``.
        """
        self._guesses, self._situations = entries >> 1, match_states
        indices = match_states.astype(np.intp)
        *self._stakes, self._unit = (weights.take(indices) for weights in self._weights)

    def frequencies(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative and individual counts of ``symbols``."""
        indices = symbols.astype(np.intp)
        return self._floors.take(indices), self._counts.take(indices)

    def ranges(
        self, symbol_keys: np.ndarray, cum_counts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each symbol's range start, range size and prediction hit masks.

        ``symbol_keys`` must identify symbols the same way as the predictions do. A hit mask is -1
        for a correct prediction and 0 otherwise.
        """
        delta, (weight1, weight2) = self._guesses - symbol_keys, self._stakes
        is_below = delta >> 31
        hits = ((delta - 1) >> 31) ^ is_below
        start = (
            self._unit * cum_counts + (weight1 & is_below[0]) + (weight2 & is_below[1])
        )
        return (
            start,
            self._unit * counts + (weight1 & hits[0]) + (weight2 & hits[1]),
            hits,
        )

    def outcomes(self, hits: np.ndarray) -> np.ndarray:
        """Pack each predicted step's match state and ``hits`` into an outcome index."""
        return self._situations << 2 | hits[0] & 1 | hits[1] & 2

    def owners(self) -> np.ndarray:
        """Build the decode table: each symbol, packed for ``unpack_owners``, repeated by count."""
        lane_starts = self._bounds[:-1].astype(np.int32).repeat(np.diff(self._bounds))
        local_symbols = np.arange(len(lane_starts), dtype=np.int32) - lane_starts
        packed = (
            local_symbols << _COUNT_BITS | (self._floors - local_symbols)
        ) << _COUNT_BITS | self._counts
        return packed.repeat(self._counts)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the index in ``owners`` of the symbol whose range contains each lane's target."""
        excess = targets - self._unit * self._guesses
        (weight1, weight2), swapped = (
            self._stakes,
            (self._guesses[1] - self._guesses[0]) >> 31,
        )
        excess[0] -= weight2 & swapped
        excess[1] -= weight1 & ~swapped
        excess &= ~excess >> 31
        order0_targets = (
            targets - np.minimum(excess[0], weight1) - np.minimum(excess[1], weight2)
        )
        return np.minimum(
            self._origins + (order0_targets / self._unit).astype(np.int32), self._lasts
        )

    def _settle(self) -> None:
        prefix_sums = np.append(np.int32(0), self._counts.cumsum(dtype=np.int32))
        lane_offsets = prefix_sums[self._bounds]
        self._origins, self._lasts = lane_offsets[:-1], lane_offsets[1:] - 1
        self._floors = prefix_sums[:-1] - self._origins.repeat(np.diff(self._bounds))

        smoothed = (
            4 * self._outcomes.reshape(-1, len(_PRIOR_OUTCOMES)) + _PRIOR_OUTCOMES
        )
        scale = (TOTAL - TOTAL // 64) // smoothed.sum(axis=1)
        weight1 = smoothed[:, 1] * scale
        weight2 = (smoothed[:, 2] + smoothed[:, 3]) * scale
        unit = (TOTAL - weight1 - weight2) // np.diff(lane_offsets).repeat(
            _NUM_MATCH_STATES
        )
        self._weights = np.array([weight1, weight2, unit], np.int32)


def unpack_owners(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``Mixer.owners`` values into (lane-local symbol, cumulative count, count)."""
    local_symbols = packed >> 2 * _COUNT_BITS
    return (
        local_symbols,
        (packed >> _COUNT_BITS & _COUNT_MASK) + local_symbols,
        packed & _COUNT_MASK,
    )


def _pair_slot(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    return (previous * 181 + current) & (_PAIR_SLOTS - 1)
