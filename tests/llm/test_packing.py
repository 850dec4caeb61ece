"""Test sequence packing on synthetic documents against a reference that fills one bin at a time."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from landfall.llm.packing import assemble_sequences, best_two_fit, pack_documents
from landfall.llm.tokens import ID_DTYPE
from landfall.workspace import materialize
from tests.llm.made_up import make_documents_df, edge_case_documents, random_text


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            pair = max(pairs, key=lambda candidate: (sum(candidate), min(candidate)))
            remaining_counts = Counter([*remaining, current_bin[-1]]) - Counter(pair)
            remaining = sorted(remaining_counts.elements(), reverse=True)
            current_bin[-1:] = pair
        bins.append(current_bin)
    return bins


def planned_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        pattern
        for pattern, count in best_two_fit(Counter(lengths), capacity)
        for _ in range(count)
    ]


def test_pair_swap_fills_gap_left_by_greedy_packing():
    assert planned_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 12)), k=150)
    assert planned_bins(lengths, 40) == reference_packing(lengths, 40)


def test_packs_each_token_exactly_once_without_gaps(spark, tokenizer):
    rows = [
        (index, random_text(index, index % 45)) for index in range(200)
    ] + edge_case_documents()
    rows += [(300, " a" * 63), (301, " a" * 64), (302, " a" * 127)]
    packed_df = materialize(
        pack_documents(make_documents_df(spark, rows), tokenizer, capacity=64)
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_DTYPE
        )
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        for index, (start, chunk_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[
                doc_id,
                index,
                start,
                len(chunk_tokens),
                chunk_tokens.tobytes(),
                zlib.crc32(chunk_tokens),
            ] += 1
    assert Counter(chunk[:6] for chunk in chunks) == expected

    sequences: dict[int, bytes] = {}
    for chunk in chunks:
        assert 4 * chunk.offset == len(sequences.setdefault(chunk.sequence_id, b""))
        sequences[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) == len(planned_bins([chunk.length for chunk in chunks], 64))
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )
