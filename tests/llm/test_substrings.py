"""Test substring deduplication on synthetic text against a brute-force reference."""

import math
import random

import pytest

from landfall.llm.corpus import to_keyed_rows
from landfall.llm.de_bruijn import build_nonbranching_paths, find_repeated_edges
from landfall.llm.substrings import remove_repeated_spans
from tests.compare import assert_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    unique_words_text,
    edge_case_documents,
    random_text,
    split_words,
)


def brute_force_repeated_spans(rows, window_words: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            ngram = tuple(words[start : start + window_words])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_words))
            seen.add(ngram)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        results[doc_id, text] = (
            doc_id,
            " ".join(retained_words),
            len(duplicate_positions),
        )
    return [results[row] for row in rows]


def assert_matches_reference(spark, rows, window_words: int, **options) -> None:
    output_rows = remove_repeated_spans(
        make_documents_df(spark, rows), window_words, **options
    ).collect()
    actual = [
        (row.doc_id, " ".join(split_words(row.text)), row.n_removed)
        for row in output_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_spans(rows, window_words), key=repr
    )
    assert all(
        row[name] == f"their {name}"
        for row in output_rows
        for name in CONFLICTING_COLUMNS
    )


def test_matches_reference_on_duplicates_shared_spans_and_edge_cases(spark):
    shared_span = unique_words_text("p", 60)
    long_text = unique_words_text("l", 1500)
    rows = [
        (doc_id, f"{random_text(doc_id, 9)} {shared_span} {random_text(-doc_id, 9)}")
        for doc_id in range(60)
    ]
    rows += [
        (100, long_text),
        (101, long_text),
        (102, long_text.replace("l700 ", "changed ")),
    ]
    rows += [
        (103, "again " * 3000),
        (104, unique_words_text("p", 19)),
        (105, unique_words_text("p", 20).upper()),
    ]
    assert_matches_reference(spark, rows + edge_case_documents(), 20)


@pytest.mark.parametrize("label_bits", [48, 3])
def test_overlapping_repeats_match_reference_despite_label_collisions(
    spark, no_broadcasts, label_bits
):
    rng = random.Random(label_bits)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randrange(60)))) for n in range(40)]
    assert_matches_reference(spark, rows + rows[:3], 5, label_bits=label_bits)


def test_preserves_nulls_and_whitespace_in_retained_text(spark):
    rows = [(1, "a b c"), (2, " x\ty\na  b\nc d\n\ne"), (3, "a b c\n"), (4, None)]
    actual = (
        remove_repeated_spans(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["a b c", " x\ty\nd\n\ne", "", None]
    assert [row.removed for row in actual] == [[], [(2, 5)], [(0, 3)], []]


def test_periodic_text_forms_single_path(spark):
    edges = find_repeated_edges(
        to_keyed_rows(make_documents_df(spark, [(1, "a b " * 100)])), window_words=3
    )
    assert_rows(
        build_nonbranching_paths(edges).select("start", "stop", "walkers.shift"),
        [(0, 196, [2])],
    )


def test_paths_split_at_document_overlap_boundaries(spark):
    rows = [
        (1, unique_words_text("w", 12)),
        (2, unique_words_text("w", 12)),
        (3, f"own {unique_words_text('w', 9, 4)} end"),
    ]
    paths_df = build_nonbranching_paths(
        find_repeated_edges(
            to_keyed_rows(make_documents_df(spark, rows)), window_words=3
        )
    )
    assert_rows(
        paths_df.select("source_id", "start", "stop", "walkers.id", "walkers.shift"),
        [(1, 0, 4, [2], [0]), (1, 4, 7, [2, 3], [0, -3]), (1, 7, 10, [2], [0])],
    )
