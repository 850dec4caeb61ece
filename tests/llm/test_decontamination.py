"""Tests for benchmark decontamination on synthetic data, checked against a brute-force search."""

import random
import re

import pytest

from landfall.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_rows
from tests.llm.made_up import (
    assert_extra_columns_unchanged,
    make_documents_df,
    unique_words_text,
    edge_case_documents,
    random_text,
)
from tests.made_up import frame

ITEM_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window: int) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, item_words in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(len(item_words) - window + 1, 1)):
            ngram_index.setdefault(item_words[start : start + window], set()).add(
                item_id
            )
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, doc_words in ((doc_id, words(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if item_ids := ngram_index.get(doc_words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                sorted(map(str, matched_ids)),
            )
        )
    return results


def assert_matches_reference(spark, rows, items, window: int = 10) -> None:
    result_df = find_contamination(
        make_documents_df(spark, rows), frame(spark, ITEM_SCHEMA, items), window
    )
    expected = brute_force_contamination(rows, items, window)
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "items"), expected)


def test_matches_ten_word_overlaps_at_any_offset_but_not_nine(spark):
    items = [
        (9, unique_words_text("q", 40)),
        (10, unique_words_text("q", 30, 15)),
        (10, unique_words_text("q", 30, 15)),
    ]
    items += [(11, "Why, É?"), (12, None), (13, "..."), (None, random_text(907, 12))]
    items += [(14, random_text(905, 30_000)[-200:])]
    rows = [
        (i, f"{random_text(i, i % 7)} {unique_words_text('Q', i + 10, i)}.")
        for i in range(31)
    ]
    rows += [(40 + i, f"x {unique_words_text('q', i + 9, i)} y") for i in range(31)]
    rows += [
        (80, "WHY-É"),
        (81, "why é"),
        (82, unique_words_text("q", 40).replace(" ", "_\n")),
    ]
    assert_matches_reference(spark, rows + edge_case_documents(), items)


@pytest.mark.parametrize("window", [10, 4])
def test_matches_variable_length_items_in_repetitive_text(spark, no_broadcasts, window):
    rng = random.Random(window)

    def make_text(length: int) -> str:
        return " ".join(rng.choices("abc", [8, 4, 1], k=length))

    items = [(length, make_text(length)) for length in range(3, 25)] + [
        (1, "z"),
        (2, "c c"),
    ]
    rows = [(doc_id, make_text(rng.randrange(50))) for doc_id in range(60)] + [
        (60, "z a z")
    ]
    assert_matches_reference(spark, rows, items, window)


def test_only_ascii_delimiters_separate_words(spark):
    code_points = [*range(0x100), 0x2003, 0x2028, 0x3002, 0xFFFD, 0x1F600]
    assert_matches_reference(
        spark, [(cp, f"one{chr(cp)}two") for cp in code_points], [(1, "one two")]
    )


def test_drops_contaminated_rows_and_keeps_all_for_empty_benchmark(spark):
    input_df = make_documents_df(
        spark, [(1, "the answer is four"), (1, "no answer"), (2, None)]
    )
    clean_df = drop_contaminated(
        input_df, frame(spark, ITEM_SCHEMA, [(1, "Answer is")])
    )
    assert_rows(clean_df.select("doc_id", "text"), [(1, "no answer"), (2, None)])
    assert_extra_columns_unchanged(clean_df)
    assert drop_contaminated(input_df, frame(spark, ITEM_SCHEMA, [])).count() == 3
