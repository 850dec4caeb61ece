"""Test near-duplicate clustering on synthetic documents against a brute-force reference."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from landfall.llm import components, near_duplicates
from landfall.llm.components import connected_components
from landfall.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from landfall.llm.scratch import scratch_tables
from landfall.llm.shingles import estimate_jaccard, similarity_lower_bound
from tests.compare import assert_rows
from tests.llm.made_up import (
    assert_extra_columns_unchanged,
    make_documents_df,
    unique_words_text,
    edge_case_documents,
    random_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(rows) -> list[tuple]:
    shingle_sets = {row: shingles(row[1]) for row in rows}
    clusters = {row: {row} for row in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if (
            0
            < 3 * len(shingle_sets[left] | shingle_sets[right])
            <= 4 * len(shingle_sets[left] & shingle_sets[right])
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    canonical_rows = [
        min(clusters[row], key=lambda r: math.inf if r[0] is None else r[0])
        for row in rows
    ]
    return [
        (row[0], len(shingle_sets[row]), canonical[0], row == canonical)
        for row, canonical in zip(rows, canonical_rows)
    ]


def apply_random_edits(
    text: str, rng: random.Random, num_edits: int, vocab_size: int
) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(vocab_size)}"
    return " ".join(words)


def hard_cases() -> list[tuple]:
    rng = random.Random(7)
    boilerplate = unique_words_text("p", 64)
    texts = [
        unique_words_text("at", 44),
        unique_words_text("at", 34),
        unique_words_text("under", 44),
        unique_words_text("under", 33),
    ]
    texts += [
        unique_words_text("chain", 100 + 10 * step, 10 * step) for step in range(15)
    ]
    texts += [
        f"{boilerplate} {unique_words_text(f'own{n}x', n % 40)}"
        for n in range(3, 100)
        if n % 40 > 2
    ]
    texts += [
        apply_random_edits(unique_words_text("b", 120), rng, rng.randint(1, 4), 10**6)
        for _ in range(80)
    ]
    texts += [
        apply_random_edits(unique_words_text("c", 70), rng, 2, 1) for _ in range(120)
    ]
    texts += ["Few Words", "few\twords", "É", "é", *[random_text(1, 50)] * 30]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force_on_edge_cases(spark):
    rows = hard_cases() + edge_case_documents()
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, rows)),
        brute_force_clusters(rows),
    )


def test_clusters_match_brute_force_without_hub_pairs_or_broadcast(
    spark, monkeypatch, no_broadcasts
):
    empty_pairs_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(near_duplicates, "_hub_pairs", lambda *_: empty_pairs_df)
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, hard_cases())),
        brute_force_clusters(hard_cases()),
    )


def test_comparisons_per_document_are_bounded_for_large_noisy_cluster(
    spark, monkeypatch
):
    rng = random.Random(8)
    comparison_counts = []
    original_similar = near_duplicates._similar
    rows = [
        (doc_id, apply_random_edits(unique_words_text("w", 150), rng, doc_id % 9, 60))
        for doc_id in range(900)
    ]

    def similar_spy(pairs, *args):
        comparison_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_similar", similar_spy)
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, rows)),
        brute_force_clusters(rows),
    )
    assert sum(comparison_counts) < 8 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = unique_words_text("w", 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, f"{text} more"), (5, None), (6, "")],
    )
    assert_extra_columns_unchanged(deduplicated_df)


def test_jaccard_estimate_uses_bottom_k_of_union(spark):
    estimate = estimate_jaccard(F.lit([1, 2, 4, 9]), F.lit([2, 3, 4, 9]), sketch_size=4)
    assert spark.range(1).select(estimate).first()[0] == 0.5


@pytest.mark.parametrize(
    ("miss_rate", "expected"), [(0.01, 0), (0.07, 0.25), (0.32, 0.5)]
)
def test_similarity_lower_bound_follows_binomial_tail(miss_rate, expected):
    assert similarity_lower_bound(0.5, 4, miss_rate) == expected


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 200)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain_df = spark.range(-500, 500).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 3000).selectExpr("id AS a", "1000L AS b")
    with scratch_tables(spark) as store:
        by_component = connected_components(
            chain_df.union(star_df), store
        ).table.groupBy("component")
        component_stats_df = by_component.agg(
            F.min("node"), F.max("node"), F.count("*")
        ).drop("component")
        assert_rows(component_stats_df, [(-500, 500, 1001), (1000, 2999, 2000)])
