"""Test the pairwise quality ranker on synthetic preferences and held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.corpus import read_table
from landfall.llm.quality_ranker import (
    fit_bradley_terry,
    preferences_from_labels,
    rank_quality,
)
from landfall.llm.queries import quality_scores
from tests.compare import assert_rows, to_sorted_tuples
from tests.llm.made_up import make_documents_df, edge_case_documents, random_text
from tests.made_up import frame

PAIR_SCHEMA = "winner long, loser long"


def test_bradley_terry_fit_recovers_true_weights():
    rng = np.random.default_rng(2)
    true_weights = np.array([2.0, -0.01, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3)) * [1, 100, 1]
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs), ridge=1e-6
    )
    assert fitted_weights * [1, 100, 1] == pytest.approx([2, -1, 0], abs=0.08)


def test_preferences_pair_positive_with_negative_documents(spark):
    labels = [(doc_id, int(doc_id >= 5)) for doc_id in range(50)] + [
        (None, 0),
        (50, None),
    ]
    pairs = preferences_from_labels(
        frame(spark, "doc_id long, label int", labels)
    ).collect()
    assert 5 <= len(pairs) <= 16 * 5
    assert all(5 <= winner < 50 and loser < 5 for winner, loser in pairs)


def test_quantile_controls_positive_prediction_rate(spark):
    clean_rows = [(i, random_text(i, 60 + i)) for i in range(67)]
    noisy_rows = [
        (100 + n, random_text(100 + n, 60 + n).upper().replace(" ", "!! "))
        for n in range(20)
    ]
    preferences_df = frame(
        spark, PAIR_SCHEMA, [(n, 100 + n) for n in range(10)] + [(1, None), (1, 777)]
    )
    input_df = make_documents_df(spark, clean_rows + noisy_rows + edge_case_documents())
    actual = (
        rank_quality(input_df, preferences_df, quantile=0.3)
        .orderBy("strength")
        .collect()
    )

    scores = [row.score for row in actual]
    assert (
        len(actual) == 100
        and scores == sorted(scores)
        and 0 <= scores[0] < scores[-1] <= 1
    )
    assert all(row.predicted == (row.score >= 0.7) for row in actual)
    assert sum(row.predicted for row in actual) == pytest.approx(70, abs=1)
    assert {doc_id for doc_id, _ in noisy_rows} <= {
        row.doc_id for row in actual if not row.predicted
    }


def test_empty_preferences_give_tied_scores_and_positive_predictions(spark):
    result_df = rank_quality(
        make_documents_df(spark, [(1, "a"), (2, None)]), frame(spark, PAIR_SCHEMA, [])
    )
    assert_rows(result_df.select("score", "predicted"), [(0.7, 1)] * 2)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores_df = quality_scores(spark, medium_dir)
    labels_df = read_table(spark, medium_dir, "labels")
    labeled_rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in labeled_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in labeled_rows
            if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)

    flipped_quality = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = labels_df.join(scores_df, "doc_id").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_rows(quality_scores(spark, str(tmp_path)), to_sorted_tuples(scores_df))
