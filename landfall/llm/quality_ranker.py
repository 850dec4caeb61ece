"""Learn document quality from pairwise preferences with the Bradley-Terry model.

A document's *strength* is a weighted sum of its text features, and it is preferred to another
document with probability sigmoid(difference in strength). The weights minimise the logistic loss
over document pairs. A quantile of the corpus's strengths serves as the classification threshold.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import Batches, iter_text_blocks
from landfall.llm.corpus import whole_text
from landfall.llm.scratch import Store, scratch_tables
from landfall.llm.text_stats import count_repeated_words, text_statistics
from landfall.llm.words import Words
from landfall.operators.lookup import Lookup
from landfall.workspace import materialize

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = [
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "|",
    "#*$%&",
    "<>{}[]",
    punctuation,
]
FEATURE_COUNT = len(_CHARACTER_CLASSES) + 6

_QUANTILES = [step / 1000 for step in range(1001)]
_STRENGTH_DECIMALS = 3


def preferences_from_labels(labels: DataFrame, num_draws: int = 16) -> DataFrame:
    """Sample (winner, loser) pairs in which the winner has ``label`` 1 and the loser has label 0.

    Each draw hashes the documents into as many buckets as the minority class has rows, and every
    bucket containing both labels yields one pair. Rows with a null ``doc_id`` or label are dropped.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    draws_df = labels.select(
        "*", F.explode(F.lit(list(range(num_draws)))).alias("draw")
    )
    draw_hash = F.xxhash64("draw", "doc_id")

    def sample_doc_id(label: int) -> Column:
        return F.min_by("doc_id", F.when(F.col("label") == label, draw_hash))

    buckets = draws_df.groupBy("draw", F.pmod(draw_hash, max(min(class_counts), 1)))
    pairs_df = buckets.agg(
        sample_doc_id(1).alias("winner"), sample_doc_id(0).alias("loser")
    )
    return pairs_df.select("winner", "loser").dropna()


def rank_quality(
    documents: DataFrame,
    preferences: DataFrame,
    quantile: float | None = None,
    cutoff: float = 0.7,
    max_pairs: int = 50_000,
    ridge: float = 1e-3,
) -> DataFrame:
    """Return doc_id, strength, a score from 0 to 1 and a binary ``predicted`` label for each row.

    The weights are fitted on a hash-based sample of at most ``max_pairs`` (winner, loser) pairs
    from ``preferences``. Strength depends only on the document's text. The score increases with
    strength and equals ``cutoff`` at the given ``quantile`` of all strengths; documents at or above
    that threshold are predicted high quality. If ``quantile`` is None, the quantile that best
    separates winners from losers is used.

    Null texts are treated as empty. Empty texts, long texts and rows with null or duplicate ids are
    scored normally. Pairs that reference an unknown document are ignored, and with no pairs all
    documents tie at the threshold. Extra columns are ignored, and empty input gives empty output.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), whole_text())
    with scratch_tables(documents.sparkSession) as store:
        features_df = store(
            texts_df.mapInArrow(_describe, "doc_id long, features array<float>")
        )
        winners, losers = _sample_pair_features(
            features_df, preferences, max_pairs, store
        )
        weights = fit_bradley_terry(winners - losers, ridge)
        strength = sum(
            F.col("features")[i] * float(weight) for i, weight in enumerate(weights)
        )
        strengths_df = materialize(
            features_df.select("doc_id", strength.alias("strength"))
        )

    quantiles = _QUANTILES if quantile is None else [quantile]
    candidates = strengths_df.agg(
        F.percentile(F.round("strength", _STRENGTH_DECIMALS), quantiles)
    ).first()[0]
    threshold = _find_best_threshold(
        np.array(candidates or [0.0]), winners @ weights, losers @ weights
    )
    odds_against = (1 - cutoff) * F.exp(threshold - F.col("strength"))
    scored_df = strengths_df.withColumn("score", cutoff / (cutoff + odds_against))
    return scored_df.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights that minimise the logistic loss on winner-minus-loser feature differences.

    Features are scaled to unit RMS and ``ridge`` sets the L2 penalty, which makes the loss strictly
    convex. Runs Newton's method with step halving until the loss stops decreasing.
    """
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    rms = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 1e-6)
    scaled = differences / rms

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ candidate).mean()
            + ridge / 2 * candidate @ candidate
        )

    previous_loss = math.inf
    while previous_loss - (current_loss := compute_loss(weights)) > 1e-12:
        error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = ridge * weights - scaled.T @ error_probs / len(scaled)
        hessian = (scaled.T * (error_probs * (1 - error_probs))) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        previous_loss = current_loss
    return weights / rms


def _sample_pair_features(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int, store: Store
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the winner and loser feature matrices for at most ``max_pairs`` pairs."""
    sides = ["winner", "loser"]
    pairs_df = preferences.select(
        *(F.col(side).cast("long") for side in sides)
    ).dropna()
    pairs_df = store(pairs_df.orderBy(F.xxhash64(*sides), *sides).limit(max_pairs))
    id_lookup = Lookup.of(
        pairs_df.select(F.explode(F.array(*sides)).alias("doc_id")), store
    )
    by_doc_id = id_lookup.attach_to(features_df, ["doc_id"], "semi").groupBy("doc_id")
    feature_lookup = Lookup.of(
        by_doc_id.agg(F.min("features").alias("features")), store
    )
    for side in sides:
        side_lookup = feature_lookup.select(
            f"doc_id AS {side}", f"features AS of_{side}"
        )
        pairs_df = side_lookup.attach_to(pairs_df, [side], "inner")
    sample = pairs_df.toArrow().sort_by([(side, "ascending") for side in sides])
    flattened = (
        sample[f"of_{side}"].combine_chunks().flatten().to_numpy() for side in sides
    )
    winners, losers = (
        values.astype(np.float64).reshape(-1, FEATURE_COUNT) for values in flattened
    )
    return winners, losers


def _find_best_threshold(
    candidates: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> float:
    """Return the candidate with the fewest misclassifications, taking the most central on ties."""
    errors = np.searchsorted(np.sort(winners), candidates) - np.searchsorted(
        np.sort(losers), candidates
    )
    best = candidates[errors == errors.min()]
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])


def _describe(batches: Batches) -> Iterator[pa.RecordBatch]:
    class_masks = np.array(
        [np.isin(np.arange(256), list(chars.encode())) for chars in _CHARACTER_CLASSES]
    )
    for block in iter_text_blocks(batches):
        words = Words(block["text"])
        stats = text_statistics(block["text"], words)
        texts = np.split(words.data, words.byte_offsets[1:-1])
        byte_frequencies = np.array(
            [np.bincount(t, minlength=256) / max(len(t), 1) for t in texts]
        )
        per_word = 1 / np.maximum(words.counts, 1)
        features = np.column_stack(
            [
                np.sqrt(byte_frequencies @ class_masks.T),
                np.log1p(words.counts),
                np.log1p(stats["word_chars"] * per_word),
                np.sqrt(stats["n_dup_lines"] * per_word),
                count_repeated_words(words, 1) * per_word,
                count_repeated_words(words, 2) * per_word,
                stats["n_repeat_words"] * per_word,
            ]
        )
        feature_vectors = pa.array(list(features.astype(np.float32)))
        yield pa.record_batch({"doc_id": block["doc_id"], "features": feature_vectors})
