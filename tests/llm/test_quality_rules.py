"""Test the language model and quality rules on synthetic text against the textbook formulas."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.llm.kneser_ney import NgramModel
from landfall.llm.quality_rules import drop_low_quality, evaluate_quality
from landfall.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.made_up import (
    assert_extra_columns_unchanged,
    make_near_duplicates,
    make_documents_df,
    unique_words_text,
    edge_case_documents,
    random_text,
)
from tests.made_up import frame


class ReferenceKneserNeyModel:
    """Byte-level interpolated modified Kneser-Ney, pruning singleton n-grams for n >= 3."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[size] = [0, *self.estimated(Counter(counts.values()))]
            if size >= 3:
                self.discounts[size][1] = 1
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimated(count_of_counts: Counter) -> list[float]:
        if count_of_counts[1] and count_of_counts[2] and count_of_counts[3]:
            base = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                n - (n + 1) * base * count_of_counts[n + 1] / count_of_counts[n]
                for n in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1.0, 1.5]

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + text.encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def chance(self, ngram: bytes) -> float:
        lower_order_prob = self.chance(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        ngram_count = counts.get(ngram[-1], 0)
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def surprise(self, text: str) -> float:
        return -sum(math.log(self.chance(ngram)) for ngram in self.grams(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([random_text(1, 300)], 3)
    for context in (b"an", b"?n", b"\xff\xff"):
        assert sum(
            model.chance(context + bytes([next_byte])) for next_byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 5])
def test_surprisal_matches_reference_with_and_without_broadcast(spark, settings, order):
    training_texts = {
        "aa": [random_text(seed, 80) for seed in (1, 2, 3, 4)],
        "bb": [unique_words_text("é", 150), ""],
    }
    training_rows = [
        (lang, text) for lang, texts in training_texts.items() for text in texts
    ]
    eval_rows = [
        *training_rows,
        ("aa", random_text(9, 40)),
        ("aa", "?!\0😀"),
        ("bb", random_text(1, 9)),
        ("cc", "unknown"),
    ]
    reference_models = {
        lang: ReferenceKneserNeyModel(training_texts.get(lang, []), order)
        for lang, _ in eval_rows
    }
    expected = {
        (lang, text): reference_models[lang].surprise(text) for lang, text in eval_rows
    }

    def build_output_batch(batch, surprisals):
        return pa.record_batch(
            {"lang": batch["lang"], "text": batch["text"], "p": surprisals}
        )

    model = NgramModel.train(
        frame(spark, "lang string, text string", training_rows), order
    )
    eval_df = frame(spark, "lang string, text string", eval_rows)
    for limit in ("100000000", "-1"):
        settings({BROADCAST_LIMIT_SETTING: limit})
        actual = model.score(
            eval_df, build_output_batch, "lang string, text string, p double"
        ).collect()
        assert {(row.lang, row.text): row.p for row in actual} == pytest.approx(
            expected, rel=1e-5
        )


def test_rejects_documents_outside_per_language_perplexity_band(spark):
    rng = random.Random(3)

    def make_gibberish() -> str:
        return " ".join(
            "".join(rng.choices("QWXZ0123456789+/=", k=8)) for _ in range(60)
        )

    clean_rows = [(i, random_text(i, 50 + i)) for i in range(60)]
    low_perplexity_text = " ".join(rng.choices("0123456789", k=60))
    half_repeated = f"{random_text(70, 15)} {random_text(71, 30)} {random_text(70, 15)}"
    rows = [
        (100, make_gibberish()),
        (101, low_perplexity_text),
        (102, random_text(102, 49)),
        (103, half_repeated),
    ]
    rows += [
        (104, f"{random_text(72, 16)} {random_text(73, 30)} {random_text(72, 16)}")
    ]
    null_lang_rows = [(200 + i, make_gibberish()) for i in range(10)]
    input_df = make_documents_df(
        spark, clean_rows + rows + null_lang_rows + edge_case_documents()
    )
    input_df = input_df.withColumn(
        "lang", F.expr("if(doc_id BETWEEN 200 AND 299, NULL, lang)")
    )

    actual = evaluate_quality(input_df).collect()
    assert len(actual) == input_df.count()
    assert {row.doc_id for row in actual if row.base_failed} == {
        102,
        104,
        *range(900, 905),
        None,
    }
    rejected = {
        row.doc_id: row for row in actual if not row.kept and not row.base_failed
    }
    assert rejected.keys() == {100, 101}
    assert rejected[100].perplexity > rejected[100].upper_band
    assert rejected[101].perplexity < rejected[101].lower_band
    assert all(row.kept is False for row in actual if row.base_failed)


@pytest.mark.parametrize("changed_words", [0, 2])
def test_rejects_gibberish_when_one_third_of_rows_are_duplicates(spark, changed_words):
    # Synthetic gibberish: prose with every sixth word replaced by random characters.
    rng = random.Random(3)
    words = random_text(100, 120).split()
    words[::6] = ("".join(rng.choices("QWXZ0123456789+/=", k=4)) for _ in range(20))
    rows = [
        *((doc_id, random_text(doc_id, 120)) for doc_id in range(60)),
        (100, " ".join(words)),
    ]
    rows += make_near_duplicates(
        f"{random_text(200, 100)} {random_text(201, 20)}",
        range(200, 231),
        changed_words,
    )

    actual = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [row.doc_id for row in actual if row.perplexity > row.upper_band] == [100]
    assert actual[0].upper_band / actual[0].lower_band == pytest.approx(25)


def test_drops_low_quality_rows_that_share_an_id_with_valid_rows(spark):
    filtered_df = drop_low_quality(
        make_documents_df(spark, [(1, random_text(1, 50)), (1, "short"), (2, None)])
    )
    assert_extra_columns_unchanged(filtered_df)
    assert [row.text for row in filtered_df.collect()] == [random_text(1, 50)]
