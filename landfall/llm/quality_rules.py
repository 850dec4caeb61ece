"""Filter out documents that are too short, too repetitive, or per-language perplexity outliers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.copies import count_near_duplicates, with_duplicate_weight
from landfall.llm.corpus import KEY, to_keyed_rows, from_keyed_rows
from landfall.llm.kneser_ney import NgramModel
from landfall.llm.scratch import scratch_tables
from landfall.llm.text_stats import STATISTICS, text_statistics
from landfall.llm.words import Words
from landfall.operators.lookup import Lookup
from landfall.workspace import materialize

_ID_COLUMNS = [*KEY, "doc_id", "language"]
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _ID_COLUMNS + STATISTICS), "surprise double"]
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and the per-language perplexity bounds.

    On a log scale, the bounds lie ``fence`` interquartile ranges beyond the quartiles of the
    language's documents that pass the base rules. Each duplicate group counts as one document, and
    the quartiles are estimated as one median absolute deviation from the median, which makes them
    robust to outliers. To avoid rejecting harmless variation in a very uniform corpus, each bound
    is at least a factor of ``least_factor`` from the median. Templates and lists fall below the
    lower bound; gibberish and words corrupted by symbols exceed the upper bound.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    fence: float = 3.0
    least_factor: float = 5.0


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag per row of ``documents`` (doc_id, lang, text).

    Returns doc_id, the ``STATISTICS``, base_failed, kept, the per-word perplexity under a model
    trained on all documents in the same language, and that language's lower_band and upper_band.

    Null and empty texts have no words and fail the base rules; long texts are not truncated. Null
    and empty languages are grouped as one separate language. Bounds are inclusive, and a language
    in which every document fails the base rules has none. Null ids, duplicate ids and duplicate
    rows are evaluated normally, but each group of exact or near duplicates is weighted as one text
    in the model and the bounds. Extra columns are ignored, and empty input gives empty output.
    """
    return _apply_quality_rules(to_keyed_rows(documents, "lang"), rules).drop(*KEY)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``documents`` that pass ``evaluate_quality``, unchanged."""
    keyed_df = to_keyed_rows(documents, "lang")
    rejected_keys = Lookup.of(
        _apply_quality_rules(keyed_df, rules).where("NOT kept").select(KEY)
    )
    return from_keyed_rows(rejected_keys.attach_to(keyed_df, KEY, "anti"))


def _apply_quality_rules(keyed_df: DataFrame, rules: QualityRules) -> DataFrame:
    texts_df = keyed_df.selectExpr(
        *KEY, "cast(row.doc_id AS long) AS doc_id", "lang", "text"
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    within_bounds = F.col("perplexity").between(
        F.col("lower_band"), F.col("upper_band")
    )
    with scratch_tables(keyed_df.sparkSession) as store:
        duplicate_counts = count_near_duplicates(texts_df, store)
        model = NgramModel.train(
            with_duplicate_weight(texts_df, duplicate_counts),
            rules.order,
            store,
            "weight",
        )
        metrics_df = store(model.score(texts_df, _compute_metrics, _METRICS_SCHEMA))
        metrics_df = metrics_df.withColumns(
            {
                "base_failed": too_short | too_repetitive,
                "perplexity": F.exp(_log_perplexity()),
            }
        )
        passed_df = with_duplicate_weight(
            metrics_df.where("NOT base_failed"), duplicate_counts
        )
        bounds_lookup = Lookup.of(_compute_perplexity_bounds(passed_df, rules), store)
        results_df = bounds_lookup.attach_to(metrics_df, ["language"]).select(
            *KEY,
            "doc_id",
            *STATISTICS,
            "base_failed",
            (~F.col("base_failed") & within_bounds).alias("kept"),
            "perplexity",
            "lower_band",
            "upper_band",
        )
        return materialize(results_df)


def _compute_metrics(block: pa.RecordBatch, surprises: np.ndarray) -> pa.RecordBatch:
    id_columns = {name: block[name] for name in _ID_COLUMNS}
    statistics = text_statistics(block["text"], Words(block["text"]))
    return pa.record_batch(id_columns | statistics | {"surprise": surprises})


def _log_perplexity() -> Column:
    """Return the mean surprisal per word, counting the end-of-text token as a word."""
    return F.col("surprise") / (F.col("n_words") + 1)


def _compute_perplexity_bounds(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the lower and upper perplexity bounds for each language.

    Rounding keeps cardinality low, so tasks aggregate all documents into small histograms.
    """
    bucket = F.round(_log_perplexity(), 2).alias("level")
    scaled_weight = F.greatest(F.round(1000 * F.sum("weight")).cast("long"), F.lit(1))
    histogram_df = metrics_df.groupBy("language", bucket).agg(
        scaled_weight.alias("mass")
    )
    weighted_median = F.percentile("level", 0.5, F.col("mass")).over(
        Window.partitionBy("language")
    )
    median = F.col("median")
    deviation = F.percentile(F.abs(F.col("level") - median), 0.5, F.col("mass"))
    factor = F.greatest(
        F.exp((1 + 2 * rules.fence) * deviation), F.lit(rules.least_factor)
    )
    by_language = histogram_df.withColumn("median", weighted_median).groupBy(
        "language", "median"
    )
    return by_language.agg(
        (F.exp(median) / factor).alias("lower_band"),
        (F.exp(median) * factor).alias("upper_band"),
    ).drop("median")
