"""Weight texts so that each group of exact or near duplicates counts as a single text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import KEY
from landfall.llm.near_duplicates import SimilarityConfig
from landfall.llm.scratch import Store
from landfall.llm.shingles import compute_shingle_sets
from landfall.operators.lookup import Lookup


def count_near_duplicates(
    texts_df: DataFrame, store: Store, config: SimilarityConfig = SimilarityConfig()
) -> Lookup:
    """Return the ``KEY`` and number of ``copies`` of each row (KEY, lang, text) with duplicates.

    A text is one of n copies if more than half of its sketch hashes each appear in the sketches of
    at least n rows in the same language. This tolerates a few changed words, avoids false matches
    on a shared boilerplate line, and needs no pairwise comparison.
    """
    input_df = texts_df.select(*KEY, "lang", "text")
    sketches_df = store(
        compute_shingle_sets(input_df, config.shingle_words, config.sketch_size)
    )
    hashes_df = sketches_df.selectExpr(
        *KEY, "lang", "int(size(hashes) / 2) AS middle", "explode_outer(hashes) AS hash"
    ).select(*KEY, "middle", F.xxhash64("lang", "hash").alias("value"))
    shared_hashes = Lookup.of(
        hashes_df.groupBy("value").count().where("count > 1"), store
    )
    counts_desc = F.sort_array(F.collect_set(F.struct("count", "value")), asc=False)[
        "count"
    ]
    by_text = shared_hashes.attach_to(hashes_df, ["value"], "inner").groupBy(
        *KEY, "middle"
    )
    counts_df = by_text.agg(F.get(counts_desc, F.col("middle")).alias("copies"))
    return Lookup.of(counts_df.where("copies > 1").drop("middle"), store)


def with_duplicate_weight(df: DataFrame, duplicate_counts: Lookup) -> DataFrame:
    """Add a ``weight`` column to ``df`` (KEY, ...): 1 if unique, or 1 / n for each of n copies."""
    weight = F.coalesce(1 / F.col("copies"), F.lit(1.0))
    return (
        duplicate_counts.attach_to(df, KEY).withColumn("weight", weight).drop("copies")
    )
