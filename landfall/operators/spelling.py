"""Fuzzy name matching by Levenshtein distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import normalize_name
from landfall.operators.lookup import Lookup


def find_closest_spellings(
    names_df: DataFrame, column: str, reference: Lookup
) -> DataFrame:
    """Return the distinct rows of ``names_df`` with the closest ``suggestion`` and ``distance``.

    Both inputs hold their names in ``column``, and names are normalized before comparison. Ties
    go to the spelling that sorts first, and both new columns are null if ``reference`` is empty.

    The edit distance of two strings is at least their difference in length. A first join within
    the same length bucket gives each name an upper bound on its distance, and a second searches
    only the lengths within that bound. The result is exact.
    """
    candidates = reference.select(
        f"{column} AS suggestion",
        normalize_name(column).alias("_known"),
        _length_bucket(F.length(normalize_name(column))).alias("_band"),
    )
    columns = names_df.columns
    min_length = candidates.table.agg(F.min(F.length("_known"))).scalar()

    def find_best_match(df: DataFrame, tolerance: Column) -> DataFrame:
        normalized = normalize_name(column)
        lower = F.greatest(F.length(normalized) - tolerance, F.lit(0))
        upper = F.length(normalized) + tolerance
        buckets = F.explode(F.sequence(_length_bucket(lower), _length_bucket(upper)))
        pairs = candidates.attach_to(
            df.select(*columns, buckets.alias("_band")), ["_band"]
        )
        match = F.struct(
            F.levenshtein(normalized, "_known").alias("distance"), "suggestion"
        )
        best = F.min(F.when(F.col("suggestion").isNotNull(), match)).alias("_best")
        return (
            pairs.groupBy(*columns)
            .agg(best)
            .select(*columns, "_best.suggestion", "_best.distance")
        )

    upper_bound = F.coalesce(
        "distance", F.greatest(F.length(normalize_name(column)), min_length)
    )
    initial_matches = find_best_match(names_df, F.lit(0)).withColumn(
        "_to_beat", upper_bound
    )
    return find_best_match(initial_matches, F.col("_to_beat"))


def _length_bucket(length: Column) -> Column:
    """Bucket lengths on a log scale: one length per bucket for short strings, more for long."""
    return F.floor(16 * F.log1p(length))
