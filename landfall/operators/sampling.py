"""Exact-size stratified sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.missing import is_floating, nan_to_null
from landfall.operators.frames import count_by
from landfall.operators.lookup import Lookup
from landfall.workspace import materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int = 0,
    content: Sequence[str] | None = None,
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, without replacement.

    Each row is scored by hashing the ``seed``, its ``content`` columns (all by default) and its
    position in its file, but not the file name. The lowest-scoring rows of each stratum are
    selected. Nulls form their own strata, and NaN is treated as null.

    No stratum is fully sorted and the full rows are never shuffled. Scores are counted in buckets
    that narrow towards ``fraction``, near which the cutoff lies. Only the bucket containing the
    cutoff is ranked, and its size is about the square root of the stratum's row count.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    key = {
        f"_stratum_{name}": (
            nan_to_null(name) if is_floating(df.schema[name]) else F.col(name)
        )
        for name in strata
    }
    row_hash = F.xxhash64(F.lit(seed), "_place", *(content or df.columns))
    offset = F.shiftrightunsigned(row_hash, 11) / 2.0**53 - fraction
    bucket = F.coalesce(
        F.signum(offset) * F.floor(4 * F.log2(F.abs(offset)) + 5000), F.lit(0.0)
    )
    score = F.struct(offset, "_place", "_file")
    scored_df = _with_row_position(df).withColumns(
        {**key, "_draw": score, "_band": bucket.cast("int")}
    )

    window = Window.partitionBy(*key)
    sample_size = F.ceil(F.sum("n").over(window) * F.lit(Decimal(str(fraction))))
    preceding_count = F.sum("n").over(window.orderBy("_band")) - F.col("n")
    cutoff_buckets = (
        count_by(scored_df, *key, "_band", name="n")
        .withColumn("_needed", sample_size - preceding_count)
        .where("_needed BETWEEN 1 AND n")
        .drop("n")
    )
    candidates = Lookup.of(cutoff_buckets).attach_to(
        scored_df, [*key, "_band"], "inner", nulls_equal=True
    )
    cutoffs = (
        candidates.withColumn("_rank", F.row_number().over(window.orderBy("_draw")))
        .where("_rank = _needed")
        .select(*key, F.col("_draw").alias("_last_draw"))
    )
    with_cutoff = Lookup.of(cutoffs).attach_to(
        scored_df, list(key), "inner", nulls_equal=True
    )
    return with_cutoff.where("_draw <= _last_draw").select(df.columns)


def _with_row_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_place`` as a stable row identifier that also distinguishes duplicates.

    Parquet provides a per-file row index, which is unchanged if the table is moved. Other sources
    are assigned IDs in scan order and then checkpointed.
    """
    try:
        row_index = F.col("_metadata.row_index")
        return df.withColumns(
            {"_file": F.col("_metadata.file_path"), "_place": row_index}
        )
    except AnalysisException:
        id_columns = {"_file": F.lit(""), "_place": F.monotonically_increasing_id()}
        return materialize(df.withColumns(id_columns))
