"""Compute exact quantiles without sorting a column or collecting its values in one task."""

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import quoted

BINS = 16_384


def with_cumulative_weight(
    histogram: DataFrame, key: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add running and total weights for ``weighted_percentile``; assumes few values per ``key``."""
    window = Window.partitionBy(*key)
    return histogram.withColumns(
        {
            "_so_far": F.sum(weight).over(window.orderBy(value)),
            "_all": F.sum(weight).over(window),
        }
    )


def weighted_percentile(value: str, percent: int) -> Column:
    """Aggregate to the smallest ``value`` whose running weight reaches ``percent`` of the total."""
    meets_threshold = F.expr(f"_so_far > 0 AND _so_far * 100 >= _all * {percent}")
    return F.min(F.when(meets_threshold, F.col(value)))


@dataclass(frozen=True)
class ValueRange:
    """An inclusive range of a column's values; ``below`` counts the values under ``lowest``."""

    column: str
    lowest: float
    highest: float
    below: int = 0

    @property
    def half_start(self) -> float:
        """Half of the finite lower bound. Halving prevents overflow when subtracting."""
        return max(self.lowest, -sys.float_info.max) / 2

    @property
    def half_width(self) -> float:
        """Half of the finite width, or 1.0 if that is zero."""
        return (min(self.highest, sys.float_info.max) / 2 - self.half_start) or 1.0


def values_at_ranks(
    df: DataFrame, ranks_by_range: Mapping[ValueRange, Sequence[int]], bins: int = BINS
) -> dict[tuple[str, int], float]:
    """Return the value at each zero-based rank, keyed by (column, rank), ignoring nulls and NaN.

    ``ranks_by_range`` starts with the full range of each column. Each pass builds an equal-width
    histogram per range and narrows it to the bin containing the rank, until a single value is left.
    That usually takes two or three passes. Each scans only the unresolved columns, shuffles only
    bin counts, and collects one row per rank.
    """
    resolved = {}
    while True:
        unresolved = {}
        for value_range, ranks in ranks_by_range.items():
            if value_range.lowest == value_range.highest:
                resolved.update(
                    {(value_range.column, rank): value_range.lowest for rank in ranks}
                )
            else:
                unresolved[value_range] = ranks
        if not unresolved:
            return resolved
        ranks_by_range = _narrow_ranges(df, unresolved, bins)


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], index_column: str
) -> DataFrame:
    """Unpivot ``columns`` into rows holding the column's index and its ``value`` as a double."""
    values = F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    )
    return df.select(F.posexplode(values).alias(index_column, "value"))


def _values_in_ranges(df: DataFrame, ranges: Sequence[ValueRange]) -> DataFrame:
    """Return each in-range ``value`` with its range index. A column's ranges must not overlap."""

    def tag_with_range(name: str) -> Column:
        value = F.col(quoted(name)).cast("double")
        range_indices = (
            F.when(value.between(value_range.lowest, value_range.highest), index)
            for index, value_range in enumerate(ranges)
            if value_range.column == name
        )
        return F.struct(F.coalesce(*range_indices).alias("span"), value.alias("value"))

    columns = dict.fromkeys(value_range.column for value_range in ranges)
    return df.select(F.inline(F.array(*map(tag_with_range, columns)))).where(
        "span IS NOT NULL"
    )


def _narrow_ranges(
    df: DataFrame, ranks_by_range: Mapping[ValueRange, Sequence[int]], bins: int
) -> dict[ValueRange, list[int]]:
    ranges = list(ranks_by_range)

    def range_attr(attribute: str) -> Column:
        return F.lit([getattr(value_range, attribute) for value_range in ranges])[
            F.col("span")
        ]

    # Each bound gets its own bin. That keeps infinite values out of the arithmetic, and ensures
    # every pass shrinks the range however close its bounds are.
    value = F.col("value")
    lower = range_attr("lowest")
    upper = range_attr("highest")
    inner_bin = F.floor(
        (value / 2 - range_attr("half_start")) / range_attr("half_width") * bins
    )
    bin_index = (
        F.when(value == lower, -1).when(value == upper, bins + 1).otherwise(inner_bin)
    )
    histogram = (
        _values_in_ranges(df, ranges)
        .groupBy("span", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("span").orderBy("bin")
    ) - F.col("n")
    target_ranks = F.lit([list(ranks) for ranks in ranks_by_range.values()])[
        F.col("span")
    ]
    matching_bins = (
        histogram.withColumn("below", range_attr("below") + preceding_count)
        .withColumn("rank", F.explode(target_ranks))
        .where("below <= rank AND rank < below + n")
    )
    narrowed = defaultdict(list)
    for row in matching_bins.collect():
        narrowed[
            ValueRange(ranges[row.span].column, row.low, row.high, row.below)
        ].append(row.rank)
    return narrowed
