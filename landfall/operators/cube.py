"""A cube with exact distinct counts that avoids shuffling every member once per grouping set."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.frames import count_by

# Members in at most this many cells are deduplicated by comparing each cell with preceding ones.
MAX_CELLS_PER_MEMBER = 4


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], member_col: str
) -> DataFrame:
    """Count ``rows`` and distinct non-null ``members`` for every grouping set of ``dimensions``.

    ``grouped_by`` lists the grouping set's dimensions, comma-separated; the others are null.

    Nearly all members appear in only a few cells. For these, a bitmask on each cell records the
    grouping sets in which a preceding cell already counted the member. This makes the counts
    additive, so they can be pre-aggregated before the cube. Only members in many cells need
    ``count_distinct``. If there are too many grouping sets for the bitmask, all members fall back
    to ``count_distinct``.
    """
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    if 2 ** len(dimensions) >= 64:
        aggregates = F.count("*").alias("rows"), F.count_distinct(member_col).alias(
            "members"
        )
        return df.cube(*dimensions).agg(grouped_by.alias("grouped_by"), *aggregates)

    # Each member has one row per cell here, so even a hot key is bounded by the size of the cube.
    member_cells = count_by(df, *dimensions, member_col, name="rows")
    member_cells = member_cells.select(
        F.struct(*dimensions).alias("cell"), member_col, "rows"
    )
    window = Window.partitionBy(member_col).orderBy("cell")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_cols = {
        f"back_{n}": F.lag("cell", n).over(window)
        for n in range(1, MAX_CELLS_PER_MEMBER)
    }
    lagged_df = member_cells.withColumns(
        {**lag_cols, "few": F.count("*").over(full_window) <= MAX_CELLS_PER_MEMBER}
    )

    counted_mask = reduce(
        Column.bitwiseOR, [_shared_grouping_mask(name, dimensions) for name in lag_cols]
    )
    cell_counts = lagged_df.groupBy(
        *[F.col("cell")[name].alias(name) for name in dimensions],
        F.when(F.col("few"), counted_mask).alias("counted_in"),
        F.when(~F.col("few"), F.col(member_col)).alias("widespread"),
    ).agg(F.sum("rows").alias("rows"), F.count(member_col).alias("members"))

    uncounted = F.when(
        F.getbit("counted_in", F.grouping_id()) == 0, F.col("members")
    ).otherwise(0)
    return cell_counts.cube(*dimensions).agg(
        grouped_by.alias("grouped_by"),
        F.sum("rows").alias("rows"),
        (F.sum(uncounted) + F.count_distinct("widespread")).alias("members"),
    )


def _shared_grouping_mask(other_col: str, dimensions: Sequence[str]) -> Column:
    """Return a bitmask of the grouping ids under which ``cell`` and ``other_col`` share a group.

    Bit ``g`` of the mask corresponds to grouping id ``g``. A grouping id sets one bit per excluded
    dimension, with the last dimension as the least significant bit. Two cells share a group if
    every dimension in which they differ is excluded.
    """
    cell, other_cell = F.col("cell"), F.col(other_col)
    diff_mask = sum(
        F.when(cell[name].eqNullSafe(other_cell[name]), 0).otherwise(1 << bit)
        for bit, name in enumerate(reversed(dimensions))
    )
    grouping_ids = range(2 ** len(dimensions))
    masks = [
        sum(1 << g for g in grouping_ids if g & diff == diff) for diff in grouping_ids
    ]
    return F.when(other_cell.isNull(), 0).otherwise(F.lit(masks)[diff_mask])
