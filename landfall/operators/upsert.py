"""Upsert delivered rows into a stored table that has one row per key.

The result has one row per key found on either side, with the stored table's columns plus an
``action``: "inserted", "updated" or "kept". Rows are replaced whole, and key matching is null-safe.

The delivery is deduplicated by key before the join, so hot keys can't cause skew. If its keys are
few enough to broadcast, unmatched stored rows bypass the join and aren't shuffled at all. Checking
this requires a second scan of the delivery.

Partitioned output would need another shuffle after that join. Given a partition expression
``part``, which must be derived from the key, both sides are instead unioned and range-partitioned
by ``part`` and key. Each row is then shuffled once, and each task writes to few output partitions.
Only hot keys are deduplicated beforehand.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName
from landfall.operators.dedupe import keep_last
from landfall.operators.frames import count_by
from landfall.operators.lookup import Lookup
from landfall.operators.ranges import MAX_ROWS_PER_KEY, KeySpread, RangePartitioner

# The _key struct makes the join null-safe, and the leading hash speeds up sorting.
_JOIN_KEYS = ["_hash", "_key"]


def upsert(
    stored: DataFrame,
    delivered: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    part: Column | None = None,
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Upsert the last delivered row per key, as sorted by ``order``.

    A key counts as updated only if any of its values change. If ``part`` is given, ``ranges`` can
    supply a partitioner on the key columns to override Spark's default range partitioning.
    """
    has_changed = F.col("new") != F.col("old")
    return _merge(stored, delivered, key, order, part, has_changed, has_changed, ranges)


def upsert_newer(
    stored: DataFrame,
    delivered: DataFrame,
    key: Sequence[str],
    version: Sequence[ColumnOrName],
    part: Column | None = None,
) -> DataFrame:
    """Keep the stored or delivered row with the highest ``version`` per key; nulls sort lowest.

    An out-of-order delivery can't overwrite newer data. A key counts as updated whenever it is
    redelivered.
    """
    old, new = (
        df.withColumn("_version", F.struct(*version)) for df in (stored, delivered)
    )
    is_newer = F.col("new._version") > F.col("old._version")
    in_delivery = F.col("new").isNotNull()
    merged = _merge(
        old, new, key, ["_version"], part, replaces=is_newer, is_update=in_delivery
    )
    return merged.drop("_version")


def _merge(
    stored: DataFrame,
    delivered: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    part: Column | None,
    replaces: Column,
    is_update: Column,
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Merge by key; ``replaces`` and ``is_update`` compare the ``old`` and ``new`` structs."""
    if part is None:
        pairs = _match_by_join(stored, delivered, key, order)
    else:
        pairs = _match_by_range_partition(stored, delivered, key, order, part, ranges)

    is_insert = F.col("old").isNull()
    merged_values = F.when(is_insert | replaces, F.col("new")).otherwise(F.col("old"))
    action = F.when(is_insert, "inserted").when(is_update, "updated").otherwise("kept")
    merged = pairs.select("_key", merged_values.alias("winner"), action.alias("action"))
    return merged.select("_key.*", "winner.*", "action").select(
        *stored.columns, "action"
    )


def _match_by_join(
    stored: DataFrame, delivered: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    stored_keyed = _pack_join_keys(stored, key)
    delivered_keyed = _pack_join_keys(delivered, key)
    values = F.struct(*stored.drop(*key).columns)
    old = stored_keyed.select(*_JOIN_KEYS, values.alias("old"))
    new = keep_last(delivered_keyed, _JOIN_KEYS, order).select(
        *_JOIN_KEYS, values.alias("new")
    )

    hashes = (
        None
        if stored.isEmpty()
        else Lookup.of(delivered_keyed.select("_hash").distinct())
    )
    if hashes and hashes.is_small:
        matched, unmatched = (
            hashes.attach_to(old, ["_hash"], how) for how in ("semi", "anti")
        )
        return matched.join(new, _JOIN_KEYS, "full").unionByName(
            unmatched, allowMissingColumns=True
        )
    return old.join(new, _JOIN_KEYS, "full")


def _match_by_range_partition(
    stored: DataFrame,
    delivered: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    part: Column,
    ranges: RangePartitioner | None,
) -> DataFrame:
    key_stats = KeySpread.of(delivered, key)
    old = stored.withColumn("_is_stored", F.lit(True))
    new = _deduplicate_hot_keys(delivered, key, order, key_stats).withColumn(
        "_is_stored", F.lit(False)
    )
    combined = old.unionByName(new, allowMissingColumns=True).withColumn("_part", part)
    values = F.struct(*stored.drop(*key).columns)
    if ranges is None:
        partitioned = combined.repartitionByRange("_part", *key)
    else:
        partitioned = ranges.deal(
            combined, "_part", stored.count() + key_stats.row_count
        )

    # Sort each key's stored row first, then its latest delivered row. Break ties by value.
    sort_order = map(F.desc_nulls_last, ["_is_stored", *order, "_values"])
    window = Window.partitionBy("_part", *key).orderBy(*sort_order)
    window_cols = {
        "_place": F.row_number().over(window),
        "_next": F.lead("_values").over(window),
    }
    first_rows = (
        partitioned.withColumn("_values", values)
        .withColumns(window_cols)
        .where("_place = 1")
    )
    return first_rows.select(
        F.struct(*key).alias("_key"),
        F.expr("if(_is_stored, _values, NULL) AS old"),
        F.expr("if(_is_stored, _next, _values) AS new"),
    )


def _deduplicate_hot_keys(
    delivered: DataFrame, key: Sequence[str], order: Sequence[str], key_stats: KeySpread
) -> DataFrame:
    """Keep only the last row of each hot key over ``MAX_ROWS_PER_KEY``; leave other keys as is."""
    key_counts = count_by(delivered.where(key_stats.is_crowded), *key, name="_copies")
    hot_keys = Lookup.of(
        key_counts.where(F.col("_copies") > MAX_ROWS_PER_KEY).select(*key)
    )
    if not hot_keys.row_count:
        return delivered
    hot_rows, other_rows = (
        hot_keys.attach_to(delivered, key, how, nulls_equal=True)
        for how in ("semi", "anti")
    )
    return other_rows.unionByName(keep_last(hot_rows, key, order))


def _pack_join_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.withColumns({"_hash": F.hash(*key), "_key": F.struct(*key)}).drop(*key)
