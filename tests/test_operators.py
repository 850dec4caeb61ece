"""Test the operators on synthetic data against hand-computed or brute-force results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions.missing import nan_to_null
from landfall.operators import dimensions
from landfall.operators.checks import DataQualityError, check_not_empty
from landfall.operators.cleaning import distinct_arrival_values
from landfall.operators.components import find_connected_components
from landfall.operators.cube import cube_with_distinct
from landfall.operators.dedupe import deduplicate_with_count, keep_first, keep_last
from landfall.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from landfall.operators.metrics import RowCountTracker
from landfall.operators.nearest import find_nearest_site
from landfall.operators.quantiles import ValueRange, values_at_ranks
from landfall.operators.series import fill_gaps
from landfall.operators.spelling import find_closest_spellings
from landfall.operators.upsert import upsert, upsert_newer
from landfall.profiling.summaries import describe_numeric_columns, first_rows
from tests.compare import assert_rows, to_sorted_tuples
from tests.made_up import INFINITY, NAN, frame

POSITION_SCHEMA = "position struct<latitude: double, longitude: double>"


def test_deduplication_keeps_one_intact_row_per_key_including_null_keys(spark):
    duplicates = [
        ("k", None, "a"),
        ("k", 2, "b"),
        ("k", 1, None),
        (None, 5, "c"),
        (None, 5, "d"),
    ]
    df = frame(spark, "key string, x int, y string", duplicates).repartition(3)
    assert_rows(keep_first(df, ["key"]), [("k", 1, None), (None, 5, "c")])
    assert_rows(keep_first(df, ["key"], ["y"]), [("k", None, "a"), (None, 5, "c")])
    assert_rows(keep_last(df, ["key"], ["x"]), [("k", 2, "b"), (None, 5, "d")])
    assert_rows(
        deduplicate_with_count(df, ["key"], "n"), [("k", 1, None, 3), (None, 5, "c", 2)]
    )


def test_upsert_applies_last_update_per_key(spark):
    target_df = frame(
        spark, "key int, value string", [(1, "a"), (2, "b"), (3, ""), (None, "n")]
    )
    updates_df = frame(
        spark,
        "key int, value string, line int",
        [(2, "x", 1), (2, "b", 2), (3, None, 3), (4, None, 4), (None, "m", 5)],
    )
    assert_rows(
        upsert(target_df, updates_df, ["key"], ["line"]),
        [
            (1, "a", "kept"),
            (2, "b", "kept"),
            (3, None, "updated"),
            (4, None, "inserted"),
            (None, "m", "updated"),
        ],
    )


def test_upsert_newer_keeps_latest_version(spark):
    schema = "key int, version int, value string"
    target_df = frame(
        spark, schema, [(1, 5, "current"), (2, None, "undated"), (3, 1, "alone")]
    )
    updates_df = frame(
        spark, schema, [(1, 4, "stale"), (2, 1, "dated"), (4, 1, "a"), (4, 2, "b")]
    )
    assert_rows(
        upsert_newer(target_df, updates_df, ["key"], ["version"]).drop("version"),
        [(1, "current", "updated"), (2, "dated", "updated"), (3, "alone", "kept")]
        + [(4, "b", "inserted")],
    )


@pytest.mark.parametrize(
    ("odd_row", "expected"),
    [
        ({"i94res": 102.0}, [101.0, 102.0]),
        ({"occup": "cook", "i94res": NAN}, [101.0]),
        ({"matflag": ""}, [101.0, None]),
    ],
)
def test_distinct_values_include_null_only_for_non_empty_arrivals(
    spark, odd_row, expected
):
    raw_df = frame(spark, schemas.ARRIVALS, [{"i94res": 101.0}, odd_row])
    result_df = distinct_arrival_values(raw_df, nan_to_null("i94res"))
    assert_rows(result_df, [(value,) for value in expected])


def test_lookup_is_small_only_within_broadcast_limit(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: "1000"})
    assert Lookup.of(spark.range(10)).is_small
    assert not Lookup.of(spark.range(1000)).is_small
    assert not Lookup.of(
        spark.range(1).select(F.repeat(F.lit("x"), 1001).alias("x"))
    ).is_small


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    df = spark.range(0, 600, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(400).selectExpr("id % 300 AS key", "id AS value")
    salted_df = Lookup.of(lookup_df).attach_to(df, ["key"], how)
    assert_rows(salted_df, to_sorted_tuples(df.join(lookup_df, "key", how)))


def test_salted_join_distributes_duplicate_rows_of_hot_key(
    spark, no_broadcasts, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 6400, 1, 32).selectExpr("0L AS key")
    joined_df = Lookup.of(spark.range(10).toDF("key")).attach_to(df, ["key"])
    max_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows <= 6400 / 2


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, no_broadcasts, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 6400, 1, 1).selectExpr("0L AS key", "id")
    joined_df = Lookup.of(spark.range(10).toDF("key")).attach_to(df, ["key"])
    max_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows <= 6400 / 2


def test_cube_supports_many_dimensions(spark):
    df = spark.range(4).selectExpr(
        *(f"id % 2 AS {n}" for n in "abcdef"), "id % 3 AS member"
    )
    cube_df = cube_with_distinct(df, list("abcdef"), "member")
    assert_rows(cube_df.groupBy("rows", "members").count(), [(2, 2, 2 * 63), (4, 3, 1)])


def test_cube_matches_builtin_cube_with_skewed_members(spark):
    rng = random.Random(2)
    members = [0] * 150 + [None] * 20 + [rng.randrange(1, 150) for _ in range(450)]
    rows = [(*rng.choices([1, 2, None], k=3), member) for member in members]
    df = frame(spark, "a int, b int, c int, member int", rows)
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in "abc"]
    )
    expected_df = df.cube("a", "b", "c").agg(
        grouping_set, F.count("*"), F.count_distinct("member")
    )
    assert_rows(
        cube_with_distinct(df, ["a", "b", "c"], "member"), to_sorted_tuples(expected_df)
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain = [(item, f"link {item + step}") for item in range(300) for step in (0, 1)]
    star = [(item, "hub") for item in range(300, 800)]
    random_edges = [
        (rng.randrange(800, 1100), f"tag {rng.randrange(300)}") for _ in range(400)
    ]

    groups: list[set] = []
    for edge in chain + star + random_edges:
        connected = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in connected] + [
            set(edge).union(*connected)
        ]
    expected = [
        sorted(item for item in group if isinstance(item, int)) for group in groups
    ]

    result_df = find_connected_components(
        frame(spark, "item int, tag string", chain + star + random_edges + star)
    )
    components = (
        result_df.groupBy("root").agg(F.sort_array(F.collect_list("item"))).collect()
    )
    assert sorted(items for _, items in components) == sorted(
        g for g in expected if len(g) > 1
    )


def test_connected_components_do_not_stall_planner_on_very_long_chain(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id AS item", "stack(2, id, id + 1) AS tag"
    )
    assert_rows(
        find_connected_components(chain_df).groupBy("root").count().select("count"),
        [(100_000,)],
    )


def haversine_km(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


@pytest.mark.parametrize("crowd", [8, 1000])
def test_nearest_site_matches_brute_force(spark, crowd):
    rng = random.Random(4)

    def generate_points(count: int) -> list[tuple]:
        regions = [(50, 10, 0.2, 0.2), (0, 180, 6, 6), (88, 0, 2, 180), (0, 0, 80, 180)]
        return [
            (
                lat + rng.uniform(-dlat, dlat),
                (lon + rng.uniform(-dlon, dlon) + 180) % 360 - 180,
            )
            for lat, lon, dlat, dlon in regions
            for _ in range(count)
        ]

    sites = [
        (position, f"site {index:03d}")
        for index, position in enumerate(generate_points(60))
    ]
    sites += [((-40.0, 21.0), "tied, later"), ((-40.0, 19.0), "tied, first")]
    points = [*generate_points(40), (-40.0, 20.0), sites[0][0]]
    expected = []
    for point in points:
        _, label, distance = min(
            (
                round(haversine_km(point, position) * 1000),
                label,
                haversine_km(point, position),
            )
            for position, label in sites
        )
        if distance <= 250:
            expected.append((*point, label, distance))

    result_df = find_nearest_site(
        frame(spark, POSITION_SCHEMA, [(point,) for point in [*points, None]]),
        frame(spark, f"{POSITION_SCHEMA}, label string", [*sites, (None, "nowhere")]),
        radius_km=250,
        crowd=crowd,
    )
    assert_rows(result_df.select("position.*", "label", "distance_km"), expected)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1, prev[j + 1] + 1, prev[j] + (source_char != target_char)
                )
            )
    return row[-1]


def test_closest_spelling_matches_brute_force(spark):
    rng = random.Random(5)

    def generate_words(count: int) -> set[str]:
        return {
            "".join(rng.choices("abÉ😀 ", k=rng.randrange(30))) for _ in range(count)
        }

    vocabulary = generate_words(25)
    names = generate_words(40) | {"", "a" * 300}
    expected = [
        (
            name,
            *min(
                (edit_distance(name.strip().upper(), word.strip().upper()), word)
                for word in vocabulary
            ),
        )
        for name in names
    ]
    spellings = Lookup.of(frame(spark, "name string", [(word,) for word in vocabulary]))
    result_df = find_closest_spellings(
        frame(spark, "name string", [(n,) for n in names]), "name", spellings
    )
    assert_rows(result_df.select("name", "distance", "suggestion"), expected)


def test_values_at_ranks_handles_extreme_and_duplicate_values(spark):
    values = [
        -INFINITY,
        -1e308,
        0.0,
        5e-324,
        1.0,
        1.0,
        math.nextafter(1, 2),
        3.0,
        1e308,
        INFINITY,
    ]
    df = frame(spark, "x double", [(value,) for value in [*values, NAN, None]])
    result = values_at_ranks(
        df, {ValueRange("x", -INFINITY, INFINITY): range(len(values))}, bins=4
    )
    assert [result["x", rank] for rank in range(len(values))] == values


def test_numeric_summary_matches_numpy(spark):
    values = np.random.default_rng(6).lognormal(0, 4, 5002)
    rows = [(value, None, None, "text") for value in values] + [(NAN, 7, None, None)]
    result_df = describe_numeric_columns(
        frame(spark, "x double, once int, never long, word string", rows)
    )
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    expected = [
        ("x", len(values), values.mean(), values.std(ddof=1), *quantiles),
        ("once", 1, 7.0, None, *[7.0] * 5),
        ("never", 0, *[None] * 7),
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("count", [2, 4, 9])
def test_first_rows_orders_by_all_columns(spark, count):
    sorted_rows = [(1, 0.5), (1, 2.0), (1, None), (None, 1.0), (None, None)]
    df = frame(spark, "id int, x double", reversed(sorted_rows))
    assert [tuple(row) for row in first_rows(df, count).collect()] == sorted_rows[
        :count
    ]


def test_series_gaps_are_filled_with_zero(spark):
    counts_df = frame(spark, "key string, step int, n long", [("a", 2, 5), ("b", 9, 1)])
    expected = [("a", 1, 0), ("a", 2, 5), ("b", 1, 0), ("b", 2, 0)]
    assert_rows(fill_gaps(counts_df, ["key"], "step", 1, 2), expected)


def test_surrogate_ids_are_stable_after_inserts_and_repartitioning(spark):
    small_df = dimensions.with_surrogate_id(spark.range(50).toDF("key"), ["key"])
    large_df = dimensions.with_surrogate_id(
        spark.range(500).toDF("key").repartition(7), ["key"]
    )
    assert set(to_sorted_tuples(small_df)) < set(to_sorted_tuples(large_df))


def test_surrogate_ids_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        dimensions, "fingerprint", lambda key: F.xxhash64(F.col("key") % 3)
    )
    ids_df = dimensions.with_surrogate_id(spark.range(60).toDF("key"), ["key"])
    assert ids_df.where("id >= 0").select("id").distinct().count() == 60


def test_row_count_tracker_reports_zero_for_empty_steps(spark):
    tracker = RowCountTracker("numbers")
    input_df = tracker.count(spark.range(10), "read")
    empty_df = tracker.count(input_df.where("id < 0").distinct(), "negative")
    assert empty_df.join(spark.range(3), "id").collect() == []
    assert tracker.report() == {"read": 10, "negative": 0}


def test_check_not_empty_counts_each_table_once(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    result_df = check_not_empty({"table": spark.read.parquet(f"{tmp_path}/table")})
    assert (result_df.inputFiles(), result_df.first().row_count) == ([], 3)


def test_check_not_empty_raises_only_in_strict_mode(spark):
    tables = {"full": spark.range(3), "hollow": spark.range(0)}
    assert_rows(
        check_not_empty(tables), [("full", 3, "passed"), ("hollow", 0, "failed")]
    )
    with pytest.raises(DataQualityError, match="No rows in hollow"):
        check_not_empty(tables, strict=True)
