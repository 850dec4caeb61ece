"""Check that writing synthetic arrivals avoids task skew and unnecessary shuffles."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import climate
from landfall.operators.upsert import MAX_ROWS_PER_KEY, upsert, upsert_newer
from landfall.plans.backfill import Backfill
from landfall.plans.climate_refresh import country_climate_refresh
from landfall.plans.layout import COUNTRY, temperature_history
from landfall.plans.merges import (
    prepare_temperature_history,
    merge_filings,
    temperature_delivery_merge,
)
from landfall.plans.monthly import (
    fact_monthly_load,
    fact_monthly_reload,
    star_monthly_update,
)
from landfall.quality.dictionary import arrival_dictionary_check
from landfall.sources.catalog import TEMPERATURES
from landfall.sources.storage import (
    OPEN_FILES_PER_TASK,
    OPEN_FILES_SETTING,
    write_table,
)
from landfall.workspace import run_concurrently
from tests.compare import assert_rows, to_sorted_tuples
from tests.event_log import recorded
from tests.made_up import NAN, sas_day, frame, make_line_rows, write_sources

MIXED_MONTHS = [
    {"cicid": cicid, "i94yr": 2016.0, "i94mon": month, "arrdate": sas_day("2016-03-01")}
    for cicid, month in enumerate([3, 4, 13] * 2)
]

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def mixed_dir(tmp_path) -> str:
    return write_sources(tmp_path / "in", i94_arrivals=MIXED_MONTHS)


@contextmanager
def no_write_sorts(spark: SparkSession, folder: Path) -> Iterator[None]:
    with recorded(spark, folder / "log") as events:
        yield
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    pre_write_operators = re.findall(r"WriteFiles \(\d+\)\n\W+(\w+)", plans)
    assert pre_write_operators and "Sort" not in pre_write_operators


def test_valid_and_quarantined_rows_are_written_without_sort(
    spark, mixed_dir, tmp_path
):
    with no_write_sorts(spark, tmp_path):
        quarantined_df = arrival_dictionary_check(spark, mixed_dir)
    assert_rows(quarantined_df, [(2, None, "i94mon"), (5, None, "i94mon")])


def test_task_can_write_more_partitions_than_open_file_limit(spark, tmp_path):
    num_partitions = OPEN_FILES_PER_TASK + 3
    df = spark.range(0, 3 * num_partitions, 1, 1).selectExpr(
        "id", f"id % {num_partitions} AS folder"
    )
    assert_rows(write_table(df, f"{tmp_path}/table", ["folder"]), to_sorted_tuples(df))
    assert len(list(tmp_path.rglob("part-*.parquet"))) == num_partitions


@pytest.mark.parametrize("own_limit", [None, "2"])
def test_writes_preserve_session_config(spark, settings, tmp_path, own_limit):
    settings({OPEN_FILES_SETTING: own_limit} if own_limit else {})
    df = spark.range(0, 9, 1, 1).selectExpr("id", "id % 3 AS folder")
    writes = [partial(write_table, df, f"{tmp_path}/{n}", ["folder"]) for n in range(4)]
    assert [written_df.count() for written_df in run_concurrently(spark, writes)] == [
        9
    ] * 4
    with pytest.raises(PySparkException, match="absent"):
        write_table(df, f"{tmp_path}/failed", ["absent"])
    assert spark.conf.get(OPEN_FILES_SETTING, None) == own_limit


def test_monthly_load_and_reload_write_without_sort(spark, mixed_dir, tmp_path):
    with no_write_sorts(spark, tmp_path):
        fact_monthly_load(spark, mixed_dir, f"{tmp_path}/star")
        monthly_counts_df = fact_monthly_reload(
            spark, mixed_dir, f"{tmp_path}/star", 2016, 4
        )
    assert_rows(
        monthly_counts_df.select("i94mon", "rows_after"),
        [(3.0, 2), (4.0, 2), (13.0, 2)],
    )


def test_backfill_writes_deliveries_without_sort(spark, mixed_dir, tmp_path):
    backfill = Backfill(spark, f"{tmp_path}/star")
    with no_write_sorts(spark, tmp_path):
        backfill.load({"first": f"{mixed_dir}/i94_arrivals.parquet"})
    assert_rows(backfill.summary(), [("first", 6, 6, 1)])


def shuffled_rows_per_task(events: list[dict]) -> list[int]:
    """Return the number of shuffle records read by each task."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics]


def test_merge_shuffles_each_full_record_once(spark, no_broadcasts, tmp_path):
    initial_df = frame(
        spark, schemas.ARRIVALS, [{"cicid": cicid} for cicid in range(1000)]
    )
    updates_df = frame(
        spark, schemas.ARRIVALS, [{"cicid": cicid} for cicid in range(950, 1050)]
    )
    merge_filings(initial_df, str(tmp_path))
    with recorded(spark, tmp_path / "log") as events:
        merged_df = merge_filings(updates_df, str(tmp_path))
    action_counts_df = merged_df.groupBy("action").count()
    assert_rows(action_counts_df, [("kept", 950), ("updated", 50), ("inserted", 50)])
    # Beyond the 1,100 full records, only each incoming row's ID and partition number may shuffle.
    assert 1100 <= sum(shuffled_rows_per_task(events)) <= 1300


@pytest.mark.parametrize("merge", [upsert, upsert_newer])
@pytest.mark.parametrize("flooded", [1, None])
def test_partitioned_upsert_matches_unpartitioned_and_avoids_skew(
    spark, tmp_path, merge, flooded
):
    schema = "key int, version int, value string"
    existing = [
        (1, 5, "a"),
        (2, None, "b"),
        (3, 1, None),
        (4, 1, "d"),
        (5, 2, "e"),
        (None, 1, "n"),
    ]
    updates = [
        (2, 1, None),
        (2, 1, "z"),
        (3, 1, None),
        (4, 1, "tie"),
        (6, None, None),
        (6, None, "f"),
    ]
    hot_key_rows = [(flooded, n % 4, str(n)) for n in range(2 * MAX_ROWS_PER_KEY)]
    input_dfs = frame(spark, schema, existing), frame(
        spark, schema, updates + hot_key_rows
    )
    with recorded(spark, tmp_path / "log") as events:
        partitioned_rows = to_sorted_tuples(
            merge(*input_dfs, ["key"], ["version"], F.expr("key % 2"))
        )
    assert_rows(merge(*input_dfs, ["key"], ["version"]), partitioned_rows)
    assert max(shuffled_rows_per_task(events)) < MAX_ROWS_PER_KEY


def test_monthly_update_writes_tables_without_sort(spark, mixed_dir, tmp_path):
    with no_write_sorts(spark, tmp_path):
        row_counts_df = star_monthly_update(spark, mixed_dir, f"{tmp_path}/star")
    assert_rows(row_counts_df, [(6, 1, 1, 1, 0)])


def buffered_rows_per_task(events: list[dict]) -> list[int]:
    """Return the input row count of each task that buffered rows to aggregate or sort them."""
    buffering_task_metrics = [
        event["Task Metrics"]
        for event in events
        if "Task Metrics" in event
        and any(
            metric["Name"] == "peak memory"
            for metric in event["Task Info"]["Accumulables"]
        )
    ]
    return [
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for task in buffering_task_metrics
    ]


def test_no_monthly_update_task_buffers_entire_temperature_file(
    spark, settings, tmp_path
):
    settings(SMALL_PARTITION_SETTINGS)
    temperatures = [
        {"city": f"Town {n}", "country": "Coldia", "average_temperature": degrees}
        for n in range(2000)
        for degrees in (float(n % 2), 9.0)
    ]
    source_dir = write_sources(
        tmp_path / "in",
        i94_arrivals=[{**row, "i94res": 101.0} for row in MIXED_MONTHS],
        country_codes=[("101", "Coldia")],
        city_temperatures=temperatures,
    )
    with recorded(spark, tmp_path / "log") as events:
        star_monthly_update(spark, source_dir, f"{tmp_path}/star")
    assert_rows(COUNTRY.read(spark, f"{tmp_path}/star"), [(101.0, "Coldia", 0.5)])
    assert max(buffered_rows_per_task(events)) < len(temperatures) / 4


def test_duplicate_readings_are_not_shuffled_to_single_task(spark, settings, tmp_path):
    settings(SMALL_PARTITION_SETTINGS)
    duplicates_df = spark.range(0, 64_000, 1, 32).selectExpr(
        "date(NULL) AS dt",
        "'Town' AS city",
        "'Coldia' AS country",
        "1D AS average_temperature",
    )
    with recorded(spark, tmp_path / "log") as events:
        assert_rows(
            climate.deduplicate_readings(duplicates_df), [(None, "Town", "Coldia", 1.0)]
        )
    assert max(shuffled_rows_per_task(events)) < 64_000 / 4


# Synthetic data: 20 years of monthly readings for each of 50 cities.
LONG_HISTORY = [
    (date(year, month, 1), float(city_id % 2), None, f"Town {city_id}", "Coldia")
    for city_id in range(50)
    for year in range(1990, 2010)
    for month in range(1, 13)
]


def write_climate_sources(
    folder: Path, temperatures: list[tuple], *delivered: str
) -> str:
    return write_sources(
        folder,
        i94_arrivals=[{"cicid": 1, "i94res": code} for code in (101.0, 102.0, None)],
        country_codes=[("101", "Coldia"), ("102", ""), ("102", None)],
        city_temperatures=temperatures,
        temperature_csv_lines=make_line_rows("new.csv", ["header", *delivered]),
    )


@pytest.fixture
def odd_climate_dir(tmp_path) -> str:
    # Synthetic data with duplicates, null/empty keys, missing values and a deliberately corrupt line.
    january = date(2000, 1, 1)
    temperatures = [
        *[
            (january, degrees, None, "Frost", "Coldia")
            for degrees in (9.0, 2.0, 2.0, NAN, None)
        ],
        *[(None, degrees, None, None, "Coldia") for degrees in (7.0, 4.0)],
        *[(january, degrees, None, "Frost", None) for degrees in (3.0, 1.0)],
        (january, 5.0, None, "", ""),
        (january, NAN, None, "Thaw", "Coldia"),
    ]
    csv_lines = [
        ",1,,,Coldia,,",
        ",6,,,Coldia,,",
        "2000-01-01,10,,Thaw,Coldia,,",
        "broken",
    ]
    return write_climate_sources(tmp_path / "in", temperatures, *csv_lines)


def test_refresh_counts_duplicate_and_null_key_readings_once(spark, odd_climate_dir):
    assert_rows(
        country_climate_refresh(spark, odd_climate_dir),
        [
            (101.0, "Coldia", 2, 3, 3.0, 6.0),
            (102.0, "", 1, 1, 5.0, 5.0),
            (102.0, None, 0, 0, None, None),
            (None, None, 0, 0, None, None),
        ],
    )


def to_temperature_csv_lines(temperatures: list[tuple]) -> list[str]:
    return [
        f"{dt},{degrees},,{city},{country},,"
        for dt, degrees, _, city, country in temperatures
    ]


def test_merge_checks_for_skew_without_shuffling_every_key(spark, tmp_path):
    source_dir = write_climate_sources(
        tmp_path / "in", [], *to_temperature_csv_lines(LONG_HISTORY)
    )
    with recorded(spark, tmp_path / "log") as events:
        merged_df = temperature_delivery_merge(spark, source_dir)
    assert_rows(merged_df.groupBy("action").count(), [("inserted", len(LONG_HISTORY))])
    assert sum(shuffled_rows_per_task(events)) < 1.1 * len(LONG_HISTORY)


def test_merge_matches_duplicate_and_null_key_readings(spark, odd_climate_dir):
    january = date(2000, 1, 1)
    assert_rows(
        temperature_delivery_merge(spark, odd_climate_dir),
        [
            (january, "Frost", "Coldia", 2.0, "kept"),
            (None, None, "Coldia", 6.0, "updated"),
            (january, "Frost", None, 1.0, "kept"),
            (january, "", "", 5.0, "kept"),
            (january, "Thaw", "Coldia", 10.0, "inserted"),
        ],
    )


def test_merge_clusters_cities_in_range_partitions_sized_by_row_count(
    spark, settings, tmp_path
):
    source_dir = write_climate_sources(
        tmp_path / "in", [], *to_temperature_csv_lines(LONG_HISTORY)
    )
    # About 500 readings fit in a partition, so the session's eight partitions are too few.
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    with recorded(spark, tmp_path / "log") as events:
        temperature_delivery_merge(spark, source_dir, f"{tmp_path}/star")
    assert max(shuffled_rows_per_task(events)) < 1000
    files = list((tmp_path / "star").rglob("part-*.parquet"))
    num_city_file_pairs = sum(
        len(pq.read_table(file)["city"].unique()) for file in files
    )
    # 50 cities x 2 decades gives 100 groups; each file boundary may split at most one of them.
    assert 100 <= num_city_file_pairs <= 100 + len(files)


@pytest.mark.parametrize("job", [temperature_delivery_merge, country_climate_refresh])
def test_initial_history_load_shuffles_each_reading_once(spark, tmp_path, job):
    source_dir = write_climate_sources(tmp_path / "in", LONG_HISTORY)
    with recorded(spark, tmp_path / "log") as events:
        job(spark, source_dir, f"{tmp_path}/star")
    history_df = temperature_history(spark, f"{tmp_path}/star").read(schemas.READINGS)
    assert history_df.count() == len(LONG_HISTORY)
    assert sum(shuffled_rows_per_task(events)) < 1.1 * len(LONG_HISTORY)


@pytest.mark.parametrize("flooded", ["Town", None])
def test_partitioned_dedup_matches_unpartitioned_and_avoids_skew(
    spark, settings, tmp_path, flooded
):
    rare_city = F.expr("if(id % 200 = 0, string(id % 900), NULL)")
    raw_df = spark.range(0, 64_000, 1, 32).select(
        F.lit(None).cast("date").alias("dt"),
        F.coalesce(rare_city, F.lit(flooded)).alias("city"),
        F.lit("Coldia").alias("country"),
        F.expr("double(id % 7) AS average_temperature"),
    )
    settings(SMALL_PARTITION_SETTINGS)
    with recorded(spark, tmp_path / "log") as events:
        partitioned_rows = to_sorted_tuples(
            climate.deduplicate_readings(raw_df, part=F.year("dt"))
        )
    assert_rows(climate.deduplicate_readings(raw_df), partitioned_rows)
    assert max(shuffled_rows_per_task(events)) < 64_000 / 4


def test_initial_history_load_scans_text_source_once(spark, tmp_path):
    csv_text = "\n".join(["header", *to_temperature_csv_lines(LONG_HISTORY)])
    (tmp_path / "city_temperatures.csv").write_text(csv_text)
    history = temperature_history(spark, f"{tmp_path}/star")
    raw_df = TEMPERATURES.read(spark, str(tmp_path))
    with recorded(spark, tmp_path / "log") as events:
        assert prepare_temperature_history(
            raw_df, str(tmp_path), history
        ).count() == len(LONG_HISTORY)
    stages = [
        event for event in events if event["Event"] == "SparkListenerStageCompleted"
    ]
    assert sum("Scan text" in str(stage) for stage in stages) == 1
