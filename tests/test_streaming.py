"""Test streaming jobs on synthetic files that arrive between runs."""

import os
from collections.abc import Callable
from datetime import date
from itertools import batched, count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from landfall import schemas
from landfall.reports.home_climate import arrivals_by_climate
from landfall.streaming import tables, totals
from landfall.streaming.runner import ChangeLog
from tests.compare import assert_rows, to_sorted_tuples
from tests.made_up import NAN, sas_day, frame, make_dirty_tables, write_parquet


class Landing:
    """Test harness that manages a streaming job's landing and output directories."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.output_dir = f"{base_dir}/out"
        self._numbers = count()

    def add(self, *rows, schema=schemas.ARRIVALS) -> str:
        return write_parquet(
            self.folder / f"day={next(self._numbers)}/rows.parquet", schema, rows
        )

    def run(self, job: Callable, **options):
        return job(
            self.spark, str(self.folder), self.output_dir, files_per_batch=1, **options
        )


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path)


def test_ingests_file_with_old_modification_time(landing):
    landing.add({"cicid": 1})
    landing.run(tables.stream_fact_ingest)
    os.utime(landing.add({"cicid": 2}), (1e9, 1e9))
    assert_rows(
        landing.run(tables.stream_fact_ingest).select("immigrant_id"), [(1,), (2,)]
    )


def test_daily_totals_count_rows_and_distinct_ids(landing):
    landing.add(
        *[{"cicid": cicid, "i94mon": NAN, "arrdate": 1.0} for cicid in (1, 1, 2, None)]
    )
    fact_df = landing.run(tables.stream_fact_ingest)
    assert_rows(tables.daily_totals(fact_df), [(None, None, "1960-01-02", 4, 2)])


def test_weekly_totals_use_event_time_and_batch_retry_is_idempotent(
    landing, monkeypatch
):
    original_add = ChangeLog.add

    def fail_after_write(log: ChangeLog, changes_df, batch_id: int) -> None:
        original_add(log, changes_df, batch_id)
        raise InterruptedError

    landing.add(
        {"arrdate": sas_day("2016-01-03"), "i94mode": 1},
        {"arrdate": sas_day("2016-12-26")},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeLog, "add", fail_after_write)
        landing.run(totals.stream_weekly_port_arrivals)
    landing.add({"arrdate": sas_day("2015-12-28"), "i94mode": 3}, {"arrdate": NAN})
    assert_rows(
        landing.run(totals.stream_weekly_port_arrivals),
        [
            (date(2015, 12, 28), None, 2, 1, 0, 1),
            (date(2016, 12, 26), None, 1, 0, 0, 0),
        ],
    )


def test_streaming_climate_counts_match_batch_report(spark, landing, odd_dir):
    for rows in batched(make_dirty_tables()["i94_arrivals"], 300):
        landing.add(*rows)
    counts_df = landing.run(totals.stream_climate_arrivals, source_dir=odd_dir)
    report_df = arrivals_by_climate(spark, odd_dir).select("climate", "arrivals")
    assert_rows(
        counts_df.groupBy("climate").sum("arrivals"), to_sorted_tuples(report_df)
    )


def test_lower_reading_replaces_previous_reading_after_restart(landing):
    old_date = date(1800, 1, 1)
    new_date = date(2000, 1, 1)

    def add_readings(*readings: tuple) -> None:
        rows = [
            (dt, temperature, None, "Frost", "Coldia") for dt, temperature in readings
        ]
        landing.add(*rows, schema=schemas.TEMPERATURES)

    add_readings((old_date, 10.0), (new_date, 20.0))
    assert_rows(
        landing.run(totals.stream_country_temperature), [("Coldia", 2, 15.0, new_date)]
    )
    add_readings(
        (old_date, 4.0), (new_date, 20.0), (new_date, 30.0), (date(2001, 1, 1), NAN)
    )
    assert_rows(
        landing.run(totals.stream_country_temperature), [("Coldia", 2, 12.0, new_date)]
    )


def test_temperature_update_prunes_log_partitions_of_other_decades(landing):
    old_date = date(1800, 1, 1)
    new_date = date(2000, 2, 1)
    landing.add((old_date, 10.0, None, "Frost", "Coldia"), schema=schemas.TEMPERATURES)
    landing.run(totals.stream_country_temperature)
    # Corrupt the log partition that the next run must not read.
    (log_file,) = Path(landing.output_dir).glob("readings/*/decade=180/*.parquet")
    log_file.write_text("not Parquet")
    landing.add((new_date, 20.0, None, "Frost", "Coldia"), schema=schemas.TEMPERATURES)
    assert_rows(
        landing.run(totals.stream_country_temperature), [("Coldia", 2, 15.0, new_date)]
    )


def test_departure_closes_record_permanently(spark, landing):
    landing.add(
        {"cicid": 1}, {"cicid": 2, "depdate": 9.0}, {"cicid": 3, "arrdate": 2.0}
    )
    assert_rows(landing.run(totals.stream_open_records).select("cicid"), [(1,), (3,)])
    landing.add(
        {"cicid": 1, "depdate": 9.0}, {"cicid": 2}, {"cicid": 3, "dtaddto": "04302016"}
    )
    assert_rows(
        landing.run(totals.stream_open_records),
        [(3, 2, date(1960, 1, 3), date(2016, 4, 30))],
    )
    assert any(
        Path(landing.output_dir).rglob("*.changelog")
    ), "The state is not in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_first_run_pins_state_partitions_and_preserves_session_config(spark, landing):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for num_partitions in (2, 5):
        landing.add({"cicid": 1})
        records_df = landing.run(
            totals.stream_open_records, state_partitions=num_partitions
        )
    assert_rows(records_df.select("cicid", "filings"), [(1, 2)])
    assert len(list(Path(landing.output_dir).glob("*.progress/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_change_log_reads_from_latest_complete_snapshot(spark, tmp_path):
    log = ChangeLog(str(tmp_path), ["key"], snapshot_every=2)
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("c", None)]]
    ):
        changes_df = frame(spark, "key string, n int", rows)
        log.add(changes_df, batch_id)
    # Corrupt a superseded batch directory and simulate an incomplete snapshot.
    (tmp_path / "batch=1" / "part-damaged.parquet").write_text("not Parquet")
    (tmp_path / "batch=4").mkdir()
    assert_rows(
        log.current(spark, changes_df.schema), [("a", 2), ("b", 1), ("c", None)]
    )
