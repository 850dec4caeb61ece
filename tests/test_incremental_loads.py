"""Tests for reloads, backfills and merges on synthetic data, including interruptions and reruns."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall import schemas
from landfall.plans import merges
from landfall.plans.backfill import Backfill, delivery_backfill
from landfall.plans.layout import temperature_history
from landfall.plans.monthly import fact_monthly_load, fact_monthly_reload
from tests.compare import assert_rows, to_sorted_tuples
from tests.made_up import (
    NAN,
    sas_day,
    frame,
    make_line_rows,
    write_parquet,
    write_sources,
)


def arrival(cicid: int, month: float | None, arrival_date: str) -> dict:
    return {
        "cicid": cicid,
        "i94yr": 2016.0,
        "i94mon": month,
        "arrdate": sas_day(arrival_date),
    }


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*.parquet")}


OTHER_MONTHS = [
    arrival(1, 3, "2016-03-01"),
    arrival(2, 4.5, "2016-04-02"),
    arrival(3, None, "2016-04-03"),
    arrival(4, NAN, "2016-04-04"),
]
OTHER_TOTALS = [
    (2016.0, 3.0, 1, 1, date(2016, 3, 1), date(2016, 3, 1)),
    (2016.0, 4.5, 1, 1, date(2016, 4, 2), date(2016, 4, 2)),
    (2016.0, None, 2, 2, date(2016, 4, 3), date(2016, 4, 4)),
]
APRIL = [arrival(5, 4, "2016-04-05"), arrival(6, 4, "2016-04-30")]


@pytest.fixture
def monthly_dir(spark, tmp_path) -> Path:
    source_dir = write_sources(
        tmp_path / "early", i94_arrivals=OTHER_MONTHS + APRIL[:1]
    )
    fact_monthly_load(spark, source_dir, f"{tmp_path}/out")
    return tmp_path / "out"


def test_reload_overwrites_only_target_month_partition(spark, monthly_dir, tmp_path):
    other_mtimes = {
        f: mtime
        for f, mtime in get_file_mtimes(monthly_dir).items()
        if "month=4/" not in str(f)
    }
    source_dir = write_sources(tmp_path / "late", i94_arrivals=OTHER_MONTHS * 2 + APRIL)
    for rows_before in (1, 2):
        april_totals = (
            2016.0,
            4.0,
            rows_before,
            2,
            date(2016, 4, 5),
            date(2016, 4, 30),
        )
        totals_df = fact_monthly_reload(spark, source_dir, str(monthly_dir), 2016, 4)
        assert_rows(totals_df, [*OTHER_TOTALS, april_totals])
    assert (
        len(other_mtimes) == 3
        and other_mtimes.items() < get_file_mtimes(monthly_dir).items()
    )


def test_reload_with_no_source_rows_clears_partition(spark, monthly_dir, empty_dir):
    assert_rows(
        fact_monthly_reload(spark, empty_dir, str(monthly_dir), 2016, 4), OTHER_TOTALS
    )


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    deliveries = {
        "01.parquet": [arrival(1, 1, "2016-01-05"), arrival(1, 1, "2016-01-05"), {}],
        "02.parquet": [
            arrival(2, 2, "2016-01-05"),
            arrival(3, 2, "2016-02-01"),
            {"cicid": 4},
        ],
        "03.parquet": [{"occup": "cook"}],
    }
    for name, rows in deliveries.items():
        write_parquet(tmp_path / "in" / name, schemas.ARRIVALS, rows)
    (tmp_path / "in" / "04.csv").write_text(
        f"CICID,ARRDATE\n5,{sas_day('2016-04-01')}\n"
    )
    original_record = Backfill.record

    def fail_on_second_file(backfill: Backfill, name: str, rows_read: int) -> None:
        if name == "02.parquet":
            raise InterruptedError
        original_record(backfill, name, rows_read)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Backfill, "record", fail_on_second_file)
        delivery_backfill(spark, f"{tmp_path}/in", f"{tmp_path}/out", side_by_side=2)
    completed_partition = (
        tmp_path
        / "out"
        / "immigration_fact.parquet"
        / "file_year=2016"
        / "file_month=1"
    )
    mtimes_before = get_file_mtimes(completed_partition)

    assert_rows(
        delivery_backfill(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
        [("01.parquet", 3, 2, 1), ("02.parquet", 3, 3, 1), ("03.parquet", 1, 0, 0)]
        + [("04.csv", 1, 1, 1)],
    )
    assert mtimes_before and get_file_mtimes(completed_partition) == mtimes_before
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/immigration_calendar").select("arrdate"),
        [("2016-01-05",), ("2016-02-01",), ("2016-04-01",), (None,)],
    )


def test_merge_keeps_latest_filing_per_record(spark, tmp_path, log_lines):
    def merge(*filings: tuple):
        rows = [
            dict(zip(("cicid", "dtadfile", "depdate", "i94addr"), row))
            for row in filings
        ]
        return merges.merge_filings(frame(spark, schemas.ARRIVALS, rows), str(tmp_path))

    merge(
        (1, "20160401", None, "AA"), (2, "20160901", 5.0, "AA"), (3, "junk", NAN, "AA")
    )
    updates = [
        (1, "20160701", 9.0, None),
        (1, "20160701", NAN, "ZZ"),
        (2, "20160702", 7.0, "BB"),
    ]
    assert_rows(
        merge(*updates, (4, "20160703", None, "BB"), (None, "20160704", None, "BB")),
        [
            (1, date(2016, 7, 1), 9.0, None, "updated"),
            (2, date(2016, 9, 1), 5.0, "AA", "updated"),
            (3, None, None, "AA", "kept"),
            (4, date(2016, 7, 3), None, "BB", "inserted"),
        ],
    )
    assert log_lines()[-1].endswith("4 with an id (1 removed)")


HISTORY = [
    (date(year, 1, 1), 5.0, None, "Frost", "Coldia")
    for year in (1800, 1900, 2001, 2002)
]


def write_temperature_sources(source_dir: Path, *delivered: str) -> str:
    line_rows = make_line_rows("new.csv", ["header", *delivered])
    return write_sources(
        source_dir, city_temperatures=HISTORY, temperature_csv_lines=line_rows
    )


def test_temperature_merge_rewrites_only_affected_decade(spark, tmp_path):
    merges.temperature_delivery_merge(
        spark, write_temperature_sources(tmp_path / "a"), f"{tmp_path}/out"
    )
    mtimes_before = get_file_mtimes(tmp_path / "out")
    revised_dir = write_temperature_sources(
        tmp_path / "b", "2001-01-01,7,,Frost,Coldia,,"
    )
    merged_df = merges.temperature_delivery_merge(spark, revised_dir, f"{tmp_path}/out")
    assert_rows(
        merged_df.select(F.year("dt"), "average_temperature", "action"),
        [
            (1800, 5.0, "kept"),
            (1900, 5.0, "kept"),
            (2001, 7.0, "updated"),
            (2002, 5.0, "kept"),
        ],
    )
    mtimes_after = get_file_mtimes(tmp_path / "out")
    rewritten_df = spark.read.parquet(
        *map(str, mtimes_after.keys() - mtimes_before.keys())
    )
    assert mtimes_before.items() < mtimes_after.items()
    assert (rewritten_df.count(), rewritten_df.columns) == (2, schemas.READINGS.names)


def test_filings_merge_rewrites_only_affected_id_range(spark, tmp_path):
    initial_rows = [{"cicid": 1}, {"cicid": 50_000_000}]
    updates = [{"cicid": 1, "depdate": 9.0}]
    merges.merge_filings(frame(spark, schemas.ARRIVALS, initial_rows), str(tmp_path))
    merged_df = merges.merge_filings(
        frame(spark, schemas.ARRIVALS, updates), str(tmp_path)
    )
    assert_rows(
        merged_df.select("depdate", "action"), [(9.0, "updated"), (None, "kept")]
    )
    assert spark.read.parquet(f"{tmp_path}/current_records/v000002").count() == 1


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    df = frame(spark, schemas.TEMPERATURES, HISTORY).select(schemas.READINGS.names)
    table = temperature_history(spark, str(tmp_path))
    table.write(df)
    error_expr = F.raise_error("stopped halfway").cast("string")
    with pytest.raises(PySparkException, match="stopped halfway"):
        table.merge(
            df,
            df.schema,
            lambda existing_df: existing_df.withColumn("action", error_expr),
        )
    assert_rows(table.read(df.schema), to_sorted_tuples(df))


@pytest.mark.parametrize(
    "merge",
    [
        merges.airport_delivery_merge,
        merges.temperature_delivery_merge,
        merges.demographics_delivery_merge,
        merges.arrival_filings_merge,
    ],
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, merge):
    first_df = merge(spark, odd_dir, str(tmp_path))
    second_df = merge(spark, odd_dir, str(tmp_path))
    assert_rows(second_df.drop("action"), to_sorted_tuples(first_df.drop("action")))
    assert not first_df.where("action = 'inserted'").isEmpty()
    assert second_df.where("action = 'inserted'").isEmpty()
