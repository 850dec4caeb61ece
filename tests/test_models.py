"""Evaluate the models on holdout data against simple baselines."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.crosscheck import build_statement
from landfall.models.climate_zones import city_climate_clusters, cluster_profiles
from landfall.models.forecast import daily_arrivals_forecast
from landfall.models.travellers import missing_state_imputation, stay_length_model
from landfall.settings import TRAINING_END
from tests.compare import assert_rows, run_sql, to_sorted_tuples
from tests.made_up import sas_day, write_sources

LAST_TRAINING_DAY = date(2016, 12, 3)


@pytest.fixture(params=["small_dir", "medium_dir", "odd_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


def dated_filings(source_dir: str) -> pd.DataFrame:
    sql = f"""SELECT *, departure_date - arrival_date AS days
        FROM ({build_statement("filings")}) WHERE arrival_date IS NOT NULL"""
    return run_sql(sql, source_dir).to_pandas()


def write_modified_future_rows(
    source_dir: str, output_dir: Path, start_date: str, **overrides
) -> str:
    rows = pq.read_table(f"{source_dir}/i94_arrivals.parquet").to_pylist()
    modified_rows = [
        row | overrides if (row["arrdate"] or 0) >= sas_day(start_date) else row
        for row in rows
    ]
    return write_sources(output_dir, i94_arrivals=modified_rows)


def test_stay_length_mae_is_comparable_to_visa_type_median_baseline(spark, filled_dir):
    stays = dated_filings(filled_dir).query("0 <= days <= 365")
    training = stays[stays.arrival_date < TRAINING_END]
    result = stay_length_model(spark, filled_dir).toArrow().to_pandas()
    medians = result.visatype.map(training.groupby("visatype").days.median())
    baseline_mae = (
        (medians.fillna(training.days.median()) - result.actual_days).abs().mean()
    )

    assert len(result) == len(stays) - len(training)
    assert result.predicted_days.between(0, 365).all()
    assert (
        result.predicted_days - result.actual_days
    ).abs().mean() <= 1.1 * baseline_mae


def test_stay_length_model_does_not_leak_holdout_departures(spark, small_dir, tmp_path):
    modified_dir = write_modified_future_rows(
        small_dir,
        tmp_path,
        "2016-10-01",
        depdate=sas_day("2017-06-01"),
        matflag=None,
        entdepd=None,
    )
    before = stay_length_model(spark, small_dir).drop("actual_days")
    after = stay_length_model(spark, modified_dir).drop("actual_days")
    assert set(to_sorted_tuples(before)) <= set(to_sorted_tuples(after))


def test_state_imputation_accuracy_is_comparable_to_port_mode_baseline(
    spark, filled_dir
):
    filings = dated_filings(filled_dir)
    training = filings[(filings.arrival_date < TRAINING_END) & filings.i94addr.notna()]
    result = missing_state_imputation(spark, filled_dir).toArrow().to_pandas()
    labeled = result.dropna(subset="actual_state")
    port_modes = labeled.port.map(
        training.groupby("i94port").i94addr.agg(lambda s: s.mode()[0])
    )
    baseline = (
        port_modes.fillna(training.i94addr.mode()[0]) == labeled.actual_state
    ).mean()

    assert len(result) == len(filings) - len(training)
    assert set(result.predicted_state) <= set(training.i94addr)
    assert (labeled.predicted_state == labeled.actual_state).mean() >= baseline - 0.05


def test_state_imputation_does_not_leak_holdout_states(spark, small_dir, tmp_path):
    modified_dir = write_modified_future_rows(
        small_dir, tmp_path, "2016-10-01", i94addr="??"
    )
    before = missing_state_imputation(spark, small_dir).drop("actual_state")
    assert_rows(
        missing_state_imputation(spark, modified_dir).drop("actual_state"),
        to_sorted_tuples(before),
    )


def test_forecast_error_is_comparable_to_recent_mean_and_seasonal_naive(
    spark, filled_dir
):
    filings = dated_filings(filled_dir)
    dates = pd.date_range("2016-01-01", "2016-12-31").date
    daily = pd.crosstab(filings.arrival_date, filings.i94port).reindex(
        dates, fill_value=0
    )
    daily = daily.loc[:, daily.loc[:LAST_TRAINING_DAY].any()]
    training = daily.to_numpy()[:-28]
    actual = daily.to_numpy()[-28:]
    baselines = training[-28:].mean(axis=0), np.tile(training[-7:], (4, 1))

    result = daily_arrivals_forecast(spark, filled_dir).toArrow().to_pandas()
    result = result.pivot(index="forecast_date", columns="port")
    assert result.actual.equals(daily[-28:])
    assert (result.forecast >= 0).all(axis=None)
    squared_error = ((result.forecast.to_numpy() - actual) ** 2).sum()
    assert squared_error <= 1.25 * min(
        ((baseline - actual) ** 2).sum() for baseline in baselines
    )


def test_forecast_uses_early_training_data(spark, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/i94_arrivals.parquet").to_pylist()
    filtered_rows = [
        row
        for row in rows
        if not 0 <= (row["arrdate"] or 0) - sas_day("2016-03-01") < 3
    ]
    march_rows = [{"i94port": "only in March", "arrdate": sas_day("2016-03-01")}]
    before, after = (
        dict(
            daily_arrivals_forecast(spark, path)
            .groupBy("port")
            .max("forecast")
            .collect()
        )
        for path in (
            small_dir,
            write_sources(tmp_path, i94_arrivals=filtered_rows + march_rows),
        )
    )
    busiest_port = max(before, key=before.get)
    assert (
        abs(after[busiest_port] - before[busiest_port]) > 1e-5
        and after["only in March"] > 0
    )


def test_forecast_dampens_outliers_and_preserves_weekly_seasonality(spark, tmp_path):
    days = [sas_day("2016-12-03") - offset for offset in range(140)]
    arrivals = [("steady", day) for day in days * 10 + [days[2]] * 500]
    arrivals += [("weekly", day) for day in days[::7] * 70]
    rows = [{"i94port": port, "arrdate": day} for port, day in arrivals]
    forecast_df = daily_arrivals_forecast(
        spark, write_sources(tmp_path, i94_arrivals=rows)
    )
    totals = dict(forecast_df.groupBy("port").sum("forecast").collect())
    assert totals == pytest.approx({"steady": 280, "weekly": 280}, rel=0.02)


def test_stay_length_model_shrinks_small_groups_toward_prior(spark, tmp_path):
    def make_stay(arrival_date: str, days: int, mode: int) -> dict:
        dates = {
            "arrdate": sas_day(arrival_date),
            "depdate": sas_day(arrival_date) + days,
        }
        return dates | {"visatype": "B2", "i94mode": mode}

    rows = [make_stay("2016-01-01", 10, 1)] * 9 + [make_stay("2016-01-01", 50, 2)] * 2
    source_dir = write_sources(
        tmp_path, i94_arrivals=[*rows, make_stay("2016-11-01", 0, 2)]
    )
    predictions_df = stay_length_model(spark, source_dir, prior_rows=6).select(
        "predicted_days"
    )
    assert_rows(predictions_df, [(10 + 40 * 2 / (2 + 6),)])


def test_forecast_does_not_leak_holdout_rows(spark, small_dir, tmp_path):
    modified_dir = write_modified_future_rows(
        small_dir, tmp_path, "2016-12-04", i94port="??"
    )
    before = daily_arrivals_forecast(spark, small_dir).drop("actual")
    assert_rows(
        daily_arrivals_forecast(spark, modified_dir).drop("actual"),
        to_sorted_tuples(before),
    )


def test_climate_cluster_inertia_does_not_exceed_quantile_baseline(spark, filled_dir):
    sql = f"SELECT *, month(dt) AS month FROM ({build_statement('city_readings')})"
    readings = run_sql(sql, filled_dir).drop_columns("dt").to_pandas()
    profiles = readings.pivot_table(
        "average_temperature", ["city", "country"], "month"
    ).dropna()
    result = city_climate_clusters(spark, filled_dir).toArrow().to_pandas()
    result = result.set_index(["city", "country"]).sort_index()
    assert list(result.index) == list(profiles.index)

    centroids = profiles.groupby(result.zone).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(1, min(len(profiles), 5) + 1))
    assert centroids.mean(axis=1).is_monotonic_increasing
    assert np.allclose(result.annual_mean, profiles.mean(axis=1))
    assert np.allclose(
        result.distance, distances[range(len(result)), result.zone - 1], atol=1e-7
    )
    assert (distances.argmin(axis=1) + 1 == result.zone).mean() >= 0.95

    sorted_profiles = profiles.to_numpy()[profiles.mean(axis=1).argsort()]
    quantile_groups = [
        group for group in np.array_split(sorted_profiles, 5) if len(group)
    ]
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quantile_groups
    )
    assert (result.distance**2).sum() <= baseline_inertia + 1e-9


def test_clustering_iterates_until_convergence(spark):
    means_df = spark.range(60).selectExpr("pow(1.15, id) AS annual_mean")
    profiles_df = means_df.withColumn("profile", F.array_repeat("annual_mean", 12))
    result = cluster_profiles(profiles_df, zones=3, tolerance=0).toArrow().to_pandas()
    centroids = result.groupby("zone").annual_mean.mean().to_numpy()
    nearest_zones = (
        np.abs(result[["annual_mean"]].to_numpy() - centroids).argmin(axis=1) + 1
    )
    assert (nearest_zones == result.zone).all()


def test_climate_zones_do_not_depend_on_partitioning(spark, medium_dir, settings):
    before = to_sorted_tuples(city_climate_clusters(spark, medium_dir))
    settings({"spark.sql.adaptive.enabled": "false"})
    assert_rows(city_climate_clusters(spark, medium_dir), before)


def test_clustering_separates_opposite_seasons_with_same_annual_mean(spark, tmp_path):
    slopes = {"North": 1, "Also north": 1, "South": -1, "Equator": 0}
    readings = [
        (date(2000, month, 1), slope * (month - 6.5), None, city, "Made up")
        for city, slope in slopes.items()
        for month in range(1, 13)
    ]
    result_df = city_climate_clusters(
        spark, write_sources(tmp_path, city_temperatures=readings)
    )
    zones = {row.city: row.zone for row in result_df.collect()}
    assert zones["North"] == zones["Also north"] and set(zones.values()) == {1, 2, 3}


@pytest.mark.parametrize(
    "model",
    [
        stay_length_model,
        missing_state_imputation,
        daily_arrivals_forecast,
        city_climate_clusters,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
