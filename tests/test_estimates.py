"""Tests that compare samples and approximate aggregates with exact results."""

import math
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.crosscheck import build_statement
from landfall.operators.sampling import stratified_sample
from landfall.plans.exports import arrivals_sample
from landfall.reports.dashboard import approx_distinct_admissions
from landfall.reports.temperatures import approx_temperature_quartiles
from landfall.sources.catalog import ARRIVALS
from tests.compare import assert_rows, run_sql, to_sorted_tuples
from tests.made_up import write_parquet


def test_sample_is_one_percent_subset_of_each_monthly_file(spark, source_dir):
    raw_df = ARRIVALS.read(spark, source_dir)
    sample_df = arrivals_sample(spark, source_dir)

    def count_by_month(df):
        return df.groupBy(
            F.expr("nanvl(i94yr, NULL)"), F.expr("nanvl(i94mon, NULL)")
        ).count()

    assert_rows(
        count_by_month(sample_df),
        [
            (*key, math.ceil(n / 100))
            for *key, n in to_sorted_tuples(count_by_month(raw_df))
        ],
    )
    assert Counter(map(repr, to_sorted_tuples(sample_df))) <= Counter(
        map(repr, to_sorted_tuples(raw_df))
    )


def test_sample_is_determined_by_seed(spark, small_dir):
    first_df, same_seed_df, other_seed_df = (
        arrivals_sample(spark, small_dir, seed=seed) for seed in (1, 1, 2)
    )
    assert (
        repr(to_sorted_tuples(first_df))
        == repr(to_sorted_tuples(same_seed_df))
        != repr(to_sorted_tuples(other_seed_df))
    )


def test_sample_is_independent_of_file_names(spark, small_dir, tmp_path):
    (table_dir := tmp_path / "i94_arrivals.parquet").mkdir()
    shutil.copy(f"{small_dir}/i94_arrivals.parquet", table_dir / "renamed.parquet")
    assert_rows(
        arrivals_sample(spark, str(tmp_path)),
        to_sorted_tuples(arrivals_sample(spark, small_dir)),
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(0, 60_000, 1, 5).selectExpr(
        "id % 2 AS stratum", "id DIV 6000 AS value"
    )
    value_counts = Counter(
        row.value for row in stratified_sample(df, ["stratum"], 0.07).collect()
    )
    assert value_counts.total() == 4200
    assert all(
        abs(value_counts[value] - 420) <= 5 * math.sqrt(420) for value in range(10)
    )


def test_sample_size_is_exact_with_duplicate_files(spark, tmp_path):
    for copy_id in range(3):
        write_parquet(
            tmp_path / f"copy={copy_id}/part.parquet", ARRIVALS.schema, [{}] * 60
        )
    assert (
        stratified_sample(spark.read.parquet(str(tmp_path)), ["i94mon"], 0.01).count()
        == 2
    )


def test_sample_fraction_accepts_one_and_rejects_zero(spark):
    df = spark.range(50).withColumn("stratum", F.lit(1))
    assert stratified_sample(df, ["stratum"], 1.0).count() == 50
    with pytest.raises(ValueError, match="fraction"):
        stratified_sample(df, ["stratum"], 0.0)


def test_approx_distinct_admissions_is_exact_at_low_cardinality(spark, source_dir):
    exact = run_sql(build_statement("exact_distinct_admissions"), source_dir)
    assert_rows(approx_distinct_admissions(spark, source_dir), to_sorted_tuples(exact))


def test_high_cardinality_admission_estimates_are_accurate_and_ignore_duplicates(
    spark, tmp_path
):
    df = spark.range(0, 150_000, 1, 3).selectExpr(
        "101D AS i94res", "double(id % 2 + 1) AS i94mon", "id % 99999 + 1 AS admnum"
    )
    estimates = []
    for _ in range(2):
        df.repartition(2).write.mode("append").parquet(
            f"{tmp_path}/i94_arrivals.parquet"
        )
        actual = approx_distinct_admissions(spark, str(tmp_path)).collect()
        estimates.append({row.file_month: row.admissions for row in actual})
    assert estimates[0] == estimates[1]
    assert estimates[0] == pytest.approx({0: 99_999, 1: 75_000, 2: 75_000}, rel=0.05)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    values_by_country = dict(
        to_sorted_tuples(
            run_sql(build_statement("temperatures_by_country"), source_dir)
        )
    )
    actual = approx_temperature_quartiles(spark, source_dir).collect()
    assert len(actual) == len(values_by_country)
    for row in actual:
        values = np.array(values_by_country[row.country])
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )
