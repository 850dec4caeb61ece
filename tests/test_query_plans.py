"""Check that physical query plans scale to large, skewed tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.jobs import JOBS, JOBS_BY_AREA
from landfall.operators.cleaning import AIRPORT_RULE
from landfall.operators.fact import build_immigration_fact
from landfall.operators.lookup import Lookup
from landfall.operators.upsert import upsert, upsert_newer
from landfall.plans.monthly import fact_monthly_load
from landfall.sources.catalog import AIRPORTS, ARRIVALS, DATA_SETS

# The JVM does not JIT-compile larger methods; interpreting them is about ten times slower.
HUGE_METHOD_LIMIT = 8000

ANALYSES = [
    job.__name__
    for area in ("Profiling", "Data quality", "Reports", "Models")
    for job in JOBS_BY_AREA[area]
]


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_plans_avoid_non_scalable_operators(
    spark, small_dir, no_broadcasts, name
):
    plan = explain_plan(JOBS[name](spark, small_dir), "simple")
    disallowed = (
        r"NestedLoopJoin|CartesianProduct|EvalPython|Window .*\n.*\n.*SinglePartition"
    )
    assert re.findall(disallowed, plan) == []
    # A salted join broadcasts its hot hash buckets, which is safe because their count is bounded.
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {"_slot"}


def test_fact_table_is_built_without_shuffle(spark, small_dir):
    assert count_shuffles(build_immigration_fact(ARRIVALS.read(spark, small_dir))) == 0


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    plan = explain_plan(AIRPORT_RULE.apply(AIRPORTS.read(spark, small_dir)), "simple")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("merge", [upsert, upsert_newer])
def test_large_upsert_shuffles_each_side_once(spark, small_dir, no_broadcasts, merge):
    df = ARRIVALS.read(spark, small_dir)
    assert count_shuffles(merge(df, df, ["cicid"], ["dtadfile"])) == 2


def test_small_upsert_does_not_shuffle_unmatched_rows(spark):
    target_df = spark.range(0, 1000, 1, 4).withColumn("origin", F.spark_partition_id())
    merged_df = upsert(target_df, target_df.where("id = 7"), ["id"], ["origin"]).where(
        "id != 7"
    )
    partition_pairs = (
        merged_df.select("origin", F.spark_partition_id()).distinct().collect()
    )
    assert (
        len(partition_pairs)
        == len({partition for _, partition in partition_pairs})
        == 4
    )


def test_small_lookup_joins_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        count_shuffles(Lookup.of(spark.range(5)).attach_to(spark.range(10**12), ["id"]))
        == 0
    )


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = explain_plan(JOBS["port_daily_traffic"](spark, small_dir))
    assert "GreaterThanOrEqual(arrdate,20454.0), LessThan(arrdate,20820.0)" in plan
    assert "ReadSchema: struct<i94port:string,arrdate:double>" in plan


def test_preview_pushes_down_upper_bound_filter(spark, small_dir):
    assert "LessThanOrEqual(cicid," in explain_plan(
        JOBS["source_preview"](spark, small_dir)
    )


@pytest.mark.parametrize("source", DATA_SETS, ids=lambda source: source.delivery)
def test_line_decoder_codegen_stays_below_huge_method_limit(
    spark, small_dir, settings, source
):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = explain_plan(
        source.decode(source.read_delivery(spark, small_dir)), "codegen"
    )
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan)
    ]
    assert method_sizes and all(0 < size < HUGE_METHOD_LIMIT for size in method_sizes)
