"""End-to-end query tests covering reference SQL parity, empty tables and the corpus pipeline."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import crosscheck, queries
from landfall.llm.scratch import scratch_tables
from landfall.workspace import shared_folder
from tests.compare import assert_rows, to_sorted_tuples
from tests.llm.made_up import (
    assert_extra_columns_unchanged,
    make_near_duplicates,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.made_up import frame

TABLES = ["documents", "benchmark", "labels", "pages"]

REFERENCE_SQL = {
    queries.repeated_span_report: crosscheck.REPEATED_SPANS_SQL,
    queries.warc_report: crosscheck.ARCHIVED_PAGES_SQL,
    queries.url_verdicts: crosscheck.URL_VERDICTS_SQL,
    queries.near_duplicate_report: crosscheck.NEAR_DUPLICATE_GROUPS_SQL,
    queries.contamination_report: crosscheck.CONTAMINATION_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_sorted_tuples(expected))


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.token_file_report,
        queries.warc_report,
        queries.url_verdicts,
        queries.quality_scores,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, small_dir, tmp_path, query):
    for filename in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{filename}").empty_table(), tmp_path / filename
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tokenizer, tmp_path):
    shared_span = random_text(100, 55)
    benchmark_text = random_text(101, 15)
    rows = [(doc_id, random_text(doc_id, 150)) for doc_id in range(20)]
    rows += [(20, "too short"), (21, random_text(1, 150)), (22, random_text(2, 145))]
    rows += [
        (23, f"{random_text(23, 90)} {shared_span}"),
        (24, f"{shared_span} {random_text(24, 90)}"),
        (25, shared_span),
    ]
    rows += [(26, f"{random_text(26, 90)} {benchmark_text}")]
    input_df = make_documents_df(spark, rows + edge_case_documents())
    input_df = input_df.withColumn("n_chars", F.length("text").cast("long"))
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = frame(spark, "item_id long, text string", [(1, benchmark_text)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    current_df, dropped_ids_by_stage = input_df, []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        previous_df, current_df = current_df, spark.read.parquet(
            f"{tmp_path}/out/{name}"
        )
        assert current_df.dtypes == input_df.dtypes
        dropped_ids_by_stage.append(
            [
                row[0]
                for row in to_sorted_tuples(
                    previous_df[["doc_id"]].exceptAll(current_df[["doc_id"]])
                )
            ]
        )
    assert dropped_ids_by_stage == [
        [None, 20, *range(900, 905)],
        [None, 21, 22, 906],
        [25],
        [26],
    ]
    assert_extra_columns_unchanged(current_df)
    expected_text = random_text(24, 90)
    assert_rows(
        current_df.where("doc_id = 24").select("text", "n_chars"),
        [(expected_text, len(expected_text))],
    )
    expected_token_count = sum(
        len(tokenizer.encode(row.text).ids) + 1 for row in current_df.collect()
    )
    assert packed_df.agg(F.sum("length")).first()[0] == expected_token_count


@pytest.mark.parametrize("changed_words", [0, 1])
def test_pipeline_keeps_one_document_from_large_high_quality_cluster(
    spark, medium_dir, changed_words
):
    input_df = spark.read.parquet(f"{medium_dir}/documents.parquet").where(
        "lang = 'en'"
    )
    positive_labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").where(
        "quality = 1"
    )
    candidates_df = input_df.join(positive_labels_df, "doc_id", "semi").where(
        "n_chars BETWEEN 1000 AND 2000"
    )
    original = candidates_df.orderBy("doc_id").first()
    duplicate_ids = range(10**6, 10**6 + input_df.count() // 4)
    rows = to_sorted_tuples(input_df.select("doc_id", "text")) + make_near_duplicates(
        original.text, duplicate_ids, changed_words
    )

    current_df = make_documents_df(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:2]:
        current_df = stage(spark, current_df, medium_dir)
    cluster_df = current_df.where(F.col("doc_id").isin(original.doc_id, *duplicate_ids))
    assert_rows(cluster_df.select("doc_id"), [(original.doc_id,)])


def test_substring_dedup_preserves_edge_case_rows(spark, small_dir):
    conflicting_columns = {"n_chars": F.lit(7), "n_removed": F.lit(8)}
    input_df = make_documents_df(spark, edge_case_documents()).withColumns(
        conflicting_columns
    )
    deduplicated_df = corpus_pipeline.substring_dedup(spark, input_df, small_dir)
    expected_df = input_df.where("doc_id IS NOT NULL OR text IS NULL")
    assert_rows(
        deduplicated_df.drop("notes"), to_sorted_tuples(expected_df.drop("notes"))
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    shared_dir = Path(shared_folder(spark))
    paths_before = set(shared_dir.glob("landfall-*"))
    with pytest.raises(InterruptedError), scratch_tables(spark) as store:
        assert store(spark.range(3)).count() == 3
        raise InterruptedError
    assert set(shared_dir.glob("landfall-*")) == paths_before
