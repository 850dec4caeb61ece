"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so
losing an executor recomputes at most one stage.

Every stage processes long texts without truncation and returns empty output for empty input. All
but the last preserve the input columns, including nulls and extra columns with arbitrary names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import read_table
from landfall.llm.decontamination import drop_contaminated
from landfall.llm.near_duplicates import drop_near_duplicates
from landfall.llm.packing import pack_documents
from landfall.llm.quality_rules import drop_low_quality
from landfall.llm.scratch import stored
from landfall.llm.substrings import remove_repeated_spans
from landfall.llm.tokens import load_tokenizer
from landfall.session import session_builder
from landfall.workspace import output_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range.

    Null and empty texts count as too short. A null language forms its own group, range bounds are
    inclusive, and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Null and empty texts never match other documents and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans after their first occurrence, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Other rows pass through unchanged, including
    null, empty and duplicate ones.
    """
    metadata = F.struct("*").dropFields("text").alias("given")
    deduped_df = remove_repeated_spans(docs.select("doc_id", "text", metadata))
    n_chars = F.expr("if(n_removed > 0, length(text), given.n_chars)")
    overrides = {"text": F.col("text"), "n_chars": n_chars}
    columns = [
        overrides.get(name, F.col("given")[name]).alias(name) for name in docs.columns
    ]
    return deduped_df.where("n_removed = 0 OR text != ''").select(columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the benchmark table in ``sf_dir``.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2048 tokens.

    Every row is packed, including duplicates. A null or empty text yields only the EOS token.
    """
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written under its name in ``output_dir`` (default: a new shared folder).
    """
    base_dir = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets a new table for each stage")
    chosen = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(),
        chosen.source_dir,
        chosen.output_dir,
    )
