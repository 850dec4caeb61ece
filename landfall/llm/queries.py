"""Run each operator on a directory of Parquet tables, summarising large outputs as digests.

The tables are documents (doc_id, text, lang), benchmark (item_id, text), labels (doc_id, quality)
and pages (page_id, url, html).
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.llm.arrays import Batches
from landfall.llm.chat_layouts import normalize_turns
from landfall.llm.chat_template import format_chats, parse_turns, extract_loss_text
from landfall.llm.corpus import read_table, whole_text
from landfall.llm.decontamination import find_contamination
from landfall.llm.near_duplicates import near_duplicate_groups
from landfall.llm.packing import pack_documents
from landfall.llm.quality_ranker import preferences_from_labels, rank_quality
from landfall.llm.quality_rules import evaluate_quality
from landfall.llm.scratch import stored
from landfall.llm.substrings import remove_repeated_spans
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.tokens import load_tokenizer
from landfall.llm.url_filter import ALLOW, BLOCK, build_keyword_blocklist, evaluate_urls
from landfall.llm.warc_reader import read_warc
from landfall.llm.warc_writer import sha1_base32, write_warc
from landfall.llm.words import WORD_PATTERN
from landfall.workspace import materialize, output_folder

# URL allow/block rules, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def repeated_span_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and report word counts and a text digest per document."""
    deduplicated_df = remove_repeated_spans(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    words = F.regexp_extract_all(whole_text(), F.lit(WORD_PATTERN), 0)
    return deduplicated_df.withColumn("kept", words).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def token_file_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read back and summarise each one."""
    output_path = output_folder(spark, output_dir)
    write_token_files(
        read_table(spark, source_dir, "documents"), output_path, load_tokenizer()
    )
    tokens_df = read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC, resolving each revisit to its response's payload."""
    output_path = output_folder(spark, output_dir)
    write_warc(read_table(spark, source_dir, "pages"), output_path)
    fields = F.col("fields")
    records_df = stored(
        read_warc(spark, output_path).select(
            fields["page-id"].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses_df = records_df.where("record_type = 'response'")
    targets_df = responses_df.drop("record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits_df = records_df.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    resolved_df = revisits_df.join(stored(targets_df.distinct()), "response", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response"
    )


def quality_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's text statistics, perplexity and quality rule result."""
    return evaluate_quality(read_table(spark, source_dir, "documents"))


def packing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed 2048-token sequences."""
    return pack_documents(
        read_table(spark, source_dir, "documents"), load_tokenizer()
    ).drop("ids")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``, falling back to a keyword blocklist."""
    pages_df = read_table(spark, source_dir, "pages").select("page_id", "url")
    rule_rows = F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    rules_df = spark.range(0, 1, 1, 1).select(rule_rows).toDF("host", "path", "verdict")
    return evaluate_urls(
        pages_df, rules_df, materialize(build_keyword_blocklist(pages_df))
    ).drop("url")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    documents, benchmark = (
        read_table(spark, source_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 25% of the ids from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    labels_df = read_table(spark, source_dir, "labels").where(~is_held_out)
    preferences = preferences_from_labels(
        labels_df.selectExpr("doc_id", "quality AS label")
    )
    scores_df = rank_quality(read_table(spark, source_dir, "documents"), preferences)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def chat_report(records: DataFrame) -> DataFrame:
    """Format chat ``records`` (conv_id, record) and report digests of the re-parsed output.

    If there is a ``part`` column, records sharing a conv_id form one conversation, ordered by part.
    Parts are formatted and hashed incrementally, so a conversation can be any length. It takes the
    layout of its first part, and its results are null if any part has no recognised layout.
    """
    is_multipart = "part" in records.columns
    if is_multipart:
        records = records.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    formatted = F.col("formatted")
    chats_df = format_chats(
        normalize_turns(records.select("conv_id", "record"))
    ).select(
        "conv_id",
        "layout",
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    chats_df = chats_df.withColumns(
        {"n_turns": F.size("turns").cast("long"), "said": F.array_join(lines, "")}
    ).drop("turns")
    report_df = chats_df.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
    if not is_multipart:
        return report_df
    schema = to_arrow_schema(report_df.schema)

    def hash_conversations(batches: Batches) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        report_rows = (
            _chat_digests(*chat) for chat in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), schema)
            for rows in batched(report_rows, 10_000)
        )

    return chats_df.mapInArrow(hash_conversations, report_df.schema)


def _chat_digests(conv_id: object, parts: Iterator[dict]) -> dict:
    """Build one conversation's report row. Spark's sha2 can't hash incrementally across parts."""
    turns_hash, loss_hash = sha256(), sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        if part["said"] is None:
            return {"conv_id": conv_id}
        row.setdefault("layout", part["layout"])
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["loss"].encode())
        row["n_turns"] += part["n_turns"]
        row["loss_chars"] += len(part["loss"])
        row["formatted_chars"] += part["formatted_chars"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
