"""Exact substring deduplication, within and across documents."""

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from landfall.llm.arrays import Batches, release_memory, iter_text_blocks
from landfall.llm.corpus import KEY, to_keyed_rows, from_keyed_rows, whole_text
from landfall.llm.de_bruijn import (
    SOURCE_KEY,
    build_nonbranching_paths,
    find_repeated_edges,
)
from landfall.llm.scratch import Store, scratch_tables
from landfall.operators.lookup import Lookup

# Columns identifying a span of words in a document, and the source span it appears to duplicate.
_SPAN_COLUMNS = [*KEY, "start", "stop"]
_SOURCE_SPAN_COLUMNS = [*SOURCE_KEY, "source_start", "source_stop"]

_RANGE_FIELDS = [("start", pa.int32()), ("stop", pa.int32())]
_DIGEST_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in KEY), *_RANGE_FIELDS, ("digest", pa.binary())]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(pa.struct(_RANGE_FIELDS)))]
)
_WORD_AND_SPACE = re.compile(r"\s*\S+\s*", re.ASCII)


def remove_repeated_spans(
    documents: DataFrame, window_words: int = 20, label_bits: int = 48
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id`` or at a lower position in
    the same document. Windows are compared on the original input. Candidate duplicates are found as
    paths in the corpus's De Bruijn graph and verified against their source, so the result is exact.
    Lowering ``label_bits`` only produces more false positives to verify.

    All rows and columns are returned, with ``text`` deduplicated and its remaining whitespace
    preserved. ``removed`` lists the removed word index ranges and ``n_removed`` counts their words;
    existing columns with these names are overwritten. Null, empty and short texts are unchanged,
    and long texts are processed in full. A null ``doc_id`` sorts last. Different texts sharing an
    id are ordered deterministically; duplicate rows count as one document and get the same result.
    """
    keyed_df = to_keyed_rows(documents)
    with scratch_tables(documents.sparkSession) as store:
        edges_df = store(find_repeated_edges(keyed_df, window_words, label_bits))
        spans_df = store(
            _merge_paths_into_spans(build_nonbranching_paths(edges_df), window_words)
        )
        duplicates_df = _verify_spans(keyed_df, spans_df, window_words, store)
        ranges = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges")
        ranges_lookup = Lookup.of(duplicates_df.groupBy(*KEY).agg(ranges))

    remove_ranges_udf = F.arrow_udf(
        _remove_ranges_from_texts, from_arrow_type(_REMOVAL_RESULT_TYPE)
    )
    affected_text = F.when(F.col("ranges").isNotNull(), whole_text("row.text"))
    joined_df = ranges_lookup.attach_to(keyed_df.drop("text"), KEY)
    removed = F.coalesce("cut.removed", F.array())
    return from_keyed_rows(
        joined_df.withColumn("cut", remove_ranges_udf(affected_text, "ranges")),
        text=F.coalesce("cut.text", "row.text"),
        removed=removed,
        n_removed=F.aggregate(
            removed, F.lit(0).cast("long"), lambda acc, r: acc + r.stop - r.start
        ),
    )


def _merge_paths_into_spans(paths_df: DataFrame, window_words: int) -> DataFrame:
    """Merge paths that are contiguous in both a document and its source into word ranges."""
    occurrences_df = paths_df.select(
        *SOURCE_KEY, "stretch", "start", "stop", F.inline("walkers")
    )
    alignment_keys = [*KEY, *SOURCE_KEY, "stretch", "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        occurrences_df.withColumn("gap", F.col("start") > previous_max_stop)
        .withColumn("span", F.count_if("gap").over(window_spec))
        .groupBy(*alignment_keys, "span")
        .agg(
            F.min("start").alias("source_start"),
            (F.max("stop") + window_words - 1).alias("source_stop"),
        )
    )
    return spans_df.selectExpr(
        *KEY,
        "source_start + shift AS start",
        "source_stop + shift AS stop",
        *_SOURCE_SPAN_COLUMNS
    )


def _verify_spans(
    keyed_df: DataFrame, spans_df: DataFrame, window_words: int, store: Store
) -> DataFrame:
    """Return the spans confirmed to duplicate earlier text.

    A span that differs from its source contains a label hash collision. In that case, its windows
    and those of its source are matched individually by content. No duplicate is missed: if a
    repeated window was assigned a false source, an earlier occurrence either has a false source
    too or is the false source of some window, so it is among the windows being matched.
    """
    digests_df = store(
        _compute_span_digests(keyed_df, _union_with_source_spans(spans_df), store)
    )
    compared_df = store(
        spans_df.join(digests_df, _SPAN_COLUMNS)
        .join(
            digests_df.toDF(*_SOURCE_SPAN_COLUMNS, "source_digest"),
            _SOURCE_SPAN_COLUMNS,
        )
        .selectExpr(
            *_SPAN_COLUMNS, *_SOURCE_SPAN_COLUMNS, "digest = source_digest AS same"
        )
    )
    confirmed_df = compared_df.where("same").select(_SPAN_COLUMNS)
    mismatched_df = compared_df.where("NOT same")
    if mismatched_df.isEmpty():
        return confirmed_df

    starts = F.explode(F.sequence("start", F.col("stop") - window_words)).alias("start")
    starts_df = _union_with_source_spans(mismatched_df).select(*KEY, starts)
    windows_df = store(
        _compute_span_digests(
            keyed_df, starts_df.withColumn("stop", F.col("start") + window_words), store
        )
    )
    earliest = F.min(F.struct(*_SPAN_COLUMNS)).alias("first")
    earliest_lookup = Lookup.of(windows_df.groupBy("digest").agg(earliest), store)
    duplicates_df = earliest_lookup.attach_to(windows_df, ["digest"]).where(
        F.struct(*_SPAN_COLUMNS) > F.col("first")
    )
    return confirmed_df.union(duplicates_df.select(_SPAN_COLUMNS))


def _union_with_source_spans(spans_df: DataFrame) -> DataFrame:
    return spans_df.select(_SPAN_COLUMNS).union(spans_df.select(_SOURCE_SPAN_COLUMNS))


def _compute_span_digests(
    keyed_df: DataFrame, spans_df: DataFrame, store: Store
) -> DataFrame:
    """Hash the words in each span. Each source is read once, however many duplicates it has."""
    ranges_df = spans_df.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("ranges")
    )
    joined_df = Lookup.of(ranges_df, store).attach_to(
        keyed_df.select(*KEY, "text"), KEY, "inner"
    )
    return joined_df.mapInArrow(
        _digest_ranges, from_arrow_schema(_DIGEST_SCHEMA)
    ).distinct()


def _digest_ranges(batches: Batches) -> Iterator[pa.RecordBatch]:
    release_memory()
    for block in iter_text_blocks(batches):
        digest_rows = []
        for document in block.to_pylist():
            words = document["text"].encode().split()
            for span in document["ranges"]:
                passage = b" ".join(words[span["start"] : span["stop"]])
                digest_rows.append(
                    document | span | {"digest": blake2b(passage).digest()[:16]}
                )
        yield pa.RecordBatch.from_pylist(digest_rows, _DIGEST_SCHEMA)


def _remove_ranges_from_texts(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    pairs = zip(texts, ranges.to_pylist())
    return pa.array(
        [spans and _remove_word_ranges(text.as_py(), spans) for text, spans in pairs],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_word_ranges(text: str, ranges: list[dict]) -> dict:
    """Remove the words in the sorted ``ranges`` and return the remaining text and merged ranges."""
    words = _WORD_AND_SPACE.findall(text)
    retained_words = []
    removed = []
    cursor = 0
    for span in ranges:
        if not removed or span["start"] > cursor:
            retained_words += words[cursor : span["start"]]
            removed.append(span)
        cursor = removed[-1]["stop"] = max(cursor, span["stop"])
    return {"text": "".join(retained_words + words[cursor:]), "removed": removed}
