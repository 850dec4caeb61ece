"""Pack tokenized documents into fixed-capacity sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram.
The histogram is bounded by the capacity regardless of corpus size, and the plan is as good as
packing on a single machine. Spark then ranks the pieces of each length and joins them to their slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.arrays import (
    Batches,
    sizes_to_offsets,
    pack_binary,
    segment_positions,
    release_memory,
    iter_text_blocks,
)
from landfall.llm.corpus import get_shuffle_partitions, whole_text
from landfall.llm.scratch import lean_steps, stored
from landfall.llm.tokens import get_worker_encoder, broadcast_tokenizer
from landfall.operators.lookup import Lookup

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Only documents over the capacity are split, and only their first piece may be short. Returns one
    row per piece: doc_id, piece, start (in the document), length, ``ids`` (little-endian uint32),
    ids_crc32, sequence_id and offset (in the sequence).

    A null or empty text produces only ``end_id``. Each row is packed as a separate document, even
    if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = documents.sparkSession
    tokenize = partial(
        _tokenize_and_split,
        shared=broadcast_tokenizer(spark, tokenizer, end_id),
        capacity=capacity,
    )
    texts = documents.select(F.col("doc_id").cast("long"), whole_text())
    metadata_cols = {
        "ids_crc32": F.crc32("ids"),
        "serial": F.monotonically_increasing_id(),
    }
    with lean_steps(spark):
        pieces = stored(
            texts.mapInArrow(tokenize, _PIECE_SCHEMA).withColumns(metadata_cols)
        )
    length_counts = Lookup.of(pieces.groupBy("length").count())
    histogram = dict(length_counts.table.collect())
    slot_rows = np.array(list(_iter_slots(best_two_fit(histogram, capacity))), np.int64)
    slots = Lookup.of(
        spark.createDataFrame(pa.table(list(slot_rows.reshape(-1, 6).T), _SLOT_COLUMNS))
    )
    joined_df = slots.attach_to(
        _rank_within_length(pieces, length_counts, sum(histogram.values())),
        ["length"],
        "inner",
    )
    return joined_df.where("rank >= first_rank AND rank < stop_rank").selectExpr(
        *pieces.drop("serial").columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine packed ``pieces`` into one row per sequence, with ``ids``, doc_ids and offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .withColumn("ids", ids)
        .selectExpr(
            "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its piece lengths and the number of bins that use it.

    Each bin is filled greedily with the longest pieces that fit. If it holds more than one, the
    smallest is replaced by the two unpacked pieces that best fill the resulting gap, provided that
    this improves utilization (Friesen and Langston, 1991). Identical bins are emitted together.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining, lengths, gap = counts.copy(), [], capacity
        while (candidate_lengths := np.flatnonzero(remaining[: gap + 1])).size:
            longest = int(candidate_lengths[-1])
            num_packed = int(min(remaining[longest], gap // longest))
            lengths += [longest] * num_packed
            remaining[longest] -= num_packed
            gap -= num_packed * longest
        if (
            gap
            and len(lengths) > 1
            and (pair := _find_best_pair(remaining, lengths[-1], gap))
        ):
            lengths[-1:] = pair
            np.subtract.at(remaining, pair, 1)
        num_bins = 1 + min(
            int(remaining[length]) // per_bin
            for length, per_bin in Counter(lengths).items()
        )
        np.subtract.at(counts, lengths, num_bins)
        yield lengths, num_bins


def _find_best_pair(counts: np.ndarray, smallest: int, gap: int) -> list[int]:
    """Return the best-fitting pair of lengths whose sum exceeds ``smallest``, or an empty list.

    Ties go to the most balanced pair, which conserves short pieces.
    """
    lengths = np.flatnonzero(counts[: smallest + gap])
    partner_idx = np.searchsorted(lengths, smallest + gap - lengths, "right") - 1
    partner_lengths = lengths[partner_idx]
    is_available = (partner_lengths > lengths) | (partner_lengths == lengths) & (
        counts[lengths] > 1
    )
    sums = np.where((partner_idx >= 0) & is_available, lengths + partner_lengths, 0)
    if sums.max(initial=0) <= smallest:
        return []
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return [int(partner_lengths[best_idx]), int(lengths[best_idx])]


def _iter_slots(plan: Iterator[tuple[list[int], int]]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for lengths, num_bins in plan:
        offset = 0
        for length, run in groupby(lengths):
            per_bin = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * num_bins, per_bin, sequence_id, offset
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins


def _rank_within_length(
    pieces: DataFrame, length_counts: Lookup, total_pieces: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    group_size = total_pieces // (2 * get_shuffle_partitions(pieces.sparkSession)) + 1
    salt = F.pmod(F.xxhash64("serial"), F.ceil(F.col("count") / group_size))
    salted_df = (
        length_counts.attach_to(pieces, ["length"])
        .withColumn("group", salt)
        .drop("count")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_counts = salted_df.groupBy("length", "group").count()
    group_offsets = Lookup.of(
        group_counts.select("length", "group", rank_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("serial")
    )
    numbered_df = group_offsets.attach_to(
        salted_df.withColumn("number", row_number), ["length", "group"]
    )
    return numbered_df.withColumn("rank", F.col("before") + F.col("number") - 1)


def _tokenize_and_split(
    batches: Batches, shared: Broadcast, capacity: int
) -> Iterator[pa.RecordBatch]:
    release_memory()
    encoder = get_worker_encoder(shared)
    for block in iter_text_blocks(batches):
        ids, doc_lengths = encoder.encode(block["text"])
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.arange(len(block)).repeat(piece_counts)
        piece_idx = segment_positions(piece_counts)
        stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(stop, capacity)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": stop - length,
                "length": length,
                "ids": pack_binary(ids, sizes_to_offsets(length)),
            }
        )
