"""Find the repeated edges of a corpus's De Bruijn graph and compact them into nonbranching paths.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk through the graph. A repeated edge has a *source*, its first occurrence, and later repeats,
listed in ``walkers``. Each repeat is a document key and a position offset (``shift``) from the
source. When an edge recurs within a document, the source is its previous occurrence in that
document, so a cycle becomes one long path.

Edges are identified by a hash label, so collisions occasionally merge two different windows.
Callers must verify the paths against the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    Batches,
    splitmix64,
    is_duplicated,
    pack_binary,
    segment_positions,
    release_memory,
    find_run_starts,
    iter_text_blocks,
    unpack_binary,
)
from landfall.llm.corpus import KEY, get_shuffle_partitions, count_text_bytes
from landfall.llm.words import Windows, Words

SOURCE_KEY = ["source_id", "source_variant"]

# Paths are also split at source positions that are multiples of this, to bound the work per path.
EDGES_PER_SEGMENT = 512

_TEXT_BYTES_PER_SHARD = 6 << 20
_HOT_EDGE_THRESHOLD = 8
_OCCURRENCES_PER_ROW = 1024

# The fields of an occurrence. A shuffled row holds one array per field, for one block and shard.
_OCCURRENCE_DTYPES = {
    "label": "u4",
    "label_rest": "u2",
    "id": "i8",
    "variant": "i8",
    "position": "i4",
}
_OCCURRENCE_SCHEMA = "shard int, " + ", ".join(
    f"{name} binary" for name in _OCCURRENCE_DTYPES
)
_EDGE_SCHEMA = (
    "source_id long, source_variant long, position int, "
    "walkers array<struct<id: long, variant: long, shift: int>>"
)


def find_repeated_edges(
    keyed_df: DataFrame, window_words: int, label_bits: int = 48
) -> DataFrame:
    """Return edges that occur more than once in ``keyed_df`` as (SOURCE_KEY, position, walkers).

    Every occurrence except the first appears in some row's ``walkers``. An edge with many repeats
    spans several rows, whose sources may differ but are always earlier occurrences.
    """
    shards = max(
        get_shuffle_partitions(keyed_df.sparkSession),
        count_text_bytes(keyed_df) // _TEXT_BYTES_PER_SHARD,
    )
    assign_shards = partial(
        _shard_occurrences,
        window_words=window_words,
        label_bits=label_bits,
        shards=shards,
    )
    # Sort so that a retried task builds the same blocks and shard assignment stays deterministic.
    sorted_df = keyed_df.select(*KEY, "text").sortWithinPartitions(*KEY)
    occurrences_df = sorted_df.mapInArrow(
        assign_shards, _OCCURRENCE_SCHEMA
    ).repartitionById(shards, "shard")
    return occurrences_df.mapInArrow(_find_shard_edges, _EDGE_SCHEMA)


def build_nonbranching_paths(edges_df: DataFrame) -> DataFrame:
    """Merge consecutive edges into paths (SOURCE_KEY, stretch, walkers, start, stop).

    A path continues while the source's next edge has identical ``walkers``, meaning that no repeat
    starts or ends there. In a full outer join of outgoing and incoming edges on their shared node,
    only the two endpoints of each path are unmatched, regardless of its length.
    """
    segment = (F.col("position") / EDGES_PER_SEGMENT).cast("int").alias("stretch")
    path_key = [*SOURCE_KEY, "stretch", "company"]
    outgoing_df = edges_df.select("*", segment, F.xxhash64("walkers").alias("company"))
    incoming_df = outgoing_df.selectExpr(
        *path_key, "position + 1 AS position", "true AS reached"
    )
    endpoints_df = outgoing_df.join(incoming_df, [*path_key, "position"], "full").where(
        "walkers IS NULL OR reached IS NULL"
    )
    stop = F.lead("position").over(Window.partitionBy(*path_key).orderBy("position"))
    paths_df = endpoints_df.select(
        *SOURCE_KEY,
        "stretch",
        "walkers",
        F.col("position").alias("start"),
        stop.alias("stop"),
    )
    return paths_df.where("walkers IS NOT NULL")


def _shard_occurrences(
    batches: Batches, window_words: int, label_bits: int, shards: int
) -> Iterator[pa.RecordBatch]:
    release_memory()
    for block_number, block in enumerate(iter_text_blocks(batches), start=1):
        block = block.take(find_run_starts(*(block[name].to_numpy() for name in KEY)))
        salt = TaskContext.get().partitionId() << 32 | block_number
        windows = _salt_hot_edges(Words(block["text"]).windows(window_words), salt)
        shard_ids = ((splitmix64(windows.hashes) >> 32) * shards) >> 32
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        labels, text_indices = (
            windows.hashes[order] & ((1 << label_bits) - 1),
            windows.texts[order],
        )
        fields = {
            "label": labels,
            "label_rest": labels >> 32,
            **{name: block[name].to_numpy()[text_indices] for name in KEY},
            "position": windows.positions[order],
        }
        shard_starts = find_run_starts(shard_ids[order])
        offsets = np.append(shard_starts, len(order))
        columns = {
            name: pack_binary(fields[name].astype(_OCCURRENCE_DTYPES[name]), offsets)
            for name in _OCCURRENCE_DTYPES
        }
        yield pa.record_batch(
            {"shard": shard_ids[order[shard_starts]].astype(np.int32), **columns}
        )


def _salt_hot_edges(windows: Windows, salt: int) -> Windows:
    """Salt the labels of edges that are frequent in this block to reduce shard skew.

    A hot edge's occurrences in the block form a separate edge under a salted label, with the first
    as their source. Only that first occurrence is also emitted under the unsalted label, so the
    edge reaches its original shard once per block.
    """
    sorted_hashes = np.sort(windows.hashes)
    lag = _HOT_EDGE_THRESHOLD - 1
    hot_hashes = pa.array(
        sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
    )
    hot_indices = np.flatnonzero(pc.is_in(windows.hashes, hot_hashes))
    first_indices = hot_indices[
        np.unique(windows.hashes[hot_indices], return_index=True)[1]
    ]
    salted = Windows(*(np.append(field, field[first_indices]) for field in windows))
    salted.hashes[hot_indices] = splitmix64(salted.hashes[hot_indices] ^ salt)
    return salted


def _find_shard_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    release_memory()
    shard_batches = list(batches)
    if not shard_batches:
        return

    def read_field(name: str) -> np.ndarray:
        return np.concatenate(
            [
                unpack_binary(batch[name], _OCCURRENCE_DTYPES[name])[0]
                for batch in shard_batches
            ]
        )

    is_candidate = is_duplicated(read_field("label"))
    columns = [read_field(name)[is_candidate] for name in _OCCURRENCE_DTYPES]
    order = np.lexsort(columns[::-1])
    distinct = order[find_run_starts(*(column[order] for column in columns))]
    label, label_rest, ids, variants, positions = (
        column[distinct] for column in columns
    )

    indices = np.arange(len(label))
    edge_starts = find_run_starts(label, label_rest)
    doc_starts, sources = find_run_starts(label, label_rest, ids, variants), indices - 1
    sources[doc_starts] = edge_starts.repeat(np.diff(edge_starts, append=len(indices)))[
        doc_starts
    ]
    repeats = indices[sources != indices]
    repeats = repeats[np.argsort(sources[repeats], kind="stable")]
    sources = sources[repeats]
    repeat_structs = pa.StructArray.from_arrays(
        [ids[repeats], variants[repeats], positions[repeats] - positions[sources]],
        [*KEY, "shift"],
    )
    rank = segment_positions(np.diff(find_run_starts(sources), append=len(sources)))
    row_starts = np.flatnonzero(rank % _OCCURRENCES_PER_ROW == 0)
    repeat_lists = pa.ListArray.from_arrays(
        np.append(row_starts, len(repeats)), repeat_structs
    )
    source_cols = [column[sources[row_starts]] for column in (ids, variants, positions)]
    yield pa.record_batch(
        [*source_cols, repeat_lists], names=[*SOURCE_KEY, "position", "walkers"]
    )
