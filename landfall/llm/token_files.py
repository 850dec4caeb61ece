"""Write and read a corpus as compressed token IDs.

Each ``.tokens`` file is self-contained and holds a few million token IDs from whole documents:

- header: magic bytes, shard ID, file number within the shard, token count, index size and CRC-32
- zlib-compressed index: each document's ID, a null flag for that ID, and its token count
- range-coded blocks, followed by a line feed

All numbers are little-endian. Files are ordered by shard and file number.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import range_coder
from landfall.llm.archives import list_files, open_file, write_records
from landfall.llm.arrays import Batches, sizes_to_offsets, pack_binary, iter_text_blocks
from landfall.llm.corpus import id_sort_key, whole_text
from landfall.llm.tokens import Encoder, get_worker_encoder, broadcast_tokenizer
from landfall.operators.lookup import Lookup

SUFFIX = ".tokens"

_MAGIC = b"TOKENS01"
_HEADER_FORMAT = "<8sIIQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_FILES_PER_TASK = 8
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("missing", "?"), ("n_tokens", "<i8")])


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int = 0,
    ids_per_file: int = range_coder.BLOCK_IDS * range_coder.LANES,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to a new ``folder`` in ``doc_id`` order.

    Each file holds at most ``ids_per_file`` tokens, or a single longer document. Null or empty text
    is encoded as just ``end_id``. Null document IDs sort last, different texts with the same ID are
    ordered deterministically, and duplicate rows are preserved. Other columns are ignored. Empty
    input produces no readable file.
    """
    salted_df = documents.select(
        F.col("doc_id").cast("long"), whole_text(), F.spark_partition_id().alias("salt")
    )
    sort_keys = [id_sort_key(), F.xxhash64("text"), "salt"]
    sorted_df = salted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer, end_id)
    serialize = partial(
        _serialize_files, shared=tokenizer_bc, ids_per_file=ids_per_file
    )
    write_records(
        sorted_df.mapInArrow(serialize, "content binary"), folder, SUFFIX, "\n", 1
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: doc_id, start, n_tokens and ids.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers. A corrupt file fails the query.
    """
    headers_df = list_files(spark, folder, SUFFIX).mapInArrow(
        _read_headers, "path string, shard long, number long, ids long"
    )
    files = Lookup.of(headers_df)

    def token_offset(window: WindowSpec) -> Column:
        return F.sum("ids").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("ids")

    shards_df = files.table.groupBy("shard").agg(F.sum("ids").alias("ids"))
    shards_df = shards_df.select(
        "shard", token_offset(Window.orderBy("shard")).alias("shard_start")
    )
    start = F.col("shard_start") + token_offset(
        Window.partitionBy("shard").orderBy("number")
    )
    file_offsets_df = files.table.join(shards_df, "shard").select(
        "path", start.alias("start")
    )
    num_partitions = max(
        files.row_count // _FILES_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )
    return file_offsets_df.repartitionByRange(num_partitions, "start").mapInArrow(
        _read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _serialize_files(
    batches: Batches, shared: Broadcast, ids_per_file: int
) -> Iterator[pa.RecordBatch]:
    encoder = get_worker_encoder(shared)
    shard = TaskContext.get().partitionId()
    for file_number, (index, ids) in enumerate(
        _iter_file_chunks(batches, encoder, ids_per_file)
    ):
        compressed_index = zlib.compress(index.tobytes())
        fields = (
            shard,
            file_number,
            len(ids),
            len(compressed_index),
            zlib.crc32(compressed_index),
        )
        header = struct.pack(_HEADER_FORMAT, _MAGIC, *fields)
        yield pa.record_batch(
            {"content": [header + compressed_index + range_coder.compress(ids)]}
        )


def _iter_file_chunks(
    batches: Batches, encoder: Encoder, ids_per_file: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document index and token IDs for each output file."""
    index = np.empty(0, _INDEX_DTYPE)
    ids = np.empty(0, np.uint32)
    for block in iter_text_blocks(batches):
        entries = np.empty(len(block), _INDEX_DTYPE)
        entries["doc_id"] = block["doc_id"].fill_null(0)
        entries["missing"] = block["doc_id"].is_null()
        new_ids, entries["n_tokens"] = encoder.encode(block["text"])
        index = np.append(index, entries)
        ids = np.append(ids, new_ids)
        while len(ids) > ids_per_file:
            offsets = sizes_to_offsets(index["n_tokens"])
            num_docs = max(np.searchsorted(offsets, ids_per_file, "right") - 1, 1)
            yield index[:num_docs], ids[: offsets[num_docs]]
            index = index[num_docs:]
            ids = ids[offsets[num_docs] :]
    if len(index):
        yield index, ids


def _read_header(file: pa.NativeFile, path: str) -> list[int]:
    data = file.read(_HEADER_BYTES)
    if len(data) < _HEADER_BYTES or not data.startswith(_MAGIC):
        raise ValueError(f"{path} is not a token file")
    return list(struct.unpack(_HEADER_FORMAT, data)[1:])


def _read_headers(batches: Batches) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            shard, file_number, num_tokens, _, _ = _read_header(file, path)
        yield pa.record_batch(
            {
                "path": [path],
                "shard": [shard],
                "number": [file_number],
                "ids": [num_tokens],
            }
        )


def _read_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        with open_file(file_info["path"]) as file:
            _, _, num_tokens, index_size, checksum = _read_header(
                file, file_info["path"]
            )
            compressed_index, blocks = file.read(index_size), file.read()[:-1]
        ids = range_coder.decompress(blocks)
        if zlib.crc32(compressed_index) != checksum or len(ids) != num_tokens:
            raise ValueError(f"{file_info['path']} is damaged")
        index = np.frombuffer(zlib.decompress(compressed_index), _INDEX_DTYPE)
        offsets = sizes_to_offsets(index["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"].copy(), mask=index["missing"].copy()
                ),
                "start": file_info["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_binary(ids, offsets),
            }
        )
