"""Read WARC files in parallel, validating record boundaries by following the record chain.

A task that starts mid-file cannot rely on the magic bytes ``WARC/1.``, since a payload may contain
anything, including whole archives. Tasks therefore emit only *candidates*, each with its
successor's offset. A candidate is a real record if it is reachable from offset 0. Pointer jumping
computes reachability in O(log n) steps, first within each byte range and then across ranges.

In compressed files, the candidates are gzip members, which can also be false matches in a payload.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.archives import list_files, open_file
from landfall.llm.arrays import Batches
from landfall.llm.gzip_members import member_bounds, iter_members
from landfall.llm.scratch import Store, scratch_tables
from landfall.llm.warc_writer import GZIP_SUFFIX, RECORD_END, SUFFIX
from landfall.workspace import materialize

_MAGIC = b"WARC/1."
_BLANK_LINE = RECORD_END.encode()
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:[\w-]++:.*\r\n(?:[ \t].*\r\n)*+)++\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_FIELD_PATTERN = re.compile(r"\n([\w-]+):[ \t]*(.*(?:\n[ \t].*)*)\r")
_RANGES_PER_TASK = 8
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, folder: str, bytes_per_range: int = 8 << 20
) -> DataFrame:
    """Read all WARC records in ``folder`` as (path, offset, fields, http_head, payload).

    Reads ``.warc`` and ``.warc.gz`` files. For the latter, ``offset`` points to the record's gzip
    member. A member holds complete records, usually one, and is decompressed by a single task.

    ``fields`` maps lowercase header names to values. A non-HTTP block is returned entirely as
    ``payload``, with a null ``http_head``. Records may span multiple ranges. A folder with no
    records yields no rows. Raises ``ValueError`` if a record chain does not end exactly at EOF.

    Spark estimates the result's size from the list of ranges, so save it as a table before joining.
    """
    files_df = list_files(spark, folder, SUFFIX, GZIP_SUFFIX)
    range_count = F.ceil(F.col("length") / bytes_per_range)
    total_ranges, max_ranges = (
        n or 1 for n in files_df.agg(F.sum(range_count), F.max(range_count)).first()
    )
    num_partitions = min(
        total_ranges,
        max(total_ranges // _RANGES_PER_TASK, spark.sparkContext.defaultParallelism),
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(bytes_per_range))
    )
    ranges_df = files_df.select("path", starts.alias("start"))
    ranges_df = ranges_df.withColumn(
        "stop", F.col("start") + bytes_per_range
    ).repartition(num_partitions)
    with scratch_tables(spark) as store:
        candidates_df = store(
            ranges_df.mapInArrow(
                _scan_candidates, "path string, offset long, exit long"
            )
        )
        splits_df = materialize(
            _find_reachable_candidates(candidates_df, max_ranges, store)
        )
    _validate_record_chains(files_df, splits_df)
    return splits_df.repartition(num_partitions).mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_reachable_candidates(
    candidates_df: DataFrame, max_chain_length: int, store: Store
) -> DataFrame:
    """Return the first candidate in each range that is reachable from the start of its file.

    After n iterations, ``jump`` points 2 ** n ranges ahead and the first 2 ** n entry points are
    marked as reached.
    """
    key_cols = ["path", "offset"]
    entry_points_df = candidates_df.selectExpr(
        "path", "explode(array(0L, exit)) AS offset"
    ).distinct()
    nodes_df = candidates_df.join(entry_points_df, key_cols, "semi")
    nodes_df = store(nodes_df.selectExpr("*", "exit AS jump", "offset = 0 AS reached"))
    for _ in range((max_chain_length - 1).bit_length()):
        targets_df = nodes_df.where("reached").selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_jumps_df = nodes_df.selectExpr("path", "offset AS jump", "jump AS further")
        joined_df = nodes_df.join(targets_df, key_cols, "left").join(
            next_jumps_df, ["path", "jump"], "left"
        )
        nodes_df = store(
            joined_df.selectExpr(
                *key_cols, "exit", "further AS jump", "reached OR landed AS reached"
            )
        )
    return nodes_df.where("reached").select(*key_cols, "exit")


def _validate_record_chains(files_df: DataFrame, splits_df: DataFrame) -> None:
    chain_ends_df = files_df.join(
        splits_df.groupBy("path").agg(F.max("exit").alias("end")), "path", "left"
    )
    if corrupt := chain_ends_df.fillna({"end": 0}).where("end != length").first():
        raise ValueError(
            f"{corrupt.path} is damaged: its records end at byte {corrupt.end} of {corrupt.length}"
        )


def _scan_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its first successor that is not a candidate in the same range."""
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        find_bounds = (
            member_bounds
            if byte_range["path"].endswith(GZIP_SUFFIX)
            else _find_record_bounds
        )
        with open_file(byte_range["path"]) as file:
            bounds = list(
                find_bounds(
                    file, byte_range["start"], byte_range["stop"] - byte_range["start"]
                )
            )
        offsets, successors = (
            np.array(bounds, np.int64).reshape(-1, 2) + byte_range["start"]
        ).T

        is_linked = np.isin(successors, offsets)
        tails = np.where(
            is_linked, np.searchsorted(offsets, successors), np.arange(len(offsets))
        )
        while (tails[tails] != tails).any():
            tails = tails[tails]
        paths = pa.repeat(byte_range["path"], len(offsets))
        yield pa.record_batch(
            {"path": paths, "offset": offsets, "exit": successors[tails]}
        )


def _find_record_bounds(
    file: pa.NativeFile, start: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each candidate in a range, relative to ``start``."""
    data = _read_range_with_headers(file, start, size)
    for offset in (match.start() for match in re.finditer(re.escape(_MAGIC), data)):
        if offset < size and (bounds := _find_block_bounds(data, offset)):
            yield offset, bounds[1] + len(_BLANK_LINE)


def _read_range_with_headers(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read a byte range, reading ahead to complete any header that starts within it."""
    file.seek(start)
    data = file.read(size + len(_MAGIC) - 1)
    last_magic, read_size = data.rfind(_MAGIC), 4096
    while last_magic >= 0 and data.find(_BLANK_LINE, last_magic) < 0:
        if not (chunk := file.read(read_size)):
            break
        data, read_size = data + chunk, read_size * 2
    return data


def _find_block_bounds(data: bytes, offset: int) -> tuple[int, int] | None:
    """Return the content block bounds of the record at ``offset``, or None without a valid header."""
    header_match = _HEADER_PATTERN.match(data, offset)
    length_match = header_match and _CONTENT_LENGTH_PATTERN.search(header_match[0])
    return length_match and (
        header_match.end(),
        header_match.end() + int(length_match[1]),
    )


def _read_records(batches: Batches) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        path, start = split["path"], split["offset"]
        with open_file(path) as file:
            data = file.read_at(split["exit"] - start, start)
        if path.endswith(GZIP_SUFFIX):
            members = iter_members(data)
            records = (
                (offset, record)
                for offset, content in members
                for _, record in _split_records(content, path)
            )
        else:
            records = _split_records(data, path)
        yield from _batch_records(
            dict(record, path=path, offset=start + offset) for offset, record in records
        )


def _split_records(data: bytes, path: str) -> Iterator[tuple[int, dict]]:
    """Yield (offset, parsed record) pairs from ``data``, which must hold only complete records."""
    offset = 0
    while offset < len(data):
        bounds = _find_block_bounds(data, offset)
        if not bounds or bounds[1] + len(_BLANK_LINE) > len(data):
            raise ValueError(
                f"{path} is damaged: it holds something other than whole records"
            )
        start, stop = bounds
        yield offset, _parse_record(data[offset:start], data[start:stop])
        offset = stop + len(_BLANK_LINE)


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Yield batches of bounded size, regardless of a range's decompressed size."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_record(header: bytes, block: bytes) -> dict:
    fields = {
        name.lower(): value
        for name, value in _FIELD_PATTERN.findall(header.decode(errors="replace"))
    }
    if not fields.get("content-type", "").startswith("application/http"):
        return {"fields": fields, "payload": block}
    http_header, _, payload = block.partition(_BLANK_LINE)
    return {"fields": fields, "http_head": http_header, "payload": payload}
