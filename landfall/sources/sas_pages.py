"""Executor-side SAS reader that decodes a single byte range of a file.

A SAS7BDAT file is a header followed by fixed-size pages, with column metadata in the leading
pages. The header and metadata pages plus any contiguous range of later pages form a valid file
that pandas can decode. This module imports nothing from the rest of the package, so it can be
serialized with the task.
"""

import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyarrow.fs import FileSystem

_ROWS_PER_BATCH = 20_000

# Byte offsets in the file header: the 64-bit, padding and byte order flags, and the start of
# three consecutive integers (header size, page size and page count).
_WORD_FLAG = 32
_PADDING_FLAG = 35
_BYTE_ORDER_FLAG = 37
_SIZES = 196


class _PageRangeReader(SAS7BDATReader):
    """Reader that stops at the end of the given pages instead of at the file's total row count."""

    def __init__(self, stream: io.IOBase):
        super().__init__(stream, convert_dates=False, convert_text=False)
        file_encoding = self.inferred_encoding
        self.encoding = (
            self.default_encoding
            if file_encoding.startswith("unknown")
            else file_encoding
        )

    def _chunk_to_dataframe(self) -> pd.DataFrame:
        num_rows = self._current_row_in_chunk_index
        self._string_chunk = self._string_chunk[:, :num_rows]
        self._byte_chunk = self._byte_chunk[:, : 8 * num_rows]
        return super()._chunk_to_dataframe()

    def chunks(self) -> Iterator[pd.DataFrame]:
        """Yield batches of rows with a zero-based index that continues across batches."""
        while self._cached_page and len(chunk := self.read(_ROWS_PER_BATCH)):
            yield chunk


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style path or URI."""
    if uri.startswith("/"):
        uri = f"file:{uri}"
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _parse_page_layout(header: bytes) -> tuple[int, int]:
    """Return the page size and expected file size in bytes."""
    byte_order = "<" if header[_BYTE_ORDER_FLAG] == 1 else ">"
    word_format = "Q" if header[_WORD_FLAG] == ord("3") else "I"
    padding = 4 if header[_PADDING_FLAG] == ord("3") else 0
    header_size, page_size, page_count = struct.unpack_from(
        f"{byte_order}II{word_format}", header, _SIZES + padding
    )
    return page_size, header_size + page_count * page_size


def _read_page_range(uri: str, start: int, stop: int) -> tuple[bytes, bytes]:
    """Read the header with its metadata pages, and the later pages that begin in ``start:stop``."""
    fs, path = open_file_system(uri)
    with fs.open_input_file(path) as file:
        _PageRangeReader(file)
        metadata = file.read_at(file.tell(), 0)
        page_size, expected_size = _parse_page_layout(metadata)
        if file.size() < expected_size:
            raise ValueError(
                f"{uri} is cut off: {file.size()} of {expected_size} bytes"
            )

        def align_to_page(offset: int) -> int:
            offset = min(max(offset, len(metadata)), expected_size)
            return offset + (len(metadata) - offset) % page_size

        return metadata, file.read_at(
            align_to_page(stop) - align_to_page(start), align_to_page(start)
        )


def _to_arrow(values: pd.Series, kind: pa.DataType, encoding: str) -> pa.Array:
    if values.dtype != object:
        return pa.array(values, from_pandas=True).cast(kind)
    dict_array = pa.array(values, pa.binary(), from_pandas=True).dictionary_encode()
    strings = [
        raw.decode(encoding, errors="replace")
        for raw in dict_array.dictionary.to_pylist()
    ]
    return pa.array(strings, pa.string()).take(dict_array.indices).cast(kind)


def decode_range(
    uri: str, start: int, stop: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from pages that begin in ``start:stop``, mapped to ``schema`` by name.

    Rows stored on the metadata pages are emitted only by the range that starts at 0.
    """
    metadata, data_pages = _read_page_range(uri, start, stop)
    rows_to_skip = (
        sum(map(len, _PageRangeReader(io.BytesIO(metadata)).chunks())) if start else 0
    )
    reader = _PageRangeReader(io.BytesIO(metadata + data_pages))
    for chunk in reader.chunks():
        chunk = chunk.loc[rows_to_skip:].rename(columns=str.lower)
        columns = [
            (
                _to_arrow(chunk[field.name], field.type, reader.encoding)
                if field.name in chunk
                else pa.nulls(len(chunk), field.type)
            )
            for field in schema
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
