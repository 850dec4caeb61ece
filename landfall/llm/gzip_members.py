"""Read and write multi-member gzip files, whose members can be decompressed independently."""

import gzip
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa

# The byte that the file writer appends to each ``unterminated_member`` result.
TERMINATOR = "\0"

_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

# Deflate's maximum compression ratio is about 1000:1, so this bounds the output size per chunk.
_CHUNK_BYTES = 8 << 10


def unterminated_member(content: bytes) -> bytes:
    """Compress ``content`` with gzip, omitting the trailing ``TERMINATOR`` byte.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended.
    """
    member = gzip.compress(content, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def member_bounds(
    file: pa.NativeFile, start: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each valid member that starts in a byte range.

    Offsets are relative to ``start``, and members may end past the range. Members embedded verbatim
    in another member are also included.
    """
    data = file.read_at(size + len(_MAGIC) - 1, start)

    def read_past_range() -> Iterator[bytes]:
        file.seek(start + len(data))
        while block := file.read(32 * _CHUNK_BYTES):
            yield from _iter_chunks(block, 0)

    for offset in (match.start() for match in re.finditer(_MAGIC, data)):
        if length := _inflate(
            chain(_iter_chunks(data, offset), read_past_range()), lambda part: None
        ):
            yield offset, offset + length


def iter_members(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield each member's offset and content. Raise ``ValueError`` if a member is corrupt."""
    offset = 0
    while offset < len(data):
        parts: list[bytes] = []
        if not (length := _inflate(_iter_chunks(data, offset), parts.append)):
            raise ValueError("A gzip member is damaged")
        yield offset, b"".join(parts)
        offset += length


def _iter_chunks(data: bytes, start: int) -> Iterator[bytes]:
    return (
        data[offset : offset + _CHUNK_BYTES]
        for offset in range(start, len(data), _CHUNK_BYTES)
    )


def _inflate(chunks: Iterable[bytes], sink: Callable[[bytes], None]) -> int | None:
    """Decompress the first member into ``sink``. Return its compressed size, or None if invalid."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    length = 0
    for chunk in chunks:
        try:
            sink(decompressor.decompress(chunk))
        except zlib.error:
            return None
        length += len(chunk)
        if decompressor.eof:
            return length - len(decompressor.unused_data)
    return None
