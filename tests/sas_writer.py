"""Write small SAS7BDAT test files in different platform layouts."""

import re
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

from pandas.io.sas.sas_constants import magic

# SAS7BDAT codes for text encodings and page types.
ENCODINGS = {"utf-8": 20, "latin1": 29}
SECTION_PAGE = 0
DATA_PAGE = 0x100
MIXED_PAGE = 0x200

HEADER_SIZE = 1024
PAGE_SIZE = 8192
TEXT_WIDTH = 16


@dataclass(frozen=True)
class SasWriter:
    """Minimal SAS7BDAT writer. Like SAS, it stores the first rows on the column metadata page."""

    word_size: int = 8
    byte_order: str = "<"
    encoding: str = "utf-8"
    compressed: bool = False

    def write(
        self, path: Path, columns: Mapping[str, type], rows: Sequence[tuple]
    ) -> str:
        """Write ``rows`` to ``path``. ``columns`` maps each column name to ``float`` or ``str``."""
        records = [b"".join(map(self._cell, columns.values(), row)) for row in rows]
        row_size = sum(map(_width, columns.values()))
        metadata = self._describe(columns, row_size, len(rows))
        first_rows = records[:3]
        batches = batched(records[3:], (PAGE_SIZE - 40) // (row_size + 24))
        if self.compressed:
            pages = [self._section_page(metadata, packed=first_rows)]
            pages += [self._section_page([], packed=batch) for batch in batches]
        else:
            pages = [self._section_page(metadata, plain=first_rows)]
            pages += [
                self._page_start(DATA_PAGE, len(batch), 0) + b"".join(batch)
                for batch in batches
            ]
        header = bytearray(magic.ljust(HEADER_SIZE, b"\0"))
        header[32] = header[35] = ord("3") if self.word_size == 8 else ord('"')
        header[37], header[70] = self.byte_order == "<", ENCODINGS[self.encoding]
        sizes = self._pack("IIw", HEADER_SIZE, PAGE_SIZE, len(pages))
        header[192 + self.word_size : 192 + self.word_size + len(sizes)] = sizes
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            header + b"".join(page.ljust(PAGE_SIZE, b"\0") for page in pages)
        )
        return str(path)

    def _pack(self, fmt: str, *values: float | bytes) -> bytes:
        word_fmt = "q" if self.word_size == 8 else "i"
        return struct.pack(self.byte_order + fmt.replace("w", word_fmt), *values)

    def _cell(self, kind: type, value: float | str | None) -> bytes:
        if kind is str:
            return (value or "").encode(self.encoding).ljust(TEXT_WIDTH)
        return self._pack("d", float("nan") if value is None else value)

    def _page_start(self, kind: int, block_count: int, subheader_count: int) -> bytes:
        return bytes(4 * self.word_size) + self._pack(
            "HHH2x", kind, block_count, subheader_count
        )

    def _describe(
        self, columns: Mapping[str, type], row_size: int, row_count: int
    ) -> list[bytes]:
        names = b""
        name_pointers = b""
        column_attrs = b""
        offset = 0
        for name, kind in columns.items():
            name_pointers += self._pack("HHH2x", 0, 64 + len(names), len(name))
            column_attrs += self._pack(
                "wI2xBx", offset, _width(kind), 2 if kind is str else 1
            )
            names = names + name.encode()
            offset = offset + _width(kind)
        counts = self._pack(
            "15w", 0, 0, 0, 0, row_size, row_count, 0, 0, len(columns), *[0] * 5, 3
        )
        return [
            (self._signature(0xF7) + counts).ljust(808, b"\0"),
            self._signature(0xF6) + self._pack("ww", len(columns), 0),
            self._pack("wH10x8s44x", -3, 64 + len(names), b"SASYZCRL" * self.compressed)
            + names,
            self._pack("w8x", -1) + name_pointers + bytes(self.word_size + 4),
            self._pack("w8x", -4) + column_attrs + bytes(self.word_size + 4),
            *[self._pack("w56x", -1026)] * len(columns),
        ]

    def _signature(self, byte: int) -> bytes:
        endianness = "little" if self.byte_order == "<" else "big"
        return (byte * 0x01010101).to_bytes(self.word_size, endianness)

    def _section_page(
        self,
        metadata: list[bytes],
        plain: Sequence[bytes] = (),
        packed: Sequence[bytes] = (),
    ) -> bytes:
        """Build a page with subheaders at the end. Each compressed row is its own subheader."""
        subheaders = [*metadata, *map(_run_length_encode, packed)]
        page_type = SECTION_PAGE if self.compressed else MIXED_PAGE
        header = self._page_start(
            page_type, len(subheaders) + len(plain), len(subheaders)
        )
        offset = subheaders_start = PAGE_SIZE - sum(map(len, subheaders))
        for index, subheader in enumerate(subheaders):
            flags = b"\4\1" if index >= len(metadata) else b""
            header += self._pack("ww", offset, len(subheader)) + flags.ljust(
                self.word_size, b"\0"
            )
            offset += len(subheader)
        header += bytes(-len(header) % 8)
        return (header + b"".join(plain)).ljust(subheaders_start, b"\0") + b"".join(
            subheaders
        )


def _width(kind: type) -> int:
    return TEXT_WIDTH if kind is str else 8


def _run_length_encode(record: bytes) -> bytes:
    """Run-length encode ``record``, or return it unchanged if that saves no space.

    Control bytes from 0xE0 encode runs of spaces; those from 0x80 prefix literal bytes.
    """

    def encode_run(run: re.Match) -> bytes:
        return (
            bytes([0xE0 + len(run[1]) - 2])
            if run[1]
            else bytes([0x7F + len(run[0])]) + run[0]
        )

    return min(
        record, re.sub(rb"(?s)( {2,17})|(?:(?!  ).){1,16}", encode_run, record), key=len
    )
