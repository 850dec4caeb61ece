"""Test WARC reads and writes on synthetic pages, including payloads that mimic WARC records."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from landfall.llm.gzip_members import TERMINATOR, iter_members, unterminated_member
from landfall.llm.queries import warc_report
from landfall.llm.warc_reader import read_warc
from landfall.llm.warc_writer import write_warc
from tests.compare import assert_rows
from tests.made_up import frame

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


@pytest.mark.parametrize("bytes_per_range", [37, 10**6])
def test_reads_only_top_level_records(spark, tmp_path, bytes_per_range):
    blocks = [
        b"plain",
        record(b"inner") * 3,
        record(b"ends where the outer one does")[:-4],
        b"",
        record(b"points far away", 10**12) + b"WARC/1.0\r\nno header \xff",
        b"x" * 300,
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "other.warc").write_bytes(record(b"second file"))
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), bytes_per_range).select("payload")
    assert_rows(result_df, [(block,) for block in [*blocks, b"second file"]])


@pytest.mark.parametrize(
    "data", [record(b"whole") + record(b"cut off")[:-9], b"?" + record(b"")]
)
def test_raises_on_corrupt_archive(spark, tmp_path, data):
    (tmp_path / "broken.warc").write_bytes(data)
    with pytest.raises(ValueError, match="broken.warc is damaged"):
        read_warc(spark, str(tmp_path))


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    warc_like_html = record(b"inner").decode() * 2
    long_html = "é😀\0\r\n" * 50_000
    cases = [
        (3, "http://a.example/", "same", 2),
        (2, "http://b.example/\r\n\r\nWARC-Type: forged", "same", None),
        (None, "http://c.example/", "same", 2),
        (4, None, None, None),
        (5, "", "", 4),
        (6, "http://d.example/" + "p" * 100_000, warc_like_html, None),
        (7, "http://e.example/", long_html, None),
        (7, "http://e.example/", long_html, None),
        (8, "http://f.example/", long_html, 7),
    ]
    pages_df = frame(spark, PAGE_SCHEMA, cases).withColumns(
        {"digest": F.lit(1), "size": F.lit("theirs")}
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html, refers_to_id in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to_id else "response"
        expected.append((page_id, len(payload), digest, record_type, refers_to_id))
    assert_rows(warc_report(spark, str(tmp_path)), expected)


def test_small_payloads_are_not_deduplicated_and_revisits_have_no_payload(
    spark, tmp_path
):
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "v", "abc"), (4, "w", "abc")],
    )
    write_warc(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    fields = [
        F.col("fields")[name] for name in ("page-id", "warc-refers-to-target-uri")
    ]
    assert_rows(
        read_warc(spark, f"{tmp_path}/out").select(*fields, "payload"),
        [("1", None, b"ab"), ("2", None, b"ab"), ("3", None, b"abc"), ("4", "v", b"")],
    )


def test_reads_only_top_level_gzip_members(spark, tmp_path):
    # At compression level 0, gzip members nested in a payload appear verbatim in the file.
    blocks = [b"first", gzip.compress(record(b"inner")) * 9, b"", b"\x1f\x8b\x08" * 9]
    members = [gzip.compress(record(block), compresslevel=0) for block in blocks]
    members += [gzip.compress(b""), gzip.compress(record(b"one") + record(b"two"))]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc").write_bytes(record(b"plain"))
    offsets = [sum(map(len, members[:i])) for i in range(len(members))]
    expected = [
        *zip(offsets, blocks),
        (offsets[-1], b"one"),
        (offsets[-1], b"two"),
        (0, b"plain"),
    ]
    assert_rows(
        read_warc(spark, str(tmp_path), 400).select("offset", "payload"), expected
    )


def test_raises_on_gzip_checksum_mismatch(spark, tmp_path):
    member = gzip.compress(record(b"payload"), compresslevel=0)
    # Simulate corruption by changing one payload byte.
    (tmp_path / "broken.warc.gz").write_bytes(
        member + member.replace(b"payload", b"Payload")
    )
    with pytest.raises(ValueError, match="broken.warc.gz is damaged"):
        read_warc(spark, str(tmp_path))


def test_compressed_archives_are_valid_gzip_and_round_trip(spark, tmp_path):
    rows = [(1, "u", "é" * 50_000), (2, "v", None), (3, "w", "\0")]
    write_warc(frame(spark, PAGE_SCHEMA, rows), f"{tmp_path}/out", compress=True)
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert b"".join(decompressed).count(b"WARC/1.1\r\n") == len(rows)
    result_df = read_warc(spark, f"{tmp_path}/out").select(
        F.col("fields")["page-id"], "payload"
    )
    assert_rows(
        result_df, [(str(page_id), (html or "").encode()) for page_id, _, html in rows]
    )


@pytest.mark.parametrize("size", [0, 2**24 - 1, 2**24])
def test_terminator_completes_gzip_member_of_any_size(size):
    data = unterminated_member(bytes(size)) + TERMINATOR.encode()
    assert gzip.decompress(data) == bytes(size)
    assert sum(len(content) for _, content in iter_members(data)) == size
