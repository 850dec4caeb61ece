"""Write pages as WARC 1.1 archives with deduplicated payloads."""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.archives import write_records
from landfall.llm.arrays import Batches
from landfall.llm.corpus import id_sort_key, whole_text
from landfall.llm.expressions import let
from landfall.llm.gzip_members import TERMINATOR, unterminated_member
from landfall.operators.lookup import Lookup

SUFFIX = ".warc"
GZIP_SUFFIX = ".warc.gz"
RECORD_END = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 50_000,
    compress: bool = False,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response record and the rest become revisit records that refer to it. IDs are stored in the
    ``Page-ID`` field. With ``compress``, each record is its own gzip member in a ``.warc.gz`` file.

    Null HTML and URLs are treated as empty, and line breaks in URLs are percent-encoded. Pages are
    never truncated. Null IDs sort last, ties are broken by URL, and duplicate rows produce
    identical records. Other columns are ignored.
    """
    url = whole_text("url")
    for char in "\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    page = F.struct(id_sort_key("page_id").alias("order"), url.alias("url"), "page_id")
    dedup_keys = ["size", "digest", "second_hash"]
    hashed_df = pages.select(page.alias("page"), whole_text("html")).withColumns(
        {
            "size": F.octet_length("html"),
            "digest": sha1_base32(F.col("html")),
            "second_hash": F.xxhash64("html"),
        }
    )
    duplicates_df = (
        hashed_df.where(F.col("size") >= min_revisit_bytes)
        .groupBy(dedup_keys)
        .agg(F.min("page").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = (
        Lookup.of(duplicates_df)
        .attach_to(hashed_df, dedup_keys)
        .select(_format_record(warc_date).alias("record"))
    )
    if compress:
        members_df = records_df.select(F.col("record").cast("binary")).mapInArrow(
            _compress_records, "gzip binary"
        )
        write_records(members_df, folder, GZIP_SUFFIX, TERMINATOR, records_per_file)
    else:
        write_records(records_df, folder, SUFFIX, RECORD_END, records_per_file)


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase Base32 (8 characters per 10 hex digits)."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(
        let(F.sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def _compress_records(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = (
            record + RECORD_END.encode() for record in batch["record"].to_pylist()
        )
        yield pa.record_batch(
            {"gzip": pa.array(map(unterminated_member, records), pa.binary())}
        )


def _format_record(warc_date: str) -> Column:
    is_revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    body = F.when(is_revisit, "").otherwise(F.col("html"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("first"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "Page-ID": F.col("page.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(v).cast("string"))
        for name, v in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _record_id(page: Column) -> Column:
    """Build a name-based UUID so a revisit can reference its response without reading it."""
    name_hash = F.md5(
        F.concat_ws(" ", page["order"].cast("string"), page["url"], "digest")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
