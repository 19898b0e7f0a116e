"""Build, read and write WARC 1.1 records (ISO 28500) as DataFrame rows.

A records DataFrame has the columns ``record_no`` (the sort key), ``warc_header``, ``http_header`` and ``payload``.
The last three are raw bytes, and each header includes its terminating blank line; ``http_header`` is empty unless the
record contains an HTTP message.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substring,
    substring_index,
    translate,
    uuid,
    when,
)

from gatetally.shipping import ship_package

_DOUBLE_CRLF = "\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
# The standard profile URI for a revisit record whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_response_records(
    pages: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Build a response record for each ``(page_id, url, html)`` row, dated ``fetched_at`` (default: now).

    The payload is the full HTML in UTF-8, or empty if null. The page id is used as ``record_no`` and as the
    ``WARC-Page-ID`` field, which is omitted for a null id. A null URL becomes ``about:blank``, and line breaks in a URL
    are percent-encoded. Duplicate rows each get a record. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    responses = pages.select(
        "page_id",
        url.alias("url"),
        http_header.alias("http_header"),
        payload.alias("payload"),
    ).withColumn("sha1", sha1("payload"))
    fields = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid(), lit(">")),
        "WARC-Date": lit(
            f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_digest(col("sha1"))),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_header") + length("payload"),
    }
    warc_header = _header("WARC/1.1", fields).alias("warc_header")
    return responses.select(
        col("page_id").alias("record_no"), warc_header, "http_header", "payload"
    )


def serialize_record(
    warc_header: Column, http_header: Column, payload: Column
) -> Column:
    """Serialize a record to the bytes stored in a WARC file."""
    return concat(warc_header, http_header, payload, lit(_DOUBLE_CRLF.encode()))


def extract_header(message: Column) -> Column:
    """Return the bytes up to and including the first blank line, or the whole message if there is none."""
    return substring(
        message,
        1,
        octet_length(substring_index(message.cast("string"), _DOUBLE_CRLF, 1))
        + len(_DOUBLE_CRLF),
    )


def get_header_field(header: Column, name: str) -> Column:
    """Return a header field's value by case-insensitive name, or null if it is absent."""
    return nullif(
        regexp_extract(header.cast("string"), _field_pattern(name), 1), lit("")
    )


def build_revisit_header(
    warc_header: Column, http_header: Column, original_id: Column
) -> Column:
    """Convert a response record's header to that of a revisit record, whose block is only the HTTP header."""
    text = decode(warc_header, "ISO-8859-1")
    text = regexp_replace(
        text, _field_pattern("WARC-Type|WARC-Block-Digest|Content-Length"), ""
    )
    fields = {
        "WARC-Type": lit("revisit"),
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": original_id,
        "Content-Length": length(http_header),
    }
    return concat(
        encode(substring_index(text, _DOUBLE_CRLF, 1), "ISO-8859-1"),
        _header("", fields),
    )


def base32_digest(sha1_hex: Column) -> Column:
    """Encode a hex SHA-1 digest as RFC 4648 base32 for WARC headers. Ten hex digits map to eight base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write the binary ``record`` column as gzipped WARC files in a new directory."""
    # The text writer passes bytes through and appends lineSep to each row, so strip the record terminator first.
    unterminated = substring("record", 1, length("record") - len(_DOUBLE_CRLF)).cast(
        "string"
    )
    writer = records.select(unterminated).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="gzip", lineSep=_DOUBLE_CRLF)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into records keyed by ``(file, position)``. Malformed files raise an error.

    A task holds one raw file in memory and decompresses it record by record.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(
        _parse_warc_files,
        "file string, position long, warc_header binary, block binary",
    )
    is_http = lower(get_header_field(col("warc_header"), "Content-Type")).startswith(
        "application/http"
    )
    records = records.withColumn(
        "http_header", when(is_http, extract_header(col("block"))).otherwise(lit(b""))
    )
    payload = substring("block", length("http_header") + 1, length("block")).alias(
        "payload"
    )
    return records.select(
        struct("file", "position").alias("record_no"),
        "warc_header",
        "http_header",
        payload,
    )


def _header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_DOUBLE_CRLF)).cast(
        "binary"
    )


def _field_pattern(names: str) -> str:
    return rf"(?i)\r\n(?:{names}):[ \t]*([^\r\n]*)"


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for position, (header, block) in enumerate(
                _split_records(path, content.as_py())
            ):
                rows.append(
                    {
                        "file": path,
                        "position": position,
                        "warc_header": header,
                        "block": block,
                    }
                )
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(_DOUBLE_CRLF.encode()) and (
            line := stream.readline()
        ):
            header += line
        length_match = re.search(_field_pattern("Content-Length").encode(), header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path} holds something other than a WARC record")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF.encode():
            raise ValueError(f"{path} holds a record that is cut off")
        yield header, block
