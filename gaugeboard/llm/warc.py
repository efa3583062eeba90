"""Read and write Zstandard-compressed WARC 1.1 web archives, following the IIPC specification.

Each file starts with a skippable frame containing the dictionary, followed by one frame per record. Each task streams
its own files when reading or writing, so memory use is bounded by one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Literal
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, nullif, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeboard.llm.batches import SLICE_BYTES, slice_batches
from gaugeboard.llm.dictionaries import (
    build_compressor,
    build_decompressor,
    train_dictionary,
)
from gaugeboard.operators.joins import LookupTable
from gaugeboard.sources.folders import Folder
from gaugeboard.sources.task_files import TaskFiles

RECORD_SCHEMA = (
    "file STRING, offset LONG, record_type STRING, record_id STRING, url STRING, captured_at STRING, page_id LONG, "
    "refers_to LONG, payload BINARY, payload_bytes LONG, payload_digest STRING, error STRING"
)

# Magic numbers for the skippable dictionary frame and a standard Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528

# Required WARC header fields and the patterns their values must match.
REQUIRED_FIELD_PATTERNS = {
    "warc-record-id": re.compile(r"\S+:\S+"),
    "content-length": re.compile(r"[0-9]+"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "warc-type": re.compile(r"\S+"),
}

MAX_DICTIONARY_BYTES = 8 << 20
_FRAME_MAGIC_BYTES = struct.pack("<I", FRAME_MAGIC)
_READ_BYTES = 1 << 14
_UNSAFE_URL_CHAR_REGEX = re.compile(r"[\x00-\x20\x7f]")


class ArchiveError(ValueError):
    """Raised when an archive file or one of its records is malformed."""


def write_archives(
    pages_df: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one record per ``page_id``, ``url`` and ``html`` row to a new shared folder. Return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response and the rest as revisit records. Rows tied for that id are all responses, and null ids sort lowest.
    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace and control characters in
    URLs are percent-encoded. Other columns are ignored. Each non-empty partition is written atomically to one file.
    """
    target = Folder(pages_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target.uri} already exists")
    target.create()
    uri = target.uri
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload_col = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages_df.select(
        col("page_id").cast("long"), "url", payload_col.alias("payload")
    )
    dictionary = train_dictionary(
        payloads_df, col("payload"), format_record(date, 0, None, b"")
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        compress = build_compressor(dictionary, write_checksum=True).compress
        n_records = 0
        with TaskFiles(uri).create(
            f"{TaskContext.get().partitionId():06}.warc.zst"
        ) as file:
            file.write(
                struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )
            for batch in slice_batches(chain([first_batch], batches), "payload"):
                file.write(
                    b"".join(
                        compress(format_record(date, **page))
                        for page in batch.to_pylist()
                    )
                )
                n_records += len(batch)
        yield pa.record_batch({"n_records": [n_records]})

    record_counts_df = _with_original_ids(payloads_df, min_revisit_bytes).mapInArrow(
        write_file, "n_records LONG"
    )
    return record_counts_df.agg(F.sum("n_records")).first()[0] or 0


def read_archives(
    spark: SparkSession, folder: str, on_bad: Literal["fail", "keep"] = "fail"
) -> DataFrame:
    """Recursively read all ``.warc.zst`` files in a folder into a DataFrame with ``RECORD_SCHEMA``.

    Validates the version, required fields, lengths and SHA-1 payload digests. An invalid record fails the job, or
    produces a row with ``error`` set if ``on_bad="keep"``, in which case reading resumes at the next frame after a
    corrupt one. Revisit records have a null ``payload`` but carry the original payload's length and digest.
    ``offset`` is the byte offset of the record's frame.
    """
    if on_bad not in ("fail", "keep"):
        raise ValueError(f"on_bad must be 'fail' or 'keep', not {on_bad!r}")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            parent, _, name = path.rpartition("/")
            with TaskFiles(parent).open(name) as file:
                for row in read_records(file):
                    if "error" in row and on_bad == "fail":
                        raise ArchiveError(
                            f"{path} at byte {row['offset']}: {row['error']}"
                        )
                    rows.append({"file": path, **row})
                    buffered_bytes += len(path) + len(row.get("payload") or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(read_files, RECORD_SCHEMA)


def format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None = None,
) -> bytes:
    """Serialize a response record, or a revisit record for page id ``original``. Page ids use extension fields."""
    digest = _payload_digest(payload)
    is_revisit = original is not None
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = header if is_revisit else header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHAR_REGEX.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _build_record_id(original, digest)
        fields["Refers-To-Page-ID"] = original
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def read_records(file: pa.NativeFile) -> Iterator[dict]:
    """Yield a row dict for each record in an open archive. Invalid records have only ``offset`` and ``error``."""
    try:
        decompressor = build_decompressor(_read_dictionary(file))
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {"offset": 0, "error": str(error)}
        return
    buffer = b""
    while buffer or (buffer := file.read(_READ_BYTES)):
        offset = file.tell() - len(buffer)
        try:
            record, buffer = _read_frame(decompressor, file, buffer)
        except (ArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            record, buffer = b"", _find_frame(file, offset + 1)
        # Skippable frames written by other tools decompress to empty bytes.
        if record:
            try:
                yield {"offset": offset, **_parse_record(record)}
            except ValueError as error:
                yield {"offset": offset, "error": str(error)}


def _with_original_ids(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the original page id to rows with duplicate payloads. Join on SHA-256, as SHA-1 has collision attacks."""
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    groups = df.where(length("payload") >= min_bytes).groupBy("content")
    duplicates_df = groups.agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    ).where(col("n") > 1)
    joined_df = LookupTable(duplicates_df.drop("n"), ["content"]).attach(df, "left")
    return joined_df.select(
        "page_id", "url", "payload", nullif("original", "page_id").alias("original")
    )


def _read_dictionary(file: pa.NativeFile) -> bytes | None:
    magic, size = struct.unpack("<II", file.read(8).ljust(8))
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    if size > MAX_DICTIONARY_BYTES or len(dictionary := file.read(size)) < size:
        raise ArchiveError("the dictionary frame is too long or cut off")
    if dictionary.startswith(_FRAME_MAGIC_BYTES):
        return zstandard.decompress(dictionary, MAX_DICTIONARY_BYTES)
    return dictionary


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, file: pa.NativeFile, buffer: bytes
) -> tuple[bytes, bytes]:
    """Decompress the frame that starts with ``buffer``. Return its content and any bytes read past its end."""
    stream = decompressor.decompressobj()
    chunks = [stream.decompress(buffer)]
    while not stream.eof:
        if not (buffer := file.read(_READ_BYTES)):
            raise ArchiveError("the file ends inside a frame")
        chunks.append(stream.decompress(buffer))
    return b"".join(chunks), stream.unused_data


def _find_frame(file: pa.NativeFile, start: int) -> bytes:
    """Scan from ``start`` for a frame magic number. Return the buffered bytes from the match, or empty bytes at EOF."""
    file.seek(start)
    buffer = b""
    while chunk := file.read(_READ_BYTES):
        buffer = buffer[1 - len(_FRAME_MAGIC_BYTES) :] + chunk
        if (index := buffer.find(_FRAME_MAGIC_BYTES)) >= 0:
            return buffer[index:]
    return b""


def _parse_record(record: bytes) -> dict:
    version, fields, body = _split_headers(record)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the record does not begin with a WARC version")
    if missing := [name for name in REQUIRED_FIELD_PATTERNS if name not in fields]:
        raise ArchiveError(f"the record lacks {', '.join(missing)}")
    if malformed := [
        name
        for name, pattern in REQUIRED_FIELD_PATTERNS.items()
        if not pattern.fullmatch(fields[name])
    ]:
        raise ArchiveError(f"the record has a malformed {', '.join(malformed)}")
    if int(fields["content-length"]) != len(body) - 4 or not body.endswith(b"\r\n\r\n"):
        raise ArchiveError(
            "the frame does not hold one block of the record's Content-Length"
        )

    payload, http_headers = body[:-4], {}
    if payload and fields.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_headers(payload)
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_int_field(http_headers, "content-length")
        digest = declared_digest
    else:
        size = len(payload)
        digest = _payload_digest(payload)
        if (
            declared_digest not in (None, digest)
            and "transfer-encoding" not in http_headers
        ):
            raise ArchiveError("the payload does not have its declared digest")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "page_id": _parse_int_field(fields, "page-id"),
        "refers_to": _parse_int_field(fields, "refers-to-page-id"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _split_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, header fields keyed by lowercase name, and body."""
    header, separator, body = message.partition(b"\r\n\r\n")
    start_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = [line.partition(":") for line in lines]
    if not separator or not all(colon for _, colon, _ in fields):
        raise ArchiveError("a header is malformed or has no end")
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    if name in fields and not -(2**63) <= int(fields[name]) < 2**63:
        raise ArchiveError(f"{name} is out of range")
    return int(fields[name]) if name in fields else None


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _build_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"
