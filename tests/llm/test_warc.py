"""Tests for WARC round trips, format compliance and error reporting on malformed input."""

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from gaugeboard.llm import queries
from gaugeboard.llm.warc import (
    format_record,
    read_archives,
    read_records,
    write_archives,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

NOON = datetime(2020, 3, 2, 12, tzinfo=UTC)
RECORD = format_record("2020-03-02T12:00:00Z", 1, "http://a.example/", b"<p>hello</p>")


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id LONG, url STRING, html STRING", rows).repartition(3)
    )


def expected_records(rows, min_bytes):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            {
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= min_bytes and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_round_trip_with_revisits(spark, at_scale, tmp_path, min_bytes):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", prose("long", 300_000)]
    rows = [(n, f"http://a.example/{n}", text) for n, text in enumerate(texts * 2)]
    rows += [
        (None, None, "one"),
        (None, "", "alone"),
        *[(50, "http://a.example/é x\r\nPage-ID: 7", "twice")] * 2,
    ]
    output_dir = tmp_path / "web archives"
    assert write_archives(pages(spark, rows), str(output_dir), NOON, min_bytes) == len(
        rows
    )

    records_df = read_archives(spark, str(output_dir))
    summary_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(summary_df, expected_records(rows, min_bytes))
    responses = records_df.filter("record_type = 'response'").collect()
    assert {bytes(row.payload).decode() for row in responses} == {
        html or "" for _, _, html in rows
    }
    assert {row.url for row in responses if row.page_id == 50} == {
        "http://a.example/é%20x%0D%0APage-ID:%207"
    }

    data = (output_dir / responses[-1].file.rpartition("/")[2]).read_bytes()
    magic, dict_size = struct.unpack_from("<II", data)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
    )
    record_bytes = decompressor.decompressobj().decompress(data[responses[-1].offset :])
    assert magic == 0x184D2A5D and record_bytes.startswith(b"WARC/1.1\r\n")
    assert record_bytes.endswith(responses[-1].payload + b"\r\n\r\n")


# These records are intentionally corrupted.
@pytest.mark.parametrize(
    "record, error",
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9"), "WARC version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"Page-ID:", b"Page-ID"), "malformed"),
        (RECORD.replace(b"2020-03-02T", b"2 March 2020 "), "malformed warc-date"),
        (
            RECORD.replace(b"Content-Length: ", b"Content-Length: +", 1),
            "malformed content-length",
        ),
        (RECORD.replace(b"WARC-Type: response", b"WARC-Type:"), "malformed warc-type"),
        (RECORD.replace(b"hello", b"hell"), "Content-Length"),
        (RECORD * 2, "Content-Length"),
        (RECORD.replace(b"hello", b"jello"), "digest"),
    ],
)
def test_reports_malformed_record_and_continues_reading(record, error):
    first, second = read_records(
        pa.BufferReader(zstandard.compress(record) + zstandard.compress(RECORD))
    )
    assert error in first["error"] and second["payload"] == b"<p>hello</p>"


# These frames are intentionally corrupted: bad magic number, bad content, bad checksum, and truncation.
@pytest.mark.parametrize(
    "damage",
    [
        lambda frame: b"????" + frame[4:],
        lambda frame: frame[:9000] + bytes(50) + frame[9050:],
        lambda frame: frame[:-4] + bytes(4),
        lambda frame: frame[: len(frame) // 2],
    ],
)
def test_corrupt_frame_does_not_affect_other_records(damage):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    frames = [
        compress(
            format_record("2020-03-02", n, None, random.Random(n).randbytes(40_000))
        )
        for n in range(4)
    ]
    frames[1] = damage(frames[1])
    records = list(read_records(pa.BufferReader(b"".join(frames))))
    assert [record.get("page_id") for record in records] == [
        0,
        None,
        2,
        3,
    ] and "error" in records[1]
    assert [record["offset"] for record in records] == [
        sum(map(len, frames[:n])) for n in range(4)
    ]


def test_resyncs_to_next_frame_across_read_buffer_boundary():
    for gap in range(16_378, 16_390):
        error_record, record = read_records(
            pa.BufferReader(b"?" * gap + zstandard.compress(RECORD))
        )
        assert (error_record["offset"], record["offset"], record["page_id"]) == (
            0,
            gap,
            1,
        )


def test_compressed_dictionary_and_unknown_skippable_frame():
    dictionary = zstandard.train_dictionary(4096, [RECORD] * 20, k=64, d=8)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    data = (
        struct.pack("<II", 0x184D2A5D, len(compressed_dict))
        + compressed_dict
        + frame
        + struct.pack("<IIH", 0x184D2A50, 2, 0)
        + frame
    )
    assert [record["page_id"] for record in read_records(pa.BufferReader(data))] == [
        1,
        1,
    ]
    assert "dictionary" in next(read_records(pa.BufferReader(data[:20])))["error"]


def test_truncated_file_raises_or_yields_error_row(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(RECORD) * 2)[:-5])
    records_df = read_archives(spark, str(tmp_path), on_bad="keep").select(
        "page_id", "error"
    )
    assert_same_rows(records_df, [(1, None), (None, "the file ends inside a frame")])
    with pytest.raises(Exception, match="ends inside a frame"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "none"), NOON) == 0
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_archive_round_trip_query_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.archive_round_trip(spark, sample_dir), expected_records(rows, 0)
    )
