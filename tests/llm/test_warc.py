import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from comove.llm.seekable_zstd import SeekableReader, SeekableWriter
from comove.llm.warc import ArchiveRules, parse_record, read_archive, write_archive
from tests.llm.support import pages, generate_text
from tests.support import frame, collect_sorted_rows

URL = "https://example.org/"
# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def decompress_zstd(data):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(data), read_across_frames=True)
        .read()
    )


def test_bundle_has_standard_seek_table_and_decompresses_as_plain_zstd():
    stream = io.BytesIO()
    contents = [b"first" * 99, b"", b"third"]
    writer = SeekableWriter(stream, level=3)
    assert list(map(writer.add_frame, contents)) == [0, 1, 2]
    frames_end = stream.tell()
    writer.add_seek_table()
    data = stream.getvalue()
    skippable_magic, size, *entries, n_frames, flags, seekable_magic = struct.unpack(
        "<II6IIBI", data[frames_end:]
    )
    assert (skippable_magic, size, n_frames, flags, seekable_magic) == (
        0x184D2A5E,
        33,
        3,
        0,
        0x8F92EAB1,
    )
    assert (sum(entries[::2]), entries[1::2]) == (frames_end, [495, 0, 5])
    assert decompress_zstd(data) == b"".join(contents)
    reader = SeekableReader(pa.BufferReader(data))
    assert [reader.frame(i) for i in reversed(range(len(reader)))] == contents[::-1]
    with pytest.raises(ValueError, match="cut off"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_archive_round_trips_all_rows_and_deduplicates_payloads(spark, tmp_path):
    cases = [
        ((5, URL, FAKE_WARC_HEADER), 2),
        ((2, URL, FAKE_WARC_HEADER), None),
        ((2, URL, FAKE_WARC_HEADER), 2),
        ((None, URL, FAKE_WARC_HEADER), 2),
        ((7, None, None), None),
        ((8, "", ""), 7),
        ((9, f"{URL}a b\r\nWARC-Type: é", "x"), None),
        ((9, URL, generate_text(0, 300_000)), None),
        ((None, URL, "no id"), None),
    ]
    write_archive(pages(spark, [row for row, _ in cases]), str(tmp_path))
    records = read_archive(spark, str(tmp_path)).collect()
    expected = []
    for (page_id, _, html), refers_to in cases:
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        expected.append(
            (page_id, len(payload), digest(html), refers_to, *type_and_payload)
        )
    fields = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert Counter(
        tuple(record[name] for name in fields) for record in records
    ) == Counter(expected)
    assert {record.url for record in records} == {
        URL,
        "about:blank",
        f"{URL}a%20b%0D%0AWARC-Type:%20%C3%A9",
    }
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(cases)
    assert {
        records_by_id[record.refers_to_record].record_type
        for record in records
        if record.refers_to
    } == {"response"}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, URL, html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archive(pages(spark, rows), str(tmp_path), ArchiveRules(min_revisit_bytes=3))
    actual = collect_sorted_rows(
        read_archive(spark, str(tmp_path)), "page_id", "payload"
    )
    assert actual == [(0, b"ab"), (1, b"ab"), (2, b"abc"), (3, None)]


def test_record_lookup_reads_only_its_frame(spark, tmp_path):
    rows = [
        (page_id, f"{URL}{page_id}", generate_text(page_id, 100))
        for page_id in range(200)
    ]
    rules = ArchiveRules(frame_bytes=4000, bundle_bytes=20_000)
    warc_date = datetime(2024, 5, 6, tzinfo=UTC)
    index = write_archive(pages(spark, rows), str(tmp_path), rules, warc_date).collect()
    assert (
        1
        < len({entry.bundle for entry in index})
        < len({(entry.bundle, entry.frame) for entry in index})
        < 100
    )

    entry = next(entry for entry in index if entry.frame > 0 and entry.offset > 0)
    bundle = tmp_path / "bundles" / entry.bundle
    record = SeekableReader(pa.BufferReader(bundle.read_bytes())).frame(entry.frame)[
        entry.offset :
    ][: entry.length]
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in record

    # Simulate corruption, first in the payload and then in a different frame of the bundle.
    with pytest.raises(ValueError, match="digest"):
        parse_record(record[:-10] + b"?" + record[-9:])
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    fetched_df = read_archive(
        spark, str(tmp_path), frame(spark, "record_id string", [(entry.record_id,)])
    )
    assert collect_sorted_rows(fetched_df, "page_id", "payload") == [
        (entry.page_id, rows[entry.page_id][2].encode())
    ]
