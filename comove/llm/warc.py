"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles.

Archive directory layout::

    bundles/00000-….warc.zst    records grouped into independent frames, followed by a seek table
    index/                      Parquet: each record's id, bundle, frame, and offset and length within the frame

Records in a frame share a compression context, which one frame per record would lose, while fetching a record
still reads only one frame. Payloads are deduplicated: each is stored once, and duplicates get a small revisit record.
"""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.batches import Columns, rows_to_columns, map_partitions, slice_batches
from comove.llm.corpus import number_duplicates, text_or_empty
from comove.llm.seekable_zstd import SeekableReader, SeekableWriter
from comove.llm.task_files import create_file, resolve_output_folder, open_file
from comove.operators.joins import HotKeys, salted_join
from comove.operators.partitioning import shuffle_partitions
from comove.workspace import Folder, materialize

# The WARC 1.1 profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_record string, payload binary"
)


@dataclass(frozen=True)
class ArchiveRules:
    """Size, compression and deduplication settings for an archive.

    ``frame_bytes`` is an uncompressed size and ``bundle_bytes`` a compressed size. Payloads smaller than
    ``min_revisit_bytes`` are never deduplicated.
    """

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 0


def write_archive(
    pages: DataFrame,
    path: str,
    rules: ArchiveRules = ArchiveRules(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new archive, dated ``captured_at`` (default: now), and return the index.

    Among rows with the same payload, the smallest ``page_id`` becomes the response record. Null ids sort last and
    ties are broken by url; an exact duplicate row becomes a revisit of its first copy. Null html is an empty payload.
    A null or empty url is written as ``about:blank``, and characters not allowed in a header are percent-encoded.
    A record larger than the frame size gets its own frame.
    """
    spark = pages.sparkSession
    folder = resolve_output_folder(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frames = slice_batches(batches, rules.frame_bytes)
        for first_frame in frames:
            yield from _write_bundle(
                f"{folder}/bundles", chain([first_frame], frames), date, rules
            )

    map_partitions(
        _plan_records(pages, rules.min_revisit_bytes), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read and parse records from the bundles, raising an error if a payload does not match its digest.

    Revisit records have a null ``payload`` but carry the original's size and digest. If ``lookup_keys`` lists
    ``record_id`` or ``page_id`` values, only those records are returned and only their frames are read.
    """
    folder = Folder(spark, path).address()
    index = read_index(spark, path)
    if lookup_keys is not None:
        index = index.join(lookup_keys, lookup_keys.columns, "left_semi")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(f"{folder}/bundles", bundle) as stream:
                reader = SeekableReader(stream)
                for frame_number, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_number)
                    records = [
                        parse_record(
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                        )
                        for entry in frame_entries
                    ]
                    yield rows_to_columns(records)

    # Set the partition count explicitly, because index rows are tiny compared with the records they point to.
    locations = index.drop("record_id", "page_id").repartition(
        shuffle_partitions(spark), "bundle", "frame"
    )
    return map_partitions(
        locations.sortWithinPartitions("bundle", "frame", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def format_record(row: dict, date: str) -> bytes:
    original = row["original"] or {}
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
    block = http_headers.encode() + _BLANK_LINE + (row["payload"] or b"")
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['sha1']).decode()}",
        "WARC-Profile": REVISIT_PROFILE if original else None,
        "WARC-Refers-To": f"<{original['record_id']}>" if original else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": original.get("page_id"),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in warc_headers.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(record: bytes) -> dict:
    warc_headers, block = _split_headers(record)
    http_headers, payload = _split_headers(block[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"The payload of record {warc_headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "page_id": int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None,
        "url": warc_headers["WARC-Target-URI"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": (
            int(warc_headers["Refers-To-Page-ID"])
            if "Refers-To-Page-ID" in warc_headers
            else None
        ),
        "refers_to_record": (
            None if is_response else warc_headers["WARC-Refers-To"].strip("<>")
        ),
        "payload": payload if is_response else None,
    }


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per record. Duplicates are detected by digest, so each distinct payload is shuffled once."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))

    payload_size = F.octet_length("payload")
    metadata = hashed_pages.select(
        "page_id",
        "url",
        "content",
        F.unhex(F.sha1("payload")).alias("sha1"),
        payload_size.alias("payload_bytes"),
        F.when(payload_size < min_revisit_bytes, F.col("payload")).alias("payload"),
    )
    captures = materialize(
        number_duplicates(metadata).withColumn("record_id", _record_id()).drop("copy"),
        "captures",
    )

    small_captures = captures.where(F.isnotnull("payload"))
    large_captures = captures.where(F.isnull("payload")).drop("payload")
    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "url", "record_id"))
    original = F.struct(
        first_capture["page_id"].alias("page_id"),
        first_capture["record_id"].alias("record_id"),
    ).alias("original")
    digest_groups = large_captures.groupBy("content").agg(
        original, F.count("*").alias("count")
    )
    duplicate_groups = materialize(
        digest_groups.where(F.col("count") > 1), "repeated-payloads"
    )
    hot_keys = HotKeys(duplicate_groups, "content", counted=True)
    with_original = salted_join(
        large_captures,
        duplicate_groups.drop("count"),
        hot_keys,
        ["record_id"],
        how="left",
    )

    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    payloads = hashed_pages.select("content", "payload").dropDuplicates(["content"])
    responses = (
        with_original.where(~is_revisit)
        .drop("original")
        .join(payloads.hint("merge"), "content")
    )
    remaining_records = with_original.where(is_revisit).unionByName(
        small_captures, allowMissingColumns=True
    )
    return responses.unionByName(remaining_records, allowMissingColumns=True).drop(
        "content"
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "content", "copy")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _write_bundle(
    folder: str, frames: Iterator[pa.RecordBatch], date: str, rules: ArchiveRules
) -> Iterator[Columns]:
    """Write frames until the bundle is full, and yield their index entries."""
    bundle_name, stream = create_file(
        folder, f"{TaskContext.get().partitionId():05d}", ".warc.zst"
    )
    with stream:
        writer = SeekableWriter(stream, rules.level)
        for batch in frames:
            records = [format_record(row, date) for row in batch.to_pylist()]
            frame_number, lengths = writer.add_frame(b"".join(records)), list(
                map(len, records)
            )
            yield {
                "record_id": batch["record_id"],
                "page_id": batch["page_id"],
                "bundle": [bundle_name] * len(batch),
                "frame": [frame_number] * len(batch),
                "offset": list(accumulate(lengths[:-1], initial=0)),
                "length": lengths,
            }
            if stream.tell() >= rules.bundle_bytes:
                break
        writer.add_seek_table()


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
