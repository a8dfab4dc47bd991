"""Binary token files: one array of token IDs in document order, with Elias-Fano encoded document boundaries.

A store is a folder with this layout::

    tokens/00000-0000-….bin     token IDs | encoded boundaries | encoded document IDs | trailer
    manifest/                   Parquet: each file's name, global token offset and document ID range

Token IDs are little-endian and use 16 bits if the vocabulary fits, so a trainer can memory-map a file. Each
boundary takes about 2 + log2(mean length) bits, compared with 64 in an offset table.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm import elias_fano
from comove.llm.batches import (
    Columns,
    rows_to_columns,
    from_byte_buffer,
    map_partitions,
    slice_batches,
)
from comove.llm.corpus import select_keyed_texts
from comove.llm.ragged import chunks, lengths_to_offsets
from comove.llm.task_files import create_file, resolve_output_folder, open_file
from comove.llm.token_ids import END_ID, TextEncoder, broadcast_encoder
from comove.operators.partitioning import shuffle_partitions
from comove.workspace import Folder, materialize

TOKENS_PER_FILE = 1 << 28
DOCS_PER_FILE = 1 << 20

MAGIC = b"TOKEF001"
# Byte lengths of the encoded boundaries and document IDs, bytes per token ID, and the magic bytes.
_TRAILER_FORMAT = "<QQB8s"
_IDS_PER_READ = 1 << 20

_FILES_SCHEMA = "task int, part int, file string, n_docs bigint, n_tokens bigint, first_id bigint, last_id bigint"
_MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write each row's token IDs and ``end_id`` to a new store in ascending ``doc_id`` order, and return the manifest.

    A null or empty text is stored as just ``end_id``. Rows with duplicate IDs are all written, in an order determined
    by their texts, and rows with null IDs come last. The writer rolls over to a new file soon after reaching
    ``file_tokens`` tokens; a document is never split across files.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, path)
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        remaining_batches = slice_batches(batches)
        for part, first_batch in enumerate(remaining_batches):
            name, stream = create_file(
                f"{folder}/tokens", f"{partition_id:05d}-{part:04d}", ".bin"
            )
            with stream:
                file_stats = _write_file(
                    stream,
                    chain([first_batch], remaining_batches),
                    encoder.get(),
                    file_tokens,
                )
            yield rows_to_columns(
                [{"task": partition_id, "part": part, "file": name, **file_stats}]
            )

    sort_cols = [F.asc_nulls_last("doc_id"), "version"]
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    files = materialize(
        map_partitions(sorted_docs, write_partition, _FILES_SCHEMA), "token-files"
    )

    # Pre-aggregate so that the unpartitioned running total processes only one row per task.
    preceding_rows = (Window.unboundedPreceding, -1)
    task_totals = files.groupBy("task").agg(F.sum("n_tokens").alias("n_tokens"))
    task_totals = task_totals.select(
        "task",
        F.sum("n_tokens")
        .over(Window.orderBy("task").rowsBetween(*preceding_rows))
        .alias("before"),
    )
    offset_in_task = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("part").rowsBetween(*preceding_rows)
    )
    manifest = files.join(task_totals, "task").withColumn(
        "start", F.zeroifnull("before") + F.zeroifnull(offset_in_task)
    )
    manifest.drop("before").write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian 32-bit integers. If ``id_range`` (inclusive) is given, only the files and byte
    ranges of the matching documents are read.
    """
    folder = Folder(spark, path).address()
    files = _read_manifest(spark, folder)
    if id_range:
        files = files.where(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/tokens", entry["file"]) as stream:
                yield from TokenFile(stream).documents(entry["start"], id_range)

    partitioned_files = files.repartitionById(
        shuffle_partitions(spark), F.col("task") + F.col("part")
    )
    return map_partitions(
        partitioned_files.select("file", "start"), read_partition, _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Reader for one token store file. ``boundaries`` and ``doc_ids`` remain Elias-Fano encoded in memory."""

    def __init__(self, stream: pa.NativeFile):
        trailer_offset = stream.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = stream.read_at(
            struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0)
        )
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("The token file is cut off, or is of another kind.")
        boundary_bytes, doc_id_bytes, self._id_bytes, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        encoded_index = stream.read_at(
            boundary_bytes + doc_id_bytes,
            trailer_offset - boundary_bytes - doc_id_bytes,
        )
        self.boundaries = elias_fano.EliasFano(encoded_index[:boundary_bytes])
        self.doc_ids = elias_fano.EliasFano(encoded_index[boundary_bytes:])
        self._stream = stream

    def documents(
        self, file_start: int = 0, id_range: tuple[int, int] | None = None
    ) -> Iterator[Columns]:
        n_docs = len(self.boundaries) - 1
        non_null_ids = self.doc_ids.take(np.arange(len(self.doc_ids)))
        doc_ids = pa.concat_arrays(
            [pa.array(non_null_ids), pa.nulls(n_docs - len(non_null_ids), pa.int64())]
        )
        start, stop = 0, n_docs
        if id_range:
            start = non_null_ids.searchsorted(id_range[0])
            stop = non_null_ids.searchsorted(id_range[1], "right")
        offsets = self.boundaries.take(np.arange(start, stop + 1))
        for chunk in chunks(np.diff(offsets), _IDS_PER_READ):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            raw_bytes = self._stream.read_at(
                self._id_bytes * (chunk_offsets[-1] - chunk_offsets[0]),
                self._id_bytes * chunk_offsets[0],
            )
            token_ids = np.frombuffer(raw_bytes, f"<u{self._id_bytes}").astype("<u4")
            yield {
                "doc_id": doc_ids[start:][chunk],
                "start": file_start + chunk_offsets[:-1],
                "n_tokens": np.diff(chunk_offsets),
                "ids": from_byte_buffer(
                    token_ids, token_ids.itemsize * (chunk_offsets - chunk_offsets[0])
                ),
            }


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _write_file(
    stream: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    token_limit: int,
) -> dict:
    """Write batches until the token or document limit is reached, and return the file's statistics."""
    token_dtype = np.dtype("<u2" if encoder.n_ids <= 1 << 16 else "<u4")
    doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"])
        stream.write(token_ids.astype(token_dtype))
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        lengths.append(np.diff(offsets))
        n_docs = n_docs + len(batch)
        n_tokens = n_tokens + len(token_ids)
        if n_tokens >= token_limit or n_docs >= DOCS_PER_FILE:
            break

    doc_ids = np.concatenate(doc_ids)
    encoded_index = elias_fano.encode(
        lengths_to_offsets(np.concatenate(lengths))
    ), elias_fano.encode(doc_ids)
    stream.write(
        b"".join(encoded_index)
        + struct.pack(
            _TRAILER_FORMAT, *map(len, encoded_index), token_dtype.itemsize, MAGIC
        )
    )
    id_range = pc.min_max(doc_ids).as_py()
    return {
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "first_id": id_range["min"],
        "last_id": id_range["max"],
    }
