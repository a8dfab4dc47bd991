"""Pack lexically related documents into the same training sequences.

The corpus is split into evenly sized shards, co-locating documents by language and source. Each shard builds a BM25
index. A seed document is used as the query, and its top-scoring unused neighbours fill its sequence. The document
that overflows a sequence seeds the next, so only the last sequence of a shard needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.llm.batches import Columns, from_byte_buffer, map_partitions, slice_batches
from comove.llm.bm25 import InvertedIndex, count_terms
from comove.llm.corpus import DOC_KEY, select_keyed_texts
from comove.llm.ragged import chunks, lengths_to_offsets, find_run_offsets
from comove.llm.token_ids import END_ID, TextEncoder, broadcast_encoder
from comove.operators.partitioning import shuffle_partitions

# Each grouping column is hashed into this many buckets, which bounds the group counts collected to the driver.
GROUP_BUCKETS = 256
SEQUENCES_PER_SHARD = 1 << 32

_IDS_PER_BATCH = 1 << 19
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingRules:
    """Configuration for sequence packing.

    A shard has about ``shard_docs`` documents of any length. Its token ids spill to local disk above ``spill_bytes``.
    """

    sequence_tokens: int = 2048
    end_id: int = END_ID
    group_by: Sequence[str] = ("lang", "source")
    shard_docs: int = 2048
    spill_bytes: int = 12 << 20

    def __post_init__(self):
        if (
            min(self.sequence_tokens, self.shard_docs, self.spill_bytes) < 1
            or len(self.group_by) > 2
        ):
            raise SetupError(
                "Packing needs positive sizes, and at most two columns to group by."
            )


def pack_by_retrieval(
    docs: DataFrame, tokenizer_file: str, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, as little-endian
    32-bit integers in ``ids``. It is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but
    not consecutive. A null or empty text encodes to just the end id. Duplicate rows, null ids and null groups are
    packed normally. Score ties are broken by the smaller id. The result does not depend on input partitioning.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, rules.end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_slices = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(find_run_offsets(batch["shard"].to_numpy()))
        )
        for shard_id, shard_batches in groupby(
            shard_slices, lambda batch: batch["shard"][0].as_py()
        ):
            yield from _pack_shard(
                shard_id, slice_batches(shard_batches), encoder.get(), rules
            )

    return map_partitions(_assign_shards(docs, rules), pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, rules: PackingRules = PackingRules(), pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_by_retrieval` into one training row per ``sequence_id`` that has pieces.

    ``ids`` holds ``n_tokens`` token ids, padded to full length with ``pad_id``. ``doc_ids``, which may contain nulls,
    and ``offsets`` list the pieces in order, for attention masks. A sequence has at most as many pieces as tokens.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            "ids", 4 * rules.sequence_tokens, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def greedy_order(
    index: InvertedIndex, lengths: list[int], sequence_offset: int, rules: PackingRules
) -> list[int]:
    """Return document indices in greedy packing order, starting ``sequence_offset`` tokens into a sequence.

    Falls back to the first unused document when the seed has no neighbours left.
    """
    is_unused = np.ones(len(lengths), bool)
    order = []
    scores = np.zeros(len(lengths))
    for _ in lengths:
        best_match = int(scores.argmax())
        is_neighbour = scores[best_match] > 0
        next_doc = best_match if is_neighbour else int(is_unused.argmax())
        order.append(next_doc)
        is_unused[next_doc], scores[next_doc] = False, 0
        completed_sequences, sequence_offset = divmod(
            sequence_offset + lengths[next_doc], rules.sequence_tokens
        )
        if completed_sequences or not is_neighbour:
            scores = index.scores(next_doc) * is_unused
    return order


def _assign_shards(docs: DataFrame, rules: PackingRules) -> DataFrame:
    """Give each group a contiguous position range, hash its documents into it, and split positions into equal shards.

    A large source spans many shards, and small ones share a shard. Counting the groups does not read the texts.
    """
    group_key = F.lit(0)
    for name in rules.group_by:
        group_key = group_key * GROUP_BUCKETS + F.pmod(
            F.xxhash64(name), F.lit(GROUP_BUCKETS)
        )
    keyed_docs = select_keyed_texts(docs, group_key.cast("bigint").alias("group"))
    group_counts = sorted(keyed_docs.groupBy("group").count().collect())
    *group_offsets, n_docs = accumulate(
        (row["count"] for row in group_counts), initial=0
    )
    group_ranges = np.array(
        [(*row, start) for row, start in zip(group_counts, group_offsets, strict=True)],
        np.int64,
    ).reshape(-1, 3)
    range_lookup = docs.sparkSession.createDataFrame(
        pa.table(list(group_ranges.T), names=["group", "size", "before"])
    )

    position = F.col("before") + F.pmod(F.xxhash64(*DOC_KEY), "size")
    shard_id = F.floor(position / max(n_docs, 1) * -(-n_docs // rules.shard_docs))
    sharded = keyed_docs.join(F.broadcast(range_lookup), "group").select(
        shard_id.alias("shard"), *DOC_KEY, "text"
    )
    n_partitions = max(
        1, min(shuffle_partitions(docs.sparkSession), -(-n_docs // rules.shard_docs))
    )
    return sharded.repartitionById(
        n_partitions, F.col("shard").cast("int")
    ).sortWithinPartitions("shard", *DOC_KEY)


def _pack_shard(
    shard_id: int,
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    rules: PackingRules,
) -> Iterator[Columns]:
    """Pack one shard using a single BM25 index. Term counts stay in memory, but the texts do not."""
    sequence_length = rules.sequence_tokens
    n_packed = 0
    with SpooledTemporaryFile(rules.spill_bytes) as spill_file:
        doc_ids, lengths, term_counts = [], [], []
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            spill_file.write(token_ids.astype("<i4").tobytes())
            doc_ids += batch["doc_id"].to_pylist()
            lengths += np.diff(offsets).tolist()
            term_counts.append(count_terms(batch["text"]))
        term_counts = [
            np.concatenate(column) for column in zip(*term_counts, strict=True)
        ]
        order = np.array(greedy_order(InvertedIndex(*term_counts), lengths, 0, rules))
        doc_ids, lengths = pa.array(doc_ids, pa.int64()), np.array(lengths, np.int64)
        byte_offsets = (4 * lengths_to_offsets(lengths)).tolist()

        def read_token_ids(doc_index: int) -> np.ndarray:
            spill_file.seek(byte_offsets[doc_index])
            return np.frombuffer(
                spill_file.read(byte_offsets[doc_index + 1] - byte_offsets[doc_index]),
                "<i4",
            )

        for chunk in chunks(lengths[order], _IDS_PER_BATCH):
            doc_indices = order[chunk]
            doc_offsets = n_packed + lengths_to_offsets(lengths[doc_indices])
            piece_offsets = np.union1d(
                doc_offsets,
                np.arange(
                    n_packed + -n_packed % sequence_length,
                    doc_offsets[-1],
                    sequence_length,
                ),
            )
            piece_to_doc = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
            token_stream = np.concatenate(
                [read_token_ids(i) for i in doc_indices], dtype="<i4"
            )
            yield {
                "doc_id": doc_ids.take(doc_indices[piece_to_doc]),
                "start": piece_offsets[:-1] - doc_offsets[piece_to_doc],
                "length": np.diff(piece_offsets),
                "doc_tokens": lengths[doc_indices[piece_to_doc]],
                "sequence_id": shard_id * SEQUENCES_PER_SHARD
                + piece_offsets[:-1] // sequence_length,
                "offset": piece_offsets[:-1] % sequence_length,
                "ids": from_byte_buffer(
                    token_stream, token_stream.itemsize * (piece_offsets - n_packed)
                ),
            }
            n_packed = int(doc_offsets[-1])
