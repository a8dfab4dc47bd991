"""Near-duplicate detection: MinHash LSH, sequential Bayesian pruning, then exact Jaccard similarity.

Documents that match in a band hash to the same bucket. Enumerating every pair in a bucket would be quadratic in
the size of a duplicate cluster, so buckets are resolved in two passes:

1. Compare each member only with the bucket's leader (smallest id). This is linear and connects almost every cluster.
2. In buckets that still span several components, compare members across components, in tiles of bounded size.

No bucket is capped or sampled. A candidate pair is skipped only if its documents are already connected. Both passes
compare signatures before shingle sets. The second, where most pairs are pruned, joins texts only after pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm.batches import (
    Columns,
    from_byte_buffer,
    to_list_array,
    map_groups,
    map_slices,
    to_byte_buffer,
)
from comove.llm.corpus import (
    DOC_KEY,
    BitmapFilter,
    join_group_counts,
    select_keyed_texts,
    texts,
    row_struct,
    anti_join,
)
from comove.llm.minhash import (
    BATCH_HASHES,
    ShingleSets,
    SimilarityConfig,
    compute_band_keys,
    filter_candidate_pairs,
)
from comove.llm.ragged import (
    chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from comove.operators.components import map_nodes_to_roots
from comove.operators.joins import MAX_HOT_KEYS, HotKeys, salted_join
from comove.operators.partitioning import partition_by
from comove.workspace import materialize

# A tile pairs two blocks. A block has about this many shingles, or this many documents if they are short.
BLOCK_SHINGLES = 1 << 19
BLOCK_DOCUMENTS = 512

_PAIR_BATCH_SIZE = 1 << 16
_SIGNATURE_SLICE_BYTES = 1 << 19

# Within a tile, a left row is paired with every right row, and a mutual row with every other row (a self-join).
_LEFT, _RIGHT, _MUTUAL = 0, 1, 2

_BANDED_SCHEMA = "doc_id bigint, version bigint, n_shingles bigint, digest bigint, buckets array<bigint>"
_SIGNATURES_SCHEMA = "doc_id bigint, version bigint, signature binary, buckets array<bigint>, text string"
_EDGES_SCHEMA = "one bigint, other bigint"
_CANDIDATES_SCHEMA = "tile bigint, seat int, doc_id bigint, version bigint, component bigint, partners array<int>"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with ASCII case folding. ``component_id`` is the smallest id in the connected
    component, and that document is kept. A text without words matches nothing. Rows that share an id form one node
    with the edges of all their texts. A row with a null id matches nothing and is kept, with a null component.
    """
    banded = map_slices(
        select_keyed_texts(docs),
        partial(_compute_bands, similarity=similarity),
        _BANDED_SCHEMA,
        _SIGNATURE_SLICE_BYTES,
    )
    banded = materialize(banded, "bands")
    members, hot_leaders = _find_bucket_members(banded)
    member_signatures = _compute_member_signatures(members, docs, similarity)

    components = _find_components(
        _find_leader_edges(members, hot_leaders, member_signatures, similarity)
    )
    tiles = _build_remaining_tiles(_with_component(members, components))
    if not (
        tile_edges := _find_tile_edges(tiles, member_signatures, similarity)
    ).isEmpty():
        components = _merge_components(components, _find_components(tile_edges))

    labelled = _with_component(banded.select("doc_id", "n_shingles"), components)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all columns unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id")
    )
    return anti_join(
        texts(docs, row_struct()), materialize(duplicate_ids, "near-duplicates")
    ).select("row.*")


def _find_bucket_members(banded: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return a row per document and shared bucket, with its leader, and the leaders of large buckets as hot keys."""
    entries = banded.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    ).select(
        *DOC_KEY,
        "n_shingles",
        "digest",
        F.posexplode("buckets").alias("band", "bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader_id"),
        F.min_by("version", "doc_id").alias("leader_version"),
        F.count("*").alias("count"),
    )
    shared_buckets = materialize(buckets.where(F.col("count") > 1), "shared-buckets")
    largest_buckets = shared_buckets.orderBy(F.desc("count"), "bucket").limit(
        MAX_HOT_KEYS
    )
    leaders = largest_buckets.groupBy(F.col("leader_id").alias("doc_id")).agg(
        F.max("count").alias("count")
    )
    return materialize(
        join_group_counts(entries, shared_buckets, "bucket", DOC_KEY), "members"
    ), HotKeys(leaders, "doc_id", counted=True)


def _compute_member_signatures(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the text and full signature of each distinct document in a shared bucket. Other documents need neither."""
    signature_fn = partial(_compute_signatures, similarity=similarity)
    signatures = map_slices(
        BitmapFilter(members, "doc_id").passed(select_keyed_texts(docs)),
        signature_fn,
        _SIGNATURES_SCHEMA,
        _SIGNATURE_SLICE_BYTES,
    )
    return materialize(
        signatures.dropDuplicates(DOC_KEY).join(
            members.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi"
        ),
        "signatures",
    )


def _find_leader_edges(
    members: DataFrame,
    hot_leaders: HotKeys,
    member_signatures: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each document with each distinct leader of its buckets, using one two-row tile per pair."""
    leader_key = ["leader_id", "leader_version"]
    pairs = (
        members.where(F.col("doc_id") != F.col("leader_id"))
        .select(*leader_key, *DOC_KEY)
        .distinct()
    )

    def make_tile_row(side: int, id_col: str, version_col: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(id_col).alias("doc_id"),
            F.col(version_col).alias("version"),
        )

    tile_rows = F.inline(
        F.array(make_tile_row(_LEFT, *leader_key), make_tile_row(_RIGHT, *DOC_KEY))
    )
    tiles = pairs.select(
        F.xxhash64(*leader_key, *DOC_KEY).alias("tile"),
        F.lit(0).alias("band"),
        tile_rows,
    )
    tile_signatures = salted_join(
        tiles.withColumn("component", F.col("doc_id")),
        member_signatures,
        hot_leaders,
        ["tile"],
        on=["version"],
    )
    compare_fn = partial(
        _prune_and_verify, needed=similarity.matches_needed(), similarity=similarity
    )
    return materialize(
        map_groups(
            _partition_by_tile(tile_signatures, "side"),
            "tile",
            compare_fn,
            _EDGES_SCHEMA,
        ),
        "links",
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of bucket members in different components.

    Documents with the same component and shingle set share one representative. A bucket's largest component gets
    its own blocks, which are never paired with each other, so a huge cluster plus a few other documents is linear work.
    """
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)).alias(
        "weight"
    )
    distinct_sets = members.groupBy(
        "bucket", "band", "component", "digest", weight
    ).agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    distinct_sets = materialize(
        distinct_sets.select("bucket", "band", "component", "weight", "first.*"),
        "bucket-sets",
    )
    component_stats = distinct_sets.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / BLOCK_SHINGLES).alias("n_largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias("n_mixed"),
        F.sum("count").alias("count"),
    )
    # If a bucket has only two distinct shingle sets, the first pass already compared them.
    unresolved = materialize(
        bucket_stats.where((F.col("n_mixed") > 0) & (F.col("count") > 2)),
        "unresolved-buckets",
    )

    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64(*DOC_KEY)
    n_mixed, n_largest, block, paired_block = map(
        F.col, ("n_mixed", "n_largest", "block", "partner")
    )
    n_paired_blocks = F.when(in_largest, n_mixed).otherwise(n_mixed + n_largest)
    replicated = (
        join_group_counts(distinct_sets, unresolved, "bucket", DOC_KEY)
        .withColumn(
            "block",
            F.when(in_largest, n_mixed + F.pmod(doc_hash, n_largest)).otherwise(
                F.pmod(doc_hash, n_mixed)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
    )
    tile_id = F.xxhash64(
        "bucket", F.least(block, paired_block), F.greatest(block, paired_block)
    )
    side = (
        F.when(block < paired_block, _LEFT)
        .when(block > paired_block, _RIGHT)
        .otherwise(_MUTUAL)
    )
    return replicated.select(
        tile_id.alias("tile"), "band", side.alias("side"), *DOC_KEY, "component"
    )


def _find_tile_edges(
    tiles: DataFrame, member_signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified cross-component edges to connect all near duplicates paired in a tile."""
    tile_signatures = _partition_by_tile(
        tiles.join(member_signatures.drop("text"), DOC_KEY), "side", *DOC_KEY
    )
    candidates = map_groups(
        tile_signatures,
        "tile",
        partial(_prune_candidates, needed=similarity.matches_needed()),
        _CANDIDATES_SCHEMA,
    )
    candidate_texts = _partition_by_tile(
        candidates.join(member_signatures.select(*DOC_KEY, "text"), DOC_KEY), "seat"
    )
    return materialize(
        map_groups(
            candidate_texts,
            "tile",
            partial(_verify_candidates, similarity=similarity),
            _EDGES_SCHEMA,
        ),
        "bridges",
    )


def _partition_by_tile(rows: DataFrame, *order: str) -> DataFrame:
    return partition_by(rows, "tile").sortWithinPartitions("tile", *order)


def _find_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every document in ``edges``, excluding the component roots."""
    return map_nodes_to_roots(edges, "one", "other").toDF("doc_id", "component")


def _merge_components(components: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Reassign each root in ``root_mapping``, and all members of its component, to the new component."""
    roots = root_mapping.toDF("component", "root")
    remapped = salted_join(
        components, roots, HotKeys(components, "component"), ["doc_id"], how="left"
    )
    return root_mapping.union(
        remapped.select("doc_id", F.coalesce("root", "component"))
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _compute_bands(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
    buckets = _compute_buckets(
        shingle_sets.minima(similarity.bands * similarity.band_hashes), similarity
    )
    return {
        "n_shingles": shingle_sets.sizes,
        "digest": shingle_sets.digests().view(np.int64),
        "buckets": buckets,
    }


def _compute_signatures(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Compute signatures with one byte per hash. Collisions can let extra pairs through, but never prune one."""
    minhashes = ShingleSets(batch["text"], similarity.shingle_words).minima(
        similarity.batches * BATCH_HASHES
    )
    signature = from_byte_buffer(
        minhashes.astype(np.uint8).ravel(),
        np.arange(len(batch) + 1) * minhashes.shape[1],
    )
    return {"signature": signature, "buckets": _compute_buckets(minhashes, similarity)}


def _compute_buckets(minhashes: np.ndarray, similarity: SimilarityConfig) -> pa.Array:
    return to_list_array(
        compute_band_keys(minhashes, similarity).ravel(),
        np.arange(len(minhashes) + 1) * similarity.bands,
    )


def _iter_candidate_pairs(
    tile_offsets: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, in batches of bounded size."""
    row_indices = np.arange(len(sides))
    tile_indices = parent_indices(tile_offsets)
    first_right = tile_offsets[:-1] + segment_sums(sides == _LEFT, tile_offsets)
    starts = np.where(sides == _LEFT, first_right[tile_indices], row_indices + 1)
    counts = np.where(sides == _RIGHT, 0, tile_offsets[tile_indices + 1] - starts)
    for chunk in chunks(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(row_indices[chunk], counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )


def _prune_candidates(batch: pa.RecordBatch, needed: list[int]) -> Columns:
    """Return the rows of pairs that pass the Bayesian test.

    ``seat`` is a row's position within its tile. The first row of a pair lists the second's position in ``partners``.
    """
    n_rows = len(batch)
    tile_offsets = find_run_offsets(batch["tile"].to_numpy())
    component = batch["component"].to_numpy()
    band = batch["band"].to_numpy()
    buckets = batch["buckets"].flatten().to_numpy().reshape(n_rows, -1)
    signatures = np.frombuffer(to_byte_buffer(batch["signature"])[0], np.uint8).reshape(
        n_rows, -1, BATCH_HASHES
    )
    signatures = np.ascontiguousarray(signatures.swapaxes(0, 1))
    positions = (np.arange(n_rows) - tile_offsets[parent_indices(tile_offsets)]).astype(
        np.int32
    )

    candidate_positions = []
    n_candidates = np.zeros(n_rows, np.int64)
    is_candidate = np.zeros(n_rows, bool)
    for left, right in _iter_candidate_pairs(tile_offsets, batch["side"].to_numpy()):
        pairs = np.flatnonzero(component[left] != component[right])
        pairs = pairs[
            filter_candidate_pairs(signatures, left[pairs], right[pairs], needed)
        ]
        # A pair that matches in several bands is processed only in the first of them.
        pairs = pairs[
            (buckets[left[pairs]] == buckets[right[pairs]]).argmax(axis=1)
            >= band[left[pairs]]
        ]
        candidate_positions.append(positions[right[pairs]])
        np.add.at(n_candidates, left[pairs], 1)
        is_candidate[right[pairs]] = True

    paired_rows = np.flatnonzero(is_candidate | (n_candidates > 0))
    return {
        **{
            name: batch[name].take(paired_rows)
            for name in set(batch.schema.names) - {"signature", "buckets"}
        },
        "seat": positions[paired_rows],
        "partners": to_list_array(
            np.concatenate(candidate_positions),
            lengths_to_offsets(n_candidates[paired_rows]),
        ),
    }


def _verify_candidates(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Check exact Jaccard similarity, merging components incrementally so a tile emits fewer edges than it has rows."""
    shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
    tile_offsets = find_run_offsets(batch["tile"].to_numpy())
    positions = batch["seat"].to_numpy()
    components = batch["component"].to_numpy().copy()
    edges = {"one": [], "other": []}
    for row, (tile, candidate_positions) in enumerate(
        zip(parent_indices(tile_offsets), batch["partners"], strict=True)
    ):
        start = tile_offsets[tile]
        stop = tile_offsets[tile + 1]
        row_component = components[row]
        candidates = start + np.searchsorted(
            positions[start:stop], candidate_positions.values.to_numpy()
        )
        candidates = candidates[components[candidates] != row_component]
        if len(candidates):
            for matched_component in set(
                components[
                    candidates[
                        shingle_sets.are_similar(row, candidates, similarity.percent)
                    ]
                ]
            ):
                components[start:stop][
                    components[start:stop] == matched_component
                ] = row_component
                edges["one"].append(row_component)
                edges["other"].append(matched_component)
    return edges


def _prune_and_verify(
    batch: pa.RecordBatch, needed: list[int], similarity: SimilarityConfig
) -> Columns:
    return _verify_candidates(
        pa.record_batch(_prune_candidates(batch, needed)), similarity
    )
