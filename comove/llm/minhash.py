"""Shingle sets, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures are compared one batch of hashes at a
time, and a pair is pruned as soon as the posterior probability that it meets the threshold is too small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from comove.errors import SetupError
from comove.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from comove.llm.words import RollingHash, Words, mix64

BATCH_HASHES = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: at least ``percent`` Jaccard similarity between sets of ``shingle_words``-grams.

    With the defaults, LSH banding misses a pair exactly at the threshold with probability 5e-6, and one at 0.8 with
    5e-8. The Bayesian test prunes only pairs whose near-duplicate probability is below ``miss_probability``.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 4
    batches: int = 8
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100 or not 0 < self.miss_probability < 1:
            raise SetupError(
                "The similarity and the miss probability must lie strictly between none and all."
            )
        if self.bands * self.band_hashes > self.batches * BATCH_HASHES:
            raise SetupError("The bands need more hashes than the signature has.")

    def matches_needed(self) -> list[int]:
        """Return the minimum number of matching hashes a pair needs to remain a candidate after each batch."""
        return [
            sum(
                prob < self.miss_probability
                for prob in posterior_tail_probabilities(n_hashes, self.percent / 100)
            )
            for n_hashes in range(
                BATCH_HASHES, self.batches * BATCH_HASHES + 1, BATCH_HASHES
            )
        ]


def posterior_tail_probabilities(n_hashes: int, threshold: float) -> list[float]:
    """Return P(similarity >= threshold) for 0, 1, ... ``n_hashes`` matches out of ``n_hashes``, under a uniform prior.

    The posterior after m matches is Beta(m + 1, n_hashes - m + 1), whose upper tail is a binomial sum.
    """
    trials = n_hashes + 1
    terms = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return list(accumulate(terms))


def filter_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, needed: list[int]
) -> np.ndarray:
    """Return the indices into ``left`` and ``right`` of unpruned pairs. ``signatures`` has axes (batch, text, hash)."""
    active = np.arange(len(left))
    match_counts = np.zeros(len(left), np.int64)
    for batch, min_matches in zip(signatures, needed, strict=True):
        is_equal = batch.take(left[active], axis=0) == batch.take(right[active], axis=0)
        match_counts += sum(np.bitwise_count(is_equal.view(np.uint64)).T)
        is_candidate = match_counts >= min_matches
        active = active[is_candidate]
        match_counts = match_counts[is_candidate]
    return active


class ShingleSets:
    """The distinct shingles of each text, stored as sorted 64-bit ``hashes`` delimited by ``offsets``.

    A text shorter than the shingle size yields a single shingle of all its words. A text with no words yields none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(texts, lower=True)
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        hashes = RollingHash(words).of(
            concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct = find_run_offsets(parent_indices(offsets), hashes)[:-1]
        self.hashes = hashes[distinct]
        self.offsets = np.searchsorted(distinct, offsets)
        self.sizes = np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return one hash per shingle set."""
        return np.diff(np.append(np.uint64(0), np.cumsum(self.hashes))[self.offsets])

    def minima(self, n_permutations: int) -> np.ndarray:
        """Return each text's MinHash signature of length ``n_permutations``, or zeros for an empty set."""
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        odd_keys = (self.hashes >> 32).astype(np.uint32) | 1
        odd_factors = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(odd_keys)
        signatures = np.zeros((len(self.sizes), n_permutations), np.uint32)
        for column, factor in enumerate(odd_factors):
            signatures[non_empty, column] = np.minimum.reduceat(
                np.multiply(odd_keys, factor, out=permuted), starts
            )
        return signatures >> 1

    def are_similar(
        self, text_index: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return whether the exact Jaccard similarity to each candidate reaches ``percent``. Sets must be non-empty."""
        text_hashes = self.hashes[
            self.offsets[text_index] : self.offsets[text_index + 1]
        ]
        sizes = self.sizes[candidates]
        candidate_hashes = self.hashes[concat_ranges(self.offsets[candidates], sizes)]
        is_shared = (
            text_hashes.take(
                np.searchsorted(text_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= percent * (
            len(text_hashes) + sizes - intersection_sizes
        )


def compute_band_keys(
    signatures: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return an LSH bucket key per text and band. Texts that agree on all hashes in a band get the same key."""
    bands = similarity.bands
    width = similarity.band_hashes
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for position in range(width):
        keys = mix64(keys + signatures[:, position : bands * width : width])
    return keys.view(np.int64)
