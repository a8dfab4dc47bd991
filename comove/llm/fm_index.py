"""A compressed FM-index over token id sequences, with vectorized search for many patterns at once.

The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform and each suffix's document
id, both as wavelet trees of bit vectors (Ferragina and Manzini, 2000; Claude, Navarro and Ordóñez, 2015).
"""

from __future__ import annotations

import numpy as np

from comove.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges

# Up to this many searches, a vectorized step costs about the same as for one search, so bisection does not pay off.
_SMALL_SEARCH_THRESHOLD = 8192

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.n_zeros = len(bits) - int(self._ones_before[-1])
        self.nbytes = self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word = positions >> 6
        within_word = np.bitwise_count(
            self._words.take(word) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self._ones_before.take(word) + within_word


class WaveletTree:
    """A sequence of small integers stored as one bit vector per level, in the pointer-free wavelet matrix layout."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            self._levels.append((1 << shift, BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        self.nbytes = sum(level.nbytes for _, level in self._levels)

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the leaves of ``values``: the leaf's start offset plus the value's rank at the position."""
        for bit, level in self._levels:
            ones = level.rank(positions)
            zeros = positions - ones
            positions = zeros + (values & bit != 0) * (level.n_zeros + ones - zeros)
        return positions

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty interval. ``intervals`` holds starts in row 0 and ends in row 1."""
        min_values = np.zeros(intervals.shape[1], np.int64)
        for bit, level in self._levels:
            ones = level.rank(intervals)
            zeros = intervals - ones
            only_ones = zeros[0] == zeros[1]
            intervals = np.where(only_ones, level.n_zeros + ones, zeros)
            min_values += only_ones * bit
        return min_values


class FMIndex:
    """An index of the sequences in ``symbols`` delimited by ``offsets``, each labelled with its id in ``doc_ids``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffixes = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        first_rows = lengths_to_offsets(np.bincount(text))[:-1]
        leaves = self._transform.descend(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )
        self._leaf_to_row = (first_rows - leaves).astype(np.int32)
        self._ids, ranks = np.unique(doc_ids, return_inverse=True)
        self._holders = WaveletTree(
            np.repeat(ranks.astype(np.int32), np.diff(offsets) + 1)[suffixes]
        )
        self.nbytes = sum(
            part.nbytes
            for part in (self._transform, self._leaf_to_row, self._ids, self._holders)
        )

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        query_doc_ids: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each pattern ``symbols[start:end]`` against the indexed sequences with a smaller document id.

        Returns the pattern index, start and end of every maximal match of at least ``min_length`` symbols. Patterns
        must be at least that long and must not contain a symbol greater than the largest indexed symbol.

        The matching statistic of an end position is the start of the longest match ending there. It is monotonic,
        so if two end positions share a value, all positions between them do too. Bisection finds the rest.
        """
        counts = ends - starts - min_length + 1
        offsets = lengths_to_offsets(counts)
        match_ends = concat_ranges(starts + min_length, counts)
        pattern = parent_indices(offsets)
        limits = np.searchsorted(self._ids, query_doc_ids)
        match_starts = np.full(len(match_ends), -1)

        low, high = offsets[:-1], offsets[1:] - 1
        probes = np.union1d(low, high)
        while len(probes):
            match_starts[probes] = self._search_back(
                symbols,
                starts[pattern[probes]],
                match_ends[probes],
                limits[pattern[probes]],
            )
            needs_split = (
                (high - low > 1)
                & (match_starts[low] != match_starts[high])
                & (match_ends[high] - match_starts[low] > min_length)
            )
            low, high = low[needs_split], high[needs_split]
            n_between = high - low - 1
            probes = (
                (low + high) // 2
                if n_between.sum() > _SMALL_SEARCH_THRESHOLD
                else concat_ranges(low + 1, n_between)
            )
            low = np.union1d(low, probes)
            high = np.union1d(probes, high)

        hits = np.flatnonzero(
            (match_starts >= 0) & (match_ends - match_starts >= min_length)
        )
        is_maximal = np.ones(len(hits), bool)
        is_maximal[:-1] = (np.diff(pattern[hits]) != 0) | (
            np.diff(match_starts[hits]) != 0
        )
        hits = hits[is_maximal]
        return pattern[hits], match_starts[hits], match_ends[hits]

    def _search_back(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Run backward search from each end while the match occurs in a document whose id rank is below the limit."""
        match_starts = ends.copy()
        active = np.arange(len(ends))
        intervals = np.tile([[0], [self._size]], len(ends))
        while len(active):
            symbol = symbols[match_starts[active] - 1] + 1
            width = intervals[1] - intervals[0]
            intervals = (
                self._transform.descend(symbol, intervals) + self._leaf_to_row[symbol]
            )
            is_match = intervals[0] < intervals[1]
            # An interval of unchanged width still covers the same documents, so it needs no recheck.
            narrowed = np.flatnonzero(is_match & (intervals[1] - intervals[0] < width))
            if len(narrowed):
                is_match[narrowed] = (
                    self._holders.minimum(intervals.take(narrowed, axis=1))
                    < limits[active[narrowed]]
                )
            match_starts[active] -= is_match
            can_extend = is_match & (match_starts[active] > starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return match_starts


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each zero terminator is treated as a unique symbol, which breaks ties."""
    size = len(text)
    order = np.arange(size)
    rank = np.empty(size, np.int32)
    keys = np.where(text == 0, order - size, text)
    prefix_length = 1
    while True:
        sort_indices = np.argsort(keys, kind="stable")
        order = order[sort_indices]
        keys = keys[sort_indices]
        sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1])
        if sorted_ranks[-1] >= size - 1:
            return order
        rank[order] = sorted_ranks
        keys = sorted_ranks * size + rank.take(order + prefix_length, mode="clip")
        prefix_length *= 2
