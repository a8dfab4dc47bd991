"""An inverted index that ranks the documents of one shard by BM25 (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from comove.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from comove.llm.words import NOT_ALPHANUMERIC, Words

K1 = 1.2
B = 0.75

# Terms in more than this fraction of documents also get a dense weight vector, which is much faster to sum.
_DENSE_TERM_RATIO = 1 / 8


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct lowercased terms as 32-bit hashes, their frequencies, and the distinct count."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    keys = np.sort(
        parent_indices(words.offsets).view(np.uint64) << 32 | words.hashes() >> 32
    )
    run_offsets = find_run_offsets(keys)
    n_terms = np.diff(np.searchsorted(run_offsets, words.offsets))
    return (
        keys[run_offsets[:-1]].astype(np.uint32),
        np.diff(run_offsets).astype(np.int32),
        n_terms,
    )


class InvertedIndex:
    """Posting lists built from the output of :func:`count_terms`. Terms found in only one document are not indexed."""

    def __init__(self, terms: np.ndarray, term_freqs: np.ndarray, n_terms: np.ndarray):
        self.n_texts = len(n_terms)
        offsets = lengths_to_offsets(n_terms)
        doc_indices = parent_indices(offsets)
        doc_lengths = np.bincount(doc_indices, term_freqs, self.n_texts)
        length_norm = K1 * (1 - B + B * doc_lengths / max(doc_lengths.mean(), 1))

        sorted_keys = np.sort(
            terms.astype(np.uint64) << 32 | np.arange(len(terms), dtype=np.uint64)
        )
        doc_freqs = np.diff(find_run_offsets(sorted_keys >> 32))
        entries = sorted_keys[np.repeat(doc_freqs > 1, doc_freqs)].astype(np.uint32)
        self._sizes = doc_freqs = doc_freqs[doc_freqs > 1]
        self._starts = lengths_to_offsets(doc_freqs)
        idf = np.repeat(
            np.log1p((self.n_texts - doc_freqs + 0.5) / (doc_freqs + 0.5)), doc_freqs
        )
        self._texts = doc_indices[entries]
        term_freqs = term_freqs[entries]
        self._weights = (
            idf * term_freqs * (K1 + 1) / (term_freqs + length_norm[self._texts])
        ).astype(np.float32)

        term_ids = parent_indices(self._starts)
        is_dense = doc_freqs > _DENSE_TERM_RATIO * self.n_texts
        self._rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), self.n_texts), np.float32)
        dense_mask = is_dense[term_ids]
        self._dense[self._rows[term_ids[dense_mask]], self._texts[dense_mask]] = (
            self._weights[dense_mask]
        )

        # Forward index: the same postings grouped by document, so that a document can be used as a query.
        self._own_offsets = offsets
        self._own_terms = np.full(len(terms), -1, np.int32)
        self._own_terms[entries] = term_ids

    def scores(self, doc_index: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of the document at ``doc_index`` as the query."""
        start, stop = self._own_offsets[doc_index : doc_index + 2]
        query_terms = self._own_terms[start:stop]
        query_terms = query_terms[query_terms >= 0]
        dense_rows = self._rows[query_terms]
        sparse_terms = query_terms[dense_rows < 0]
        postings = concat_ranges(self._starts[sparse_terms], self._sizes[sparse_terms])
        sparse_scores = np.bincount(
            self._texts[postings], self._weights[postings], self.n_texts
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(
            axis=0, dtype=np.float64
        )
