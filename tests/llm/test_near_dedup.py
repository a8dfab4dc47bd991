from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from comove.errors import SetupError
from comove.llm import near_dedup
from comove.llm.minhash import (
    BATCH_HASHES,
    ShingleSets,
    SimilarityConfig,
    posterior_tail_probabilities,
    filter_candidate_pairs,
)
from comove.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def build_shingles(text):
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(rows):
    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    )


def numbered(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_posterior_matches_numerical_integration():
    grid = np.linspace(0, 1, 400_001)
    for n_matches in (10, 24, 32):
        likelihood = grid**n_matches * (1 - grid) ** (32 - n_matches)
        expected = likelihood[grid >= 0.75].sum() / likelihood.sum()
        assert posterior_tail_probabilities(32, 0.75)[n_matches] == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize(
    ("similarity", "batches", "passing"),
    [(0.75, 8, 1.0), (0.45, 8, 0.0), (0.05, 1, 0.0)],
)
def test_pruning_keeps_near_duplicates_and_drops_dissimilar_pairs_early(
    similarity, batches, passing
):
    mismatches = (
        np.random.default_rng(0).random((batches, 5000, BATCH_HASHES)) > similarity
    )
    signatures = np.concatenate(
        [mismatches, np.zeros((batches, 1, BATCH_HASHES))], axis=1
    ).astype(np.uint8)
    remaining_pairs = filter_candidate_pairs(
        signatures,
        np.arange(5000),
        np.full(5000, 5000),
        SimilarityConfig().matches_needed()[:batches],
    )
    assert len(remaining_pairs) == 5000 * passing


def test_minhash_match_counts_have_binomial_mean_and_variance():
    texts = [
        numbered(f"p{pair}w", shift, shift + 74)
        for pair in range(600)
        for shift in (0, 10)
    ]
    signatures = ShingleSets(pa.array(texts), 5).minima(256)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(256 * 0.75, abs=1)
    assert match_counts.var() == pytest.approx(256 * 0.75 * 0.25, rel=0.2)


def test_invalid_config_raises_setup_error():
    for kwargs in ({"percent": 0}, {"miss_probability": 1}, {"bands": 99}):
        with pytest.raises(SetupError):
            SimilarityConfig(**kwargs)


def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    base_text = generate_text(1, 120)
    shared_prefix = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO words",
        "NAÏVE",
        "naïve",
        *(numbered("edge", shift, shift + 74) for shift in (0, 10)),
        *(numbered("under", shift, shift + 73) for shift in (0, 10)),
        *(numbered("chain", shift, shift + 74) for shift in range(0, 120, 8)),
        *(apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(120)),
        *[apply_random_edits(base_text, 999, 6)] * 20,
        *(
            f"{shared_prefix} {generate_text(100 + seed // 2, 12)} own{seed}"
            for seed in range(80)
        ),
        *(generate_text(seed, 40) for seed in range(300, 330)),
    ]
    rows = list(
        zip(
            (np.random.default_rng(0).permutation(len(texts)) - 50).tolist(),
            texts,
            strict=True,
        )
    )
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force_near_dedup(rows)


def test_second_pass_links_pairs_masked_by_a_non_duplicate_in_every_bucket(spark):
    shared_prefix = generate_text(3, 4000)
    rows = [
        (0, shared_prefix),
        *(
            (doc_id, f"{shared_prefix} {generate_text(10 + (doc_id + 1) // 2, 45)}")
            for doc_id in range(1, 21)
        ),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(percent=99, bands=2, band_hashes=1)
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (0, 0),
        *((n, n - 1 + n % 2) for n in range(1, 21)),
    ]


def test_handles_long_texts_and_null_or_duplicate_ids(spark):
    long_text = generate_text(4, 200_000)
    short_text = generate_text(5, 50)
    other_text = generate_text(6, 50)
    same_prefix_text = f"{long_text[:600_000]} {generate_text(7, 100_000)}"
    expected = [
        (1, long_text),
        (3, same_prefix_text),
        (4, short_text),
        (4, short_text),
        (4, other_text),
        (None, short_text),
        (7, None),
        (8, None),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (2, apply_random_edits(long_text, 0, 500)),
            (5, short_text),
            (6, other_text),
            (6, other_text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df)) == (
        docs.columns,
        collect_sorted_rows(documents(spark, expected)),
    )
