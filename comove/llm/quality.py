"""Quality filtering with adaptive thresholds per language and source.

Text that is low quality in a news feed can be normal in a code forum, so no signal has a fixed threshold. Each gets a
quantile sketch per language and source, and a document is rejected when it falls outside its group's interquartile
range (IQR) fences. Unlike a percentile cutoff, these fences reject nothing from a clean source.

For low-variance groups, the IQR has a floor that also comes from the sketches: the IQR of the language, or the IQR
expected from sampling noise for a count over that many words or lines.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm import quantile_sketch
from comove.llm.batches import Columns, map_slices
from comove.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    join_lookup,
    row_struct,
    anti_join,
)
from comove.llm.ragged import parent_indices, find_run_offsets, segment_sums
from comove.llm.words import WHITESPACE, RollingHash, Words, byte_flags
from comove.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# The IQR of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Code points are counted by their lead byte. Every non-ASCII code point counts as a letter.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(value for value in range(0x80) if value not in WHITESPACE)
    + _UTF8_LEAD_BYTES,
    "n_symbols": SYMBOLS,
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


@dataclass(frozen=True)
class Signal:
    """A quality metric defined as the ratio of two counts.

    ``max_floor`` caps the IQR floor so that short texts and mixed languages do not widen the fences too far.
    """

    name: str
    count: str
    per: str
    max_floor: float
    rejects_low: bool = False
    rejects_high: bool = True
    unit: str = "n_words"

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, rejects_low=True),
    Signal("symbols_per_word", "n_symbols", "n_words", 0.04),
    Signal(
        "letter_share",
        "n_letters",
        "word_chars",
        0.1,
        rejects_low=True,
        rejects_high=False,
    ),
    Signal("capital_share", "n_capitals", "word_chars", 0.12),
    Signal("repeated_line_share", "n_dup_lines", "n_lines", 0.15, unit="n_lines"),
    Signal("stutter_share", "n_stutters", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for outlier detection. The fences are ``reach`` IQRs beyond the lower and upper quartiles.

    A group with fewer than ``min_group`` documents falls back to the quartiles of its language, then of the corpus.
    """

    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the key, ``lang``, ``source``, counts, ``base_failed``, ``outliers`` and ``kept`` for each input row.

    A text fails the base rules if it has under 20 words (including null and empty texts), or if over 30 percent of
    its words are in repeated 8-grams. Thresholds are computed from the remaining texts. ``outliers`` lists the
    signals strictly outside their fences. A null language or source is treated as a regular group.
    Duplicate rows and rows with a null id are each counted and evaluated.
    """
    schema = f"doc_id bigint, version bigint, lang string, source string, {' bigint, '.join(COUNT_COLUMNS)} bigint"
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    doc_stats = materialize(
        map_slices(_select_texts_with_groups(docs), _count, schema), "quality-counts"
    ).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
            "group": _scope("lang", "source"),
        }
    )
    quartiles = materialize(
        compute_group_quartiles(doc_stats.where(~F.col("base_failed")), rules),
        "quality-quartiles",
    )
    with_quartiles = join_lookup(
        doc_stats,
        quartiles,
        "group",
        DOC_KEY,
        F.octet_length("group") + 192 * F.size("own"),
    )

    failed_signals = (
        F.when(_is_outlier(signal, rules.reach), signal.name)
        for signal in rules.signals
    )
    outliers = F.array_compact(F.array(*failed_signals))
    is_kept = ~F.col("base_failed") & (F.size("outliers") == 0)
    results = with_quartiles.select(
        *DOC_KEY,
        "lang",
        "source",
        *COUNT_COLUMNS,
        "base_failed",
        outliers.alias("outliers"),
    )
    return results.withColumn("kept", is_kept)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, with all columns unchanged."""
    rejected = (
        evaluate_quality(docs, rules)
        .where(~F.col("kept"))
        .select(*DOC_KEY, "lang", "source")
    )
    return anti_join(
        _select_texts_with_groups(docs, row_struct()),
        materialize(rejected, "low-quality"),
    ).select("row.*")


def compute_group_quartiles(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Return maps from each signal and unit to its three quartiles, per language and source ``group``.

    ``own`` holds the quartiles used to evaluate the group. ``wider`` holds its language's, falling back to the corpus.
    """
    metrics = {signal.name: signal.value() for signal in rules.signals}
    metrics |= {
        signal.unit: F.col(signal.unit).cast("double") for signal in rules.signals
    }
    metric_map = F.create_map(
        *(expr for name, value in metrics.items() for expr in (F.lit(name), value))
    )
    samples = doc_stats.select(
        "lang", "source", F.explode(metric_map).alias("signal", "value")
    )
    sketches = materialize(
        quantile_sketch.build_sketch(samples, ["lang", "source", "signal"], "value"),
        "quality-sketches",
    )

    group_key = _scope("lang", "source")
    language_key = _scope("lang")
    corpus_key = F.lit("[]")
    scoped_sketches = sketches.withColumn(
        "scope", F.explode(F.array(group_key, language_key, corpus_key))
    )
    merged = quantile_sketch.merge(scoped_sketches, ["scope", "signal"])
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "median": 0.5, "upper": 0.75}
    )
    entries = F.collect_list(F.struct("signal", F.struct("lower", "median", "upper")))
    quartiles_by_scope = quartiles.groupBy("scope").agg(F.map_from_entries(entries))

    n_docs = F.sum("count") / len(metrics)
    group_counts = sketches.groupBy(
        group_key.alias("group"), language_key.alias("language")
    ).agg(n_docs.alias("n_group"))
    language_counts = group_counts.groupBy("language").agg(
        F.sum("n_group").alias("n_language")
    )
    fallback_scope = F.when(
        F.col("n_language") >= rules.min_group, F.col("language")
    ).otherwise(corpus_key)
    effective_scope = F.when(
        F.col("n_group") >= rules.min_group, F.col("group")
    ).otherwise(fallback_scope)
    scoped_groups = group_counts.join(language_counts, "language").select(
        "group", effective_scope.alias("own_scope"), fallback_scope.alias("wider_scope")
    )
    for name in ("own", "wider"):
        scoped_groups = scoped_groups.join(
            quartiles_by_scope.toDF(f"{name}_scope", name), f"{name}_scope"
        )
    return scoped_groups.select("group", "own", "wider")


def _select_texts_with_groups(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return select_keyed_texts(
        docs,
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source")),
        *extra_cols,
    )


def _scope(*columns: str) -> Column:
    """Build a null-safe join key that also distinguishes scopes with different numbers of columns."""
    return F.to_json(F.array(*columns))


def _is_outlier(signal: Signal, iqr_multiplier: float) -> Column:
    quartiles = F.col("own")[signal.name]
    fallback_quartiles = F.col("wider")[signal.name]
    value = signal.value()
    # Long texts get the tolerance of a median-length one. The + 1 keeps it positive for groups with no occurrences.
    sample_size = F.least(F.col(signal.unit), F.col("own")[signal.unit]["median"])
    sampling_iqr = _NORMAL_IQR * F.try_divide(
        F.sqrt(quartiles["upper"] * sample_size + 1), sample_size
    )
    iqr_floor = F.least(
        F.greatest(
            fallback_quartiles["upper"] - fallback_quartiles["lower"], sampling_iqr
        ),
        F.lit(signal.max_floor),
    )
    margin = iqr_multiplier * F.greatest(
        quartiles["upper"] - quartiles["lower"], iqr_floor
    )
    is_low = value < quartiles["lower"] - margin
    is_high = value > quartiles["upper"] + margin
    return (is_low & signal.rejects_low) | (is_high & signal.rejects_high)


def _count(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    rolling_hash, (bigram_starts, bigram_offsets) = RollingHash(words), words.windows(2)
    lines_by_doc = [
        [line for line in words.data[start:end].split(b"\n") if line.strip(WHITESPACE)]
        for start, end in pairwise(words.text_offsets)
    ]
    return {
        **{
            name: segment_sums(byte_flags(words.data, byte_class), words.text_offsets)
            for name, byte_class in _COUNTED_BYTES.items()
        },
        "n_words": words.counts,
        "n_lines": [len(doc_lines) for doc_lines in lines_by_doc],
        "n_dup_lines": [
            len(doc_lines) - len(set(doc_lines)) for doc_lines in lines_by_doc
        ],
        "n_repeat_words": segment_sums(
            _in_repeated_window(words, rolling_hash), words.offsets
        ),
        "n_stutters": segment_sums(
            rolling_hash.of(bigram_starts, 1) == rolling_hash.of(bigram_starts + 1, 1),
            bigram_offsets,
        ),
    }


def _in_repeated_window(words: Words, rolling_hash: RollingHash) -> np.ndarray:
    window_starts, offsets = words.windows(REPEAT_WINDOW)
    doc_window_hashes = rolling_hash.of(window_starts, REPEAT_WINDOW) + parent_indices(
        offsets
    ).astype(np.uint64)
    order = np.argsort(doc_window_hashes)
    run_lengths = np.diff(find_run_offsets(doc_window_hashes[order]))
    repeated_starts = window_starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    is_covered = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return is_covered
