import re
from collections import Counter

import numpy as np
import pytest

from comove.llm import quantile_sketch
from comove.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import frame, collect_sorted_rows


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_asterisks(seed):
    return generate_text(seed, 60).replace(" ", "* ")


def test_quality_counts_match_reference_implementation(spark):
    repeated_span_template = f"{generate_text(1, 15)} {{}} {generate_text(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \n\na\r\n#*$%&|<>@",
        *(generate_text(2, n_words) for n_words in (19, 20)),
        *(
            repeated_span_template.format(generate_text(3, n_words))
            for n_words in (69, 70)
        ),
        *("go " * n_words for n_words in (8, 9)),
        generate_text(4, 300, vocabulary=2),
        generate_text(5, 250_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, texts[-2])]
    quality_df = evaluate_quality(documents(spark, rows))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert Counter(collect_sorted_rows(quality_df, *columns)) == Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_outlier_thresholds_depend_on_language_and_source(spark):
    clean_rows = [
        *((doc_id, generate_text(doc_id, 60), "en", "news") for doc_id in range(200)),
        *(
            (doc_id, generate_text_with_asterisks(doc_id), "en", None)
            for doc_id in range(200, 255)
        ),
        *(
            (doc_id, generate_text_with_asterisks(doc_id), "xx", f"tiny{doc_id}")
            for doc_id in range(300, 355)
        ),
        (None, generate_text(1, 60), None, None),
        (0, generate_text(0, 60), "en", "news"),
        (900, generate_text(900, 60), "en", "news"),
    ]
    outliers_by_signal = {
        "symbols_per_word": (900, generate_text_with_asterisks(1), "en", "news"),
        "capital_share": (901, generate_text(2, 60).upper(), "en", None),
        "word_length": (None, generate_text(3, 600).replace(" ", ""), "en", "tiny"),
        "letter_share": (903, " ".join(map(str, range(10_000, 10_060))), "en", "news"),
        "repeated_line_share": (
            904,
            "\nclick\n".join(split_words(generate_text(4, 40))),
            "en",
            "news",
        ),
        "stutter_share": (
            906,
            " ".join(f"{word} {word}" for word in split_words(generate_text(5, 30))),
            "en",
            "news",
        ),
    }
    docs = documents(
        spark, [*clean_rows, *outliers_by_signal.values(), (905, None, "en", "news")]
    )
    rejected = {
        row.doc_id: row.outliers
        for row in evaluate_quality(docs).where("NOT kept").collect()
    }
    assert rejected == {
        905: [],
        **{row[0]: [signal] for signal, row in outliers_by_signal.items()},
    }
    filtered_df = drop_low_quality(docs)
    assert (filtered_df.columns, collect_sorted_rows(filtered_df)) == (
        docs.columns,
        collect_sorted_rows(documents(spark, clean_rows)),
    )


def test_rejects_mild_corruption_but_tolerates_occasional_symbols(spark):
    def generate_corrupted_text(seed, interval, transform):
        """Generate text with a synthetic corruption applied to one in every ``interval`` words."""
        return " ".join(
            word if i % interval else transform(word)
            for i, word in enumerate(split_words(generate_text(seed, 300)))
        )

    clean_texts = [
        *(generate_text(seed, 300) for seed in range(80)),
        generate_text(80, 25) + " &",
        generate_text(81, 20_000).replace(" ", " & ", 30),
    ]
    outliers_by_signal = {
        "symbols_per_word": generate_corrupted_text(82, 12, lambda word: f"{word}#"),
        "capital_share": generate_corrupted_text(83, 5, str.upper),
        "stutter_share": generate_corrupted_text(84, 6, lambda word: f"{word} {word}"),
    }
    rejected = (
        evaluate_quality(
            documents(spark, enumerate([*outliers_by_signal.values(), *clean_texts]))
        )
        .where("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.outliers for row in rejected} == {
        doc_id: [signal] for doc_id, signal in enumerate(outliers_by_signal)
    }


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 4, 900), np.zeros(101))
    df = frame(
        spark,
        "whole int, part int, x double",
        [(0, i % 7, x) for i, x in enumerate([*values, None])],
    )
    merged_sketch = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["whole", "part"], "x"), ["whole"]
    )
    assert collect_sorted_rows(merged_sketch) == collect_sorted_rows(
        quantile_sketch.build_sketch(df, ["whole"], "x")
    )
    probabilities = {"zero": 0.05, "lower": 0.25, "median": 0.5, "greatest": 1.0}
    (estimated,) = collect_sorted_rows(
        quantile_sketch.estimate_quantiles(merged_sketch, ["whole"], probabilities),
        *probabilities,
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimated == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)
