"""End-to-end tests for the report queries and the corpus pipeline."""

import html
import re
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from comove.llm import queries
from comove.llm.__main__ import main
from comove.llm.token_ids import get_vocabulary_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
    unpack_token_ids,
)
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    collect_sorted_rows,
)


def write_tables(data_dir, rows=()):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, [(*row, "en", "web") for row in rows]),
        data_dir / "documents.parquet",
    )
    pq.write_table(make_arrow_table(PAGES_SCHEMA, []), data_dir / "pages.parquet")
    return str(data_dir)


def sample(sample_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


@pytest.mark.parametrize("report", [*queries.REPORTS, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, tmp_path, report):
    assert report(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "report", [queries.exact_duplicates, queries.repeated_passages]
)
def test_report_matches_equivalent_sql(spark, sample_dir, report):
    assert_same_rows(
        report(spark, sample_dir),
        run_sql(sample_dir, queries.get_equivalent_sql(report.__name__)),
    )


def test_near_duplicates_match_brute_force(spark, sample_dir):
    expected = brute_force_near_dedup(sample(sample_dir, "documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_page_texts_extracts_exact_article_text(spark, sample_dir):
    expected = []
    for page_id, url, page_html in sample(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )


def test_quality_rules_agree_with_held_out_labels(spark, sample_dir):
    kept_by_id = dict(
        collect_sorted_rows(
            queries.quality_verdicts(spark, sample_dir).where("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = sample(sample_dir, "labels", "doc_id", "quality")
    good, bad = (
        [
            kept_by_id[doc_id]
            for doc_id, label in labels
            if doc_id in kept_by_id and label == quality
        ]
        for quality in (1, 0)
    )
    assert sum(good) >= 0.995 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_cli_writes_license_match_summary(spark, tmp_path):
    text = "See the MIT License, or the Apache License, Version 2.0, or the MIT license. All rights reserved."
    main(
        [
            "license_labels",
            "--input",
            write_tables(tmp_path, [(1, text), (2, None)]),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (
            1,
            18,
            3,
            2,
            13,
            "apache,mit",
            "all-rights-reserved,apache,apache-2.0,mit",
            1.0,
        ),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_stored_tokens_match_tokenizer_output(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.STORE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(sample(sample_dir, "documents", "doc_id", "text")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in ids)
                ),
            )
        )
        start += len(ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_dir)) == expected


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_text(1, 200)
    unique_suffix = generate_text(2, 150)
    clean_texts = {
        1: original,
        7: generate_text(3, 100_000),
        None: generate_text(4, 80),
    }
    dropped_by_stage = {
        "quality_rules": {2: None, 3: "", 8: "spam " * 99},
        "exact_dedup": {4: original.replace("\n", " ")},
        "near_dedup": {5: apply_random_edits(original, 0, 2)},
    }
    texts = {**clean_texts, 6: f"{original[:600]}{unique_suffix}"} | {
        k: v for dropped in dropped_by_stage.values() for k, v in dropped.items()
    }
    docs_df = documents(spark, [*texts.items(), (1, original, None, None)])
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in dropped_by_stage.get(name, ())
        }
        assert (
            {row.doc_id for row in docs_df.collect()},
            docs_df.columns[: len(columns)],
        ) == (set(texts), columns)
    expected = clean_texts | {6: unique_suffix}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        k: (v, len(v)) for k, v in expected.items()
    }

    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.PACKING_TOKENIZER))
    decoded = dict.fromkeys(expected, "")
    for chunk in (
        corpus_pipeline.packing(spark, docs_df, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        decoded[chunk.doc_id] += tokenizer.decode(unpack_token_ids(chunk.ids))
    assert decoded == {
        doc_id: text + tokenizer.decode([1]) for doc_id, text in expected.items()
    }
