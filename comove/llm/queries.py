"""Run each operator with its standard settings on a directory of ``documents`` and ``pages`` Parquet tables.

The results are reports: large outputs are reduced to digests, and files go to a new directory in the shared workspace.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import collapse_whitespace
from comove.llm.exact_dedup import find_exact_duplicates
from comove.llm.licenses import scan_licenses
from comove.llm.near_dedup import find_near_duplicates
from comove.llm.packing import pack_by_retrieval
from comove.llm.quality import evaluate_quality
from comove.llm.style_tree import extract_main_text
from comove.llm.substring_dedup import cut_repeated_spans
from comove.llm.token_ids import get_vocabulary_path
from comove.llm.token_store import read_token_store, write_token_store
from comove.llm.unigram import encode_pieces
from comove.llm.warc import read_archive, write_archive
from comove.workspace import make_work_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB equivalent of the named query, or ``None`` if it cannot be expressed in SQL."""
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    return extract_main_text(read_pages(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), get_vocabulary_path(PIECE_MODEL), verify=True
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    outliers = F.array_join("outliers", ",").alias("outliers")
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", outliers
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document duplicates from earlier ones, and a digest of the remaining words."""
    deduplicated = cut_repeated_spans(read_documents(spark, data_dir))
    normalized = deduplicated.select(
        "doc_id", "n_removed", F.trim(collapse_whitespace(F.col("text"))).alias("words")
    )
    n_spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" ")))
    n_words = F.col("n_removed") + F.when(F.col("words") == "", 0).otherwise(
        n_spaces + 1
    )
    return normalized.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        F.sha2("words", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_documents(read_documents(spark, data_dir)).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = pack_by_retrieval(docs, get_vocabulary_path(PACKING_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family mention positions, declared licenses and best match score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    name_matches = F.filter("matches", lambda match: match["is_name"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches["label"]).alias("base_labels"),
        format_labels(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return a summary of each record."""
    path = make_work_path(spark, "web-archive")
    write_archive(read_pages(spark, data_dir), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and return a summary of each document."""
    path = make_work_path(spark, "token-store")
    write_token_store(
        read_documents(spark, data_dir), path, get_vocabulary_path(STORE_TOKENIZER)
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


REPORTS = (
    page_texts,
    sentence_pieces,
    near_duplicates,
    exact_duplicates,
    quality_verdicts,
    repeated_passages,
    packed_pieces,
    license_labels,
    archived_pages,
    stored_tokens,
)
