"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the expensive stages. Each stage's output is written as Parquet and
read back by the next, so executor loss only triggers recomputation within the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.exact_dedup import drop_exact_duplicates
from comove.llm.near_dedup import drop_near_duplicates
from comove.llm.quality import drop_low_quality
from comove.llm.queries import pack_documents, read_documents
from comove.llm.substring_dedup import drop_repeated_spans
from comove.workspace import released_stashes, make_work_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest ID per group. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document and recompute ``n_chars``. No rows are dropped."""
    return drop_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences: one row per piece, with its token IDs. Empty text yields only EOS."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    work_dir = make_work_path(spark, "corpus")
    for name, stage in STAGES:
        with released_stashes():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
