"""Helpers for building small test corpora. All texts, sites and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row version count start end hash content group shard site noise spans kept ids n_words n_removed payload "
    "component anchor digest original _slot _word _bits a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "naïve\u00a0café ÉTÉ \u2003 漢字\u3000 🙂 e\u0301 \u0085 x\x1c y",
    "nul\x00inside ▁marker <|endoftext|> it's 3.14,  isn't it?!\r\n\r\n",
    "x" * 300 + " " + "x" * 299 + "y",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words of about five letters, twelve per line."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    words = [
        "".join("aeionrstld"[int(digit)] for digit in str(10_000 + 7 * word_id))
        for word_id in word_ids
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = split_words(text)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang, source])`` rows and add conflicting columns."""
    full_rows = [(*row, "en", "web")[:4] for row in rows]
    return add_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return add_conflicting_columns(frame(spark, PAGES_SCHEMA, rows).repartition(3))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
