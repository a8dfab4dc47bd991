"""Document keys, and helpers for joining small results back to their texts without shuffling the whole corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.operators.joins import HotKeys, salted_join
from comove.operators.partitioning import shuffle_partitions

# IDs may not be unique, so intermediate rows are keyed by ID and ``version``, a hash of the text.
DOC_KEY = ["doc_id", "version"]

SIEVE_BITS = 1 << 26
MAX_BROADCAST_BYTES = 16 << 20
COPIES_PER_BLOCK = 1 << 16


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. Single spaces are skipped, which saves most of the work."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns``, dropping the rest to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return texts(docs, F.xxhash64(text_or_empty()).alias("version"), *extra_columns)


def row_struct() -> Column:
    """Pack all input columns into a struct, so that an operator can restore them with ``select("row.*")``."""
    return F.struct("*").alias("row")


class BitmapFilter:
    """A bitmap of the values of an integer column in ``rows``, modulo ``SIEVE_BITS``.

    Prefilters a join so that rows that cannot match are not shuffled. The broadcast has at most ``SIEVE_BITS / 64``
    rows of two integers, regardless of the data. A denser bitmap passes more false positives to the exact join,
    but there are no false negatives.
    """

    def __init__(self, rows: DataFrame, column: str):
        bit_index = F.pmod(F.coalesce(column, F.lit(0)), F.lit(SIEVE_BITS))
        self._word = F.shiftright(bit_index, 6)
        self._mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        self._bitmap = F.broadcast(
            rows.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._mask).alias("_bits")
            )
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value may be in the set."""
        return self._where(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`passed`: rows whose value is definitely not in the set."""
        return self._where(df, False)

    def _where(self, df: DataFrame, expected: bool) -> DataFrame:
        is_bit_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(self._mask) != 0
        return (
            df.join(self._bitmap, self._word == F.col("_word"), "left")
            .where(is_bit_set == expected)
            .drop("_word", "_bits")
        )


def anti_join(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join ``rows`` to ``exclusions`` on all of its columns, which must include ``doc_id``. The join is null-safe."""
    bitmap_filter = BitmapFilter(exclusions, "doc_id")
    join_conditions = [
        F.col(f"own.{name}").eqNullSafe(F.col(f"unwanted.{name}"))
        for name in exclusions.columns
    ]
    unmatched = (
        bitmap_filter.passed(rows)
        .alias("own")
        .join(exclusions.alias("unwanted"), join_conditions, "left_anti")
    )
    return bitmap_filter.stopped(rows).unionByName(unmatched)


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers identical rows from 1.

    A window would sort all duplicates of a row in one task. Instead, they are counted before the shuffle and
    regenerated in blocks, which are repartitioned across tasks for rows that have more than one block.
    """
    blocks = rows.groupBy(*rows.columns).count()
    blocks = blocks.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count", F.lit(COPIES_PER_BLOCK)))
    )
    is_hot = F.col("count") > COPIES_PER_BLOCK
    rebalanced = blocks.where(~is_hot).union(
        blocks.where(is_hot).repartition(shuffle_partitions(rows.sparkSession), "copy")
    )
    block_end = F.least(F.col("copy") + COPIES_PER_BLOCK - 1, "count")
    return rebalanced.withColumn("copy", F.explode(F.sequence("copy", block_end))).drop(
        "count"
    )


def join_group_counts(
    rows: DataFrame, groups: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Join rows to a subset of their groups, salting hot keys.

    ``groups`` has one row per integer ``key``, with the group size in ``count``.
    """
    hot_keys = HotKeys(groups, key, counted=True)
    return salted_join(
        BitmapFilter(groups, key).passed(rows),
        groups.drop("count"),
        hot_keys,
        spread_by,
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    row_bytes: Column,
) -> DataFrame:
    """Left join to a materialized table with one row per key, using a broadcast if it is small and salting otherwise."""
    if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")
    return salted_join(rows, table, HotKeys(rows, key), spread_by, how="left")
