from pyspark.sql import functions as F

from comove.llm import corpus
from comove.llm.corpus import number_duplicates, anti_join
from tests.support import frame, collect_sorted_rows

SCHEMA = "doc_id bigint, text string"


def test_hot_key_duplicates_are_numbered_consecutively_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "COPIES_PER_BLOCK", 10)
    counts = {
        (None, "hot"): 205,
        (1, "one block"): 10,
        (2, "a block and a row"): 11,
        (3, None): 1,
    }
    df = frame(
        spark, SCHEMA, [row for row, count in counts.items() for _ in range(count)]
    ).repartition(3)
    actual = collect_sorted_rows(
        number_duplicates(df).withColumn("task", F.spark_partition_id())
    )
    expected = [
        (*row, row_number)
        for row, count in counts.items()
        for row_number in range(1, count + 1)
    ]
    assert [row[:3] for row in actual] == expected
    assert (
        len({partition_id for _, text, _, partition_id in actual if text == "hot"}) > 3
    )


def test_anti_join_is_exact_with_undersized_bitmap_filter(spark, monkeypatch):
    monkeypatch.setattr(corpus, "SIEVE_BITS", 128)
    rows = [(doc_id, "x") for doc_id in (None, *range(-300, 300))]
    excluded_rows = rows[::7]
    result_df = anti_join(
        frame(spark, SCHEMA, rows), frame(spark, SCHEMA, excluded_rows)
    )
    assert collect_sorted_rows(result_df) == [
        row for row in rows if row not in excluded_rows
    ]
