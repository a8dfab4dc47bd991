"""Tests for the price upsert, which merges each batch in one shuffle and writes only the changed days."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from comove.jobs.price_store import PriceStore
from comove.sources import schemas
from tests.support import frame, month, collect_sorted_rows


def test_merge_writes_once_per_batch_and_commits_only_changes(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    downloads = [(1, 5), (None, 7), (2, 6), (3, 4), (None, 7)]
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        for close, fetch_day in downloads:
            store.merge(
                frame(
                    spark,
                    schemas.PRICES_SCHEMA,
                    [("A", month(0), 1, 1, 1, close, 1, f"2024-01-0{fetch_day}")] * 2,
                )
            )
    assert (write_spy.call_count, len(store.table.versions())) == (5, 3)
    assert collect_sorted_rows(
        store.read(), "close", "fetched_at", "first_fetched_at"
    ) == [(None, "2024-01-07 00:00:00", "2024-01-04 00:00:00")]
