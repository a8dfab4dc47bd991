"""The raw price and indicator feeds, defined with a common interface so that one loader handles both."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from comove.sources import schemas
from comove.sources.dated_table import DatedTable
from comove.sources.indicator_responses import (
    accepted_observations,
    parse_indicator_responses,
)
from comove.sources.price_files import accepted_prices, parse_price_files
from comove.sources.rejects import build_quarantine_rows


@dataclass(frozen=True)
class Feed:
    """A raw feed. ``parse`` splits downloads into records; ``accepted`` keeps one valid, typed row per key and day."""

    name: str
    landed_as: str
    key: str
    download_id: str
    typed_schema: str
    parse: Callable[[DataFrame], DataFrame]
    accepted: Callable[[DataFrame], DataFrame]

    def rejected(self, parsed: DataFrame) -> DataFrame:
        return build_quarantine_rows(parsed, self.name, self.download_id)

    def typed_table(self, spark: SparkSession, path: str) -> DatedTable:
        return DatedTable(spark, path, self.typed_schema, key=[self.key, "ts"])


PRICE_FEED = Feed(
    name="prices",
    landed_as="price_files",
    key="symbol",
    download_id="file_id",
    typed_schema=f"{schemas.PRICES_SCHEMA}, file_id bigint",
    parse=parse_price_files,
    accepted=accepted_prices,
)

INDICATOR_FEED = Feed(
    name="indicators",
    landed_as="indicator_responses",
    key="series_id",
    download_id="response_id",
    typed_schema=f"{schemas.INDICATORS_SCHEMA}, response_id bigint",
    parse=parse_indicator_responses,
    accepted=accepted_observations,
)

FEEDS = (PRICE_FEED, INDICATOR_FEED)
