"""Indicator vintages: every published value of each observation, with its validity interval (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.functions.calendar import clock_literal
from comove.operators.downloads import find_value_changes
from comove.operators.windows import ordered_window
from comove.sources import schemas
from comove.sources.dated_table import DatedTable
from comove.sources.landing import LandingZone, filter_by_names
from comove.streaming.batches import for_each_batch, replay
from comove.workspace import released_stashes, materialize, make_work_path

_OBSERVATION_KEY = ["series_id", "ts"]
_VERSIONS_SCHEMA = (
    "series_id string, ts date, version_no int, value double, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean"
)


def build_versions(indicators: DataFrame) -> DataFrame:
    """Return one version per run of consecutive downloads with the same value.

    ``valid_to`` is exclusive, and null for the current version.
    """
    observation_window = ordered_window(_OBSERVATION_KEY, "fetched_at")
    replaced_at = F.lead("fetched_at").over(observation_window)
    return find_value_changes(indicators, _OBSERVATION_KEY, "value").select(
        *_OBSERVATION_KEY,
        F.row_number().over(observation_window).alias("version_no"),
        "value",
        F.col("fetched_at").alias("valid_from"),
        replaced_at.alias("valid_to"),
        replaced_at.isNull().alias("is_current"),
    )


class VintageStore:
    """Stores the version history along with every distinct download.

    Downloads with an unchanged value are needed too: when a late-arriving download with a different value falls
    between two of them, the second one starts a new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.downloads = DatedTable(
            spark,
            f"{path}/downloads",
            schemas.INDICATORS_SCHEMA,
            key=[*_OBSERVATION_KEY, "fetched_at"],
        )
        self.versions = DatedTable(
            spark,
            f"{path}/versions",
            _VERSIONS_SCHEMA,
            key=[*_OBSERVATION_KEY, "version_no"],
        )

    @released_stashes()
    def merge(self, batch: DataFrame) -> None:
        """Recompute the versions of the observations in ``batch``, reading only the affected months.

        An upsert is sufficient, because an additional download never removes a version number.
        """
        incoming = materialize(batch.distinct(), "incoming-downloads")
        affected_keys = incoming.select(*_OBSERVATION_KEY).distinct()
        downloads = self.downloads.around(incoming)
        existing = downloads.read_all_written().join(
            affected_keys, _OBSERVATION_KEY, "left_semi"
        )
        inserted = downloads.upsert(incoming.join(existing, downloads.key, "left_anti"))
        self.versions.around(affected_keys).upsert_changed(
            build_versions(existing.unionByName(inserted)), within=affected_keys
        )

    def follow(
        self, indicators: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Merge a stream of downloads in micro-batches, resuming from the last checkpoint."""
        return for_each_batch(indicators, self.merge, self.path, trigger_interval)

    def as_of(
        self, timestamp: datetime | str, series_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the version of each observation that was valid at ``timestamp``, optionally filtered by series."""
        as_of_time = clock_literal(timestamp)
        is_valid = (F.col("valid_from") <= as_of_time) & (
            F.col("is_current") | (F.col("valid_to") > as_of_time)
        )
        return filter_by_names(self.versions.read(), "series_id", series_ids).where(
            is_valid
        )


@query
def indicator_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each observation with its validity interval, so any past refresh can be reproduced."""
    store = VintageStore(spark, make_work_path(spark, "vintages"))
    store.follow(
        replay(LandingZone(spark, data_dir), "indicators", batches=2)
    ).awaitTermination()
    return store.versions.read()
