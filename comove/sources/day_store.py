"""Storage for the latest record of each day, used to re-aggregate the months that a batch affects."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comove.functions.calendar import to_month
from comove.operators.downloads import MONTH, deduplicate_by_month, get_latest_records
from comove.operators.joins import prefilter_by_date_range
from comove.sources.dated_table import DatedTable


class DayStore(DatedTable):
    """One row per ``names`` and ``ts``. A correction can lower a month's high, so running aggregates are not enough.

    Rows are deduplicated by download time, not write order, so a batch is written without checking existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        names: Sequence[str],
    ):
        super().__init__(spark, path, schema, [*names, "ts"])
        self._names = list(names)

    def merge(self, downloads: DataFrame) -> DataFrame:
        """Upsert downloads and return all current daily rows for each affected ``names`` key and month.

        This is idempotent: merging a batch again changes no rows and returns the same months, so it is safe to
        retry after a failure between the merge and the monthly aggregation.
        """
        is_affected = F.bool_or("_is_touched").over(
            Window.partitionBy(MONTH, *self._names)
        )
        daily_rows = self._store(downloads).withColumn("_is_touched", is_affected)
        return daily_rows.where("_is_touched").select(*self.schema.names)

    def merge_months(
        self, downloads: DataFrame, aggregate_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        """Like :meth:`merge`, but aggregate each month within its existing partition, with no extra sort or shuffle.

        ``aggregate_fn`` takes the daily rows, the grouping keys, and an ``extra`` mapping of named aggregates.
        """
        monthly_rows = aggregate_fn(
            self._store(downloads),
            [*self._names, MONTH],
            extra={"_is_touched": F.bool_or("_is_touched")},
        )
        return monthly_rows.where("_is_touched").drop(MONTH, "_is_touched")

    def _store(self, downloads: DataFrame) -> DataFrame:
        """Write downloads as is, then deduplicate them with the existing rows in their date range in one shuffle."""
        affected_months = self.around(downloads)
        existing = affected_months.read_all_written()
        written = affected_months.upsert(downloads)
        existing_in_range = prefilter_by_date_range(
            existing, written, self._names, to_month("ts")
        ).withColumn("_is_touched", F.lit(False))
        combined = existing_in_range.unionByName(
            written.withColumn("_is_touched", F.lit(True))
        )
        return deduplicate_by_month(combined, self._names, flags=["_is_touched"])

    def read(self) -> DataFrame:
        return get_latest_records(self.read_all_written(), self.key)

    def _newest_rows(self, rows: DataFrame, n_versions: int) -> DataFrame:
        return get_latest_records(rows.drop("_version"), self.key)
