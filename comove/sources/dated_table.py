"""Date-partitioned tables, where the cost of a batch depends on the months it affects, not on the full history.

A large month gets its own partition. Small months share one, since restating the history would otherwise
produce hundreds of small files. Each partition directory is named after its date range::

    v000001-full-3fa1c2d4/span=2026-06-01_2026-06-30/
    v000001-full-3fa1c2d4/span=1978-01-01_1990-12-31/
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comove.sources.table import Table, Version
from comove.workspace import Folder

FOLDER_ROWS = 250_000

_MAX_PUSHED_RANGES = 32
_ANY_DATE = "any"


class DateSpan(NamedTuple):
    """An inclusive date range, in days since the Unix epoch, and its row count."""

    first: int
    last: int
    n_rows: int = 0


class DatedTable(Table):
    """A table partitioned on ``dated_by``, by month or, with ``by_day``, by day. Each key must have a single date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        dated_by: str = "ts",
        by_day: bool = False,
    ):
        super().__init__(spark, path, schema, key)
        self.dated_by = dated_by
        self.by_day = by_day
        self._periods: list[DateSpan] | None = None
        self._comes_in_ranges = False

    def around(self, rows: DataFrame) -> DatedTable:
        """Return a view restricted to the periods in ``rows``. Its reads prune other partitions and row groups."""
        return self._narrowed_to(self._periods_of(rows))

    def upsert_ranges(self, rows: DataFrame) -> DataFrame:
        """Upsert rows already range-partitioned by date. Each task writes few partitions, so no shuffle is needed."""
        self._comes_in_ranges = True
        try:
            return self.upsert(rows)
        finally:
            self._comes_in_ranges = False

    def _narrowed_to(self, periods: list[DateSpan] | None) -> DatedTable:
        view = copy.copy(self)
        view._periods, view._last_read, view._comes_in_ranges = periods, None, False
        return view

    def _periods_of(self, rows: DataFrame) -> list[DateSpan]:
        """Count rows per period. The result has at most one row per calendar period, so it is safe to collect."""
        day = F.to_date(self.dated_by)
        first, last = (
            (day, day) if self.by_day else (F.trunc(day, "month"), F.last_day(day))
        )
        periods = rows.where(day.isNotNull()).groupBy(
            F.unix_date(first), F.unix_date(last)
        )
        return sorted(DateSpan(*row) for row in periods.count().collect())

    def _fold(self) -> None:
        Table._fold(self._narrowed_to(None))

    def _is_empty(self, version: Version) -> bool:
        return not _list_span_partitions(self._folder.child(version.name))

    def _read_files(self, path: str) -> DataFrame:
        partitions = _list_span_partitions(Folder(self.spark, path))
        selected_partitions = [
            name
            for name in partitions
            if self._periods is None or _overlaps(name, self._periods)
        ]
        if not selected_partitions:
            return self._no_rows()
        rows = self.spark.read.schema(self.schema).parquet(
            *(f"{path}/{name}" for name in selected_partitions)
        )
        return (
            rows if self._periods is None else rows.where(self._within(self._periods))
        )

    def _write_files(self, rows: DataFrame, path: str) -> None:
        periods = self._periods_of(rows) if self._periods is None else self._periods
        span = F.expr(
            _span_partition_sql(
                f"unix_date(to_date({self.dated_by}))", _plan_partitions(periods)
            )
        )
        with_span = rows.withColumn("span", span)
        with_span = (
            with_span if self._comes_in_ranges else with_span.hint("rebalance", "span")
        )
        with_span.sortWithinPartitions(
            "span", self.dated_by, *self.key
        ).write.partitionBy("span").parquet(path)

    def _within(self, periods: list[DateSpan]) -> Column:
        """Build a few range predicates on the raw column for Parquet pushdown, plus an exact filter if needed."""
        column = self.dated_by
        dtype = self.schema[self.dated_by].dataType.simpleString()
        gaps = [
            (prev.last + 1, curr.first)
            for prev, curr in pairwise(periods)
            if prev.last + 1 < curr.first
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PUSHED_RANGES - 1]
        )
        boundary_days = [
            periods[0].first,
            *(day for gap in widest_gaps for day in gap),
            periods[-1].last + 1,
        ]
        bounds = [
            f"CAST(date_from_unix_date({day}) AS {dtype})" for day in boundary_days
        ]
        ranges = " OR ".join(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in list(pairwise(bounds))[::2]
        )
        if len(widest_gaps) == len(gaps):
            return F.expr(ranges)
        period_start = (
            f"to_date({column})" if self.by_day else f"trunc({column}, 'month')"
        )
        return F.expr(
            f"({ranges}) AND unix_date({period_start}) IN ({', '.join(str(span.first) for span in periods)})"
        )


def _list_span_partitions(version_dir: Folder) -> list[str]:
    return [name for name in version_dir.names() if name.startswith("span=")]


def _overlaps(partition_name: str, periods: list[DateSpan]) -> bool:
    date_range = partition_name.removeprefix("span=")
    if date_range == _ANY_DATE:
        return bool(periods)
    first, last = np.array(date_range.split("_"), "datetime64[D]").astype(int).tolist()
    return any(period.first <= last and first <= period.last for period in periods)


def _plan_partitions(periods: list[DateSpan]) -> list[DateSpan]:
    """Pack periods newest first, closing a partition at ``FOLDER_ROWS`` or the row total of all newer partitions.

    This keeps recent months, which most batches affect, in separate partitions even in a small table.
    """
    partitions, n_newer_rows = [], 0
    for period in reversed(periods):
        if partitions and partitions[-1].n_rows < min(FOLDER_ROWS, n_newer_rows):
            partitions[-1] = DateSpan(
                period.first, partitions[-1].last, partitions[-1].n_rows + period.n_rows
            )
        else:
            n_newer_rows += partitions[-1].n_rows if partitions else 0
            partitions.append(period)
    return partitions[::-1]


def _span_partition_sql(day_expr: str, spans: list[DateSpan]) -> str:
    """Build SQL to find a day's partition by binary search. Unmatched rows go to a catch-all that every read scans."""
    if len(spans) > 1:
        earlier = spans[: len(spans) // 2]
        later = spans[len(spans) // 2 :]
        return f"if({day_expr} < {later[0].first}, {_span_partition_sql(day_expr, earlier)}, {_span_partition_sql(day_expr, later)})"
    if not spans:
        return f"'{_ANY_DATE}'"
    first, last, _ = spans[0]
    partition_value = f"{np.datetime64(first, 'D')}_{np.datetime64(last, 'D')}"
    return (
        f"if({day_expr} BETWEEN {first} AND {last}, '{partition_value}', '{_ANY_DATE}')"
    )
