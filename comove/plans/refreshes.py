"""Point-in-time snapshots of the panel, and the changes between refreshes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.operators.changes import symmetric_difference
from comove.operators.downloads import (
    MONTH,
    split_into_versions,
    build_validity_intervals,
    deduplicate_by_month_as_of,
    build_month_versions,
)
from comove.operators.partitioning import repartition_by_size
from comove.operators.reshape import union_all
from comove.operators.selection import filter_since
from comove.operators.windows import ordered_window
from comove.plans.alignment import join_pairs
from comove.plans.bars import fill_bars_and_add_returns, roll_up
from comove.plans.indicators import build_monthly_levels
from comove.plans.panel import DEFAULT_PANEL_CONFIG, PanelConfig, derive_panel
from comove.sources.landing import LandingZone
from comove.sources.schemas import BARS_WEIGHT, OBSERVATIONS_WEIGHT, PANEL_MEASURES
from comove.workspace import cached

# Run timestamps become literals in the query plan, so a long run log is replayed in chunks of this size.
RUNS_PER_PASS = 64


def build_panels_as_of(
    pairs: DataFrame,
    indicators: DataFrame,
    prices: DataFrame,
    as_of_times: Sequence[datetime],
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
) -> DataFrame:
    """Build each pair's panel at every as-of time where its indicator or prices changed, in a single scan.

    ``as_of_times`` must be ascending. A panel is valid for the index range [``snapshot``, ``until``) of that list.
    Rows carry their validity interval and are replicated only to snapshots that change their month, symbol or pair.
    """
    observations = build_month_versions(
        filter_since(indicators, "ts", rules.start), "series_id", as_of_times
    )
    levels = build_monthly_levels(observations, ["series_id", "snapshot", "until"])
    daily_prices = build_month_versions(
        filter_since(prices, "ts", rules.start), "symbol", as_of_times
    )
    joined = _join_versions(
        pairs,
        levels,
        roll_up(daily_prices, ["symbol", "snapshot", "until"]),
        len(as_of_times),
        rules,
    )
    panels = derive_panel(
        split_into_versions(joined, ["pair_id"]), ["pair_id", "snapshot"], rules
    )
    return panels.select("pair_id", "snapshot", "until", "period", *PANEL_MEASURES)


@contextmanager
def whole_panels(
    landing: LandingZone,
    as_of_times: Sequence[datetime | None],
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
) -> Iterator[list[DataFrame]]:
    """Yield the full panel for each of a few ``as_of_times``, given in any order. ``None`` includes all downloads.

    The feeds are deduplicated, aggregated and joined once for all snapshots. The join is cached until the context exits.
    """
    requested_times = [as_of or datetime.max for as_of in as_of_times]
    snapshot_times = sorted(set(requested_times)) or [datetime.max]
    version_keys = [MONTH, "snapshot", "until"]
    indicators, prices = (
        filter_since(feed, "ts", rules.start)
        for feed in (landing.indicators(), landing.prices())
    )
    observations = deduplicate_by_month_as_of(
        indicators, "series_id", snapshot_times, OBSERVATIONS_WEIGHT
    )
    levels = build_monthly_levels(observations, ["series_id", *version_keys]).drop(
        MONTH
    )
    daily_prices = deduplicate_by_month_as_of(prices, "symbol", snapshot_times)
    monthly_bars = repartition_by_size(
        roll_up(daily_prices, ["symbol", *version_keys]).drop(MONTH),
        "symbol",
        weight=BARS_WEIGHT,
    )
    joined = _join_versions(
        landing.pairs(), levels, monthly_bars, len(snapshot_times), rules
    )

    with cached(
        joined.drop("series_id", "symbol", "level_from", "level_until")
    ) as cached_df:

        def build_panel_at(snapshot_index: int) -> DataFrame:
            snapshot_rows = cached_df.where(
                (F.col("snapshot") <= snapshot_index)
                & (F.col("until") > snapshot_index)
            )
            return derive_panel(snapshot_rows, rules=rules).select(
                "pair_id", "period", *PANEL_MEASURES
            )

        yield [build_panel_at(snapshot_times.index(as_of)) for as_of in requested_times]


def _join_versions(
    pairs: DataFrame,
    levels: DataFrame,
    monthly_bars: DataFrame,
    n_snapshots: int,
    rules: PanelConfig,
) -> DataFrame:
    """Gap-fill each snapshot's bars and add returns, then join them to the levels on overlapping validity intervals."""
    levels = levels.drop("n_values").withColumnsRenamed(
        {"snapshot": "level_from", "until": "level_until"}
    )
    histories = split_into_versions(monthly_bars, ["symbol"]).drop("until")
    with_returns = fill_bars_and_add_returns(
        histories, ["symbol", "snapshot"], fill=rules.fill
    ).drop("n_days")
    bars = build_validity_intervals(with_returns, ["symbol", "period"], n_snapshots)

    overlap = {
        "snapshot": F.greatest("snapshot", "level_from"),
        "until": F.least("until", "level_until"),
    }
    return join_pairs(
        pairs, levels, bars, where=[overlap["snapshot"] < overlap["until"]]
    ).withColumns(overlap)


def find_changes_since(
    pairs: DataFrame, indicators: DataFrame, prices: DataFrame, since: datetime
) -> DataFrame:
    """Return the panel rows removed and added by downloads after ``since``. A revised month produces one of each."""
    panels = build_panels_as_of(pairs, indicators, prices, [since, datetime.max])
    affected = panels.where(F.col("until") - F.col("snapshot") == 1).drop("until")
    changes = symmetric_difference(
        affected.withColumn("snapshot", F.col("snapshot") == 1), is_new="snapshot"
    )
    return changes.select("pair_id", "period", "change_type", *PANEL_MEASURES)


def replay_refreshes(
    pairs: DataFrame,
    indicators: DataFrame,
    prices: DataFrame,
    runs: DataFrame,
    runs_per_pass: int = RUNS_PER_PASS,
) -> DataFrame:
    """Return the panel size for each run and pair, with counts of rows added and changed since the previous run."""
    results, previous_time = [], datetime.min
    for chunk in _iter_run_chunks(runs, runs_per_pass):
        panels = build_panels_as_of(
            pairs, indicators, prices, [previous_time, *(run.run_at for run in chunk)]
        )
        run_id = F.get(
            F.lit([run.run_id for run in chunk]).cast("array<bigint>"),
            F.col("snapshot") - 1,
        )
        summary = _compare_snapshots(panels).where(F.col("snapshot") > 0)
        results.append(
            summary.withColumn("snapshot", run_id).withColumnRenamed(
                "snapshot", "run_id"
            )
        )
        previous_time = chunk[-1].run_at if chunk else previous_time
    return union_all(results)


def _iter_run_chunks(runs: DataFrame, chunk_size: int) -> Iterator[list[Row]]:
    """Yield the runs in chronological order, ``chunk_size`` at a time. An empty log yields one empty chunk."""
    ordered = runs.orderBy("run_at", "run_id").toLocalIterator()
    yield list(islice(ordered, chunk_size))
    while chunk := list(islice(ordered, chunk_size)):
        yield chunk


def _compare_snapshots(panels: DataFrame) -> DataFrame:
    # Downloads are append-only, so a month is never removed from the panel and lag() gives its previous version.
    measures = F.struct(*PANEL_MEASURES)
    compared = panels.select(
        "snapshot", "until", "pair_id", "period", measures.alias("new")
    ).withColumn(
        "old", F.lag("new").over(ordered_window(["pair_id", "period"], "snapshot"))
    )
    summary = compared.groupBy("snapshot", "until", "pair_id").agg(
        F.count("*").alias("n_rows"),
        F.max("period").alias("last_period"),
        F.count_if(F.isnull("old")).alias("rows_added"),
        F.count_if(F.col("old") != F.col("new")).alias("rows_changed"),
    )
    runs = summary.withColumn(
        "run", F.explode(F.sequence("snapshot", F.col("until") - 1))
    )
    is_version_start = F.col("run") == F.col("snapshot")
    counts = (
        F.when(is_version_start, F.col(name)).otherwise(0).alias(name)
        for name in ("rows_added", "rows_changed")
    )
    run_summary = runs.select(
        F.col("run").alias("snapshot"), "pair_id", "n_rows", "last_period", *counts
    )
    return run_summary.withColumn(
        "needs_publish", F.col("rows_added") + F.col("rows_changed") > 0
    )


@query
def panel_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows a refresh would now remove and add, ignoring differences below the rounding precision."""
    landing = LandingZone(spark, data_dir)
    return find_changes_since(
        landing.pairs(), landing.indicators(), landing.prices(), landing.last_refresh()
    )


@query
def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all past refreshes and flag, for each pair, the runs that had changes to publish."""
    landing = LandingZone(spark, data_dir)
    return replay_refreshes(
        landing.pairs(),
        landing.indicators(),
        landing.prices(),
        landing.read("refresh_runs"),
    )
