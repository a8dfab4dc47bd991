"""Panel construction: the indicator, price bar, both z-scores and rolling correlation per pair and month.

The order of the steps affects the result. The start date filter is applied first. Returns are computed before the
join; z-scores, the indicator's change and the correlation after it, over joined months only. Rounding is last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.errors import SetupError
from comove.functions.calendar import DateLike
from comove.functions.numeric import PUBLISHED_DIGITS
from comove.functions.statistics import pearson, z_score
from comove.operators.changes import round_measures
from comove.operators.joins import align_join
from comove.operators.profiling import (
    compute_coverage,
    describe_columns,
    period_bounds,
    shape,
)
from comove.operators.reshape import union_with_label
from comove.operators.selection import earliest_n, latest, filter_since
from comove.operators.windows import (
    ROLLING_MIN_PAIRS,
    ROLLING_ROWS,
    change_from_previous,
    fill_gaps,
    expanding_window,
    trailing_window,
    unbounded_window,
)
from comove.plans.alignment import LEVEL_COLUMNS, PAIR_KEYS, join_pairs
from comove.plans.bars import SYMBOL, build_bars_from_downloads, build_bars
from comove.plans.history import START_DATE, get_latest_observations
from comove.plans.indicators import (
    SERIES,
    build_levels_from_downloads,
    build_monthly_levels,
)
from comove.sources.landing import LandingZone
from comove.sources.schemas import PANEL_MEASURES

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class PanelConfig:
    """Configuration for building a panel.

    ``start`` is the first date to include. The rolling correlation spans ``window`` rows and requires at least
    ``min_periods`` complete ones. With ``fill="pad"``, gaps are forward-filled when computing both percent changes.
    """

    start: DateLike | None = START_DATE
    window: int = ROLLING_ROWS
    min_periods: int = ROLLING_MIN_PAIRS
    fill: str | None = None
    digits: int = PUBLISHED_DIGITS

    def __post_init__(self) -> None:
        if not 2 <= self.min_periods <= self.window:
            raise SetupError(
                "The correlation needs at least 2 rows, and no more than its window holds."
            )
        if isinstance(self.start, str):
            try:
                datetime.strptime(self.start, "%Y-%m-%d")
            except ValueError:
                raise SetupError(
                    f"The start date must look like 1978-01-01, not {self.start!r}."
                ) from None


DEFAULT_PANEL_CONFIG = PanelConfig()


def derive_panel(
    joined: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
) -> DataFrame:
    """Add the post-join measures in a single pass over each pair, then round all measures."""
    derived_columns = {
        **{
            f"{level}_z": z_score(level, unbounded_window(keys))
            for level in LEVEL_COLUMNS
        },
        "indicator_change_pct": change_from_previous("_chained", keys),
        "rolling_corr": pearson(
            *LEVEL_COLUMNS, rules.min_periods, trailing_window(keys, rules.window)
        ),
    }
    filled = fill_gaps(joined, "indicator", "_chained", keys, rules.fill)
    return round_measures(
        filled.withColumns(derived_columns).drop("_chained"), rules.digits
    )


def assemble_panel(
    pairs: DataFrame,
    levels: DataFrame,
    bars: DataFrame,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
) -> DataFrame:
    """Build each pair's panel from precomputed monthly levels and bars."""
    return derive_panel(join_pairs(pairs, levels, bars), PAIR_KEYS, rules).select(
        *PAIR_KEYS, "period", *PANEL_MEASURES
    )


def build_panel(
    pairs: DataFrame,
    indicators: DataFrame,
    prices: DataFrame,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
) -> DataFrame:
    """Build each pair's panel from raw indicator and price downloads."""
    levels = build_levels_from_downloads(indicators, rules.start)
    bars = build_bars_from_downloads(prices, rules.start, rules.fill)
    return assemble_panel(pairs, levels, bars, rules)


def build_panel_from_landing(landing: LandingZone) -> DataFrame:
    """Build the panel for all pairs in the landing zone."""
    return build_panel(landing.pairs(), landing.indicators(), landing.prices())


def compare_series(
    observations: DataFrame,
    daily_prices: DataFrame,
    keys: Sequence[str] = (),
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Build a panel from any ``value`` time series and daily prices, without a pair list or deduplication.

    The inputs are joined on month and ``keys``, such as a country. Without keys, each input is a single series.
    ``tiebreak`` orders price rows that share a ``ts``.
    """
    levels = build_monthly_levels(filter_since(observations, "ts", rules.start), keys)
    bars = build_bars(
        filter_since(daily_prices, "ts", rules.start),
        keys,
        tiebreak=tiebreak,
        fill=rules.fill,
    )
    joined = align_join(levels, bars, "period", "period", on=keys)
    return derive_panel(joined, keys, rules).select(*keys, "period", *PANEL_MEASURES)


def build_panel_from_reliable_start(
    pairs: DataFrame, indicators: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build each pair's panel starting at ``cutoff``, the month from which its indicator has no gaps.

    A symbol's bars are built once over all dates, not once per cutoff. Filtering them afterwards gives the same
    rows after two corrections: dropping empty bars between the cutoff and the first trade, and nulling the return
    that depends on a close before the cutoff.
    """
    observations = get_latest_observations(indicators, start=None)
    cutoffs = compute_coverage(observations, "ts", "value", SERIES).select(
        *SERIES, F.col("unbroken_start").alias("cutoff")
    )
    levels = (
        build_monthly_levels(observations)
        .join(cutoffs, "series_id")
        .where(F.col("period") >= F.col("cutoff"))
    )
    last_traded = F.max(F.when(F.col("n_days") > 0, F.col("period"))).over(
        expanding_window(SYMBOL)
    )
    bars = build_bars_from_downloads(prices, start=None).withColumn(
        "last_traded", last_traded
    )
    joined = (
        join_pairs(pairs, levels, bars)
        .where(F.col("last_traded") >= F.col("cutoff"))
        .withColumn(
            "px_return_pct",
            F.when(F.col("period") > F.col("cutoff"), F.col("px_return_pct")),
        )
    )
    return derive_panel(joined).select(*PAIR_KEYS, "period", "cutoff", *PANEL_MEASURES)


def report_measures(panel: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Report the column position, row count, null count and latest value per pair and measure."""
    return describe_columns(
        panel,
        PANEL_MEASURES,
        lambda measure: {
            "column_number": F.lit(PANEL_MEASURES.index(measure) + 1),
            "n_rows": F.count("*"),
            "n_missing": F.count_if(F.isnull(measure)),
            "latest_value": F.max_by(measure, "period"),
        },
        keys,
    )


@query
def panel_auto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pair's panel from the start of its indicator's gap-free history instead of a fixed start date."""
    landing = LandingZone(spark, data_dir)
    return build_panel_from_reliable_start(
        landing.pairs(), landing.indicators(), landing.prices()
    )


@query
def panel_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, columns, null counts and latest values of each pair's panel."""
    return report_measures(build_panel_from_landing(LandingZone(spark, data_dir)))


@query
def panel_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair with its panel's row count, columns, and first and last month."""
    panel = build_panel_from_landing(LandingZone(spark, data_dir))
    return shape(panel, PAIR_KEYS).join(period_bounds(panel, PAIR_KEYS), "pair_id")


@query
def panel_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last five rows of each pair's panel."""
    panel = build_panel_from_landing(LandingZone(spark, data_dir))
    previews = {
        "head": earliest_n(panel, PREVIEW_ROWS, keys=PAIR_KEYS),
        "tail": latest(panel, PREVIEW_ROWS, keys=PAIR_KEYS),
    }
    return union_with_label(previews, "edge")
