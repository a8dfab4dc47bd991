"""Short text reports for job logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from comove.operators.profiling import count_missing
from comove.plans.panel import PREVIEW_ROWS
from comove.sources.schemas import PANEL_MEASURES


def format_table(header: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    """Format a small number of rows as a right-aligned text table."""
    lines = [
        list(header),
        *(["" if cell is None else str(cell) for cell in row] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)


@dataclass(frozen=True)
class PanelReport:
    """Summary of a published ``panel``: row count, missing value count per measure and last rows."""

    panel: DataFrame
    n_rows: int
    n_missing: dict[str, int]
    last_rows: list[Row]

    def __str__(self) -> str:
        columns = self.panel.columns
        sections = [
            f"Published {self.n_rows} rows with {len(columns)} columns: {', '.join(columns)}",
            format_table(["measure", "missing"], self.n_missing.items()),
            format_table(columns, self.last_rows),
        ]
        return "\n\n".join(sections)


def build_panel_report(panel: DataFrame) -> PanelReport:
    """Summarize a panel in one scan, collecting the counts as observed metrics while fetching its last rows."""
    observation = Observation()
    missing_counts = [
        count_missing(panel, measure).alias(measure) for measure in PANEL_MEASURES
    ]
    descending_keys = [
        F.desc(name) for name in panel.columns if name not in PANEL_MEASURES
    ]
    observed = panel.observe(observation, F.count("*").alias("n_rows"), *missing_counts)
    last_rows = observed.orderBy(*descending_keys).take(PREVIEW_ROWS)[::-1]
    metrics = dict(observation.get)
    return PanelReport(panel, metrics.pop("n_rows"), metrics, last_rows)
