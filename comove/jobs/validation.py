"""Run data quality checks and publish the invalid quotes that would distort the monthly bars."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from comove.catalog import query
from comove.jobs.reports import format_table
from comove.plans.history import get_latest_prices
from comove.plans.quality import find_failed_checks
from comove.sources.landing import LandingZone, check_setup
from comove.sources.table import publish
from comove.workspace import make_work_path

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    findings: DataFrame
    per_check: dict[str, int]


def run_validation(landing: LandingZone, output: str) -> ValidationResult:
    """Validate the latest record per symbol and date, publish the findings, and log the count per check."""
    check_setup(landing, output, "prices")
    failed_checks = find_failed_checks(get_latest_prices(landing.prices(), start=None))
    findings = publish(failed_checks, output, key=["symbol", "ts", "check_name"])
    counts_by_check = dict(sorted(findings.groupBy("check_name").count().collect()))
    log.info("%s", format_table(["check", "findings"], counts_by_check.items()))
    return ValidationResult(findings, counts_by_check)


@query
def price_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current daily prices that are missing, invalid or show extreme jumps, one row per failed check."""
    return run_validation(
        LandingZone(spark, data_dir), make_work_path(spark, "findings")
    ).findings
