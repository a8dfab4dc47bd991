"""Check that successive panel snapshots reuse computation and are compared and written with few shuffles."""

from datetime import datetime
from unittest.mock import patch

import pytest

from comove.jobs.build import build_panel_as_of
from comove.jobs.publication import panel_publication
from comove.operators import changes
from comove.plans.refreshes import whole_panels
from comove.sources.landing import LandingZone
from tests.support import assert_same_rows, frame, run_equivalent_sql


def test_publication_reads_prices_once_for_all_snapshots(spark, awkward_dir, all_large):
    with patch.object(
        LandingZone, "prices", autospec=True, side_effect=LandingZone.prices
    ) as prices_spy:
        assert_same_rows(
            panel_publication(spark, awkward_dir),
            run_equivalent_sql(awkward_dir, "panel_publication"),
        )
    assert prices_spy.call_count == 1


def test_batched_panels_match_separate_builds_for_unsorted_cutoffs(awkward):
    fetch_times = sorted(
        row.fetched_at
        for row in awkward.prices().select("fetched_at").distinct().collect()
    )
    cutoffs = [None, datetime.min, fetch_times[len(fetch_times) // 2]]
    with whole_panels(awkward, cutoffs) as panels:
        for cutoff, panel in zip(cutoffs, panels, strict=True):
            assert_same_rows(panel, build_panel_as_of(awkward, cutoff))


@pytest.mark.parametrize(
    ("rows", "is_same", "n_comparisons"),
    [
        ([(-0.0, None)], True, 1),
        ([(None, 0.0)], False, 1),
        ([(1.0, None)], False, 0),
        ([], False, 0),
    ],
)
def test_rows_are_compared_only_if_counts_and_checksums_match(
    spark, rows, is_same, n_comparisons
):
    old_df, new_df = (
        frame(spark, "x double, y double", data) for data in ([(0.0, None)], rows)
    )
    with patch.object(
        changes, "differing_rows", wraps=changes.differing_rows
    ) as diff_spy:
        assert (changes.has_same_rows(old_df, new_df), diff_spy.call_count) == (
            is_same,
            n_comparisons,
        )
