import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comove.functions.calendar import (
    clock_literal,
    month_end,
    month_label,
    months_apart,
    parse_month,
    to_month,
)
from comove.functions.labels import correlation_band, format_metric
from comove.functions.numeric import (
    clip,
    finite,
    percent_change,
    range_pct,
    round_half_even,
)
from comove.functions.statistics import (
    first_present,
    last_present,
    pearson,
    stable_mean,
)
from comove.functions.text import parse_strict_date, strict_number, whole_part
from tests.support import INF, NAN, column, frame, collect_sorted_rows


def apply(spark, function, values, data_type="double"):
    df = frame(spark, f"place int, x {data_type}", enumerate(values))
    return column(df.withColumn("y", function(F.col("x"))), "y", order="place")


def test_only_nan_and_infinities_become_null(spark):
    assert apply(spark, finite, [NAN, INF, -INF, None, 0.0, -1.5, 1e308]) == [
        None
    ] * 4 + [0.0, -1.5, 1e308]


def test_division_by_zero_returns_null(spark):
    assert apply(
        spark, lambda x: percent_change(F.lit(3.0), x), [2.0, 0.0, None, -2.0]
    ) == [50, None, None, -250]
    assert apply(spark, lambda x: range_pct(F.lit(120.0), x), [80.0, 0.0, None]) == [
        50,
        None,
        None,
    ]


def test_clip_preserves_null(spark):
    assert apply(spark, lambda x: clip(x, 25), [-30.0, 3.0, 26.0, None]) == [
        -25,
        3,
        25,
        None,
    ]


def test_rounding_matches_numpy_on_near_ties(spark):
    values = [(2 * step + 1) / 20_000 for step in range(-5000, 5000)] + [
        25.03125,
        1.00005,
    ]
    assert (
        apply(spark, lambda _: round_half_even("x"), values)
        == np.round(values, 4).tolist()
    )


def test_rounding_avoids_negative_zero_and_overflow(spark):
    zero, large_value = apply(spark, lambda _: round_half_even("x"), [-0.00001, 1e307])
    assert (math.copysign(1, zero), large_value) == (1, 1e307)


@pytest.mark.parametrize(
    ("decimals", "thousands", "style"),
    [(0, True, ",.0f"), (1, False, ".1f"), (2, False, ".2f")],
)
def test_format_metric_matches_python_formatting(spark, decimals, thousands, style):
    base_values = [step / 200 for step in range(-3000, 3000) if step] + [
        1234.5,
        5432.5,
        -1234567.25,
        0.0005,
        -0.0001,
    ]
    values = base_values + [value - 0.35 for value in base_values]
    labels = apply(spark, lambda x: format_metric(x, decimals, "%", thousands), values)
    assert labels == [f"{value:{style}}%" for value in values]


def test_format_metric_normalises_negative_zero_and_preserves_null(spark):
    assert apply(spark, lambda x: format_metric(x, 1, "%"), [-0.0, -0.04, None]) == [
        "0.0%",
        "-0.0%",
        None,
    ]


def test_correlation_thresholds_belong_to_outer_bands(spark):
    bands = apply(spark, correlation_band, [0.5, 0.4999, -0.4999, -0.5, None])
    assert bands == ["positive", "decoupled", "decoupled", "inverse", None]


@pytest.mark.parametrize(
    ("kind", "value"),
    [("date", "2024-02-17"), ("timestamp_ntz", "2024-02-29 23:59:59")],
)
def test_month_functions(spark, kind, value):
    df = frame(spark, f"ts {kind}, earlier date", [(value, "2022-12-31")])
    label = month_label("ts")
    exprs = [
        to_month("ts"),
        month_end("ts"),
        label,
        parse_month(label),
        months_apart("ts", "earlier"),
    ]
    assert collect_sorted_rows(df.select(*exprs)) == [
        ("2024-02-01", "2024-02-29", "2024-02", "2024-02-01", 14)
    ]


def test_timestamp_literal_ignores_session_time_zone(spark):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = "2024-03-10 02:30:00"
    assert collect_sorted_rows(
        new_york_session.range(1).select(clock_literal(dst_gap_timestamp))
    ) == [(dst_gap_timestamp,)]


def test_first_and_last_skip_nulls(spark):
    df = frame(spark, "day int, x double", [(4, None), (2, 7.0), (3, 5.0), (1, None)])
    assert collect_sorted_rows(
        df.agg(first_present("x", "day"), last_present("x", "day"))
    ) == [(7, 5)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_stable_mean_matches_fsum_mean_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    monthly_closes = [
        [round(rng.uniform(5, 500), 2) for _ in range(rng.randint(2, 31))]
        for _ in range(300)
    ]
    df = frame(
        spark,
        "period int, x double",
        [(i, x) for i, closes in enumerate(monthly_closes) for x in [*closes, None]],
    )
    means = (
        df.repartition(partitions).groupBy("period").agg(stable_mean("x").alias("mean"))
    )
    assert column(means, "mean") == [
        math.fsum(closes) / len(closes) for closes in monthly_closes
    ]


def test_stable_mean_handles_constant_large_and_null_values(spark):
    df = frame(
        spark,
        "period int, x double",
        [(1, 0.1)] * 3 + [(2, 1e305), (2, 3e305), (3, None)],
    )
    assert column(df.groupBy("period").agg(stable_mean("x").alias("mean")), "mean") == [
        0.1,
        2e305,
        None,
    ]


def test_pearson_requires_min_pairs_and_nonzero_variance(spark):
    groups = {
        1: [(1, 2), (2, 4), (3, 6)],
        2: [(1, 2), (2, 4), (3, None)],
        3: [(0.1, 1), (0.1, 2), (0.1, 3), (9, None)],
    }
    df = frame(
        spark,
        "period int, x double, y double",
        [(key, *point) for key in groups for point in groups[key]],
    )
    assert column(df.groupBy("period").agg(pearson("x", "y", 3).alias("r")), "r") == [
        pytest.approx(1),
        None,
        None,
    ]


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    rejected = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        "0000-01-01",
        None,
    ]
    parsed = apply(
        spark,
        lambda text: parse_strict_date(text).cast("string"),
        ["2024-02-29", *rejected],
        "string",
    )
    assert parsed == ["2024-02-29", *[None] * len(rejected)]


def test_strict_number_accepts_only_finite_decimals(spark):
    accepted = {"1": 1, "-1.5": -1.5, "+.5": 0.5, "7.": 7, "1E+3": 1000, "2e-2": 0.02}
    rejected = [
        "",
        ".",
        "1 ",
        "1\n",
        "1,0",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        "1f",
        "1e",
        "--1",
        "١",
    ]
    assert apply(spark, strict_number, [*accepted, *rejected], "string") == [
        *accepted.values(),
        *[None] * len(rejected),
    ]


def test_whole_part_is_exact_within_64_bits(spark):
    cases = {
        "1200.0": 1200,
        "-7.9": -7,
        ".9": 0,
        "1.29e1": 12,
        "1e-400": 0,
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808.5": -(2**63),
        "9223372036854775808": None,
        "1e300": None,
        None: None,
    }
    assert apply(spark, whole_part, list(cases), "string") == list(cases.values())
