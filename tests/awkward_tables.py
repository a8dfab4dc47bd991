"""Small landing tables that cover edge cases. All names, values and corruptions are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from functools import cache

from tests.support import INF, NAN, month

FIRST_FETCH_TIME = datetime(2021, 1, 4, 6)
RUNS = [
    (3, "2024-05-01"),
    (1, "2024-09-01"),
    (2, "2024-09-01"),
    (9, "2020-01-01"),
    (4, "2024-11-01"),
]

# Name -> (start month as an offset from January 2020, number of months).
SYMBOLS = {
    "MAIN": (-12, 72),
    "TWIN": (-12, 72),
    "BOTH": (0, 60),
    "^É.X-1": (14, 44),
    "FROZEN": (20, 40),
    "GAPPY": (5, 52),
    "OLD": (-530, 20),
    "ACROSS": (-515, 30),
    "ONCE": (57, 1),
}
SERIES = {
    "HHMOOD": (-520, 580),
    "MIRROR": (-12, 72),
    "BOTH": (-6, 64),
    "ΔΕΙΚΤΗΣ": (3, 56),
    "😀": (3, 56),
    "FLAT": (0, 60),
    "BALANCE": (0, 60),
    "QUARTERLY": (-30, 90),
    "BLANK": (10, 30),
}

_RNG = random.Random(7)
_COMMON_SHOCKS = {offset: _RNG.gauss(0, 0.05) for offset in range(-540, 61)}


def _get_fetch_time(day: date) -> datetime:
    return max(
        FIRST_FETCH_TIME, datetime(day.year, day.month, 28, 18) + timedelta(days=9)
    )


def _maybe_corrupt(value: float, rng: random.Random, rate: float) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF, 0.0, -value, value * 100])
        if rng.random() < rate
        else value
    )


def _generate_prices(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, (start, n_months) in SYMBOLS.items():
        level, corruption_rate = rng.uniform(20, 2000), (
            0 if symbol in ("MAIN", "TWIN", "FROZEN") else 0.05
        )
        for offset in range(start, start + n_months):
            level *= (
                1
                if symbol == "FROZEN"
                else 1 + _COMMON_SHOCKS[offset] + rng.gauss(0, 0.015)
            )
            if symbol == "GAPPY" and offset % 11 in (3, 4):
                continue
            for day in (
                month(offset) + timedelta(days)
                for days in ((9,) if symbol == "ONCE" else (0, 11, 27))
            ):
                spread = 0 if symbol == "FROZEN" else rng.uniform(0.005, 0.04)
                close = level * (1 + spread * rng.uniform(-0.5, 0.5))
                quote = [
                    round(price, 2)
                    for price in (
                        level,
                        level * (1 + spread),
                        level * (1 - spread),
                        close,
                    )
                ]
                volume = rng.choice([None, -1, 0, *[rng.randrange(100, 9000)] * 17])
                rows.append(
                    (
                        symbol,
                        day,
                        *(_maybe_corrupt(p, rng, corruption_rate) for p in quote),
                        volume,
                        _get_fetch_time(day),
                    )
                )
                if corruption_rate and rng.random() < 0.15:
                    corrected = [
                        _maybe_corrupt(
                            price * rng.choice([1, 1 + 1e-13, 0.5]), rng, 0.2
                        )
                        for price in quote
                    ]
                    delay = timedelta(days=rng.choice([0.1, 1400]))
                    rows.append(
                        (symbol, day, *corrected, volume, _get_fetch_time(day) + delay)
                    )
    return rows


def _generate_indicators(rng: random.Random) -> list[tuple]:
    rows = []
    for series, (start, n_months) in SERIES.items():
        level = rng.uniform(50, 150)
        for offset in range(start, start + n_months, 3 if series == "QUARTERLY" else 1):
            level *= (
                1
                + (-1 if series == "MIRROR" else 1) * _COMMON_SHOCKS[offset]
                + rng.gauss(0, 0.02)
            )
            value = {
                "FLAT": 0.1,
                "BALANCE": float(rng.randint(-3, 3)),
                "BLANK": None,
            }.get(series, round(level, 3))
            for week in range(3 + offset % 2 if series == "FLAT" else 1):
                day = month(offset) + timedelta(7 * week)
                is_noisy = series in ("BOTH", "ΔΕΙΚΤΗΣ", "QUARTERLY") or offset < -512
                rows.append(
                    (
                        series,
                        day,
                        _maybe_corrupt(value, rng, 0.08 * is_noisy),
                        _get_fetch_time(day),
                    )
                )
                for hours in (1, 2, 3, 900, 33000)[
                    : rng.choice([0, 0, 0, 2, 5]) * is_noisy
                ]:
                    revised = rng.choice([value, value, value + 1, None])
                    rows.append(
                        (
                            series,
                            day,
                            revised,
                            _get_fetch_time(day) + timedelta(hours=hours),
                        )
                    )
    return [*rows, ("MIRROR", month(63), 80.0, datetime(2024, 10, 2))]


def _generate_price_files(prices: list[tuple], rng: random.Random) -> list[tuple]:
    malformed_headers = [
        "Price,Close\nTicker,A,B\nDate,\n",
        "Price,Close,Close\nTicker,A,A\nDate,,",
    ]
    bodies = [None, "", "<html>busy</html>", *malformed_headers]
    columns = ["Open", "High", "Low", "Close", "Volume"]
    for symbols in [rng.sample(sorted(SYMBOLS), 2) for _ in range(12)]:
        header = [
            ["Price", *columns, *columns],
            ["Ticker", *(symbol for symbol in symbols for _ in columns)],
        ]
        quotes = {
            row[:2]: row[2:7]
            for row in prices
            if row[0] in symbols and rng.random() < 0.5
        }
        lines = [*rng.sample(header, 2), ["Date"]]
        for day in sorted({day for _, day in quotes}):
            cells = [
                day,
                *(
                    cell
                    for symbol in symbols
                    for cell in quotes.get((symbol, day), [None] * 5)
                ),
            ]
            if rng.random() < 0.1:
                cells[rng.randrange(11)] = rng.choice(
                    ["1,200", "n/a", "2023-02-29", " 5", "NaN", "1e3", "1e999"]
                )
            lines.append(["" if cell is None else str(cell) for cell in cells])
        bodies.append(rng.choice(["\n", "\r\n"]).join(map(",".join, [*lines, []])))
    return [
        (file_id, datetime(2024, 12, 1 + file_id % 3), body)
        for file_id, body in enumerate(bodies)
    ]


def _generate_responses(indicators: list[tuple], rng: random.Random) -> list[tuple]:
    invalid_bodies = [
        None,
        "",
        '{"error_code": 429}',
        '{"observations": [{"date": "20',
        '{"observations": [7]}',
        "[]",
    ]
    responses = [("BOTH", body) for body in [*invalid_bodies, '{"observations": []}']]
    for series in [*SERIES, *SERIES]:
        sampled_rows = [
            row for row in indicators if row[0] == series and rng.random() < 0.6
        ]
        observations = [
            {
                "date": rng.choice([str(day)] * 20 + [None, "2021-13-01"]),
                "value": "." if value is None else str(value),
            }
            for _, day, value, _ in sampled_rows
        ]
        responses.append(
            (
                series,
                json.dumps(
                    {"count": 0, "observations": observations},
                    indent=rng.choice([None, 1]),
                ),
            )
        )
    return [
        (response_id, series, datetime(2024, 12, 1 + response_id % 3), body)
        for response_id, (series, body) in enumerate(responses)
    ]


def _generate_requests(n_pairs: int, rng: random.Random) -> list[tuple]:
    labels = [
        None,
        "",
        "2022",
        "latest",
        "2021-06-15",
        *(str(month(offset))[:7] for offset in range(-20, 70, 7)),
    ]

    def generate_slider_range() -> tuple | None:
        return rng.choice(
            [
                None,
                tuple(rng.choices(labels, k=2)),
                tuple(sorted(rng.choices(labels[5:], k=2))),
            ]
        )

    return [
        (
            request_id,
            rng.choice([1, rng.randrange(n_pairs + 3)]),
            "2024-12-01",
            rng.choice([True, False, None]),
        )
        + tuple(generate_slider_range() for _ in range(4))
        for request_id in range(90)
    ]


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Return the rows of each landing table. Feeds and logs are shuffled and contain duplicates."""
    rng = random.Random(11)
    prices = _generate_prices(rng)
    indicators = _generate_indicators(rng)
    pairs = [("HHMOOD", "MAIN")] * 36 + [
        ("hhmood", "MAIN"),
        ("HHMOOD", "MAIN "),
        ("HHMOOD", "ACROSS"),
    ]
    pairs += [
        (series, symbol)
        for series in SERIES
        for symbol in SYMBOLS
        if rng.random() < 0.55
    ]
    prices_wide = [
        (day, fetched_at, *quote, _maybe_corrupt(7.5, rng, 0.5), None)
        for symbol, day, *quote, fetched_at in prices
        if symbol == "BOTH"
    ]
    feeds = {
        "prices": prices,
        "indicators": indicators,
        "prices_wide": prices_wide,
        "price_files": _generate_price_files(prices, rng),
        "indicator_responses": _generate_responses(indicators, rng),
        "view_requests": _generate_requests(len(pairs), rng),
    }
    markets = {"OLD": 2, "ACROSS": 2, "QUARTERLY": 3, "GAPPY": None, "BLANK": None}
    return {
        **{
            name: sorted(rows + rows[::9], key=lambda _: rng.random())
            for name, rows in feeds.items()
        },
        "series_pairs": [(pair_id, *pair) for pair_id, pair in enumerate(pairs, 1)],
        "instruments": [
            (
                name,
                markets.get(name, 1),
                "share",
                rng.choice([None, "energy", "Energy"]),
                name,
            )
            for name in [*SYMBOLS, "UNSEEN"]
            if name != "TWIN"
        ],
        "series_catalog": [
            (name, markets.get(name, 1), "monthly", "points", name, None)
            for name in [*SERIES, "UNSEEN"]
            if name != "BOTH"
        ],
        "refresh_runs": RUNS,
    }
