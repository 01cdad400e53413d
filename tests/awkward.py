"""A small synthetic dataset covering the edge cases that the raw tables allow.

It includes both DST transitions, year boundaries, bars not aligned to the hour, revised and
duplicate bars, markets whose coin changes, constant prices, exact ties, and names that differ only
in case or whitespace.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests import builders
from tests.builders import HOUR, instant, to_local_time

MARKETS = {
    "AAA": "one",
    "aaa": "one",
    "AAA ": "one",
    "Ünï": "two",
    "FLAT": "three",
    "": "four",
}
EQUITIES = ["EQ", "eq", "FLAT", "HALF"]
DATE_RANGES = [("2024-03-07", 6), ("2024-10-20", 85), ("2025-06-20", 32)]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    equity_daily, equity_hourly = _equity_bars(rng)
    return builders.write_dataset(
        output_dir,
        asset_hourly=_asset_bars(rng),
        equity_daily=equity_daily,
        equity_hourly=equity_hourly,
        symbol_pairs=[
            *[("AAA", equity) for equity in EQUITIES],
            *[
                ("aaa", "EQ"),
                ("aaa", "EQ"),
                ("FLAT", "eq"),
                ("Ünï", "HALF"),
                ("THIN", "HALF"),
            ],
            *[
                ("", "LOST"),
                ("LOST", "EQ "),
                ("GONE", "EQ"),
                (None, "EQ"),
                ("AAA", None),
            ],
        ],
        coin_schedules=[
            ("one", date(2009, 1, 3), 144, 50.0, 210_000, 6),
            ("two", date(2024, 11, 1), 100, 3.0, 1_500, 3),
            ("thin", date(2020, 1, 1), 7, 0.5, 100, 70),
        ],
        candle_pages=_candle_pages(rng),
        equity_downloads=_downloads(),
        chart_pages=_charts(rng),
    )


def _corrupt_measures(rng: random.Random, measures: dict) -> dict:
    """Randomly make about 3% of measures null, zero, negative or ten times too large."""
    for name, value in measures.items():
        if rng.random() < 0.03:
            measures[name] = rng.choice([None, 0.0, -value, 10 * value])
    return measures


def _random_prices(rng: random.Random, bar_time: datetime, is_flat: bool) -> dict:
    if is_flat:
        return dict(open=5.0, high=5.0, low=5.0, close=5.0)
    base_price = 100 + 30 * math.sin(bar_time.timestamp() / 900_000)
    open_price, close_price = (round(base_price + rng.gauss(0, 1), 1) for _ in range(2))
    ohlc = dict(
        open=open_price,
        close=close_price,
        high=max(open_price, close_price) + 1,
        low=min(open_price, close_price),
    )
    return _corrupt_measures(rng, ohlc)


def _asset_bars(rng: random.Random) -> list[dict]:
    bar_keys = [
        (symbol, coin, instant(start) + hour * HOUR + timedelta(minutes=minute))
        for symbol, coin in MARKETS.items()
        for start, days in DATE_RANGES
        for hour in range(24 * days)
        for minute, probability in ((0, 0.97), (30, 0.02), (31, 0.01))
        if rng.random() < probability
    ]
    first_week = instant("2020-06-01")
    bar_keys += [
        ("THIN", "thin", first_week + h * HOUR) for h in rng.sample(range(44_000), 700)
    ]

    rows = []
    for symbol, coin, open_time in bar_keys:
        midnight = datetime.combine(to_local_time(open_time), datetime.min.time())
        load_offsets = rng.sample(
            [1.5, 2.5, 18.0001, 25.5, 26.5, 1000], rng.choice([1] * 20 + [2, 4])
        )
        measures = None
        for load_offset in load_offsets:
            if measures is None or rng.random() < 0.6:
                volumes = dict(
                    volume=float(rng.randint(1, 4)), quote_volume=rng.uniform(1, 400)
                )
                measures = _random_prices(
                    rng, open_time, symbol == "FLAT"
                ) | _corrupt_measures(rng, volumes)
                measures["trades"] = rng.choice([0, 1, 5, 80]) if symbol else 0
            row = builders.bar(
                open_time,
                symbol,
                loaded=midnight + timedelta(hours=load_offset),
                length=rng.choice(
                    [builders.BAR_LENGTH] * 30 + [HOUR / 2, HOUR, 3 * HOUR]
                ),
                coin=coin if rng.random() < 0.98 or symbol != "Ünï" else "one",
                **measures,
            )
            rows += [row] * rng.choice([1] * 30 + [3])
    rng.shuffle(rows)
    return rows


def _equity_bars(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def generate_versions(bar_time: datetime, symbol: str) -> list[dict]:
        return [
            _random_prices(rng, bar_time, symbol == "FLAT")
            | {"volume": rng.choice([0, 100, 700])}
            for _ in range(rng.choice([0, 2, 3] + [1] * 20))
        ]

    daily, hourly = [], []
    for symbol in EQUITIES:
        for start, days in DATE_RANGES:
            for day in (
                date.fromisoformat(start) + timedelta(days=n) for n in range(days)
            ):
                if day.weekday() >= 5 and symbol != "eq":
                    continue
                for measures in generate_versions(instant(f"{day} 16:00"), symbol):
                    daily.append(builders.equity_daily_bar(day, symbol, **measures))
                session_start = instant(
                    f"{day} {'00:00' if symbol == 'eq' else '09:00'}"
                )
                for hour in range(7):
                    open_time = (
                        session_start
                        + hour * HOUR
                        + (HOUR / 2 if symbol == "HALF" else timedelta())
                    )
                    for measures in generate_versions(open_time, symbol):
                        hourly.append(
                            builders.equity_hour(open_time, symbol, **measures)
                        )
    return daily, hourly


def _candle_pages(rng: random.Random) -> list[dict]:
    pages = [
        builders.page(n, bad_payload, "ONLY BAD")
        for n, bad_payload in enumerate([None, "", "{}", "[[1,2]]"])
    ]
    for symbol in [*MARKETS, "NEW"]:
        start_times = ["2016-12-31 20:00", "2024-11-02 20:00", "2025-07-21 12:00"]
        start_times += [
            f"2025-07-{day} 00:00" for day in rng.choices(range(22, 31), k=9)
        ]
        for start in start_times:
            hour_offsets = [*range(rng.randint(0, 40)), 0]
            candles = [
                builders.candle(instant(start) + h * HOUR, rng.randint(10, 12))
                for h in hour_offsets
            ]
            fetched_at = f"2025-07-{rng.randint(24, 31)} 18:15"
            pages.append(builders.page(len(pages), candles, symbol, fetched_at))
    return pages


def _downloads() -> list[dict]:
    hours = [
        f"2025-07-{day} {hour}:00:00" for day in (17, 18, 25) for hour in range(13, 20)
    ]
    responses = [
        (
            "EQ",
            "1d",
            builders.equity_csv("2016-12-30", "2024-10-21", "2025-07-25", "2025-07-25"),
        ),
        ("EQ", "1d", builders.equity_csv("2016-12-30")),
        ("eq", "1d", builders.equity_csv("2025-07-24", close=1)),
        ("eq", "1d", builders.equity_csv("2025-07-21", close="")),
        ("FLAT", "1d", builders.equity_csv("2025-07-24", close="n/a")),
        ("NEW", "1d", builders.equity_csv("2025-07-24")),
        ("NONE", "1d", builders.equity_csv()),
        ("EQ", "1h", builders.equity_csv("2023-08-01 03:00:00", *hours, hours[0])),
        ("HALF", "1h", builders.equity_csv("2025-07-28T13:30:00Z")),
        ("eq", "1h", builders.equity_csv("2023-08-01 03:59:59")),
        ("NEW", "1wk", builders.equity_csv("2025-07-21")),
        ("NEW", "1h", None),
    ]
    return [
        builders.download(n, payload, symbol, grain)
        for n, (symbol, grain, payload) in enumerate(responses)
    ]


def _charts(rng: random.Random) -> list[dict]:
    def generate_series() -> list[list]:
        start_ms = builders.epoch_ms("2024-12-10 00:00+00:00")
        return [
            [
                start_ms + day * 86_400_000 + offset,
                rng.choice([None, 0, 8, 8, 8.25, 9, 11.5, 16]),
            ]
            for day in range(45)
            for offset in rng.choice([[], [0, 0], [0, 60_000]] + [[0]] * 9)
        ]

    charts = [
        builders.chart(
            0,
            {"prices": [], "market_caps": generate_series(), "total_volumes": []},
            "four",
        )
    ]
    for coin in ["one", "one", "two", "One", "three"]:
        payload = {
            name: generate_series()
            for name in ("total_volumes", "prices", "market_caps")
        }
        charts.append(builders.chart(len(charts), payload, coin))
    return [*charts, builders.chart(len(charts), {"prices": generate_series()}, "one")]
