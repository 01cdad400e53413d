"""Fuzz the Spark parsers against Python reference parsers using mutated synthetic payloads."""

import csv
import json
import math
import random
import re
from datetime import UTC, datetime

import pytest

from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.charts import CHART_PAGES, SERIES_COLUMNS
from barloom.sources.downloads import EQUITY_DOWNLOADS
from tests.builders import candle, chart, download, make_dataframe, page

FUZZ_TOKENS = [*'0019-+.e,,:[]{}" \n', "null", "x", "d", "true", "[]", ""]


def mutate_text(text: str, seed: int, tokens: list[str]) -> str:
    rng = random.Random(seed)
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start] + rng.choice(tokens) + text[start + rng.choice([0, 0, 1, 4]) :]
        )
    return text


def parse_finite_float(value) -> float:
    assert type(value) in (int, float, str) and math.isfinite(float(value))
    return float(value)


def parse_bounded_int(value, limit: float = 2**63) -> int:
    assert (
        parse_finite_float(value).is_integer()
        and abs(parse_finite_float(value)) < limit
    )
    return int(parse_finite_float(value))


def read_page(text: str) -> list[tuple]:
    def read_candle(values) -> tuple:
        assert isinstance(values, list) and len(values) == 12
        parsed = [
            None if value is None else parse_finite_float(value)
            for value in values[:11]
        ]
        parsed[0], parsed[6] = parse_bounded_int(values[0], 2.5e14), parse_bounded_int(
            values[6], 2.5e14
        )
        parsed[8] = parse_bounded_int(values[8])
        return tuple(parsed)

    candles = json.loads(text)
    assert isinstance(candles, list)
    return [read_candle(values) for values in candles]


def read_chart(text: str) -> dict:
    series = {name: json.loads(text)[name] for name in SERIES_COLUMNS}
    for points in series.values():
        assert isinstance(points, list) and all(
            isinstance(point, list) for point in points
        )
        for time, value in points:
            assert parse_bounded_int(time, 2.5e14) == time and (
                value is None or parse_finite_float(value) == value
            )
    return series


def read_download(text: str) -> list[tuple]:
    header, *lines = csv.reader(
        line for line in re.split(r"\r?\n", text) if line.strip()
    )
    names = [name.strip().lower() for name in header]
    indices = [
        names.index(name)
        for name in ("datetime", "open", "high", "low", "close", "volume")
    ]

    def read_line(fields: list[str]) -> tuple:
        assert len(fields) == len(header)
        time, *prices, volume = (fields[index].strip() for index in indices)
        assert re.fullmatch(
            r".{10}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?[0-5]\d)?)?)?", time
        )
        timestamp = datetime.fromisoformat(time)
        timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        return (
            None,
            timestamp,
            *[parse_finite_float(price) if price else None for price in prices],
            parse_bounded_int(volume),
        )

    return [read_line(fields) for fields in lines]


CASES = {
    "candles": (
        CANDLE_PAGES,
        page,
        read_page,
        json.dumps([candle("2024-01-02 10:00"), candle("2024-01-02 11:00", None)]),
        FUZZ_TOKENS,
    ),
    "charts": (
        CHART_PAGES,
        chart,
        read_chart,
        json.dumps(
            {"note": [1], **dict.fromkeys(SERIES_COLUMNS, [[86400000, 1.5], [5, None]])}
        ),
        FUZZ_TOKENS,
    ),
    "downloads": (
        EQUITY_DOWNLOADS,
        lambda download_id, text: download(download_id, text, grain="1h"),
        read_download,
        "Datetime,Open,High,Low,Close,Volume,Note\n2024-01-02 09:30:00-05:00,1.5,2,1,,300.0,a\n"
        "2024-01-02T15:30:00Z,1.5,2,1,1.25,7,\n2024-01-02 16:30:00,1,2,1,2,0,b",
        [text for text in FUZZ_TOKENS if text != '"'],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_validation_and_parsed_values_match_reference_parser(spark, case):
    feed, make_response, reference_parser, valid_payload, tokens = CASES[case]
    responses = [
        make_response(seed, mutate_text(valid_payload, seed, tokens))
        for seed in range(5000)
    ]
    parsed = feed.parse(make_dataframe(spark, feed, responses)).toArrow().to_pylist()

    mismatches = []
    for response in parsed:
        try:
            expected = reference_parser(response["payload"])
        except (AssertionError, KeyError, TypeError, ValueError):
            expected = None
        actual = response["records"]
        if isinstance(actual, list):
            actual = [tuple(record.values()) for record in actual]
        if actual != expected:
            mismatches.append((response["reason"], response["payload"]))
    assert not mismatches, "\n".join(map(repr, mismatches[:10]))
    assert 200 < sum(response["reason"] is None for response in parsed) < 4800
