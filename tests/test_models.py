"""Tests for the mart models, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barloom.models import moving_average, pairs, periods, staging
from barloom.operators.bars import OHLCV
from barloom.sources.dataset import Dataset
from barloom.sources.tables import (
    ASSET_HOURLY,
    EQUITY_DAILY,
    EQUITY_HOURLY,
    SYMBOL_PAIRS,
)
from tests.builders import (
    HOUR,
    bar,
    equity_daily_bar,
    equity_hour,
    make_dataframe,
    instant,
    pair,
    records,
)
from tests.compare import assert_same_rows

ASSET_OHLCV_COLUMNS = [f"asset_{name}" for name in OHLCV]
CLOSES_SCHEMA = {"symbol": "string", "date_local": "date", "close": "double"}


@pytest.fixture
def tuesday_and_saturday(spark):
    """Return the same four asset bars for both days, a Tuesday equity bar and symbol pairs."""
    ohlcv_by_hour = {
        "08:00": (100, 105, 99, 102, 1),
        "09:00": (102, 104, 101, 103, 2),
        "15:00": (103, 107, 100, 106, 3),
        "16:00": (106, 110, 105, 108, 4),
    }
    hourly = [
        bar(f"{day} {time}", **dict(zip(OHLCV, values, strict=True)))
        for day in ("2024-01-02", "2024-01-06")
        for time, values in reversed(ohlcv_by_hour.items())
    ]
    return (
        make_dataframe(spark, ASSET_HOURLY, hourly),
        staging.stage_equity_daily(
            make_dataframe(spark, EQUITY_DAILY, [equity_daily_bar("2024-01-02")])
        ),
        make_dataframe(
            spark, SYMBOL_PAIRS, [pair(), pair(), pair("aaa"), pair(equity=None)]
        ),
    )


def test_daily_bar_covers_full_day(tuesday_and_saturday):
    hourly, equity, symbol_pairs = tuesday_and_saturday
    daily = periods.daily_bars(hourly)
    assert (
        records(daily, *OHLCV, "daily_return_pct") == [(100, 110, 99, 108, 10, 8.0)] * 2
    )
    paired = pairs.pair_daily(daily, equity, symbol_pairs)
    assert records(
        paired, "date_local", "asset_daily_return_pct", "equity_daily_return_pct"
    ) == [(date(2024, 1, 2), 8.0, 2.0)]


def test_session_bar_covers_9am_to_4pm(tuesday_and_saturday):
    session_bars = pairs.pair_session(*tuesday_and_saturday)
    assert records(
        session_bars, *ASSET_OHLCV_COLUMNS, "asset_return_pct", "equity_return_pct"
    ) == [(102, 107, 100, 106, 5, 3.9216, 2.0)]


def test_dst_transition_days_have_23_and_25_bars(zoned_spark):
    hours_by_day = {"2024-03-10": 23, "2024-11-03": 25}
    hourly = [
        bar(instant(day) + n * HOUR)
        for day, hours in hours_by_day.items()
        for n in range(hours)
    ]
    daily = periods.daily_bars(make_dataframe(zoned_spark, ASSET_HOURLY, hourly))
    assert records(daily, "date_local", "trades") == [
        (date(2024, 3, 10), 23),
        (date(2024, 11, 3), 25),
    ]


def test_daily_bar_uses_latest_version_for_open_and_close_and_sums_all_volume(spark):
    hourly = [
        bar("2024-11-03 01:00-04:00", loaded="2024-11-04", open=1.0),
        bar("2024-11-03 01:00-04:00", loaded="2024-11-09", open=2.0),
        bar("2024-11-03 01:00-05:00", loaded="2024-11-04", close=3.0),
        bar("2024-11-03 01:00-05:00", loaded="2024-11-05", close=None),
    ]
    daily = periods.daily_bars(make_dataframe(spark, ASSET_HOURLY, hourly))
    assert records(daily, "open", "close", "volume", "daily_return_pct") == [
        (2.0, None, 4.0, None)
    ]


def test_equity_bar_at_half_hour_joins_only_with_hour_alignment(spark):
    inputs = (
        make_dataframe(
            spark,
            ASSET_HOURLY,
            [bar("2024-01-02 09:00", close=1.0), bar("2024-01-02 10:00")],
        ),
        staging.stage_equity_hourly(
            make_dataframe(spark, EQUITY_HOURLY, [equity_hour("2024-01-02 09:30")])
        ),
        make_dataframe(spark, SYMBOL_PAIRS, [pair()]),
    )
    assert pairs.pair_hourly(*inputs).isEmpty()
    aligned = pairs.pair_hourly(*inputs, align="hour")
    assert records(aligned, "open_time_local", "asset_close") == [
        (datetime(2024, 1, 2, 9, 30), 1.0)
    ]
    with pytest.raises(ValueError, match="align"):
        pairs.pair_hourly(*inputs, align="nearest")


def test_moving_average_warms_up_over_200_weeks(spark):
    weekly_closes = [
        ("A", date(2018, 1, 1) + timedelta(weeks=n), n + 1) for n in range(205)
    ]
    mart = moving_average.weekly_moving_average(
        make_dataframe(spark, CLOSES_SCHEMA, weekly_closes)
    )
    rows = records(
        mart, "price_usd", "moving_avg", "weeks_in_window", "price_to_avg_ratio"
    )
    assert [rows[week - 1] for week in (1, 2, 199, 200, 201, 205)] == [
        (1, 1.0, 1, 1.0),
        (2, 1.5, 2, 1.3333),
        (199, 100.0, 199, 1.99),
        (200, 100.5, 200, 1.99),
        (201, 101.5, 200, 1.9803),
        (205, 105.5, 200, 1.9431),
    ]


def test_only_point_in_time_average_avoids_lookahead_bias(spark):
    closes = make_dataframe(
        spark, CLOSES_SCHEMA, [("A", date(2024, 1, 1), 10), ("A", date(2024, 1, 7), 30)]
    )
    columns = ("price_usd", "moving_avg", "price_to_avg_ratio")
    assert records(moving_average.weekly_moving_average(closes), *columns)[0] == (
        10,
        30,
        0.3333,
    )
    assert records(moving_average.moving_average_point_in_time(closes), *columns)[
        0
    ] == (10, 10, 1)


def test_daily_bars_ignore_row_order_partitioning_and_other_symbols(spark, awkward_dir):
    hourly = Dataset(spark, awkward_dir).asset_hourly
    symbol_filter = F.col("symbol") == "AAA"
    shuffled = (
        hourly.filter(symbol_filter)
        .repartition(13)
        .sortWithinPartitions(F.desc("close"))
    )
    assert_same_rows(
        periods.daily_bars(shuffled), periods.daily_bars(hourly).filter(symbol_filter)
    )


def test_every_grain_preserves_total_trades(spark, awkward_dir):
    hourly = Dataset(spark, awkward_dir).asset_hourly
    totals = (
        periods.period_bars(hourly, ("day", "week", "quarter"))
        .groupBy("grain")
        .sum("trades")
    )
    assert {row[1] for row in totals.collect()} == {
        hourly.agg(F.sum("trades")).first()[0]
    }
