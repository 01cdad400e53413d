"""Tests for the data quality checks, using inputs with injected errors."""

from datetime import date

from barloom.plans.model_build import MARTS, build_models
from barloom.quality.bars import price_spikes, quarantine_bars
from barloom.quality.gaps import cover_spans, hourly_feed_coverage, hourly_gaps
from barloom.quality.marts import check_marts
from barloom.quality.trading_days import trading_calendar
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


def test_quarantined_bars_list_all_violated_rules(spark, warehouse):
    rows = [
        bar("2024-01-02 10:00", trades=0),
        bar("2024-01-02 11:00", trades=1, open=None, low=0.0),
        bar(
            "2024-01-02 12:00",
            trades=2,
            high=1.0,
            taker_buy_base=9.0,
            loaded="2024-01-02 12:30",
        ),
    ]
    quarantined = quarantine_bars(
        make_dataframe(spark, ASSET_HOURLY, rows), ASSET_HOURLY, warehouse
    )
    assert records(quarantined, "trades", "broken_rules") == [
        (1, ["null_price", "nonpositive"]),
        (2, ["bad_range", "bad_volume", "unfinished"]),
    ]


def test_spike_is_detected_when_adjacent_bars_are_months_apart(spark):
    closes = [10.0, 11.0, 21.0, 100.0, 10.0, 12.0]
    rows = [
        bar(f"2024-{month:02}-01", close=close)
        for month, close in enumerate(closes, start=1)
    ]
    spikes = price_spikes(make_dataframe(spark, ASSET_HOURLY, rows))
    assert records(spikes, "close", "median_close", "neighbours") == [(100.0, 11.0, 5)]


def test_hourly_gaps_ignores_dst_start_and_detects_missing_hour_at_dst_end(spark):
    spring = [bar(f"2024-03-10 {time}", "SPRING") for time in ("01:00", "03:00")]
    autumn = [bar(f"2024-11-03 {time}", "AUTUMN") for time in ("01:00-04:00", "02:00")]
    gaps = hourly_gaps(make_dataframe(spark, ASSET_HOURLY, spring + autumn))
    assert records(gaps, "symbol", "gap_start") == [
        ("AUTUMN", instant("2024-11-03 01:00-05:00"))
    ]


def test_backfill_requests_merge_nearby_gaps_and_split_long_gaps():
    assert cover_spans([(0, 2), (8, 25), (40, 41)], request_hours=10) == [
        {"number": 1, "start": 0, "last": 9, "missing": 4},
        {"number": 2, "start": 10, "last": 19, "missing": 10},
        {"number": 3, "start": 20, "last": 24, "missing": 5},
        {"number": 4, "start": 40, "last": 40, "missing": 1},
    ]


def test_coverage_is_zero_for_outage_and_null_without_listed_symbols(spark):
    symbol_hours = [("OLD", 0), ("OLD", 2), ("NEW", 4)]
    rows = [
        bar(instant("2024-01-01") + hour * HOUR, symbol)
        for symbol, hour in symbol_hours
    ]
    coverage = records(hourly_feed_coverage(make_dataframe(spark, ASSET_HOURLY, rows)))
    assert [ratio for *_, ratio in coverage] == [1.0, 0.0, 1.0, None, 1.0]


def test_calendar_distinguishes_holidays_and_early_closes_from_single_equity_gaps(
    spark,
):
    last_bar_hours = {
        "07-02": [12, 15, 15],
        "07-03": [12, 12, 15],
        "07-05": [12, 15],
        "07-08": [],
    }
    daily = [equity_daily_bar(f"2024-{day}") for day in last_bar_hours]
    hourly = [
        equity_hour(f"2024-{day} {hour}:30", str(symbol))
        for day, hours in last_bar_hours.items()
        for symbol, hour in enumerate(hours)
    ]
    calendar = trading_calendar(
        make_dataframe(spark, EQUITY_DAILY, daily),
        make_dataframe(spark, EQUITY_HOURLY, hourly),
    )
    assert records(calendar, "date_local", "day_type") == [
        (date(2024, 7, 2), "open"),
        (date(2024, 7, 3), "early_close"),
        (date(2024, 7, 4), "holiday"),
        (date(2024, 7, 5), "open"),
        (date(2024, 7, 6), "weekend"),
        (date(2024, 7, 7), "weekend"),
        (date(2024, 7, 8), "open"),
    ]


def test_check_marts_detects_raw_table_changes_after_build(spark, store, warehouse):
    store(ASSET_HOURLY, bar("2024-01-02 10:00"), bar("2024-01-02 10:00", "BBB"))
    store(EQUITY_DAILY, equity_daily_bar("2024-01-02"))
    store(EQUITY_HOURLY)
    store(SYMBOL_PAIRS, pair())
    build_models(warehouse)

    late_bars = [bar("2024-01-02 09:00", "BBB"), bar("2024-01-02 09:00", "NEW")]
    warehouse.append(ASSET_HOURLY, make_dataframe(spark, ASSET_HOURLY, late_bars))
    store(EQUITY_DAILY, equity_daily_bar("2024-01-02", close=25.5))
    assert records(
        check_marts(warehouse, warehouse).filter("NOT agrees").drop("agrees")
    ) == [
        ("daily_bars", "BBB", 1, 1),
        ("daily_bars", "NEW", 0, 1),
        ("modelled_market_cap", "NEW", 0, 1),
        ("pair_daily", "AAA", 1, 1),
        ("pair_session", "AAA", 1, 1),
        ("weekly_moving_average", "NEW", 0, 1),
    ]


def test_changed_close_or_volume_flags_all_dependent_marts(store, warehouse):
    hour = "2024-01-02 10:00"
    high_volume_bar = bar("2024-01-03 10:00", volume=1e15)
    store(ASSET_HOURLY, bar(hour), high_volume_bar)
    store(EQUITY_DAILY, equity_daily_bar("2024-01-02"))
    store(EQUITY_HOURLY, equity_hour(hour))
    store(SYMBOL_PAIRS, pair())
    build_models(warehouse)

    def find_stale_marts_after(**overrides):
        store(ASSET_HOURLY, bar(hour, **overrides), high_volume_bar)
        return {
            row.mart
            for row in check_marts(warehouse, warehouse).collect()
            if not row.agrees
        }

    assert find_stale_marts_after(close=999.0) == {mart.name for mart in MARTS}
    assert find_stale_marts_after(volume=1.001) == {
        "daily_bars",
        "pair_daily",
        "pair_hourly",
        "pair_session",
    }
