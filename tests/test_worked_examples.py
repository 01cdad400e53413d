"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import math
from datetime import date, datetime, timedelta
from itertools import accumulate, cycle, islice
from operator import mul

import pytest

from barloom.catalog import get_all_queries
from tests.builders import (
    HOUR,
    RUN_TIME,
    bar,
    candle,
    chart,
    download,
    epoch_ms,
    equity_csv,
    equity_daily_bar,
    equity_hour,
    instant,
    page,
    pair,
    records,
    write_dataset,
)

QUERIES = get_all_queries()
DST_AMBIGUOUS_HOURS = ("2024-11-03 01:00-04:00", "2024-11-03 01:00-05:00")


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given tables and return its rows without the listed columns."""

    def run_query(name, *drop_cols, **tables):
        data_dir = write_dataset(tmp_path, **{"symbol_pairs": [pair()] * 2} | tables)
        return records(QUERIES[name](spark, data_dir).drop(*drop_cols))

    return run_query


def approx_rows(*rows) -> list[tuple]:
    return [
        tuple(pytest.approx(v, abs=1e-9) if type(v) in (int, float) else v for v in row)
        for row in rows
    ]


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=number)


def daily(closes, symbol="AAA", first=1, step=1, at="10:00", **overrides) -> list[dict]:
    return [
        bar(f"{day(first + step * i)} {at}", symbol, close=close, **overrides)
        for i, close in enumerate(closes)
    ]


def equity_days(closes, symbol="EQ", first=1) -> list[dict]:
    return [
        equity_daily_bar(day(n), symbol, close=close)
        for n, close in enumerate(closes, first)
    ]


def make_compounded_prices(factors, num_days: int) -> list[float]:
    return list(islice(accumulate(cycle(factors), mul, initial=64.0), num_days))


def make_coin_chart(chart_id, coin, prices=((1, 1),), caps=()) -> dict:
    series = {"prices": prices, "market_caps": caps, "total_volumes": ()}
    payload = {
        name: [[epoch_ms(str(day(n))), v] for n, v in points]
        for name, points in series.items()
    }
    return chart(chart_id, payload, coin)


def make_halving_schedule(genesis_day: int, epoch_blocks=3, epochs=1) -> list[tuple]:
    return [("aaa", day(genesis_day), 1, 50.0, epoch_blocks, epochs)]


def test_ratio_of_one_counts_as_above_and_null_ratio_does_not_end_streak(run):
    bars = daily([10, 10, 4, None, 4, 22], step=7)
    assert run("moving_average_spells", "symbol", asset_hourly=bars) == approx_rows(
        (day(1), day(8), "above", 2, 1, 1, False, False),
        (day(15), day(29), "below", 2, 0.5, 0.5714, False, False),
        (day(36), day(36), "above", 1, 2.2, 2.2, False, True),
    )


def test_forward_returns_require_exact_date_and_zero_is_not_a_gain(run):
    bars = [
        row
        for close in (10, 12, 5, 20, 0)
        for row in daily([10, close], str(close), step=30)
    ]
    bars += daily([10, 99], "LATE", step=31)
    assert run("forward_returns_by_ratio", asset_hourly=bars) == approx_rows(
        (False, 2, 30, 4, 17.5, 10, 0.5)
    )


def test_epochs_start_at_genesis_stop_with_issuance_and_use_earliest_tied_peak(run):
    tables = dict(
        asset_hourly=daily([99, 10, 20, 20, 8, 0, 16, 4]),
        coin_schedules=make_halving_schedule(2),
    )
    assert run("halving_epoch_returns", "symbol", **tables) == approx_rows(
        (0, day(2), day(4), 3, 2, 20, day(3), 20),
        (1, day(5), day(8), 3, 0.5, 16, day(7), 4),
    )


def test_drawdown_ends_when_price_equals_previous_peak(run):
    assert run(
        "drawdown_episodes", "symbol", asset_hourly=daily([10, 5, None, 5, 10, 8])
    ) == approx_rows(
        (day(1), 10, day(2), 5, -50, day(5), 2), (day(5), 10, day(6), 8, -20, None, 1)
    )


def test_power_law_fit_requires_thirty_days_after_genesis(run):
    closes = [99, *(3 * age**2 for age in range(1, 31))]
    bars = daily(closes) + daily(closes[:-1], "SHORT", coin="aaa")
    assert run(
        "power_law_trend", asset_hourly=bars, coin_schedules=make_halving_schedule(1)
    ) == approx_rows(("AAA", 30, math.log(3), 2, 1, day(31), 2700, 1))


def test_backtest_uses_one_day_lag_and_strict_thresholds(run):
    # The ratios are 1, 0.8, 1.5, 1 and 0.2667.
    actual = run(
        "ratio_rule_backtest",
        "symbol",
        asset_hourly=daily([18, 12, 30, 20, 4.5], step=7),
    )
    assert actual[:5] == approx_rows(
        *((0.8, sell_above, 0, 0, 1, 1, 0.25) for sell_above in (1.2, 1.5, 2)),
        (0.9, 1.2, 2, 1, 0.999**2 * 20 / 30, 0.999**2 * 20 / 30, 0.25),
        (0.9, 1.5, 1, 3, 0.999 * 4.5 / 30, 0.999 * 4.5 / 30, 0.25),
    )


def test_relative_volume_uses_thirty_day_lookback_of_latest_bar_versions(run):
    bars = [
        bar("2024-01-01 10:00"),
        bar("2024-01-01 23:00", volume=3, quote_volume=50, trades=2),
        bar("2024-01-01 12:00", volume=-1),
        bar("2024-01-31 10:00", volume=9, loaded="2024-02-01"),
        bar("2024-01-31 10:00", volume=2, trades=0),
        bar("2024-02-01 10:00", volume=5),
    ]
    assert run("daily_order_flow", "symbol", asset_hourly=bars) == approx_rows(
        (day(1), 4, 15, 0.25, 20, None),
        (day(31), 2, 5, 0.25, None, 0.5),
        (day(32), 5, 2, 0.1, 10, 2.5),
    )


def test_ambiguous_dst_hours_share_hour_of_week_bucket(run):
    bars = [bar(DST_AMBIGUOUS_HOURS[0]), bar(DST_AMBIGUOUS_HOURS[1], close=7, trades=2)]
    bars += [bar("2024-11-04", close=10), bar("2024-11-05", open=0)]
    assert run("hour_of_week_profile", "coin", asset_hourly=bars) == approx_rows(
        (1, 0, 1, 1, 0, 0, 0.25), (7, 1, 2, 3, -10, 20, 0.75)
    )


def test_composite_interpolates_median_and_breaks_lead_symbol_ties_by_code_point(run):
    quotes = [
        ("a", 0, 10, 2),
        ("B", 0, 20, 2),
        ("B", 30, 30, 1),
        ("C", 0, 90, 1),
        ("D", 0, 1, 0),
    ]
    bars = [
        bar(f"2024-01-01 10:{minute:02}", symbol, coin="c", close=close, volume=volume)
        for symbol, minute, close, volume in quotes
    ]
    assert run("coin_composite_hourly", asset_hourly=bars) == approx_rows(
        ("c", instant("2024-01-01 10:00"), 3, 6, 30, 25, 10, 90, "B")
    )


def test_market_share_groups_by_local_month_and_unmatched_bar_has_null_premium(run):
    bars = [
        bar("2024-01-31 22:00", "A", coin="c"),
        bar("2024-01-31 23:00", "A", coin="c", close=10),
        bar("2024-01-31 23:00", "B", coin="c", close=30, quote_volume=60),
        bar("2024-02-01 00:00", "B", coin="c"),
    ]
    assert run("coin_market_share", "coin", asset_hourly=bars) == approx_rows(
        (day(1), "A", 20, 0.25, 1, 0.5, 0.5),
        (day(1), "B", 60, 0.75, 1, 1.5, 1.5),
        (day(32), "B", 10, 1, 0, None, None),
    )


def test_market_cap_ranking_uses_last_positive_value_and_ranks_ties_equally(run):
    charts = [
        make_coin_chart(1, "a", caps=[(1, 10), (8, 60)]),
        make_coin_chart(2, "b", caps=[(1, 45), (8, 40), (8, 0)]),
        make_coin_chart(3, "c", caps=[(1, 99), (1, 45)]),
    ]
    assert run("market_cap_ranking", chart_pages=charts) == approx_rows(
        ("a", day(1), 10, 3, 10, None),
        ("a", day(8), 60, 1, 60, 2),
        ("b", day(1), 45, 1, 45, None),
        ("b", day(8), 40, 2, 40, -1),
        ("c", day(1), 45, 1, 45, None),
    )


def test_constituent_changes_do_not_affect_index_level(run):
    charts = [
        make_coin_chart(1, "stays", [(1, 10), (2, 20), (3, 20)], [(1, 300), (2, 100)]),
        make_coin_chart(2, "leaves", [(1, 10), (2, 5)], [(1, 100), (2, 50)]),
        make_coin_chart(3, "joins", [(2, 1), (3, 3)], [(2, 100)]),
    ]
    assert run("cap_weighted_index", chart_pages=charts) == approx_rows(
        (day(2), 2, 1.625, 162.5), (day(3), 2, 2, 325)
    )


def test_zero_return_has_distinct_sign_and_constant_returns_have_null_correlation(run):
    bars = daily([11, 10, 9]) + daily([12] * 3, at="20:00")
    equity_bars = equity_days([60, 50, 40])
    assert run(
        "pair_window_comparison", *pair(), asset_hourly=bars, equity_daily=equity_bars
    ) == approx_rows(
        (2024, "full_day", 3, 1 / 3, None, None), (2024, "session", 3, 1, 1, 2)
    )


def test_proxy_screen_requires_twenty_days_of_varying_returns_and_breaks_ties_by_symbol(
    run,
):
    bars = daily([11, 9] * 10, "B") + daily([9, 11] * 10, "a")
    prices = {
        "UP": [60, 40] * 10,
        "TIE": [60, 40] * 10,
        "DOWN": [45, 55] * 10,
        "FLAT": [51] * 20,
    }
    prices["SHORT"] = prices["UP"][:19]
    equity_bars = [
        row for symbol, closes in prices.items() for row in equity_days(closes, symbol)
    ]
    assert run(
        "equity_proxy_screen", "year", asset_hourly=bars, equity_daily=equity_bars
    ) == approx_rows(
        (1, "B", "TIE", 20, 1, 2),
        (2, "B", "UP", 20, 1, 2),
        (3, "B", "DOWN", 20, -1, -1),
    )


def test_positive_lag_means_asset_leads_equity(run):
    bars = daily([11, 9] * 5, at="08:00") + daily([11, 9, 10] * 3, at="11:00")
    equity_bars = [
        equity_hour(f"{day(n)} 10:30", close=c) for n, c in enumerate([60, 40] * 5, 1)
    ]
    assert run(
        "pair_lead_lag", *pair(), asset_hourly=bars, equity_hourly=equity_bars
    ) == approx_rows((-1, 9, None), (2, 10, 1))


def test_load_summary_includes_duplicates_in_counts_and_running_totals(run):
    first, second, third = (datetime(2024, 1, n) for n in (1, 2, 3))
    bars = [
        *[bar(first, loaded=second)] * 2,
        bar(first, loaded=third),
        bar(second, loaded=third),
    ]
    assert run(
        "load_summary", "symbol", asset_hourly=bars, equity_daily=equity_days([1])
    ) == [
        ("asset_hourly", second, 2, first, first, 2),
        ("asset_hourly", third, 2, first, second, 4),
        ("equity_daily", datetime(2025, 7, 23, 18), 1, first, first, 1),
    ]


def test_load_delays_across_both_dst_transitions(run):
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    dst_gap = datetime(2025, 3, 9, 2, 30)
    bars = [bar("2024-11-03", loaded=dst_overlap)]
    bars += [
        bar(DST_AMBIGUOUS_HOURS[0], loaded=load_time)
        for load_time in (dst_overlap, dst_gap)
    ]
    delay_ms = epoch_ms("2025-03-09 07:30Z") - epoch_ms(DST_AMBIGUOUS_HOURS[1]) + 1
    assert run("load_delays", asset_hourly=bars) == [
        (dst_overlap, epoch_ms("2024-11-03 05:30Z"), 2, 1, -1_799_999, 1, 1_800_001, 0),
        (dst_gap, epoch_ms("2025-03-09 07:30Z"), 1, 1, delay_ms, delay_ms, delay_ms, 1),
    ]


def test_missed_runs_count_weekdays_excluding_endpoints(run):
    bars = [
        bar("2025-07-22 23:00"),
        bar("2025-07-31", "BBB", loaded="2025-07-31 18:00"),
    ]
    assert run("source_freshness", "source", "last_load", asset_hourly=bars) == [
        ("AAA", date(2025, 7, 22), 8, 9, 4),
        ("BBB", date(2025, 7, 31), -1, 0, 0),
    ]


def test_revision_history_is_null_safe_and_reverted_values_create_new_version(run):
    load_times = [datetime(2024, 2, n) for n in (1, 2, 3, 4)]
    bars = [
        bar("2024-01-01", loaded=t, close=c)
        for t, c in zip(load_times, [None, None, 5, None])
    ]
    bars += [bar("2024-01-02", loaded=load_time) for load_time in load_times]
    actual = run(
        "bar_revision_history", "symbol", "open", "high", "low", asset_hourly=bars * 2
    )
    assert [row[1:5] for row in actual] == [
        (1, load_times[0], load_times[2], None),
        (2, load_times[2], load_times[3], 5),
        (3, load_times[3], None, None),
    ]


def test_restatements_compare_final_rows_of_symbols_with_a_snapshot(run):
    stored_bars = [
        *equity_days([7, 51, 102]),
        equity_daily_bar(day(2), close=1, volume=5),
    ]
    tables = dict(
        equity_daily=stored_bars + equity_days([1], "QUIET"),
        equity_downloads=[download(1, equity_csv(day(2), day(3), day(4)))],
    )
    assert run("equity_restatements", "symbol", **tables) == [
        (day(1), "removed", 7, None, 100, None, None),
        (day(3), "changed", 102, 51, 100, 100, 0.5),
        (day(4), "added", None, 51, None, 100, None),
    ]


def test_grain_reconciliation_has_inclusive_tolerance_of_one_thousandth(run):
    closes = {1: 999, 2: 1001, 3: 1001.1, 5: 1}
    hourly_bars = [
        equity_hour(f"{day(n)} 10:00", close=close) for n, close in closes.items()
    ]
    daily_bars = equity_days([1000] * 5, first=0)
    actual = run(
        "equity_grain_reconcile", equity_hourly=hourly_bars * 2, equity_daily=daily_bars
    )
    assert [(row[2], row[-1]) for row in actual] == [
        *[(1, "match")] * 2,
        *[(1, "differs"), (0, "no_hourly"), (1, "no_daily")],
    ]


def test_forward_fills_invalid_and_missing_bars_with_last_valid_close(run):
    bars = [
        bar("2024-11-02 23:00", close=None),
        bar("2024-11-03 00:00"),
        bar("2024-11-03 00:30", close=10, volume=None),
        bar(DST_AMBIGUOUS_HOURS[0], loaded="2024-11-04"),
        bar(DST_AMBIGUOUS_HOURS[0], volume=-1),
        bar("2024-11-03 02:00"),
        bar("2024-11-03 03:00", low=0),
    ]
    assert [row[2:] for row in run("clean_hourly_series", asset_hourly=bars)] == [
        (10, 12, 9, 10, None, 1, "bar", 0),
        (10, 10, 10, 10, 0, 0, "rejected", 1),
        (10, 10, 10, 10, 0, 0, "missing", 2),
        (10, 12, 9, 11, 1, 1, "bar", 0),
    ]


def test_supply_is_zero_before_genesis_and_capped_after_last_epoch(run):
    bars = daily([2, 2, None], step=5) + daily([2], "UNKNOWN")
    tables = dict(asset_hourly=bars, coin_schedules=make_halving_schedule(2, epochs=2))
    assert run("scheduled_market_cap", "date_local", "coin", "price_usd", **tables) == [
        ("AAA", -1, 0, 0),
        ("AAA", 4, 175, 350),
        ("AAA", 9, 225, None),
        ("UNKNOWN", None, None, None),
    ]


def test_mean_market_cap_ratio_uses_thirty_calendar_day_window(run):
    caps = [(1, 100), (30, 50), (31, 25)]
    tables = dict(
        asset_hourly=[bar(str(day(n)), close=2) for n in (1, 2, 30, 31)],
        coin_schedules=make_halving_schedule(-9, epoch_blocks=1),
        chart_pages=[make_coin_chart(1, "aaa", caps=caps)],
    )
    assert run("market_cap_reconcile", "symbol", "coin", **tables) == approx_rows(
        (day(1), 100, 100, 1, 1), (day(30), 100, 50, 2, 1.5), (day(31), 100, 25, 4, 3)
    )


def test_pair_coverage_counts_distinct_times_and_keeps_unknown_symbols(run):
    tables = dict(
        asset_hourly=[
            bar(f"2024-01-{at}") for at in ("01 09:00", "02 16:00", "06 10:00")
        ]
        * 2,
        equity_daily=equity_days([1] * 4) * 2,
        equity_hourly=[
            equity_hour(f"2024-01-01 {at}") for at in ("09:00", "09:30", "10:00")
        ],
        symbol_pairs=[pair(), pair(), pair("aaa", "EQ "), pair(None)],
    )
    assert run("pair_coverage", **tables) == [
        ("AAA", "EQ", 3, 4, 2, 1, 3, 1, 2),
        ("aaa", "EQ ", *[0] * 7),
    ]


def test_scheduled_load_includes_pages_fetched_at_or_before_run_time(run):
    first = "2025-07-28 10:00"
    second = "2025-07-28 11:00"
    pages = [
        page(1, [candle(first)], fetched="2025-07-28 18:15"),
        page(2, [candle(first), candle(second)], fetched="2025-07-29 18:15:00.001"),
        page(3, "<html>", "BAD"),
    ]
    start_ms = epoch_ms("2017-01-01")
    assert [
        (run_at.day, *rest)
        for run_at, *rest in run("scheduled_loads", candle_pages=pages)
    ] == [
        (28, "AAA", start_ms, "full", 1, 1),
        (29, "AAA", epoch_ms(second), "incremental", 0, 1),
        (30, "AAA", epoch_ms(second), "incremental", 1, 2),
        (30, "BAD", start_ms, "full", 0, 0),
    ]


def test_request_plan_paginates_by_thousand_hours_up_to_run_time(run):
    lag_hours = {"DONE": 0, "FULL": 1000, "MORE": 1001}
    bars = [
        bar(instant(RUN_TIME) - (lag + 1) * HOUR, symbol)
        for symbol, lag in lag_hours.items()
    ]
    end_ms, hour_ms = epoch_ms(RUN_TIME), 3_600_000
    assert run("candle_request_plan", asset_hourly=bars) == [
        ("FULL", 1, end_ms - 1000 * hour_ms, end_ms),
        ("MORE", 1, end_ms - 1001 * hour_ms, end_ms - hour_ms),
        ("MORE", 2, end_ms - hour_ms, end_ms),
    ]


def test_normalize_headers_includes_unknown_grains(run):
    downloads = [download(1, "Week,CLOSE\n1,2", grain="1wk")]
    assert run("normalize_headers", equity_downloads=downloads) == [
        (1, 1, "Week", "week"),
        (1, 2, "CLOSE", "close"),
    ]


def test_audit_rejects_trailing_content_after_valid_json(run):
    valid_page = page(0, [candle("2025-07-28 10:00")])["payload"]
    valid_chart = make_coin_chart(0, "aaa")["payload"]
    suffixes = [
        "",
        ",null]<html>",
        ",null] junk",
        ",[[0]]]",
        ',{"prices":[[0]]}]',
        ",null",
        "]",
    ]
    tables = dict(
        candle_pages=[
            page(i, valid_page + suffix) for i, suffix in enumerate(suffixes)
        ],
        chart_pages=[
            chart(i, valid_chart + suffix) for i, suffix in enumerate(suffixes)
        ],
    )
    assert [row[3] for row in run("landing_audit", **tables)] == [
        "ok",
        *["bad"] * 6,
    ] * 2
