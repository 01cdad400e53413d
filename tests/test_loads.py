"""Tests for loads and table maintenance: incremental resume, idempotency and bad input."""

from datetime import date, datetime
from pathlib import Path

import pytest

from barloom.models.periods import DAILY_BARS, daily_bars
from barloom.plans import drills, upkeep
from barloom.plans.asset_load import load_candles
from barloom.plans.deliveries import RESPONSE_LOG, load_new_responses
from barloom.plans.equity_load import extend_equity_history, reload_equities
from barloom.plans.market_cap_load import load_reported_market_cap
from barloom.plans.reports import LoadReport
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.charts import CHART_PAGES, SERIES_COLUMNS
from barloom.sources.downloads import EQUITY_DOWNLOADS
from barloom.sources.quarantine import quarantine_table
from barloom.sources.tables import (
    ASSET_HOURLY,
    EQUITY_DAILY,
    EQUITY_HOURLY,
    REPORTED_MARKET_CAP,
)
from barloom.sources.warehouse import TableError
from tests.builders import (
    HOUR,
    RUN_TIME,
    bar,
    candle,
    chart,
    download,
    equity_csv,
    equity_daily_bar,
    equity_hour,
    make_dataframe,
    instant,
    page,
    records,
)
from tests.compare import assert_same_rows


def test_initial_load_reports_rows_and_rerun_is_noop(land, landing, warehouse):
    hours = [
        "2016-12-31 23:00",
        "2017-01-01 00:00",
        "2025-07-30 17:00",
        "2025-07-30 18:00",
    ]
    land(CANDLE_PAGES, page(1, [candle(hour) for hour in hours], fetched="2025-08-01"))
    assert load_candles(landing, warehouse, RUN_TIME) == LoadReport(
        "raw.asset_hourly", 2, datetime(2017, 1, 1), datetime(2025, 7, 30, 17), 2
    )
    files = sorted(warehouse.read(ASSET_HOURLY).inputFiles())
    assert load_candles(landing, warehouse, RUN_TIME) == LoadReport(
        "raw.asset_hourly", 0, None, None, 2
    )
    assert sorted(warehouse.read(ASSET_HOURLY).inputFiles()) == files


@pytest.mark.parametrize("new_bars", [2, 5])
def test_interrupt_append_leaves_single_month_batch_partially_written(
    spark, land, store, landing, warehouse, monkeypatch, new_bars
):
    hours = [f"2025-07-29 {hour:02d}:00" for hour in range(new_bars + 1)]
    store(ASSET_HOURLY, bar(hours[0]))
    land(CANDLE_PAGES, page(1, [candle(hour) for hour in hours]))
    snapshots = []

    def snapshot_and_load(*args):
        on_disk_df = spark.read.parquet(warehouse.location(ASSET_HOURLY))
        snapshots.append(
            {open_time for (open_time,) in records(on_disk_df, "open_time_utc")}
        )
        return load_candles(*args)

    monkeypatch.setattr(drills, "load_candles", snapshot_and_load)
    counts = drills.interrupt_append(landing, warehouse, RUN_TIME)
    _, interrupted_snapshot = snapshots
    assert (
        {instant(hours[0]), instant(hours[-1])}
        <= interrupted_snapshot
        < set(map(instant, hours))
    )
    assert records(counts, "rows_before", "rows_at_stop", "rows_after") == [
        (1, len(hours), len(hours))
    ]


def test_load_resumes_between_repeated_dst_hours(land, store, landing, warehouse):
    first = "2024-11-03 01:00-04:00"
    second = "2024-11-03 01:00-05:00"
    store(ASSET_HOURLY, bar(first, close=1.0))
    land(CANDLE_PAGES, page(1, [candle(first, 2), candle(second, 3)]))
    load_candles(landing, warehouse, RUN_TIME)
    assert records(warehouse.read(ASSET_HOURLY), "open_time_utc", "close") == [
        (instant(first), 1.0),
        (instant(second), 3.0),
    ]


def test_deduplication_keeps_latest_by_fetch_time_page_and_position(
    land, landing, warehouse
):
    hour = "2025-07-29 10:00"
    land(
        CANDLE_PAGES,
        page(9, [candle(hour, 1)], fetched="2025-07-29 12:00"),
        page(2, [candle(hour, 2)]),
        page(3, [candle(hour, 3), candle(hour, None)]),
    )
    load_candles(landing, warehouse, RUN_TIME)
    assert records(warehouse.read(ASSET_HOURLY), "close") == [(None,)]


@pytest.mark.parametrize(("closed_only", "stored_close"), [(True, 2.0), (False, 1.0)])
def test_closed_only_skips_incomplete_candles(
    land, landing, warehouse, closed_only, stored_close
):
    for page_id, fetched in enumerate(
        ["2025-07-30 10:59:59.999", "2025-07-30 11:00"], start=1
    ):
        land(
            CANDLE_PAGES,
            page(page_id, [candle("2025-07-30 10:00", page_id)], fetched=fetched),
        )
        load_candles(landing, warehouse, RUN_TIME, closed_only)
    assert records(warehouse.read(ASSET_HOURLY), "close") == [(stored_close,)]


def test_load_fails_on_corrupt_table_without_rebuilding(
    land, store, landing, warehouse
):
    store(ASSET_HOURLY, bar("2025-07-01"))
    land(CANDLE_PAGES, page(1, [candle("2025-07-29 10:00")]))
    location = warehouse.location(ASSET_HOURLY)
    # Simulate corruption with a file that is not valid Parquet.
    Path(location, "year=2025/month=7/damaged.parquet").write_text("not a table at all")
    with pytest.raises(Exception, match="damaged.parquet"):
        load_candles(landing, warehouse, RUN_TIME)
    assert warehouse.location(ASSET_HOURLY) == location


def test_load_fails_on_missing_publish_marker(land, store, landing, warehouse):
    store(ASSET_HOURLY, bar("2025-07-01"))
    land(CANDLE_PAGES, page(1, [candle("2025-07-29 10:00")]))
    Path(warehouse.location(ASSET_HOURLY), "_PUBLISHED").unlink()
    with pytest.raises(TableError, match="damaged"):
        load_candles(landing, warehouse, RUN_TIME)


def test_load_skips_processed_files_and_ingests_late_arrivals(land, landing, warehouse):
    def land_responses(response_id, symbol, time, fetched):
        points = [[1704067200000, response_id]]
        land(CANDLE_PAGES, page(response_id, [candle(time)], symbol, fetched))
        land(
            EQUITY_DOWNLOADS,
            download(response_id, equity_csv(time[:10]), fetched=fetched),
        )
        land(CHART_PAGES, chart(response_id, dict.fromkeys(SERIES_COLUMNS, points)))

    def load_and_corrupt_files(run_no):
        log = records(
            load_new_responses(landing, warehouse, RUN_TIME, run_no).drop("subject")
        )
        for file in Path(str(landing.root)).rglob("*.json"):
            # Overwrite with invalid JSON so that any run that rereads the file fails.
            file.write_text("no longer JSON")
        return log

    land_responses(1, "AAA", "2025-07-29 10:00", "2025-07-30")
    load_and_corrupt_files(1)
    land_responses(2, "OLD", "2018-01-02 10:00", "2018-01-03")
    assert (log := load_and_corrupt_files(2)) == [
        ("candle_pages", 1, "ok", 1, 1, 1),
        ("candle_pages", 2, "ok", 2, 1, 1),
        ("chart_pages", 1, "ok", 1, 1, 0),
        ("chart_pages", 2, "ok", 2, 1, 1),
        ("equity_downloads", 1, "ok", 1, 1, 1),
        ("equity_downloads", 2, "ok", 2, 0, 0),
    ]
    files = set(Path(str(warehouse.root)).rglob("*"))
    assert (
        load_and_corrupt_files(3) == log
        and set(Path(str(warehouse.root)).rglob("*")) == files
    )


def test_old_pages_are_reprocessed_for_later_run_and_restored_table(
    land, store, landing, warehouse
):
    hours = ["2019-01-01 10:00", "2025-07-30 17:00", "2025-07-30 18:00"]
    land(CANDLE_PAGES, page(1, [candle(hour) for hour in hours], fetched="2025-08-01"))
    assert load_candles(landing, warehouse, RUN_TIME).rows_loaded == 2
    assert load_candles(landing, warehouse, RUN_TIME + HOUR).rows_loaded == 1
    store(ASSET_HOURLY, bar(hours[0]))
    assert load_candles(landing, warehouse, RUN_TIME + HOUR).rows_loaded == 2


def test_failed_or_empty_download_preserves_existing_equity_rows(
    land, store, landing, warehouse
):
    symbols = ("BAD", "EMPTY", "OK", "QUIET")
    store(EQUITY_DAILY, *[equity_daily_bar("2024-01-02", symbol) for symbol in symbols])
    land(
        EQUITY_DOWNLOADS,
        download(1, "<html>", "BAD"),
        download(2, equity_csv(), "EMPTY"),
        download(3, equity_csv("2025-07-29", "2025-07-30"), "OK"),
        download(4, None, "UNKNOWN"),
    )
    report = reload_equities(landing, warehouse, RUN_TIME)
    assert records(
        report, "symbol", "outcome", "download_id", "rows_before", "rows_after"
    ) == [
        ("BAD", "refused", None, 1, 1),
        ("EMPTY", "refused", None, 1, 1),
        ("OK", "loaded", 3, 1, 2),
        ("QUIET", "not_fetched", None, 1, 1),
        ("UNKNOWN", "refused", None, 0, 0),
    ]
    first_run_df = warehouse.read(EQUITY_DAILY)
    reload_equities(landing, warehouse, RUN_TIME)
    assert_same_rows(warehouse.read(EQUITY_DAILY), first_run_df)
    assert records(
        warehouse.read(quarantine_table(EQUITY_DOWNLOADS)), "download_id"
    ) == [(1,), (4,)]


def test_history_is_adjusted_for_stock_split_only_once(land, store, landing, warehouse):
    overlap_times = [f"2025-07-22 {hour}:00:00-04:00" for hour in (10, 11, 12)]
    closes = zip(
        ["2023-01-03 10:00", *overlap_times], [80.0, 100.0, 100.0, 7.0], strict=True
    )
    store(EQUITY_HOURLY, *[equity_hour(time, close=close) for time, close in closes])
    land(
        EQUITY_DOWNLOADS, download(1, equity_csv(*overlap_times, close=25), grain="1h")
    )
    for _ in range(2):
        history = extend_equity_history(landing, warehouse, RUN_TIME)
        assert records(history, "origin", "close") == [
            *[("fresh", 25.0)] * 3,
            ("stored", 20.0),
        ]


def test_market_cap_load_reports_date_range(land, landing, warehouse):
    points = [[1704067200000, 1.0], [1704153600000, 2.0], [1704153600000, 3.0]]
    land(
        CHART_PAGES,
        chart(1, dict(prices=points, market_caps=points, total_volumes=points[:2])),
    )
    assert load_reported_market_cap(landing, warehouse, RUN_TIME) == LoadReport(
        "raw.reported_market_cap", 5, date(2023, 12, 31), date(2024, 1, 1), 5
    )


def test_market_caps_are_kept_on_invalid_response_and_cleared_on_empty(
    land, landing, warehouse
):
    valid_payload = dict.fromkeys(SERIES_COLUMNS, [[1704067200000, 1.0]])
    loaded = [("aaa",)]
    cases = [
        (valid_payload, loaded),
        ({"status": "busy"}, loaded),
        (valid_payload | {"market_caps": []}, []),
    ]
    for chart_id, (payload, expected_coins) in enumerate(cases):
        land(CHART_PAGES, chart(chart_id, payload))
        load_reported_market_cap(landing, warehouse, RUN_TIME)
        assert records(warehouse.read(REPORTED_MARKET_CAP), "coin") == expected_coins


def test_compaction_returns_removed_row_count(store, warehouse):
    hours = ["2024-11-03 01:00-04:00", "2024-11-03 01:00-05:00"]
    store(
        ASSET_HOURLY,
        *[bar(hour) for hour in hours * 2],
        bar(hours[0], loaded="2024-11-04"),
    )
    assert [upkeep.compact_hourly_bars(warehouse) for _ in range(2)] == [3, 0]


def test_corrections_before_high_water_mark_are_upserted_once(
    land, store, landing, warehouse
):
    missing, changed, unchanged, newer = (
        f"2025-07-01 {hour}:00" for hour in (10, 11, 12, 13)
    )
    store(
        ASSET_HOURLY,
        bar(changed),
        bar(unchanged, close=None),
        bar(newer, loaded="2025-07-30 17:30"),
    )
    candles = [
        candle(missing, 1),
        candle(changed, 2),
        candle(unchanged, None),
        candle(newer, 3),
    ]
    land(CANDLE_PAGES, page(1, candles))
    changes = upkeep.merge_corrected_candles(landing, warehouse, RUN_TIME)
    assert records(changes, "close", "outcome") == [(1.0, "inserted"), (2.0, "updated")]
    assert upkeep.merge_corrected_candles(landing, warehouse, RUN_TIME).isEmpty()
    assert records(warehouse.read(ASSET_HOURLY), "close") == [
        (None,),
        (1.0,),
        (2.0,),
        (11.0,),
    ]


def test_late_arriving_correction_does_not_override_newer_fetch(
    land, store, landing, warehouse
):
    hour = "2025-07-01 10:00"
    store(ASSET_HOURLY, bar(hour))
    for response in (
        page(1, [candle(hour)]),
        page(2, [candle(hour, 2)], fetched="2025-07-25"),
    ):
        land(CANDLE_PAGES, response)
        assert upkeep.merge_corrected_candles(landing, warehouse, RUN_TIME).isEmpty()


def test_incremental_update_is_idempotent_and_matches_full_rebuild(spark, warehouse):
    old_bars = [
        bar("2023-05-01 10:00", loaded="2023-05-02"),
        bar("2025-06-01 10:00", loaded="2025-06-02"),
    ]
    hourly = make_dataframe(
        spark,
        ASSET_HOURLY,
        [*old_bars, bar("2025-06-01 11:00"), bar("2025-07-02 10:00")],
    )
    initial_mart = warehouse.replace(
        DAILY_BARS, daily_bars(make_dataframe(spark, ASSET_HOURLY, old_bars))
    )
    initial_files = initial_mart.inputFiles()
    for _ in range(2):
        assert (
            upkeep.update_daily_bars(hourly, warehouse, datetime(2025, 7, 1)).count()
            == 2
        )
        assert_same_rows(warehouse.read(DAILY_BARS), daily_bars(hourly))
    assert len(set(initial_files) & set(warehouse.read(DAILY_BARS).inputFiles())) == 1


def test_response_log_counts_rows_written_by_interrupted_runs(
    land, store, landing, warehouse, monkeypatch
):
    def run_with_append_failure(failing_table):
        def append_or_fail(target, df, append=warehouse.append):
            if target == failing_table:
                raise InterruptedError
            append(target, df)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(warehouse, "append", append_or_fail)
            load_new_responses(landing, warehouse, RUN_TIME, 1)

    store(ASSET_HOURLY, bar("2025-07-29 09:00"))
    land(EQUITY_DOWNLOADS, download(1, equity_csv("2025-07-29")))
    land(
        CHART_PAGES,
        chart(1, dict.fromkeys(["prices", "market_caps", "total_volumes"], [[0, 1]])),
    )
    land(
        CANDLE_PAGES, page(1, [candle("2025-07-29 10:00"), candle("2025-07-29 11:00")])
    )
    run_with_append_failure(RESPONSE_LOG)
    land(CANDLE_PAGES, page(2, [candle("2025-07-29 12:00")]))
    run_with_append_failure(ASSET_HOURLY)
    land(CANDLE_PAGES, page(3, [candle("2025-07-29 12:00")]))
    log = load_new_responses(landing, warehouse, RUN_TIME, 1)
    pages = log.filter(log.source == CANDLE_PAGES.name)
    assert records(pages, "response_id", "rows_loaded") == [(1, 2), (2, 0), (3, 1)]
    assert warehouse.read(ASSET_HOURLY).count() == 4
