"""Tests for failure handling in the refresh and the model build."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from barloom.models.pairs import PAIR_DAILY
from barloom.models.periods import daily_bars
from barloom.plans import model_build, refresh
from barloom.plans.queries import refresh_restart
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.downloads import EQUITY_DOWNLOADS
from barloom.sources.tables import (
    ASSET_HOURLY,
    EQUITY_DAILY,
    EQUITY_HOURLY,
    SYMBOL_PAIRS,
)
from tests.builders import (
    RUN_TIME,
    bar,
    candle,
    download,
    equity_csv,
    page,
    pair,
    records,
    write_dataset,
)

NO_DELAY_RETRIES = refresh.RetryPolicy(load_delay_seconds=0)
STEPS = ("load_candles", "reload_equities", "build_models")


@pytest.mark.parametrize(
    ("failing", "calls"),
    [
        ("load_candles", [3, 0, 0]),
        ("reload_equities", [1, 3, 0]),
        ("build_models", [1, 1, 2]),
    ],
)
def test_refresh_aborts_when_step_exhausts_retries(
    monkeypatch, landing, warehouse, failing, calls
):
    steps = [
        Mock(side_effect=OSError("down") if name == failing else None) for name in STEPS
    ]
    for name, step in zip(STEPS, steps, strict=True):
        monkeypatch.setattr(refresh, name, step)
    with pytest.raises(refresh.RefreshError):
        refresh.refresh(landing, warehouse, RUN_TIME, NO_DELAY_RETRIES)
    assert [step.call_count for step in steps] == calls


def test_retry_after_write_does_not_duplicate_bars(land, store, landing, warehouse):
    store(ASSET_HOURLY, *[bar("2025-07-29 09:00")] * 2)
    store(SYMBOL_PAIRS, pair())
    land(
        CANDLE_PAGES, page(1, [candle("2025-07-29 09:00"), candle("2025-07-29 10:00")])
    )
    land(EQUITY_DOWNLOADS, download(1, equity_csv("2025-07-29")))
    written = []

    def fail_once_per_load(table):
        written.append(table)
        if table != EQUITY_HOURLY and written.count(table) == 1:
            raise OSError("lost the connection")

    summary = refresh.refresh(
        landing, warehouse, RUN_TIME, NO_DELAY_RETRIES, fail_once_per_load
    )
    assert written == [
        ASSET_HOURLY,
        ASSET_HOURLY,
        EQUITY_DAILY,
        EQUITY_DAILY,
        EQUITY_HOURLY,
    ]
    assert records(warehouse.read(PAIR_DAILY), "asset_volume") == [(3.0,)]
    assert ("asset_hourly", 3) in records(summary, "model", "row_count")


def test_catalog_tables_reflect_latest_refresh_across_sessions(
    spark, land, store, landing, warehouse
):
    store(SYMBOL_PAIRS, pair())
    reader_session = spark.newSession()
    for close in (10, 11):
        hour = f"2025-07-29 {close}:00:00-04:00"
        land(CANDLE_PAGES, page(close, [candle(hour, close)]))
        land(
            EQUITY_DOWNLOADS,
            download(close, equity_csv("2025-07-29", close=close)),
            download(close + 10, equity_csv(hour, close=close), grain="1h"),
        )
        refresh.refresh(landing, warehouse, RUN_TIME, NO_DELAY_RETRIES)
        for name in ("marts.daily_bars", "staging.stage_asset_hourly"):
            assert records(reader_session.table(name), "close")[-1] == (close,)
        for name in ("staging.stage_equity_daily", "staging.stage_equity_hourly"):
            assert records(reader_session.table(name), "equity_close") == [(close,)]


def test_refresh_restart_is_interrupted_twice_without_retrying(
    monkeypatch, spark, tmp_path
):
    written = []

    def make_fake_loader(*tables):
        def load(*_, on_written):
            for table in tables:
                written.append(table.name)
                on_written(table)

        return load

    monkeypatch.setattr(refresh, "load_candles", make_fake_loader(ASSET_HOURLY))
    monkeypatch.setattr(
        refresh, "reload_equities", make_fake_loader(EQUITY_DAILY, EQUITY_HOURLY)
    )
    refresh_restart(spark, write_dataset(tmp_path))
    assert written == [
        *["asset_hourly"],
        *["asset_hourly", "equity_daily"],
        *["asset_hourly", "equity_daily", "equity_hourly"],
    ]


def test_build_reports_failed_mart_and_skips_downstream_marts(
    monkeypatch, store, warehouse
):
    store(ASSET_HOURLY, bar("2025-07-29 09:00"))
    for table in (EQUITY_DAILY, EQUITY_HOURLY, SYMBOL_PAIRS):
        store(table)

    def failing_daily_bars(hourly):
        return daily_bars(hourly).withColumn(
            "close", F.raise_error("broken").cast("double")
        )

    monkeypatch.setattr(model_build, "daily_bars", failing_daily_bars)
    with pytest.raises(ExceptionGroup, match="failed: marts.daily_bars"):
        model_build.build_models(warehouse)
    built_marts = [mart.name for mart in model_build.MARTS if warehouse.exists(mart)]
    assert built_marts == ["pair_hourly", "pair_session"]
