"""Streaming tests for late-arriving data, batch replay and failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barloom.plans.asset_load import load_candles
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.dataset import Dataset
from barloom.sources.tables import ASSET_HOURLY, EQUITY_HOURLY, SYMBOL_PAIRS
from barloom.sources.warehouse import Warehouse
from barloom.streaming import summaries
from barloom.streaming.candle_load import stream_candle_pages
from barloom.streaming.pair_matches import PAIR_MATCHES, stream_pair_matches
from barloom.streaming.runner import read_bar_stream
from tests.builders import (
    HOUR,
    RUN_TIME,
    bar,
    candle,
    equity_hour,
    make_dataframe,
    instant,
    page,
    pair,
    records,
)
from tests.compare import assert_same_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Append raw table rows as a single file and return a stream over its directory."""

    def append_source_file(table, *rows):
        source_dir = str(tmp_path / table.name)
        make_dataframe(spark, table, rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        return read_bar_stream(spark, table, source_dir, max_files_per_batch=1)

    return append_source_file


@pytest.fixture
def stop_after_writing(monkeypatch, warehouse):
    """Run a job, injecting a failure after it writes to a table but before the batch commits."""

    def run_with_failure(target_table, job):
        def inject_failure(write):
            def write_then_fail(table, df):
                write(table, df)
                if str(table) == str(target_table):
                    raise OSError("stopped")

            return write_then_fail

        with monkeypatch.context() as patch:
            for name in ("append", "overwrite_partitions"):
                patch.setattr(warehouse, name, inject_failure(getattr(warehouse, name)))
            with pytest.raises(StreamingQueryException, match="stopped"):
                job()

    return run_with_failure


@pytest.mark.parametrize(
    "live", summaries.LIVE_TABLES, ids=lambda live: live.table.name
)
def test_replayed_random_batches_match_single_batch(
    spark, warehouse, awkward_dir, live
):
    hourly_df = Dataset(spark, awkward_dir).asset_hourly
    for batch_id, batch_df in enumerate(hourly_df.randomSplit([1.0, 1.0], seed=1)):
        for _ in range(2):
            live.fold(batch_df, batch_id, warehouse)
    baseline = Warehouse(spark, f"{warehouse.root}/at-once")
    live.fold(hourly_df, 0, baseline)
    scalar_cols = [
        name for name, dtype in live.read(baseline).dtypes if "<" not in dtype
    ]
    assert_same_rows(
        live.read(warehouse).select(scalar_cols),
        live.read(baseline).select(scalar_cols),
    )


def write_corrupt_files(warehouse, partition: str) -> None:
    """Add a corrupt file to the given month partition of each table, so scanning it fails."""
    partition_dirs = list(Path(str(warehouse.root)).glob(f"*/*/edition-*/{partition}"))
    assert partition_dirs
    for partition_dir in partition_dirs:
        (partition_dir / "trap.parquet").write_text("no table")


@pytest.mark.parametrize(
    "live", summaries.LIVE_TABLES, ids=lambda live: live.table.name
)
def test_late_and_new_bars_scan_only_affected_partitions(
    spark, arrive, warehouse, live
):
    latest = instant("2025-06-10")
    weekly_bars = [bar(latest - 168 * HOUR * weeks_ago) for weeks_ago in range(200)]
    needs_full_window = live is summaries.LIVE_AVERAGE_BOARD
    live.follow(
        arrive(ASSET_HOURLY, *(weekly_bars if needs_full_window else weekly_bars[:9])),
        warehouse,
    )
    write_corrupt_files(warehouse, "year=2025/month=5")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    live.follow(arrive(ASSET_HOURLY, bar("2018-01-10"), bar(latest + HOUR)), warehouse)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_pair_and_candle_streams_scan_only_affected_partitions(
    spark, arrive, land, landing, warehouse
):
    def run_streams(page_id, *times):
        assets = arrive(ASSET_HOURLY, *map(bar, times))
        equities = arrive(EQUITY_HOURLY, *map(equity_hour, times))
        stream_pair_matches(
            assets, equities, make_dataframe(spark, SYMBOL_PAIRS, [pair()]), warehouse
        )
        land(CANDLE_PAGES, page(page_id, [candle(time) for time in times]))
        stream_candle_pages(landing, warehouse, RUN_TIME)

    run_streams(1, "2025-05-12 10:00")
    write_corrupt_files(warehouse, "year=2025/month=5")
    run_streams(2, "2018-01-10 10:00", "2025-06-10 10:00")


def test_moving_average_updates_for_current_new_and_revised_weeks(spark, warehouse):
    live = summaries.LIVE_AVERAGE_BOARD
    steps = [
        ("01", 10, 10, 10),
        ("02", 20, 20, 20),
        ("08", 40, 40, 30),
        ("03", 10, 40, 25),
    ]
    for batch_id, (day, close, *expected) in enumerate(
        [*steps, ("09", None, None, 10)]
    ):
        batch_df = make_dataframe(
            spark, ASSET_HOURLY, [bar(f"2024-01-{day}", close=close)]
        )
        live.fold(batch_df, batch_id, warehouse)
        assert records(live.read(warehouse), "price_usd", "moving_avg") == [
            tuple(expected)
        ]


def test_alternating_stream_and_batch_loads_create_no_duplicates(
    land, landing, warehouse
):
    land(CANDLE_PAGES, page(1, [candle("2025-07-25 10:00", 1)]))
    stream_candle_pages(landing, warehouse, RUN_TIME)
    land(CANDLE_PAGES, page(2, [candle("2025-07-25 11:00", 2)]))
    load_candles(landing, warehouse, RUN_TIME + HOUR)
    stream_candle_pages(landing, warehouse, RUN_TIME + 2 * HOUR)
    assert records(warehouse.read(ASSET_HOURLY), "close") == [(1.0,), (2.0,)]


def test_failure_between_write_and_commit_does_not_double_count(
    arrive, stop_after_writing, warehouse
):
    live = summaries.LIVE_DAILY_BARS
    live.follow(arrive(ASSET_HOURLY, bar("2024-01-02 10:00")), warehouse)
    arrive(ASSET_HOURLY, bar("2024-01-02 09:00", open=5.0))
    stream = arrive(ASSET_HOURLY, bar("2024-01-02 11:00", close=7.0))
    stop_after_writing(live.table, lambda: live.follow(stream, warehouse))
    live.follow(stream, warehouse)
    assert records(live.read(warehouse), "open", "close", "trades") == [(5.0, 7.0, 3)]


def test_late_bar_merges_two_runs_and_removes_originals(arrive, warehouse):
    live = summaries.LIVE_FEED_RUNS
    start = instant("2024-12-31 23:00")
    live.follow(arrive(ASSET_HOURLY, bar(start), bar(start + 3 * HOUR)), warehouse)
    assert live.read(warehouse).count() == 2
    live.follow(arrive(ASSET_HOURLY, bar(start + 1.5 * HOUR)), warehouse)
    assert records(live.read(warehouse)) == [("AAA", start, start + 3 * HOUR, 3)]


def test_pair_join_handles_late_data_on_either_side(
    spark, arrive, stop_after_writing, warehouse
):
    pairs_df = make_dataframe(spark, SYMBOL_PAIRS, [pair()])
    streams = (
        arrive(ASSET_HOURLY, bar("2020-01-02 09:00"), bar("2025-01-02 09:00")),
        arrive(
            EQUITY_HOURLY,
            equity_hour("2022-01-03 09:30"),
            equity_hour("2025-01-02 09:30"),
        ),
    )
    stream_pair_matches(*streams, pairs_df, warehouse)
    arrive(ASSET_HOURLY, bar("2022-01-03 09:00"))
    arrive(EQUITY_HOURLY, equity_hour("2020-01-02 09:30"))
    stop_after_writing(
        PAIR_MATCHES, lambda: stream_pair_matches(*streams, pairs_df, warehouse)
    )
    stream_pair_matches(*streams, pairs_df, warehouse)
    matched_rows = records(warehouse.read(PAIR_MATCHES), "asset_time")
    assert [time.year for (time,) in matched_rows] == [2020, 2022, 2025]


def test_late_page_backfills_gaps_and_only_newer_fetch_updates_bar(
    land, store, stop_after_writing, landing, warehouse
):
    stored, early, middle, late = (f"2025-07-25 {hour}:00" for hour in (10, 11, 12, 13))
    store(ASSET_HOURLY, *[bar(stored, close=0.0)] * 2)
    batches = [
        [
            page(1, [candle(middle, 1), candle(late, 1)], fetched="2025-07-27"),
            page(2, "<html>"),
        ],
        [
            page(
                3,
                [candle(stored, 2), candle(early, 2), candle(middle, 2)],
                fetched="2025-07-26",
            ),
            page(4, [candle(late, 3)], fetched="2025-07-28"),
        ],
    ]
    for batch_index, pages in enumerate(batches):
        land(CANDLE_PAGES, *pages)
        stop_after_writing(
            ASSET_HOURLY, lambda: stream_candle_pages(landing, warehouse, RUN_TIME)
        )
        stream_candle_pages(landing, warehouse, RUN_TIME + (batch_index + 1) * HOUR)
    bars = records(warehouse.read(ASSET_HOURLY), "open_time_utc", "close")
    assert [close for _, close in bars] == [0.0, 0.0, 2.0, 1.0, 3.0]
