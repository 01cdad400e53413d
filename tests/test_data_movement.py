"""Test shuffle and write volume for jobs that touch only a small part of a long history."""

import uuid
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from barloom.operators.pairing import join_on_bar_time, join_on_date
from barloom.operators.sieve import split_by_bloom_filter
from barloom.operators.versions import BAR_KEY, compacted_bars, current_bars
from barloom.plans.queries import upsert_corrected_candles
from barloom.quality.cleaning import CLEAN_HOURLY, UNUSABLE_BARS, publish_clean_series
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.dataset import Dataset
from barloom.sources.ledger import Ledger
from barloom.sources.tables import ASSET_HOURLY, EQUITY_HOURLY, SYMBOL_PAIRS
from barloom.storage import materialize
from barloom.streaming.candle_load import stream_candle_pages, streamed_bars
from barloom.streaming.queries import incremental_load_stream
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
    write_dataset,
)

START = instant("2024-06-01")
HISTORY = [
    bar(START + n * HOUR, f"S{market}") for market in range(20) for n in range(500)
]
CHANGES_SCHEMA = {**ASSET_HOURLY.columns, "outcome": "string"}


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffled_by(spark):
    """Provide a function that runs a job and returns its result and shuffled row count."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def run_marker_job() -> int:
        group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobIdsForGroup(group_id)[0]

    def measure_shuffle(job):
        start_job_id = run_marker_job()
        result = job()
        end_job_id = run_marker_job()
        stage_ids = {
            stage_id
            for n in range(start_job_id, end_job_id)
            for stage_id in tracker.getJobInfo(n).stageIds
        }
        return result, sum(
            status_store.lastStageAttempt(n).shuffleWriteRecords() for n in stage_ids
        )

    return measure_shuffle


def is_sorted(directory: str, columns: list[str]) -> bool:
    tables = [
        pq.read_table(path, columns=columns)
        for path in Path(directory).rglob("*.parquet")
    ]
    keys_per_file = [
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    ]
    return bool(keys_per_file) and all(keys == sorted(keys) for keys in keys_per_file)


@pytest.mark.parametrize(("words", "most_candidates"), [(1, 1001), (4096, 110)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_candidates
):
    keys = [(None,), *[(n,) for n in range(1000)]]
    probe_df, build_df = (
        make_dataframe(spark, {"key": "bigint"}, rows)
        for rows in (keys, keys[::10] * 2)
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        probe_df, build_df, ["key"], words
    )
    assert records(candidates_df.union(unmatched_df)) == keys
    assert (
        set(keys[::10]) <= set(records(candidates_df))
        and candidates_df.count() <= most_candidates
    )


def test_compacted_bars_match_current_bars(spark):
    stale_bars = [
        bar(START, symbol, loaded="2024-06-02", close=1.0) for symbol in ("S0", "S1")
    ]
    bars_df = make_dataframe(
        spark, ASSET_HOURLY, [*stale_bars, *HISTORY[:5], *HISTORY[3:9], bar(START)]
    )
    assert records(compacted_bars(bars_df)) == records(current_bars(bars_df))


def test_upsert_shuffles_full_history_rows_only_for_copy(
    session, shuffled_by, tmp_path
):
    pages = [page(1, [candle(START - HOUR, 1), candle(START, 2)], "S0")]
    data_dir = write_dataset(
        tmp_path / "data", asset_hourly=HISTORY, candle_pages=pages
    )
    bars, shuffled_rows = shuffled_by(
        lambda: records(upsert_corrected_candles(session, data_dir), "close", "outcome")
    )
    assert bars == [
        (1, "inserted"),
        (2, "updated"),
        *[(11, "kept")] * (len(HISTORY) - 1),
    ]
    # The history is shuffled twice: once as keys only, to find duplicates, and once as full rows.
    assert shuffled_rows < 2.2 * len(HISTORY)


@pytest.mark.parametrize("few_keys", [True, False])
def test_interrupted_upsert_is_atomic_and_recovers_to_sorted_files(
    monkeypatch, spark, store, warehouse, few_keys
):
    store(ASSET_HOURLY, *HISTORY[:3], bar(START + timedelta(days=40)))
    original_write = DataFrameWriter.parquet
    location = warehouse.location(ASSET_HOURLY)

    def fail_on_table_write(writer, path):
        if path == location:
            raise OSError("stopped")
        original_write(writer, path)

    changes_df = make_dataframe(
        spark, CHANGES_SCHEMA, [bar(START + HOUR, "S0", close=2.0, outcome="updated")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("barloom.sources.warehouse.fits_broadcast", lambda keys: few_keys)
        patch.setattr(DataFrameWriter, "parquet", fail_on_table_write)
        warehouse.upsert(ASSET_HOURLY, changes_df, BAR_KEY)
    expected_closes = [(2,), (11,), (11,), (11,)]
    assert records(warehouse.read(ASSET_HOURLY), "close") == expected_closes
    warehouse.recover(ASSET_HOURLY)
    assert records(spark.read.parquet(location), "close") == expected_closes
    assert is_sorted(f"{location}/year=2024", BAR_KEY)
    assert len(warehouse.superseded(ASSET_HOURLY)) == 1


def test_pages_are_landed_compressed_and_loaded_with_minimal_shuffle(
    session, shuffled_by, tmp_path
):
    page_count = 500 * session.sparkContext.defaultParallelism
    pages = [page(n, [candle(START + n * HOUR)]) for n in range(page_count)]
    dataset = Dataset(session, write_dataset(tmp_path / "data", candle_pages=pages))
    landing, warehouse = dataset.working_copy(CANDLE_PAGES)

    def load_page_ids():
        ledger = Ledger(CANDLE_PAGES, warehouse).update(landing)
        return records(
            ledger.responses_of(materialize(ledger.verdicts(), "all")), "page_id"
        )

    page_ids, shuffled_rows = shuffled_by(load_page_ids)
    assert (
        page_ids == [(n,) for n in range(page_count)]
        and shuffled_rows < page_count / 10
    )
    landed_bytes = sum(
        file.stat().st_size for file in Path(str(landing.root)).rglob("part-*")
    )
    assert landed_bytes < sum(len(response["payload"]) for response in pages) / 2
    assert records(landing.read(CANDLE_PAGES)) == records(dataset.read(CANDLE_PAGES))


@pytest.mark.parametrize(
    ("join", "time"),
    [
        (join_on_date, "date(open_time_local) AS date_local"),
        (join_on_bar_time, "open_time_local"),
        (partial(join_on_bar_time, align="hour"), "open_time_local"),
    ],
    ids=["date", "exact", "hour"],
)
def test_prefiltered_pair_joins_keep_all_matches_and_prune_other_months(
    session, shuffled_by, join, time
):
    open_times = [
        START - n * 24 * HOUR + offset
        for n in range(1000)
        for offset in (0 * HOUR, HOUR / 2)
    ]
    bars = [bar(START), *[bar(START + n * 24 * HOUR) for n in range(1000)]]
    join_inputs = (
        make_dataframe(
            session, EQUITY_HOURLY, list(map(equity_hour, open_times))
        ).selectExpr("symbol", time),
        make_dataframe(session, ASSET_HOURLY, bars).selectExpr("symbol", time),
        make_dataframe(session, SYMBOL_PAIRS, [pair(), pair("NO BARS"), pair(None)]),
    )
    matches, shuffled_rows = shuffled_by(
        lambda: records(join(*join_inputs, sifted=True))
    )
    assert matches and matches == records(join(*join_inputs))
    # The equity rows are shuffle-joined to the symbol pairs once for each side they prefilter.
    assert shuffled_rows < 2.2 * len(open_times)


def test_gap_filled_hours_are_written_sorted_without_shuffle(
    spark, shuffled_by, warehouse
):
    bars = [
        bar(START + 1000 * n * HOUR, symbol) for n in (5, 0, 3, 1) for symbol in "BCA"
    ]
    superseded_invalid_bar = bar(START, "A", loaded="2024-06-02", volume=-1)
    valid_then_invalid_bars = [
        bar(START + HOUR, "B", loaded="2024-06-02"),
        bar(START + HOUR, "B", volume=-1),
    ]
    spike_bar = bar(START + HOUR, "C", high=200.0, close=200.0)
    hourly_df = make_dataframe(
        spark,
        ASSET_HOURLY,
        [*bars, superseded_invalid_bar, *valid_then_invalid_bars, spike_bar],
    )
    clean_df, shuffled_rows = shuffled_by(
        lambda: publish_clean_series(hourly_df, warehouse)
    )
    assert clean_df.count() == 3 * 5001 and shuffled_rows < 10 * hourly_df.count()
    assert is_sorted(warehouse.location(CLEAN_HOURLY), ["symbol", "hour_start"])
    unusable_bars = records(warehouse.read(UNUSABLE_BARS), "symbol", "reason")
    assert unusable_bars == [("B", "bad_volume"), ("C", "price_spike")]


def test_stream_shuffles_history_only_for_copy(session, shuffled_by, tmp_path):
    pages = [page(n, [candle(START + 500 * HOUR, n)], "S0") for n in (1, 2, 3)]
    data_dir = write_dataset(
        tmp_path / "data", asset_hourly=HISTORY, candle_pages=pages
    )
    bars, shuffled_rows = shuffled_by(
        lambda: records(incremental_load_stream(session, data_dir), "close")
    )
    assert bars == [(3,)] and shuffled_rows < 1.2 * len(HISTORY)


def test_stream_failure_between_update_and_append_loses_no_data(
    monkeypatch, land, landing, warehouse
):
    def fail_append(table, df):
        raise OSError("stopped")

    land(CANDLE_PAGES, page(1, [candle(START, 1)]))
    stream_candle_pages(landing, warehouse, RUN_TIME)
    land(CANDLE_PAGES, page(2, [candle(START, 2), candle(START + HOUR, 3)]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(warehouse, "append", fail_append)
        stream_candle_pages(landing, warehouse, RUN_TIME)
    assert records(warehouse.read(ASSET_HOURLY), "close") == [(2,)]
    stream_candle_pages(landing, warehouse, RUN_TIME)
    assert records(streamed_bars(warehouse), "close") == [(2,), (3,)]
