"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re
from pathlib import Path

import pytest

from barloom.analytics.indicators import realized_volatility
from barloom.analytics.rankings import top_daily_movers
from barloom.models import market_cap, periods
from barloom.operators.skew import join_aggregate
from barloom.operators.versions import deduplicate_equity_bars
from barloom.plans.asset_load import get_incremental_candles, high_water_marks
from barloom.quality.bars import price_spikes
from barloom.sources.candles import CANDLE_PAGES, scan_candle_range
from barloom.sources.charts import CHART_PAGES, decode_market_chart, merge_series
from barloom.sources.dataset import Dataset
from barloom.sources.downloads import EQUITY_DOWNLOADS, scan_equity_daily
from barloom.sources.tables import ASSET_HOURLY
from tests.builders import RUN_TIME, bar, make_dataframe


@pytest.fixture
def data(spark, sample_dir):
    """Return the sample dataset in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Dataset(session, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_daily_bars_use_partial_aggregation_and_single_shuffle(data, plan_of):
    plan = plan_of(periods.daily_bars(data.asset_hourly))
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_max_by" in plan


def test_unused_columns_are_pruned(data, plan_of):
    required = {
        "symbol",
        "open_time_local",
        "open_time_utc",
        "load_datetime_local",
        "close",
    }
    market_caps = market_cap.modelled_market_cap(periods.daily_bars(data.asset_hourly))
    assert get_scanned_columns(plan_of(market_caps)) == required
    assert get_scanned_columns(
        plan_of(realized_volatility(data.asset_hourly))
    ) == required | {"open"}


def test_bars_are_partially_deduplicated_before_shuffle(data, plan_of):
    for df in (
        realized_volatility(data.asset_hourly),
        deduplicate_equity_bars(data.equity_daily, "date_local"),
    ):
        plan = plan_of(df)
        assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


def test_join_aggregate_splits_skewed_partition(data, plan_of):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        data.spark.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    df = data.spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined)


def test_top_movers_apply_window_group_limit_before_shuffle(data, plan_of):
    plan = plan_of(top_daily_movers(periods.daily_bars(data.asset_hourly)))
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    ("feed", "decode", "first_step"),
    [
        (CANDLE_PAGES, scan_candle_range, "from_json("),
        (
            CHART_PAGES,
            lambda charts: merge_series(decode_market_chart(charts)),
            "from_json(",
        ),
        (EQUITY_DOWNLOADS, scan_equity_daily, "ltrim(payload"),
    ],
    ids=["candles", "charts", "downloads"],
)
def test_filters_do_not_duplicate_payload_parsing(
    data, plan_of, feed, decode, first_step
):
    assert plan_of(decode(feed.parse(data.read(feed)))).count(first_step) == 1


def test_candles_are_filtered_by_high_water_mark_before_shuffle(data, plan_of):
    watermarks = high_water_marks(data.asset_hourly)
    plan = plan_of(
        get_incremental_candles(data.parsed(CANDLE_PAGES), watermarks, RUN_TIME)
    )
    shuffle_match = re.search(r"hashpartitioning\(symbol#\d+, open_time_utc", plan)
    assert plan.rindex("resume_ms") < shuffle_match.start()


def test_unaffected_month_partitions_are_pruned(spark, store, warehouse):
    store(ASSET_HOURLY, bar("2023-12-01"), bar("2024-11-01"), bar("2024-12-01"))
    # Add an invalid Parquet file so that any scan of this partition fails.
    Path(
        warehouse.location(ASSET_HOURLY), "year=2024/month=11/trap.parquet"
    ).write_text("no table")
    changes = make_dataframe(spark, ASSET_HOURLY, [bar("2024-12-31 23:00")])
    assert warehouse.read_touched(ASSET_HOURLY, changes).count() == 1
