"""Run the streaming jobs by replaying historical data from a dataset directory.

Rows land in batches, in their original arrival order. After each batch the job restarts from its
checkpoint, as it would under a scheduler.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import to_local_date
from barloom.models.periods import DAILY_BARS
from barloom.operators.skew import repartition_if_needed
from barloom.operators.versions import BAR_KEY
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.dataset import DEFAULT_RUN_TIME, Dataset
from barloom.sources.tables import ASSET_HOURLY, EQUITY_HOURLY, Table
from barloom.storage import scratch_folder
from barloom.streaming import summaries
from barloom.streaming.candle_load import stream_candle_pages, streamed_bars
from barloom.streaming.pair_matches import PAIR_MATCHES, stream_pair_matches
from barloom.streaming.replay import land_in_batches
from barloom.streaming.runner import LiveTable, read_bar_stream


def incremental_load_stream(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stream the candle pages into the hourly table and return the bars that were added."""
    dataset = Dataset(spark, data_dir)
    landing, warehouse = dataset.working_copy(ASSET_HOURLY)
    pages = dataset.read(CANDLE_PAGES)
    landing_dir = landing.folder(CANDLE_PAGES)
    for _ in land_in_batches(pages, F.col("page_id"), landing_dir, file_format="json"):
        stream_candle_pages(landing, warehouse, run_time)
    return streamed_bars(warehouse)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the hourly bar stream into daily bars."""
    daily_bars = _replay_into_live_table(
        summaries.LIVE_DAILY_BARS, Dataset(spark, data_dir)
    )
    return daily_bars.select(*DAILY_BARS.columns)


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest price and its ratio to the 200-week moving average."""
    return _replay_into_live_table(
        summaries.LIVE_AVERAGE_BOARD, Dataset(spark, data_dir)
    )


def stream_rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's turnover and price range over 24-hour windows with a six-hour slide."""
    return _replay_into_live_table(summaries.LIVE_TURNOVER, Dataset(spark, data_dir))


def stream_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's contiguous runs of bars, merging runs when late bars fill a gap."""
    return _replay_into_live_table(summaries.LIVE_FEED_RUNS, Dataset(spark, data_dir))


def stream_pair_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the asset and equity bar streams by hour."""
    dataset = Dataset(spark, data_dir)
    stream_pairs = zip(
        _bar_stream(dataset, ASSET_HOURLY),
        _bar_stream(dataset, EQUITY_HOURLY),
        strict=True,
    )
    for asset_stream, equity_stream in stream_pairs:
        stream_pair_matches(
            asset_stream, equity_stream, dataset.symbol_pairs, dataset.warehouse
        )
    return dataset.warehouse.read_or_empty(PAIR_MATCHES).drop("batch_id")


def _replay_into_live_table(live_table: LiveTable, dataset: Dataset) -> DataFrame:
    for bars in _bar_stream(dataset, ASSET_HOURLY):
        live_table.follow(bars, dataset.warehouse)
    return live_table.read(dataset.warehouse)


def _bar_stream(dataset: Dataset, table: Table) -> Iterator[DataFrame]:
    """Replay a table in batches, yielding a streaming DataFrame after each batch lands."""
    landing_dir = scratch_folder(dataset.spark, table.name)
    load_day = F.unix_date(to_local_date("load_datetime_local"))
    for _ in land_in_batches(
        repartition_if_needed(dataset.read(table), *BAR_KEY), load_day, landing_dir
    ):
        yield read_bar_stream(dataset.spark, table, str(landing_dir))
