"""Queries that run the readers and writers against a dataset directory.

Readers write invalid responses to a temporary quarantine table and log the count.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.parsing import parse_csv_rows, header_name
from barloom.operators.bars import DAY_KEY, daily_closes
from barloom.operators.conform import with_load_time
from barloom.operators.versions import current_bars
from barloom.sources import candles, charts, downloads, warehouse
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.charts import CHART_PAGES
from barloom.sources.dataset import DEFAULT_RUN_TIME, Dataset
from barloom.sources.downloads import EQUITY_DOWNLOADS
from barloom.sources.tables import ASSET_HOURLY, EQUITY_DAILY, Table


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid pages into typed candles with UTC and New York timestamps."""
    return candles.decode_candles(Dataset(spark, data_dir).parsed(CANDLE_PAGES))


def scan_candle_range(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return landed candles from the start of history to ``run_time``, including open ones."""
    pages_df = Dataset(spark, data_dir).parsed(CANDLE_PAGES)
    return candles.scan_candle_range(pages_df, end=run_time, closed_only=False)


def decode_equity_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid downloads into one schema, regardless of header and time format."""
    return downloads.decode_downloads(Dataset(spark, data_dir).parsed(EQUITY_DOWNLOADS))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each download's raw and normalized column names, to help detect schema drift."""
    raw_df = Dataset(spark, data_dir).read(EQUITY_DOWNLOADS)
    header = F.get(parse_csv_rows(F.col("payload")), 0)
    return raw_df.select(
        "download_id", F.posexplode(header).alias("place", "header")
    ).select(
        "download_id",
        (F.col("place") + 1).cast("long").alias("column_no"),
        "header",
        header_name(F.col("header")).alias("name"),
    )


def scan_equity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each equity's daily snapshot from the start of history."""
    return downloads.scan_equity_daily(
        Dataset(spark, data_dir).parsed(EQUITY_DOWNLOADS)
    )


def scan_equity_hourly(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each equity's hourly snapshot for the 729 days before ``run_time``."""
    return downloads.scan_equity_hourly(
        Dataset(spark, data_dir).parsed(EQUITY_DOWNLOADS), run_time
    )


def decode_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the price, market cap and volume points of each coin's latest usable chart."""
    return charts.decode_market_chart(Dataset(spark, data_dir).parsed(CHART_PAGES))


def merge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, market cap and volume columns for timestamps present in all three series."""
    return charts.merge_series(decode_market_chart(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly asset table by logical name, using its declared schema."""
    return Dataset(spark, data_dir).read(ASSET_HOURLY)


def append_table(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append all landed candles as is to a working copy of the hourly table, and return it."""
    _, working_copy = Dataset(spark, data_dir).working_copy(ASSET_HOURLY)
    working_copy.append(
        ASSET_HOURLY, with_load_time(decode_candles(spark, data_dir), run_time)
    )
    return working_copy.read(ASSET_HOURLY)


def overwrite_table(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Overwrite a working copy of the daily equity table with the snapshots, and return it."""
    _, working_copy = Dataset(spark, data_dir).working_copy(EQUITY_DAILY)
    return working_copy.replace(
        EQUITY_DAILY, with_load_time(scan_equity_daily(spark, data_dir), run_time)
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current version of each hourly bar as a temporary view."""
    return warehouse.publish_view(
        current_bars(scan_table(spark, data_dir)), "current_bars"
    )


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily closes to a mart whose schema is derived from the query."""
    dataset = Dataset(spark, data_dir)
    closes_df = daily_closes(dataset.asset_hourly)
    mart = Table(
        "marts", "daily_closes", dict(closes_df.dtypes), ("symbol",), tuple(DAY_KEY)
    )
    return dataset.warehouse.replace(mart, closes_df)
