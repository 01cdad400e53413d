"""Named queries that apply each column expression individually to a dataset's tables."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from barloom.functions import aggregates, clock, issuance, numbers
from barloom.operators.bars import ACTIVITY_COLUMNS, DAY_KEY, daily_closes
from barloom.operators.versions import BAR_KEY
from barloom.sources.dataset import Dataset
from barloom.sources.downloads import EQUITY_DOWNLOADS


def first_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's earliest opening price."""
    return _group_by_market(spark, data_dir).agg(
        aggregates.first_by_time("open").alias("first_open")
    )


def last_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest closing price."""
    return _group_by_market(spark, data_dir).agg(
        aggregates.last_by_time("close").alias("last_close")
    )


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's all-time high and low."""
    return _group_by_market(spark, data_dir).agg(*aggregates.price_extremes())


def sum_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's total volume, turnover and trade count."""
    return _group_by_market(spark, data_dir).agg(
        *aggregates.sum_activity(*ACTIVITY_COLUMNS)
    )


def epoch_ms_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly bar's close time in epoch milliseconds and in New York time."""
    bars = Dataset(spark, data_dir).asset_hourly
    close_times = bars.select(
        "symbol", F.unix_millis("close_time_utc").alias("close_ms")
    )
    return close_times.withColumn(
        "close_time_local", clock.epoch_ms_to_local("close_ms")
    )


def epoch_ms_to_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly bar's open time in epoch milliseconds and its New York date."""
    bars = Dataset(spark, data_dir).asset_hourly
    open_times = bars.select("symbol", F.unix_millis("open_time_utc").alias("open_ms"))
    return open_times.withColumn("date_local", clock.epoch_ms_to_local_date("open_ms"))


def instant_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each hourly equity bar's open time to New York time."""
    local_time = clock.instant_to_local("open_time_utc").alias("open_time_local")
    return Dataset(spark, data_dir).equity_hourly.select(*BAR_KEY, local_time)


def local_to_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each hourly bar's New York open time to a request cursor in epoch milliseconds."""
    open_ms = clock.local_to_epoch_ms("open_time_local").alias("open_ms")
    return Dataset(spark, data_dir).asset_hourly.select(
        "symbol", "open_time_local", open_ms
    )


def to_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the New York date of each hourly bar."""
    day = clock.to_local_date("open_time_local").alias("date_local")
    return Dataset(spark, data_dir).asset_hourly.select(
        "symbol", "open_time_local", day
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the New York year, month and hour of each hourly bar."""
    parts = clock.calendar_parts("open_time_local")
    return Dataset(spark, data_dir).asset_hourly.select(
        "symbol", "open_time_local", *parts
    )


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Monday of each daily equity bar's week."""
    return _select_per_equity_day(
        spark, data_dir, clock.week_start("date_local").alias("week_start")
    )


def lookback_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the vendor's hourly lookback window at each download's fetch time."""
    start = clock.lookback_start("fetched_at").alias("lookback_start")
    return (
        Dataset(spark, data_dir)
        .read(EQUITY_DOWNLOADS)
        .select("download_id", "symbol", start)
    )


def return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close return of each daily equity bar."""
    return _select_per_equity_day(
        spark, data_dir, numbers.return_pct("open", "close").alias("return_pct")
    )


def ratio_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close-to-high ratio of each daily equity bar."""
    ratio = numbers.ratio_to_baseline("close", "high").alias("close_to_high")
    return _select_per_equity_day(spark, data_dir, ratio)


def round_half_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adjusted equity close and its value rounded to cents."""
    quoted_close = numbers.round_half_away("close", 2).alias("quoted_close")
    return _select_per_equity_day(spark, data_dir, F.col("close"), quoted_close)


def clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each hourly close to its bar's low-high range."""
    close = numbers.clamp("close", F.col("low"), F.col("high")).alias("close_in_range")
    return Dataset(spark, data_dir).asset_hourly.select(*BAR_KEY, close)


def estimated_block_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the block height per market and day using the default schedule."""
    height = issuance.estimated_block_height("date_local")
    return _select_per_market_day(spark, data_dir, height.alias("block_height"))


def circulating_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unrounded supply per market and day using the default schedule."""
    return _select_per_market_day(spark, data_dir, _estimated_supply().alias("supply"))


def market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market cap at each daily close using the default schedule."""
    cap = issuance.market_cap(_estimated_supply(), "close")
    return _select_per_market_day(spark, data_dir, cap.alias("market_cap_usd"))


def _estimated_supply() -> Column:
    return issuance.circulating_supply(issuance.estimated_block_height("date_local"))


def _group_by_market(spark: SparkSession, data_dir: str) -> GroupedData:
    return Dataset(spark, data_dir).asset_hourly.groupBy("symbol")


def _select_per_market_day(
    spark: SparkSession, data_dir: str, column: Column
) -> DataFrame:
    return daily_closes(Dataset(spark, data_dir).asset_hourly).select(*DAY_KEY, column)


def _select_per_equity_day(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return Dataset(spark, data_dir).equity_daily.select(*DAY_KEY, *columns)
