"""Entry points that build each model independently from a dataset directory.

Views are published in the session. Marts are written to a scratch warehouse and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import market_cap, moving_average, pairs, periods, staging
from barloom.operators.bars import daily_closes
from barloom.sources.dataset import Dataset
from barloom.sources.warehouse import publish_view


def stage_asset_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the hourly asset bars with their local date, year, month and hour."""
    staged = staging.stage_asset_hourly(Dataset(spark, data_dir).asset_hourly)
    return publish_view(staged, "stage_asset_hourly")


def stage_equity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the daily equity bars with prefixed measures."""
    staged = staging.stage_equity_daily(Dataset(spark, data_dir).equity_daily)
    return publish_view(staged, "stage_equity_daily")


def stage_equity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of the hourly equity bars with prefixed measures."""
    staged = staging.stage_equity_hourly(Dataset(spark, data_dir).equity_hourly)
    return publish_view(staged, "stage_equity_hourly")


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's bar and open-to-close return per New York calendar day."""
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse.replace(
        periods.DAILY_BARS, periods.daily_bars(dataset.asset_hourly)
    )


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's weekly, monthly and yearly bars and returns."""
    return periods.period_bars(Dataset(spark, data_dir).asset_hourly)


def weekly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's price, its week's 200-week moving average, and their ratio."""
    dataset = Dataset(spark, data_dir)
    df = moving_average.weekly_moving_average(daily_closes(dataset.asset_hourly))
    return dataset.warehouse.replace(moving_average.WEEKLY_MOVING_AVERAGE, df)


def moving_average_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time 200-week moving average and price ratio for each day."""
    closes = daily_closes(Dataset(spark, data_dir).asset_hourly)
    return moving_average.moving_average_point_in_time(closes)


def modelled_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily supply and market cap using the default halving schedule."""
    dataset = Dataset(spark, data_dir)
    df = market_cap.modelled_market_cap(daily_closes(dataset.asset_hourly))
    return dataset.warehouse.replace(market_cap.MODELLED_MARKET_CAP, df)


def scheduled_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily supply and market cap using each coin's issuance schedule."""
    dataset = Dataset(spark, data_dir)
    return market_cap.scheduled_market_cap(
        daily_closes(dataset.asset_hourly), dataset.coin_schedules
    )


def pair_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join 24-hour asset bars to daily equity bars, with returns for both."""
    dataset = Dataset(spark, data_dir)
    df = pairs.pair_daily(
        periods.daily_bars(dataset.paired_asset_hourly),
        staging.stage_equity_daily(dataset.equity_daily),
        dataset.symbol_pairs,
    )
    return dataset.warehouse.replace(pairs.PAIR_DAILY, df)


def pair_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly asset and equity bars on their exact open time."""
    dataset = Dataset(spark, data_dir)
    equity = staging.stage_equity_hourly(dataset.equity_hourly)
    df = pairs.pair_hourly(dataset.paired_asset_hourly, equity, dataset.symbol_pairs)
    return dataset.warehouse.replace(pairs.PAIR_HOURLY, df)


def pair_hourly_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly asset and equity bars by clock hour, so that 09:30 matches 09:00."""
    dataset = Dataset(spark, data_dir)
    equity = staging.stage_equity_hourly(dataset.equity_hourly)
    return pairs.pair_hourly(
        dataset.paired_asset_hourly, equity, dataset.symbol_pairs, align="hour"
    )


def pair_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trading-session asset bars to daily equity bars, with returns for both."""
    dataset = Dataset(spark, data_dir)
    equity = staging.stage_equity_daily(dataset.equity_daily)
    df = pairs.pair_session(dataset.paired_asset_hourly, equity, dataset.symbol_pairs)
    return dataset.warehouse.replace(pairs.PAIR_SESSION, df)
