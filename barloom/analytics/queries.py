"""Named analytics queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import (
    backtest,
    coins,
    cycles,
    indicators,
    pair_regressions,
    pair_tracking,
    rankings,
)
from barloom.models.moving_average import (
    moving_average_point_in_time,
    weekly_moving_average,
)
from barloom.models.pairs import pair_daily, pair_session
from barloom.models.periods import daily_bars
from barloom.models.staging import stage_equity_daily
from barloom.operators.bars import daily_closes, positive_closes
from barloom.sources.charts import CHART_PAGES, decode_market_chart, last_daily_values
from barloom.sources.dataset import Dataset


def moving_average_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods each market spent below or above its 200-week moving average."""
    closes = daily_closes(Dataset(spark, data_dir).asset_hourly)
    return cycles.moving_average_spells(weekly_moving_average(closes))


def forward_returns_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns by the ratio of price to its 200-week moving average."""
    closes = daily_closes(Dataset(spark, data_dir).asset_hourly)
    return cycles.forward_returns_by_ratio(moving_average_point_in_time(closes))


def ratio_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine 200-week moving average threshold rules against buy-and-hold."""
    closes = daily_closes(Dataset(spark, data_dir).asset_hourly)
    return backtest.ratio_rule_backtest(moving_average_point_in_time(closes))


def halving_epoch_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market's price performance per reward epoch of its coin."""
    dataset = Dataset(spark, data_dir)
    return cycles.halving_epoch_returns(
        positive_closes(dataset.asset_hourly), dataset.coin_schedules
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each drawdown from an all-time high close, with its depth and recovery date."""
    return cycles.drawdown_episodes(
        positive_closes(Dataset(spark, data_dir).asset_hourly)
    )


def bull_bear_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each market's price history into bull and bear phases at 20% reversals."""
    return cycles.bull_bear_cycles(
        positive_closes(Dataset(spark, data_dir).asset_hourly)
    )


def power_law_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each market's long-term price trend as a power law of coin age."""
    dataset = Dataset(spark, data_dir)
    return cycles.power_law_trend(
        positive_closes(dataset.asset_hourly), dataset.coin_schedules
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing 30-day volatility for each market."""
    return indicators.realized_volatility(Dataset(spark, data_dir).asset_hourly)


def daily_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily VWAP, taker buy share, mean trade size and relative volume."""
    return indicators.daily_order_flow(Dataset(spark, data_dir).asset_hourly)


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and RSI for each market."""
    return indicators.exponential_indicators(
        positive_closes(Dataset(spark, data_dir).asset_hourly)
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each coin's trades and returns by New York weekday and hour."""
    return coins.hour_of_week_profile(Dataset(spark, data_dir).asset_hourly)


def coin_composite_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly composite price for each coin across its markets."""
    return coins.coin_composite_hourly(Dataset(spark, data_dir).asset_hourly)


def coin_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's monthly share of coin turnover and its price premium."""
    return coins.coin_market_share(Dataset(spark, data_dir).asset_hourly)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each coin's hourly returns."""
    return coins.approx_return_quantiles(Dataset(spark, data_dir).asset_hourly)


def approx_active_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate traded market and coin counts per day, month and year."""
    dataset = Dataset(spark, data_dir)
    sketches = coins.daily_activity_sketches(dataset.asset_hourly)
    return coins.approx_active_markets(
        dataset.warehouse.replace(coins.ACTIVITY_SKETCHES, sketches)
    )


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return rankings.top_daily_movers(daily_bars(Dataset(spark, data_dir).asset_hourly))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by reported market cap for each day."""
    return rankings.market_cap_ranking(_reported_values(Dataset(spark, data_dir)))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily cap-weighted price index of all reported coins."""
    return rankings.cap_weighted_index(_reported_values(Dataset(spark, data_dir)))


def pair_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well each equity tracks its asset's full-day and trading-session returns."""
    dataset = Dataset(spark, data_dir)
    asset_hourly = dataset.paired_asset_hourly
    equity_daily = stage_equity_daily(dataset.equity_daily)
    return pair_tracking.pair_window_comparison(
        pair_daily(daily_bars(asset_hourly), equity_daily, dataset.symbol_pairs),
        pair_session(asset_hourly, equity_daily, dataset.symbol_pairs),
    )


def equity_proxy_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty equities most correlated with the most traded market, per year."""
    dataset = Dataset(spark, data_dir)
    return pair_tracking.equity_proxy_screen(dataset.asset_hourly, dataset.equity_daily)


def pair_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-correlation of each pair's hourly returns at lags of up to six hours."""
    dataset = Dataset(spark, data_dir)
    return pair_tracking.pair_lead_lag(
        dataset.paired_asset_hourly, dataset.equity_hourly, dataset.symbol_pairs
    )


def _reported_values(dataset: Dataset) -> DataFrame:
    return last_daily_values(
        decode_market_chart(CHART_PAGES.parse(dataset.read(CHART_PAGES)))
    )
