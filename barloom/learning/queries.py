"""Queries that fit models on a dataset directory. The models log their quality metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics.queries import realized_volatility
from barloom.learning import factors, forecasts, regimes, similarity
from barloom.models.periods import daily_bars
from barloom.sources.dataset import Dataset

DEFAULT_HOLDOUT_FROM = date(2025, 7, 1)


def volatility_forecast(
    spark: SparkSession, data_dir: str, holdout_from: date = DEFAULT_HOLDOUT_FROM
) -> DataFrame:
    """Return one-day-ahead volatility forecasts for each market over the holdout period."""
    return forecasts.forecast_volatility(
        realized_volatility(spark, data_dir), holdout_from
    ).rows


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all market days into four regimes by return and trading range."""
    return regimes.market_regimes(
        daily_bars(Dataset(spark, data_dir).asset_hourly)
    ).rows


def similar_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's five approximate nearest neighbours among markets of other coins."""
    return similarity.similar_markets(Dataset(spark, data_dir).asset_hourly)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure of each market and equity to three common factors of daily returns."""
    return _fit_factor_model(Dataset(spark, data_dir)).exposures


def factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily values of the three common return factors."""
    return _fit_factor_model(Dataset(spark, data_dir)).factor_returns


def _fit_factor_model(dataset: Dataset) -> factors.FactorModel:
    return factors.fit_return_factors(
        daily_bars(dataset.asset_hourly), dataset.equity_daily
    )
