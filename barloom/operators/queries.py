"""Standalone queries that apply each operator to the tables in a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import round_half_away
from barloom.operators import bars, conform, pairing, windows
from barloom.operators.bars import OHLCV
from barloom.operators.pairing import PAIR_KEY
from barloom.settings import AVERAGE_WEEKS, MONEY_PLACES
from barloom.sources.candles import CANDLE_PAGES, decode_candles
from barloom.sources.dataset import DEFAULT_RUN_TIME, Dataset
from barloom.sources.tables import ASSET_HOURLY, double_columns


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the OHLCV columns of hourly asset bars so they don't clash with equity columns."""
    hourly = Dataset(spark, data_dir).asset_hourly.select(
        "symbol", "open_time_local", *OHLCV
    )
    return conform.prefix_columns(hourly, "asset_", OHLCV)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast hourly equity OHLCV columns to the asset bar types so the tables can be unioned."""
    return conform.cast_measures(
        Dataset(spark, data_dir).equity_hourly, double_columns(OHLCV)
    )


def stamp_load_time(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the landed candles as one batch with a shared load timestamp."""
    candles = decode_candles(Dataset(spark, data_dir).parsed(CANDLE_PAGES))
    return conform.with_load_time(candles, run_time)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and order the timestamped candles' columns to match the raw table schema."""
    return conform.conform_schema(
        stamp_load_time(spark, data_dir), ASSET_HOURLY.columns
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and landed hourly bars, keeping duplicates."""
    stored = Dataset(spark, data_dir).asset_hourly
    return conform.union_batches(stored, conform_schema(spark, data_dir))


def filter_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly asset bars that open during exchange trading hours."""
    return bars.filter_session_hours(Dataset(spark, data_dir).asset_hourly)


def keep_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly asset bars for dates on which a paired equity traded."""
    dataset = Dataset(spark, data_dir)
    hourly = bars.with_local_date(dataset.asset_hourly)
    return pairing.filter_trading_days(
        hourly, dataset.equity_daily, dataset.symbol_pairs
    )


def join_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pair's daily asset and equity closes on date."""
    dataset = Dataset(spark, data_dir)
    return pairing.join_on_date(
        _closes(dataset.equity_daily, "date_local", "equity_close"),
        _closes(bars.daily_closes(dataset.asset_hourly), "date_local", "asset_close"),
        dataset.symbol_pairs,
    ).select(*PAIR_KEY, "date_local", "asset_close", "equity_close")


def join_on_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pair's hourly asset and equity closes on bar open time."""
    dataset = Dataset(spark, data_dir)
    return pairing.join_on_bar_time(
        _closes(dataset.equity_hourly, "open_time_local", "equity_close"),
        _closes(dataset.paired_asset_hourly, "open_time_local", "asset_close"),
        dataset.symbol_pairs,
    ).select(*PAIR_KEY, "open_time_local", "asset_close", "equity_close")


def weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's last close in every Monday-to-Sunday week."""
    return bars.weekly_close(
        bars.daily_closes(Dataset(spark, data_dir).asset_hourly)
    ).drop("days")


def join_week_to_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily close to the corresponding weekly close."""
    daily = bars.daily_closes(Dataset(spark, data_dir).asset_hourly).drop("coin")
    return bars.join_week_to_days(daily, bars.weekly_close(daily).drop("days"))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's 200-week moving average, one row per week."""
    mean = windows.rolling_mean("weekly_close", AVERAGE_WEEKS, "week_start")
    rounded = round_half_away(mean, MONEY_PLACES).alias("moving_avg")
    return weekly_close(spark, data_dir).select("symbol", "week_start", rounded)


def rolling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks in each 200-week moving average window, one row per week."""
    count = windows.rolling_count(AVERAGE_WEEKS, "week_start").alias("weeks_in_window")
    return weekly_close(spark, data_dir).select("symbol", "week_start", count)


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the hourly asset table for export: by symbol, then by time."""
    return bars.order_by_time(Dataset(spark, data_dir).asset_hourly, "open_time_utc")


def _closes(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    return df.select("symbol", time_col, F.col("close").alias(output_col))
