"""Daily indicators per market: volatility, order flow, trend and momentum."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.aggregates import sum_activity
from barloom.operators.bars import ACTIVITY_COLUMNS, DAY_KEY, with_local_date
from barloom.operators.versions import current_bars, positive_price_bars
from barloom.operators.windows import day_range_window
from barloom.sources.tables import ddl, double_columns

HOURS_PER_YEAR = 8760


def realized_volatility(asset_hourly: DataFrame) -> DataFrame:
    """Compute daily and annualized trailing 30-day volatility from hourly log returns."""
    window_30d = day_range_window(-29, 0)
    bars_30d = F.sum("bars").over(window_30d)
    return (
        with_local_date(positive_price_bars(asset_hourly))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.sum(F.log(F.col("close") / F.col("open")) ** 2).alias("variance"),
        )
        .select(
            *DAY_KEY,
            "bars",
            F.sqrt("variance").alias("daily_vol"),
            bars_30d.alias("bars_30d"),
            F.sqrt(
                HOURS_PER_YEAR * F.sum("variance").over(window_30d) / bars_30d
            ).alias("annual_vol_30d"),
        )
    )


def daily_order_flow(asset_hourly: DataFrame) -> DataFrame:
    """Compute daily VWAP, taker buy share, mean trade size and volume vs. the prior 30-day mean."""
    has_valid_volumes = (
        (F.col("volume") >= 0)
        & (F.col("quote_volume") >= 0)
        & (F.col("taker_buy_base") >= 0)
    )
    trailing_avg_volume = F.avg("volume").over(day_range_window(-30, -1))
    return (
        with_local_date(current_bars(asset_hourly).where(has_valid_volumes))
        .groupBy(*DAY_KEY)
        .agg(*sum_activity(*ACTIVITY_COLUMNS, "taker_buy_base"))
        .select(
            *DAY_KEY,
            "volume",
            F.try_divide("quote_volume", "volume").alias("vwap"),
            F.try_divide("taker_buy_base", "volume").alias("taker_buy_share"),
            F.try_divide("quote_volume", "trades").alias("mean_trade_usd"),
            F.try_divide("volume", trailing_avg_volume).alias("relative_volume"),
        )
    )


def exponential_indicators(
    closes: DataFrame, spans: tuple[int, ...] = (12, 26, 200), rsi_days: int = 14
) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI over each symbol's full daily history.

    These are recursive and cannot be expressed as window functions, so they are computed in
    pandas per symbol, on one row per day.
    """

    def compute_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_local")
        for span in spans:
            pdf[f"ema_{span}"] = pdf["close"].ewm(span=span, adjust=False).mean()
        change = pdf["close"].diff()
        avg_gain, avg_loss = (
            delta.clip(lower=0).ewm(alpha=1 / rsi_days, adjust=False).mean()
            for delta in (change, -change)
        )
        pdf[f"rsi_{rsi_days}"] = 100 * avg_gain / (avg_gain + avg_loss)
        return pdf

    measures = double_columns(
        ["close", *[f"ema_{span}" for span in spans], f"rsi_{rsi_days}"]
    )
    schema = ddl({"symbol": "string", "date_local": "date", **measures})
    return (
        closes.select(*DAY_KEY, "close")
        .groupBy("symbol")
        .applyInPandas(compute_indicators, schema)
    )
