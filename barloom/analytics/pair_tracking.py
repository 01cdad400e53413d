"""Correlation, beta and lead-lag analytics for an equity and its paired asset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_hour, hour_start
from barloom.functions.numbers import all_positive, percent_change, return_pct
from barloom.functions.statistics import LinearFit
from barloom.models.periods import daily_rollups
from barloom.operators.bars import filter_session_hours
from barloom.operators.conform import union_labelled
from barloom.operators.pairing import PAIR_KEY, with_pairs
from barloom.operators.versions import positive_price_bars, deduplicate_equity_bars
from barloom.operators.windows import trailing_rows_window

RETURN_COLUMNS = ["asset_return_pct", "equity_return_pct"]

_BLOCK_HOURS = 24


def pair_rolling_correlation(
    close_returns: DataFrame, window_days: int = 30, min_days: int = 10
) -> DataFrame:
    """Compute rolling correlation, beta and volatility ratio for each pair.

    The window covers the last ``window_days`` dates on which both returns are available.
    """
    fit = LinearFit(
        *RETURN_COLUMNS, trailing_rows_window(window_days, "date_local", PAIR_KEY)
    )
    is_valid_fit = fit.supported_by(min_days)
    statistics = {
        "correlation": fit.correlation,
        "beta": fit.slope,
        "volatility_ratio": fit.spread_ratio,
    }
    return close_returns.dropna(subset=RETURN_COLUMNS).select(
        *PAIR_KEY,
        "date_local",
        fit.count.alias("observations"),
        *[
            F.when(is_valid_fit, value).alias(name)
            for name, value in statistics.items()
        ],
    )


def pair_window_comparison(
    full_day_returns: DataFrame, session_returns: DataFrame, min_days: int = 3
) -> DataFrame:
    """Compare how well each equity tracks its asset's full-day and session returns, per year."""
    renamed = full_day_returns.withColumnsRenamed(
        {
            "asset_daily_return_pct": RETURN_COLUMNS[0],
            "equity_daily_return_pct": RETURN_COLUMNS[1],
        }
    )
    combined_returns = union_labelled(
        "basis",
        {
            "full_day": _returns_with_year(renamed),
            "session": _returns_with_year(session_returns),
        },
    )
    fit = LinearFit(*RETURN_COLUMNS)
    same_sign = F.signum(RETURN_COLUMNS[0]) == F.signum(RETURN_COLUMNS[1])
    return combined_returns.groupBy(*PAIR_KEY, "year", "basis").agg(
        fit.count.alias("observations"),
        F.avg(same_sign.cast("double")).alias("same_sign_share"),
        F.when(fit.supported_by(min_days), fit.correlation).alias("correlation"),
        F.when(fit.supported_by(min_days), fit.slope).alias("beta"),
    )


def equity_proxy_screen(
    asset_hourly: DataFrame,
    equity_daily: DataFrame,
    top_n: int = 20,
    min_days: int = 20,
) -> DataFrame:
    """Return each year's top equities by session return correlation with the most traded market."""
    # Spark plans this as a per-partition top-1 rather than a global sort.
    top_market = (
        asset_hourly.groupBy("symbol")
        .agg(F.sum("trades").alias("trades"))
        .orderBy(F.desc("trades"), "symbol")
        .first()
    )
    benchmark_bars = asset_hourly.filter(
        F.col("symbol") == (top_market.symbol if top_market else None)
    )
    benchmark_sessions = daily_rollups(filter_session_hours(benchmark_bars))

    def select_returns(bars: DataFrame, side: str) -> DataFrame:
        session_return = return_pct("open", "close").alias(f"{side}_return_pct")
        return bars.select(
            F.col("symbol").alias(f"{side}_symbol"), "date_local", session_return
        )

    # The benchmark has at most one row per day, so broadcast it to avoid shuffling equity bars.
    session_returns = select_returns(equity_daily, "equity").join(
        F.broadcast(select_returns(benchmark_sessions, "asset")), "date_local"
    )
    fit = LinearFit(*RETURN_COLUMNS)
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("correlation"), "equity_symbol"
    )
    return (
        _returns_with_year(session_returns)
        .groupBy("year", *PAIR_KEY)
        .agg(
            fit.count.alias("observations"),
            F.when(fit.supported_by(min_days), fit.correlation).alias("correlation"),
            fit.slope.alias("beta"),
        )
        .dropna(subset=["correlation"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "year",
            F.col("place").cast("long"),
            *PAIR_KEY,
            "observations",
            "correlation",
            "beta",
        )
    )


def pair_lead_lag(
    asset_hourly: DataFrame,
    equity_hourly: DataFrame,
    symbol_pairs: DataFrame,
    max_lag: int = 6,
    min_hours: int = 10,
) -> DataFrame:
    """Compute the cross-correlation of hourly returns by lag; a positive lag means the asset leads.

    Asset returns are collected into daily arrays padded by ``max_lag`` hours on each side. Each
    equity bar is shuffled once for the join and only exploded into lags just before aggregation.
    """
    hour = epoch_hour("open_time_utc")
    hourly_return = percent_change("open", "close")
    first_block, last_block = (
        F.floor((hour + lag) / _BLOCK_HOURS) for lag in (-max_lag, max_lag)
    )
    asset_blocks = (
        positive_price_bars(
            asset_hourly.filter(F.col("open_time_utc") == hour_start(hour))
        )
        .select(
            F.col("symbol").alias("asset_symbol"),
            F.explode(F.sequence(first_block, last_block)).alias("block"),
            F.struct(
                hour.alias("asset_hour"), hourly_return.alias(RETURN_COLUMNS[0])
            ).alias("bar"),
        )
        .groupBy("asset_symbol", "block")
        .agg(F.collect_list("bar").alias("bars"))
    )
    equity_returns = (
        deduplicate_equity_bars(equity_hourly, "open_time_utc")
        .filter(all_positive("open", "close"))
        .select(
            "symbol", hour.alias("equity_hour"), hourly_return.alias(RETURN_COLUMNS[1])
        )
        .withColumn("block", F.floor(F.col("equity_hour") / _BLOCK_HOURS))
    )
    fit = LinearFit(*RETURN_COLUMNS)
    return (
        with_pairs(equity_returns, symbol_pairs)
        .join(asset_blocks, ["asset_symbol", "block"])
        .select(*PAIR_KEY, "equity_hour", RETURN_COLUMNS[1], F.inline("bars"))
        .withColumn("lag_hours", F.col("equity_hour") - F.col("asset_hour"))
        .filter(F.abs("lag_hours") <= max_lag)
        .groupBy(*PAIR_KEY, "lag_hours")
        .agg(
            fit.count.alias("observations"),
            F.when(fit.supported_by(min_hours), fit.correlation).alias("correlation"),
        )
    )


def _returns_with_year(pair_returns: DataFrame) -> DataFrame:
    year = F.year("date_local").cast("long").alias("year")
    return pair_returns.dropna(subset=RETURN_COLUMNS).select(
        *PAIR_KEY, year, *RETURN_COLUMNS
    )
