"""Reconcile tables that describe the same data and report their discrepancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.aggregates import price_extremes, sum_activity
from barloom.functions.clock import in_session
from barloom.functions.numbers import all_positive
from barloom.operators.bars import DAY_KEY, OHLCV, PRICE_COLUMNS, with_local_date
from barloom.operators.pairing import PAIR_KEY, join_on_date, distinct_pairs, with_pairs
from barloom.operators.versions import deduplicate_equity_bars
from barloom.operators.windows import day_range_window, series_window
from barloom.storage import materialize


def equity_restatements(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the daily bars that loading the snapshots would add, remove or change."""

    def to_ohlcv_struct(bars: DataFrame, alias: str) -> DataFrame:
        deduplicated = deduplicate_equity_bars(
            bars.select(*DAY_KEY, *OHLCV), "date_local"
        )
        return deduplicated.select(*DAY_KEY, F.struct(*OHLCV).alias(alias))

    symbols = snapshots.select("symbol").distinct()
    old_bars = to_ohlcv_struct(stored, "old").join(symbols, "symbol", "left_semi")
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        old_bars.join(to_ohlcv_struct(snapshots, "new"), DAY_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *DAY_KEY,
            outcome.alias("outcome"),
            old.close.alias("old_close"),
            new.close.alias("new_close"),
            old.volume.alias("old_volume"),
            new.volume.alias("new_volume"),
            F.when(all_positive(old.close, new.close), new.close / old.close).alias(
                "adjustment"
            ),
        )
    )


def equity_grain_reconcile(
    equity_daily: DataFrame,
    equity_hourly: DataFrame,
    match_bounds: tuple[float, float] = (0.999, 1.001),
) -> DataFrame:
    """Roll hourly bars up to daily grain and return their ratios to the vendor's daily bars."""
    rolled_up = (
        with_local_date(deduplicate_equity_bars(equity_hourly, "open_time_utc"))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("hourly_bars"),
            F.min_by("open", "open_time_utc").alias("open"),
            *price_extremes(),
            F.max_by("close", "open_time_utc").alias("close"),
            *sum_activity("volume"),
        )
    )
    reported = deduplicate_equity_bars(equity_daily, "date_local").select(
        *DAY_KEY, F.struct(*OHLCV).alias("daily")
    )
    has_hourly_bars = F.col("hourly_bars").isNotNull()
    hourly_date = F.when(has_hourly_bars, F.col("date_local"))
    in_hourly_span = F.col("date_local").between(
        F.min(hourly_date).over(series_window()),
        F.max(hourly_date).over(series_window()),
    )
    ratios = {name: F.try_divide(name, f"daily.{name}") for name in OHLCV}
    prices_match = F.forall(
        F.array(*[ratios[name] for name in PRICE_COLUMNS]),
        lambda r: r.between(*match_bounds),
    )
    status = (
        F.when(~has_hourly_bars, "no_hourly")
        .when(F.col("daily").isNull(), "no_daily")
        .when(prices_match, "match")
        .otherwise("differs")
    )
    return (
        rolled_up.join(reported, DAY_KEY, "full")
        .withColumn("in_hourly_span", in_hourly_span)
        .filter("in_hourly_span")
        .select(
            *DAY_KEY,
            F.zeroifnull("hourly_bars").alias("hourly_bars"),
            *[ratio.alias(f"{name}_ratio") for name, ratio in ratios.items()],
            status.alias("status"),
        )
    )


def market_cap_reconcile(modelled: DataFrame, reported: DataFrame) -> DataFrame:
    """Return each market's daily ratio of modelled to reported market cap, and its 30-day mean."""
    join_keys = ["coin", "date_local"]
    modelled_caps = modelled.select(
        "symbol", *join_keys, F.col("market_cap_usd").alias("modelled_cap")
    )
    reported_caps = reported.select(
        *join_keys, F.col("market_cap_usd").alias("reported_cap")
    )
    return (
        modelled_caps.join(reported_caps, join_keys)
        .dropna(subset=["modelled_cap", "reported_cap"])
        .select(*DAY_KEY, "coin", "modelled_cap", "reported_cap")
        .withColumn("cap_ratio", F.try_divide("modelled_cap", "reported_cap"))
        .withColumn("mean_ratio_30d", F.avg("cap_ratio").over(day_range_window(-29, 0)))
    )


def pair_coverage(
    asset_hourly: DataFrame,
    equity_daily: DataFrame,
    equity_hourly: DataFrame,
    symbol_pairs: DataFrame,
) -> DataFrame:
    """Count each pair's available and matched days and hours, to diagnose a sparse pair mart."""
    hour = F.hour("open_time_local")
    asset_days = (
        with_local_date(asset_hourly)
        .groupBy(*DAY_KEY)
        .agg(
            F.bool_or(in_session("open_time_local")).alias("has_session"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hour_mask"),
        )
    )
    asset_days = materialize(asset_days, "asset-days")
    asset_times = asset_hourly.select(
        F.col("symbol").alias("asset_symbol"), "open_time_local"
    )
    equity_days = equity_daily.select(*DAY_KEY).distinct()
    equity_times = with_local_date(
        equity_hourly.select("symbol", "open_time_local").distinct()
    )

    def count_by_symbol(
        df: DataFrame, symbol_alias: str, count_alias: str
    ) -> DataFrame:
        return df.groupBy(F.col("symbol").alias(symbol_alias)).agg(
            F.count("*").alias(count_alias)
        )

    shared_day_counts = (
        join_on_date(equity_days, asset_days, symbol_pairs)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("shared_days"),
            F.count_if("has_session").alias("session_days"),
        )
    )
    exact_hour_counts = (
        with_pairs(equity_times, symbol_pairs)
        .join(asset_times.distinct(), asset_times.columns)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("exact_hours"))
    )
    aligned_hour_counts = (
        join_on_date(equity_times, asset_days, symbol_pairs)
        .groupBy(*PAIR_KEY)
        .agg(F.count_if(F.bit_get("hour_mask", hour) == 1).alias("aligned_hours"))
    )
    count_dfs = [
        count_by_symbol(asset_days, "asset_symbol", "asset_days"),
        count_by_symbol(equity_days, "equity_symbol", "equity_days"),
        shared_day_counts,
        count_by_symbol(equity_times, "equity_symbol", "equity_hours"),
        exact_hour_counts,
        aligned_hour_counts,
    ]
    coverage = distinct_pairs(symbol_pairs)
    for count_df in count_dfs:
        coverage = coverage.join(
            count_df, [key for key in PAIR_KEY if key in count_df.columns], "left"
        )
    return coverage.select(*PAIR_KEY, *coverage.drop(*PAIR_KEY).columns).fillna(0)
