"""Test analytics queries that have no SQL cross-check against plain Python implementations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.analytics import coins, queries
from barloom.analytics.cycles import detect_phases
from barloom.analytics.pair_regressions import fit_huber_regression, pair_cointegration
from tests.builders import records
from tests.compare import run_reference_query


def get_crosscheck_series(data_dir, name, group_keys, condition=None):
    """Return a reference query's rows by group key, optionally filtered and sorted by date."""
    pdf = run_reference_query(data_dir, name).to_pandas().sort_values("date_local")
    return dict(list((pdf.query(condition) if condition else pdf).groupby(group_keys)))


def smooth_exponentially(values, alpha):
    smoothed = list(values[:1])
    for value in values[1:]:
        smoothed.append(smoothed[-1] + alpha * (value - smoothed[-1]))
    return np.array(smoothed)


def test_exponential_indicators_match_recursive_formulas(spark, data_dir):
    actual = queries.exponential_indicators(spark, data_dir).toArrow()
    assert not any(
        math.isnan(value) for value in actual["rsi_14"].drop_null().to_pylist()
    )
    actual = dict(list(actual.to_pandas().sort_values("date_local").groupby("symbol")))
    reference = get_crosscheck_series(data_dir, "daily_closes", "symbol", "close > 0")
    assert actual.keys() == reference.keys()
    for symbol, daily_pdf in reference.items():
        closes = daily_pdf["close"].to_numpy()
        for span in (12, 26, 200):
            assert list(actual[symbol][f"ema_{span}"]) == pytest.approx(
                smooth_exponentially(closes, 2 / (span + 1))
            )
        gains, losses = (
            smooth_exponentially(np.diff(sign * closes).clip(0), 1 / 14)
            for sign in (1, -1)
        )
        rsi = 100 * gains / np.where(gains + losses > 0, gains + losses, np.nan)
        assert list(actual[symbol]["rsi_14"]) == pytest.approx(
            [np.nan, *rsi], nan_ok=True
        )


def test_phase_reverses_at_exact_threshold_and_keeps_earliest_extreme():
    prices = list(enumerate([90, 100, 100, 81, 80, 50, 50, 59, 60]))
    assert list(detect_phases(prices, 0.8, 1.2)) == [
        ("bull", 0, 90, 1, 100, 4),
        ("bear", 1, 100, 5, 50, 8),
        ("bull", 5, 50, 8, 60, None),
    ]


def test_phases_end_at_first_reversal_from_running_extreme(spark, data_dir):
    expected = []
    for symbol, daily_pdf in get_crosscheck_series(
        data_dir, "daily_closes", "symbol", "close > 0"
    ).items():
        closes = daily_pdf.set_index("date_local")["close"]
        start = (closes.index[0], closes.iloc[0])
        phase_number = 0
        while len(closes):
            phase_number += 1
            is_bull = phase_number % 2 == 1
            reversals = closes[
                (
                    closes <= 0.8 * closes.cummax()
                    if is_bull
                    else closes >= 1.2 * closes.cummin()
                )
            ]
            end = reversals.index[0] if len(reversals) else None
            phase, closes = (
                (closes[closes.index < end], closes[end:]) if end else (closes, [])
            )
            extreme = (
                (phase.idxmax(), phase.max())
                if is_bull
                else (phase.idxmin(), phase.min())
            )
            expected.append(
                (
                    symbol,
                    phase_number,
                    "bull" if is_bull else "bear",
                    *start,
                    *extreme,
                    end,
                )
            )
            start = extreme
    assert records(queries.bull_bear_cycles(spark, data_dir)) == sorted(expected)


def compute_huber_loss(residuals):
    return np.where(abs(residuals) <= 1, residuals**2 / 2, abs(residuals) - 0.5).sum()


def find_min_huber_loss(x, y):
    """Find the minimum Huber loss by nested ternary search, which only assumes convexity."""

    def ternary_search(loss_fn, low, high):
        for _ in range(70):
            third = (high - low) / 3
            if loss_fn(low + third) < loss_fn(high - third):
                high -= third
            else:
                low += third
        return loss_fn(low)

    def min_loss_for_slope(slope):
        residuals = y - slope * x
        return ternary_search(
            lambda intercept: compute_huber_loss(residuals - intercept),
            residuals.min(),
            residuals.max(),
        )

    return ternary_search(min_loss_for_slope, -1000, 1000)


@pytest.mark.parametrize("scatter", [0.0, 1.0, 300.0])
def test_huber_regression_converges_with_few_or_no_small_residuals(scatter):
    rng = np.random.default_rng(1)
    x = rng.standard_cauchy(25) * 10
    y = 400 + 2 * x + rng.standard_cauchy(25) * scatter
    assert (
        fit_huber_regression(x, y, 1.0)[2]
        <= find_min_huber_loss(x, y) * (1 + 1e-7) + 1e-15
    )


def test_mean_reversion_stats_are_null_for_perfect_fit(spark):
    closes_df = spark.range(1, 41).selectExpr(
        "'A' AS asset_symbol",
        "'E' AS equity_symbol",
        "date_from_unix_date(int(id)) AS date_local",
        "double(id) AS asset_close",
        "double(3 * id * id) AS equity_close",
    )
    fit = pair_cointegration(closes_df).first()
    assert fit.hedge_ratio == pytest.approx(2)
    assert (fit.reversion, fit.t_statistic, fit.half_life) == (None, None, None)


def test_return_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    actual = (
        queries.approx_return_quantiles(spark, data_dir).toPandas().set_index("coin")
    )
    reference = get_crosscheck_series(
        data_dir, "current_bars", "coin", "open > 0 and close > 0"
    )
    assert set(actual.index) == set(reference)
    for coin, bars in reference.items():
        returns = np.sort((bars["close"] - bars["open"]) / bars["open"] * 100)
        assert actual.loc[coin, "bars"] == len(returns)
        for percentile in (1, 5, 50, 95, 99):
            ranks = np.flatnonzero(returns == actual.loc[coin, f"p{percentile:02}"]) + 1
            assert (
                abs(ranks - percentile / 100 * len(returns)).min()
                <= 0.001 * len(returns) + 1
            )


def test_approx_active_markets_is_exact_at_low_cardinality(spark, data_dir):
    bars = run_reference_query(data_dir, "scan_table").to_pandas().query("trades > 0")
    expected = [
        (
            grain,
            period.start_time.date(),
            len(group),
            *group[["symbol", "coin"]].nunique(),
        )
        for grain in ("day", "month", "year")
        for period, group in bars.groupby(
            bars["open_time_local"].dt.to_period(grain[0].upper())
        )
    ]
    assert records(queries.approx_active_markets(spark, data_dir)) == sorted(expected)


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    bars_df = spark.range(150_000).selectExpr(
        "string(id) AS symbol",
        "string(id % 40000) AS coin",
        "make_timestamp_ntz(2024, 1, int(1 + id % 3), 0, 0, 0) AS open_time_local",
        "1 AS trades",
    )

    def estimate_counts(df):
        counts_df = coins.approx_active_markets(coins.daily_activity_sketches(df))
        return records(counts_df, "grain", "period_start", "markets", "coins")

    baseline = estimate_counts(bars_df)
    assert baseline[-1][2:] == pytest.approx((150_000, 40_000), rel=0.03)
    assert (
        estimate_counts(
            bars_df.union(bars_df.sample(0.5)).repartition(3).orderBy(F.rand())
        )
        == baseline
    )
