"""Test the ML models for holdout accuracy, recovery of synthetic structure and determinism."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.analytics.queries import realized_volatility
from barloom.learning import factors, forecasts, queries, regimes
from barloom.models.periods import DAILY_BARS, daily_bars
from barloom.sources.dataset import Dataset
from barloom.sources.tables import ASSET_HOURLY, EQUITY_DAILY
from tests.builders import bar, equity_daily_bar, make_dataframe, instant, records
from tests.compare import run_reference_query

HOLDOUT_START = queries.DEFAULT_HOLDOUT_FROM


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_volatility_forecast_is_no_worse_than_ar1_baseline(spark, large_sample_dir):
    daily_pdf = run_reference_query(large_sample_dir, "realized_volatility").to_pandas()
    daily_pdf = daily_pdf.query("bars >= 20 and daily_vol > 0")[
        ["symbol", "date_local", "daily_vol"]
    ]
    lagged_pdf = daily_pdf.assign(
        date_local=daily_pdf["date_local"] + timedelta(days=1)
    )
    samples = daily_pdf.merge(lagged_pdf.rename(columns={"daily_vol": "before"}))
    train = samples[samples["date_local"] < HOLDOUT_START]
    coeffs = np.polyfit(np.log(train["before"]), np.log(train["daily_vol"]), 1)

    forecast = forecasts.forecast_volatility(
        realized_volatility(spark, large_sample_dir), HOLDOUT_START
    )
    actual = forecast.rows.toPandas()
    holdout = actual.merge(samples)
    assert len(actual) == len(holdout) == len(samples) - len(train)
    assert np.allclose(
        holdout[["previous_vol", "actual_vol"]], holdout[["before", "daily_vol"]]
    )
    baseline_errors = (
        np.polyval(coeffs, np.log(holdout["before"])) - np.log(holdout["daily_vol"])
    ) ** 2
    errors = (
        np.log(holdout[["forecast_vol", "before"]].div(holdout["daily_vol"], axis=0))
        ** 2
    )
    assert [forecast.error, forecast.naive_error] == pytest.approx(
        errors.mean().tolist()
    )
    assert forecast.error <= baseline_errors.mean()


def test_volatility_forecast_has_no_lookahead_bias(spark, awkward_dir):
    shock_date = date(2025, 7, 10)
    volatility_df = realized_volatility(spark, awkward_dir)
    shock = F.when(F.col("date_local") >= shock_date, 9).otherwise(1)
    baseline_df, shocked_df = (
        forecasts.forecast_volatility(df, HOLDOUT_START)
        .rows.where(F.col("date_local") <= shock_date)
        .drop("actual_vol")
        for df in (
            volatility_df,
            volatility_df.withColumn("daily_vol", F.col("daily_vol") * shock),
        )
    )
    assert records(baseline_df) == records(shocked_df) != []


def test_volatility_forecast_falls_back_to_previous_day_without_training_data(
    spark, awkward_dir
):
    actual = queries.volatility_forecast(
        spark, awkward_dir, date(2000, 1, 1)
    ).toPandas()
    assert len(actual) and actual["forecast_vol"].equals(actual["previous_vol"])


def test_volatility_forecast_is_bounded_with_two_training_samples(spark):
    volatilities = [0.01, 0.0100001, 0.5, 0.02, 0.3]
    rows = [
        ("A", HOLDOUT_START + timedelta(days=n - 3), 24, vol)
        for n, vol in enumerate(volatilities)
    ]
    schema = {
        "symbol": "string",
        "date_local": "date",
        "bars": "bigint",
        "daily_vol": "double",
    }
    actual = forecasts.forecast_volatility(
        make_dataframe(spark, schema, rows), HOLDOUT_START
    ).rows.toPandas()
    assert len(actual) == 2 and actual["forecast_vol"].between(0.009, 0.51).all()


def assert_good_regimes(regimes_pdf: pd.DataFrame):
    features = regimes_pdf[["move_pct", "range_pct"]]

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(regimes_pdf["regime"]).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["move_pct"].is_monotonic_increasing
    )
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_centroid == regimes_pdf["regime"]).mean() >= 0.995
    assert compute_inertia(regimes_pdf["regime"]) <= compute_inertia(
        pd.qcut(regimes_pdf["move_pct"].rank(method="first"), 4, False)
    )


def test_regime_clusters_are_compact_and_independent_of_partitioning(spark, data_dir):
    daily_df = daily_bars(Dataset(spark, data_dir).asset_hourly)
    model = regimes.market_regimes(daily_df)
    regimes_df = model.rows
    clusters = regimes_df.toPandas().groupby("regime")[["move_pct", "range_pct"]]
    assert model.sizes == clusters.size().tolist() and np.allclose(
        model.centres, clusters.mean()
    )
    assert_good_regimes(regimes_df.toPandas())
    assert (
        regimes_df.count()
        == daily_df.where("open > 0 AND high > 0 AND low > 0 AND close > 0").count()
    )
    assert records(regimes.market_regimes(daily_df.repartition(5)).rows) == records(
        regimes_df
    )


def test_all_regimes_are_assigned_with_low_variance_features(spark):
    prices = dict(open=100.0, low=100.0, close=100.0)
    rows = [
        {
            "symbol": str(n),
            "high": 101 + n % 13 / 1e3,
            "daily_return_pct": n / 1e4,
            **prices,
        }
        for n in range(150)
    ]
    assert_good_regimes(
        regimes.market_regimes(make_dataframe(spark, DAILY_BARS, rows)).rows.toPandas()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "large_sample_dir"])
def test_similar_markets_score_within_ten_percent_of_brute_force(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    daily_pdf = (
        run_reference_query(data_dir, "daily_bars")
        .to_pandas()
        .query("daily_return_pct.fillna(0) != 0")
    )
    vectors = daily_pdf.pivot(
        index="symbol", columns="date_local", values="daily_return_pct"
    ).fillna(0)
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    bars = run_reference_query(data_dir, "scan_table").to_pandas()
    coin_counts = pd.crosstab(bars["symbol"], bars["coin"]).loc[vectors.index]
    cosine_matrix = (vectors @ vectors.T).where(coin_counts @ coin_counts.T == 0, 0)
    actual = (
        queries.similar_markets(spark, data_dir).orderBy("symbol", "place").toPandas()
    )
    expected = [
        cosine_matrix.at[pair]
        for pair in zip(actual["symbol"], actual["similar_symbol"], strict=True)
    ]
    assert (
        actual["similarity"].tolist() == pytest.approx(expected) and min(expected) > 0
    )
    for _, matches in actual.groupby("symbol"):
        assert matches["place"].tolist() == [1, 2, 3, 4, 5][: len(matches)]
        assert (
            matches["similar_symbol"].is_unique
            and matches["similarity"].is_monotonic_decreasing
        )
    assert sum(expected) >= 0.9 * np.sort(cosine_matrix.clip(lower=0))[:, -5:].sum()


def test_every_instrument_has_exposures_even_with_few_observations(
    spark, large_sample_dir
):
    dataset = Dataset(spark, large_sample_dir)
    actual = queries.return_factors(spark, large_sample_dir).toPandas()
    assert np.isfinite(actual["exposure"]).all() and actual["observations"].min() < 10
    for kind, bars_df in (
        ("asset", dataset.asset_hourly),
        ("equity", dataset.equity_daily),
    ):
        symbols = [symbol for (symbol,) in records(bars_df.select("symbol").distinct())]
        assert sorted(actual[actual["kind"] == kind]["symbol"]) == sorted(symbols * 3)


def test_recovers_synthetic_factors_despite_missing_days(spark):
    rng = np.random.default_rng(1)
    true_factors = rng.normal(size=(300, 2))
    true_exposures = np.column_stack(
        [rng.uniform(1, 3, 40), np.resize([1.0, -1.0], 40)]
    )
    returns = true_exposures @ true_factors.T + rng.normal(size=(40, 300)) * 0.3
    rows = [
        equity_daily_bar(
            date(2024, 1, 1) + timedelta(days=day),
            f"{n:02}",
            open=100.0,
            close=100 + return_pct,
        )
        for (n, day), return_pct in np.ndenumerate(returns)
        if rng.random() < 0.6
    ]
    df = make_dataframe(spark, EQUITY_DAILY, rows)
    model = factors.fit_return_factors(
        df.where("symbol < '30'"), df.where("symbol >= '30'"), 2
    )

    actual = model.exposures.toPandas()
    assert actual.groupby("kind")["symbol"].nunique().to_dict() == {
        "asset": 30,
        "equity": 10,
    }
    assert actual["explained_share"].min() > 0.8
    loadings = actual.pivot(index="symbol", columns="factor", values="exposure")
    factor_returns = model.factor_returns.toPandas().pivot(
        index="date_local", columns="factor", values="value"
    )
    assert np.corrcoef(factor_returns[1], true_factors[:, 0])[0, 1] > 0.95
    assert np.corrcoef(loadings[1], true_exposures[:, 0])[0, 1] > 0.9
    assert abs(np.corrcoef(loadings[2], true_exposures[:, 1])[0, 1]) > 0.95
    assert (
        factor_returns.T @ factor_returns / len(factor_returns)
    ).to_numpy() == pytest.approx(np.eye(2), abs=1e-6)
