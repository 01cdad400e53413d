"""Regressions of an equity on its paired asset. Inputs have one row per pair and date."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.pair_tracking import RETURN_COLUMNS
from barloom.functions.statistics import LinearFit
from barloom.operators.pairing import PAIR_KEY
from barloom.operators.windows import date_ordered_window, series_window
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A fit with a residual sum of squares below this is exact; its residuals are only rounding noise.
_EXACT_FIT_TOLERANCE = 1e-12


def equity_return_regression(close_returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Predict each day's equity return with a linear regression fitted on all prior months."""
    month_index = F.year("date_local") * 12 + F.month("date_local")
    training_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    fit = LinearFit(*RETURN_COLUMNS, training_window)
    return (
        close_returns.dropna(subset=RETURN_COLUMNS)
        .withColumn("month", month_index)
        .select(
            *PAIR_KEY,
            "date_local",
            fit.count.alias("training_rows"),
            fit.intercept.alias("alpha"),
            fit.slope.alias("beta"),
            *RETURN_COLUMNS,
        )
        .where((F.col("training_rows") >= min_days) & F.col("beta").isNotNull())
        .withColumn(
            "predicted_pct", F.col("alpha") + F.col("beta") * F.col(RETURN_COLUMNS[0])
        )
    )


def pair_cointegration(closes: DataFrame, min_days: int = 30) -> DataFrame:
    """Run the Engle-Granger cointegration test on log prices and estimate the spread half-life."""
    log_asset = F.log("asset_close")
    log_equity = F.log("equity_close")
    fit = LinearFit(log_asset, log_equity, series_window(PAIR_KEY))
    spread = F.col("spread")
    lagged_spread = F.col("previous_spread")
    spread_change = spread - lagged_spread
    reversion = F.try_divide(
        F.sum(lagged_spread * spread_change).over(series_window(PAIR_KEY)),
        F.sum(lagged_spread**2).over(series_window(PAIR_KEY)),
    )
    fit_stats = (
        closes.withColumns(
            {
                "intercept": fit.intercept,
                "hedge_ratio": F.when(fit.supported_by(min_days), fit.slope),
            }
        )
        .dropna(subset=["hedge_ratio"])
        .withColumn(
            "spread", log_equity - F.col("intercept") - F.col("hedge_ratio") * log_asset
        )
        .withColumn(
            "previous_spread", F.lag(spread).over(date_ordered_window(PAIR_KEY))
        )
        .withColumn("slope", reversion)
        .groupBy(*PAIR_KEY, "intercept", "hedge_ratio", "slope")
        .agg(
            F.count("*").alias("observations"),
            F.sum(spread**2).alias("line_error"),
            F.sum((spread_change - F.col("slope") * lagged_spread) ** 2).alias(
                "reversion_error"
            ),
            F.sum(lagged_spread**2).alias("previous_squares"),
        )
    )
    slope = F.when(
        F.least("line_error", "reversion_error") >= _EXACT_FIT_TOLERANCE, F.col("slope")
    )
    variance = F.try_divide(
        "reversion_error", (F.col("observations") - 2) * F.col("previous_squares")
    )
    return fit_stats.select(
        *PAIR_KEY,
        "observations",
        "intercept",
        "hedge_ratio",
        slope.alias("reversion"),
        F.try_divide(slope, F.sqrt(variance)).alias("t_statistic"),
        F.when((slope > -1) & (slope < 0), -math.log(2) / F.log1p(slope)).alias(
            "half_life"
        ),
    )


def robust_pair_beta(
    close_returns: DataFrame, threshold: float = 1.0, min_days: int = 20
) -> DataFrame:
    """Fit a Huber regression of equity on asset returns, robust to crashes and bad ticks.

    The loss is half the squared residual up to ``threshold`` percentage points, and linear
    beyond that. Each pair is fitted in a single task, on one row per day.
    """

    def fit_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf.sort_values("date_local")[RETURN_COLUMNS].to_numpy().T
        alpha, beta, loss = fit_huber_regression(x, y, threshold)
        pair = pdf[PAIR_KEY].head(1)
        return pair.assign(
            observations=len(pdf), alpha=alpha, beta=beta, total_cost=loss
        )

    ols_fit = LinearFit(*RETURN_COLUMNS, series_window(PAIR_KEY))
    return (
        close_returns.dropna(subset=RETURN_COLUMNS)
        .withColumn("can_fit", (ols_fit.count >= min_days) & ols_fit.x_varies)
        .where("can_fit")
        .select(*PAIR_KEY, "date_local", *RETURN_COLUMNS)
        .groupBy(*PAIR_KEY)
        .applyInPandas(
            fit_pair,
            "asset_symbol string, equity_symbol string, observations long, "
            "alpha double, beta double, total_cost double",
        )
    )


def fit_huber_regression(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Minimize the Huber loss and return the intercept, slope and total loss.

    Iteratively reweighted least squares always reduces the loss but converges slowly. The Newton
    step, whose Hessian uses only inliers, is exact near the minimum. Each iteration takes the
    blend of the two with the lowest loss.
    """
    design_matrix = np.column_stack([np.ones(len(x)), x])

    def compute_loss(coefs: np.ndarray) -> float:
        abs_residual = np.abs(y - design_matrix @ coefs)
        clipped = np.minimum(abs_residual, threshold)
        return float(clipped @ (abs_residual - clipped / 2))

    def step(coefs: np.ndarray, blend: float) -> np.ndarray:
        residual = y - design_matrix @ coefs
        weight = threshold / np.maximum(np.abs(residual), threshold)
        hessian = (
            design_matrix.T * np.where(weight < 1, weight * blend, 1) @ design_matrix
        )
        neg_gradient = design_matrix.T @ np.clip(residual, -threshold, threshold)
        return coefs + np.linalg.lstsq(hessian, neg_gradient)[0]

    coefs = np.zeros(2)
    while True:
        candidate = min(
            (step(coefs, blend) for blend in (1, 0.1, 0.01, 0.001, 0)), key=compute_loss
        )
        if not compute_loss(candidate) < compute_loss(coefs) * (1 - 1e-12):
            return coefs[0], coefs[1], compute_loss(coefs)
        coefs = candidate
