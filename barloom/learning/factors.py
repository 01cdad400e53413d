"""Latent factor model of daily returns across all markets and equities.

Most instruments are recently listed, illiquid or closed at weekends, so the return matrix is
sparse. Imputing zeros would make listing status the dominant factor. Alternating least squares
(ALS) fits only the observed returns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import all_positive, clamp, percent_change
from barloom.functions.vectors import matrix_power, second_moments, times_matrix
from barloom.operators.bars import DAY_KEY
from barloom.operators.chunked import running_sums
from barloom.operators.conform import union_labelled
from barloom.operators.versions import deduplicate_equity_bars
from barloom.storage import materialize

INSTRUMENT_KEY = ["kind", "symbol"]

_ID_BUCKETS = 4096
_ZERO_DISPERSION_TOLERANCE = 1e-9

# Prevents the later factors from overfitting dates on which few instruments traded.
_REG_PARAM = 0.15


@dataclass(frozen=True)
class FactorModel:
    """Uncorrelated, unit-scale factors, numbered from 1 by descending explained variance.

    ``exposures`` has one row per instrument and factor. ``exposure`` is in percentage points of
    return per unit of the factor. ``explained_share`` is the fraction of the instrument's variance
    explained by all factors, or null if its returns are constant. ``factor_returns`` has each
    factor's ``value`` per date.
    """

    exposures: DataFrame
    factor_returns: DataFrame


def fit_return_factors(
    daily_bars: DataFrame,
    equity_daily: DataFrame,
    num_factors: int = 3,
    return_limit_pct: float | None = None,
) -> FactorModel:
    """Fit a factor model to the daily returns of all instruments.

    Instruments with constant or no returns have zero exposure. ``return_limit_pct`` clips returns
    to that magnitude, for feeds whose bad ticks would otherwise inflate volatility.
    """
    returns = materialize(
        _daily_returns(daily_bars, equity_daily, return_limit_pct), "returns"
    )
    instruments = materialize(_index_instruments(returns), "instruments")
    has_variance = F.col("spread") > _ZERO_DISPERSION_TOLERANCE
    z_score = F.when(
        has_variance, (F.col("change") - F.col("mean")) / F.col("spread")
    ).otherwise(0.0)
    z_scores = (
        returns.filter(F.col("change").isNotNull())
        .join(instruments, INSTRUMENT_KEY)
        .select("id", F.unix_date("date_local").alias("day"), z_score.alias("score"))
    )
    loadings, factor_values = _rotate_to_principal_axes(
        *_factorize(z_scores, num_factors), num_factors
    )

    prediction = sum(
        F.col("loadings")[k] * F.col("values")[k] for k in range(num_factors)
    )
    explained_shares = (
        z_scores.join(factor_values, "day")
        .join(loadings, "id")
        .groupBy("id")
        .agg((1 - F.avg((F.col("score") - prediction) ** 2)).alias("explained_share"))
    )
    factor_number = (F.col("pos") + 1).cast("long").alias("factor")
    exposures = (
        instruments.join(loadings, "id", "left")
        .join(explained_shares, "id", "left")
        .select("*", F.posexplode(F.coalesce("loadings", F.lit([0.0] * num_factors))))
        .select(
            *INSTRUMENT_KEY,
            factor_number,
            F.when(has_variance, F.col("col") * F.col("spread"))
            .otherwise(0.0)
            .alias("exposure"),
            "observations",
            F.when(has_variance, F.col("explained_share")).alias("explained_share"),
        )
    )
    factor_returns = factor_values.select("day", F.posexplode("values")).select(
        F.date_from_unix_date("day").alias("date_local"),
        factor_number,
        F.col("col").alias("value"),
    )
    return FactorModel(exposures, factor_returns)


def _daily_returns(
    daily_bars: DataFrame, equity_daily: DataFrame, limit_pct: float | None
) -> DataFrame:
    """Compute daily returns per instrument. ``change`` is null unless both prices are positive."""
    daily_return = F.when(
        all_positive("open", "close"), percent_change("open", "close")
    )
    if limit_pct is not None:
        daily_return = clamp(daily_return, -limit_pct, limit_pct)
    bars = {
        "asset": daily_bars,
        "equity": deduplicate_equity_bars(equity_daily, "date_local"),
    }
    prices = union_labelled(
        "kind", {k: b.select(*DAY_KEY, "open", "close") for k, b in bars.items()}
    )
    return prices.select(*INSTRUMENT_KEY, "date_local", daily_return.alias("change"))


def _index_instruments(returns: DataFrame) -> DataFrame:
    """Compute return statistics per instrument and assign the dense integer ``id`` ALS needs."""
    instruments = (
        returns.groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("change").alias("observations"),
            F.avg("change").alias("mean"),
            F.stddev_pop("change").alias("spread"),
        )
        .withColumn("name", F.struct(*INSTRUMENT_KEY))
    )
    bucket = F.pmod(F.xxhash64("name"), F.lit(_ID_BUCKETS))
    return running_sums(instruments, [], "name", bucket, {"id": F.lit(1)}).drop("name")


def _factorize(z_scores: DataFrame, rank: int) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the latent ``features`` per instrument and per day, keyed by ``id``."""
    if z_scores.isEmpty():
        empty_df = z_scores.select(
            F.col("day").alias("id"), F.array("score").alias("features")
        )
        return empty_df, empty_df
    num_blocks = z_scores.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=rank,
        regParam=_REG_PARAM,
        userCol="id",
        itemCol="day",
        ratingCol="score",
        seed=0,
    ).setNumBlocks(num_blocks)
    model = als.fit(z_scores)
    return materialize(model.userFactors, "loadings"), materialize(
        model.itemFactors, "factors"
    )


def _rotate_to_principal_axes(
    instrument_factors: DataFrame, day_factors: DataFrame, num_factors: int
) -> tuple[DataFrame, DataFrame]:
    """Rotate the factors to their principal axes, since any invertible mix fits equally well."""
    features = [F.col("features")[k].cast("double") for k in range(num_factors)]
    day_moments = second_moments(day_factors, features)
    moments = second_moments(instrument_factors, [F.lit(1.0), *features])
    mean_loading = moments[0, 1:]
    loading_moments = moments[1:, 1:]

    scale, inv_scale = (
        matrix_power(day_moments, exponent, 1e-12) for exponent in (0.5, -0.5)
    )
    axes = np.linalg.eigh(scale @ loading_moments @ scale).eigenvectors[:, ::-1]
    axes = axes * np.where(mean_loading @ scale @ axes < 0, -1, 1)

    def project(matrix: np.ndarray) -> Column:
        return F.array(*times_matrix(features, matrix))

    return (
        instrument_factors.select("id", project(scale @ axes).alias("loadings")),
        day_factors.select(
            F.col("id").alias("day"), project(inv_scale @ axes).alias("values")
        ),
    )
