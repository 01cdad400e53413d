"""Forecasting models trained on dates before a cutoff and evaluated on the remaining dates."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import clamp
from barloom.operators.bars import DAY_KEY
from barloom.operators.pairing import PAIR_KEY
from barloom.operators.windows import day_range_window, value_at_day_offset
from barloom.storage import materialize

log = logging.getLogger(__name__)

# Task completion order affects the last digits of the coefficients. Round for reproducibility.
_COEFFICIENT_DECIMALS = 6
_MIN_SLOPE = 0.001


@dataclass(frozen=True)
class GapForecast:
    """Holdout ``rows`` with predicted probabilities, and their ROC AUC."""

    rows: DataFrame
    area_under_curve: float


@dataclass(frozen=True)
class VolatilityForecast:
    """Holdout ``rows`` with forecasts, and their mean squared log ``error``.

    ``naive_error`` is the error of a previous-day baseline. Both are None if the holdout is empty.
    """

    rows: DataFrame
    error: float | None
    naive_error: float | None


def classify_opening_gaps(overnight_gaps: DataFrame, holdout_from: date) -> GapForecast:
    """Predict the probability that an equity opens higher from its asset's overnight move.

    Fits a logistic regression on the move, ``asinh``-transformed to limit the influence of bad
    ticks. The slope is constrained to be positive because pairs are chosen for moving together.
    """
    gaps = overnight_gaps.select(
        *PAIR_KEY,
        "date_local",
        (F.col("equity_gap_pct") > 0).alias("opened_up"),
        F.asinh("asset_move_pct").alias("move"),
    )
    train_df, holdout_df = _train_test_split(gaps, holdout_from)
    label = F.col("opened_up").cast("double").alias("label")

    probability = F.lit(0.5)
    if train_df.agg(F.min("opened_up") < F.max("opened_up")).first()[0]:
        estimator = LogisticRegression(
            regParam=0.001, lowerBoundsOnCoefficients=Matrices.dense(1, 1, [_MIN_SLOPE])
        )
        model = estimator.fit(train_df.select(label, _assemble_features(["move"])))
        probability = 1 / (1 + F.exp(-_linear_score(model, ["move"])))

    predictions = holdout_df.withColumn("probability_up", probability).drop("move")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_up").evaluate(
        predictions.select(label, "probability_up")
    )
    log.info(
        "opening gaps from %s on: area under the ROC curve %.3f", holdout_from, auc
    )
    return GapForecast(predictions, auc)


def forecast_volatility(
    volatility: DataFrame, holdout_from: date, min_bars: int = 20
) -> VolatilityForecast:
    """Forecast daily realized volatility from the preceding day, week and month.

    Uses Corsi's heterogeneous autoregressive (HAR) model in log space, pooled across all markets.
    """
    log_vol = F.log("daily_vol")
    features = {
        "last_day": F.log("previous_vol"),
        "last_week": F.avg(log_vol).over(day_range_window(-7, -1)),
        "last_month": F.avg(log_vol).over(day_range_window(-30, -1)),
    }
    features_df = (
        volatility.filter((F.col("bars") >= min_bars) & (F.abs(log_vol) < float("inf")))
        .withColumn("previous_vol", value_at_day_offset("daily_vol", -1))
        .withColumns(features)
        .filter(F.col("previous_vol").isNotNull())
        .select(
            *DAY_KEY, "previous_vol", F.col("daily_vol").alias("actual_vol"), *features
        )
    )
    train_df, holdout_df = _train_test_split(features_df, holdout_from)

    examples = train_df.select(
        F.log("actual_vol").alias("label"), _assemble_features(list(features))
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    forecast = F.col("previous_vol")
    if min_label is not None:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
        # Clamp to the observed range, since a fit on few samples can extrapolate arbitrarily far.
        bounds = F.least(F.lit(min_label), *features), F.greatest(
            F.lit(max_label), *features
        )
        forecast = F.exp(clamp(_linear_score(model, list(features)), *bounds))

    forecasts = holdout_df.withColumn("forecast_vol", forecast).drop(*features)
    error_exprs = [
        F.avg(F.log(F.col(prediction_col) / F.col("actual_vol")) ** 2)
        for prediction_col in ("forecast_vol", "previous_vol")
    ]
    error, naive_error = forecasts.agg(*error_exprs).first()
    log.info(
        "volatility from %s on: mean squared log error %s, against %s for repeating the day before",
        holdout_from,
        error,
        naive_error,
    )
    return VolatilityForecast(forecasts, error, naive_error)


def _train_test_split(df: DataFrame, holdout_from: date) -> tuple[DataFrame, DataFrame]:
    df = materialize(df, "examples")
    is_train = F.col("date_local") < holdout_from
    return df.filter(is_train), df.filter(~is_train)


def _assemble_features(feature_cols: list[str]) -> Column:
    return array_to_vector(F.array(*feature_cols)).alias("features")


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: list[str]
) -> Column:
    score = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for name, weight in zip(
        feature_cols, model.coefficients.toArray().tolist(), strict=True
    ):
        score += F.col(name) * round(weight, _COEFFICIENT_DECIMALS)
    return score
