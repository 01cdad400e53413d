"""Long-term price cycle analytics per market. Inputs have one row per symbol and date."""

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.issuance import (
    IssuanceSchedule,
    estimated_block_height,
    reward_epoch,
)
from barloom.functions.numbers import percent_change
from barloom.functions.statistics import LinearFit
from barloom.operators.median import group_with_median
from barloom.operators.skew import broadcast_if_small
from barloom.operators.windows import (
    date_ordered_window,
    value_at_day_offset,
    series_window,
)
from barloom.session import register_pickle_by_value
from barloom.settings import AVERAGE_WEEKS
from barloom.storage import materialize

register_pickle_by_value(__name__)

_BANDS_PER_UNIT = 2
_MAX_BAND = 10


def moving_average_spells(
    moving_averages: DataFrame, weeks: int = AVERAGE_WEEKS
) -> DataFrame:
    """Find runs of consecutive days on which each market was below or above its moving average."""
    ratio = F.col("price_to_avg_ratio")
    spells = (
        moving_averages.where(ratio.isNotNull())
        .withColumn("side", F.when(ratio < 1, "below").otherwise("above"))
        .withColumn(
            "crossed", F.col("side") != F.lag("side").over(date_ordered_window())
        )
        .withColumn("spell", F.count_if("crossed").over(date_ordered_window()))
        .groupBy("symbol", "spell", "side")
        .agg(
            F.min("date_local").alias("start_date"),
            F.max("date_local").alias("end_date"),
            F.count("*").alias("day_count"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
            (F.min_by("weeks_in_window", "date_local") == weeks).alias("warmed_up"),
        )
    )
    return spells.select(
        "symbol",
        "start_date",
        "end_date",
        "side",
        "day_count",
        "min_ratio",
        "max_ratio",
        "warmed_up",
        (F.col("spell") == F.max("spell").over(series_window())).alias("ongoing"),
    )


def forward_returns_by_ratio(
    moving_averages: DataFrame,
    horizons: tuple[int, ...] = (30, 90, 365),
    weeks: int = AVERAGE_WEEKS,
) -> DataFrame:
    """Aggregate forward returns across all markets by price ratio, in bands of width 0.5.

    ``moving_averages`` should be point-in-time to avoid look-ahead bias. Observations are heavily
    skewed toward a few bands, so medians are computed without collecting a band in one task.
    """
    forward_prices = [
        F.struct(
            F.lit(days).cast("long").alias("horizon_days"),
            value_at_day_offset("price_usd", days).alias("later_price"),
        )
        for days in horizons
    ]
    band = F.least(
        F.floor(F.col("price_to_avg_ratio") * _BANDS_PER_UNIT), F.lit(_MAX_BAND)
    )
    observations = (
        moving_averages.where(F.col("price_usd") > 0)
        .withColumn("outcomes", F.array(*forward_prices))
        .select("*", F.inline("outcomes"))
        .dropna(subset=["price_to_avg_ratio", "later_price"])
        .select(
            (F.col("weeks_in_window") == weeks).alias("warmed_up"),
            band.alias("band"),
            "horizon_days",
            percent_change("price_usd", "later_price").alias("return_pct"),
        )
    )
    group_key = ["warmed_up", "band", "horizon_days"]
    return group_with_median(
        materialize(observations, "forward-returns"),
        group_key,
        "return_pct",
        "median_return_pct",
        F.count("*").alias("observations"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.avg((F.col("return_pct") > 0).cast("double")).alias("share_up"),
    ).select(
        *group_key, "observations", "mean_return_pct", "median_return_pct", "share_up"
    )


def halving_epoch_returns(closes: DataFrame, coin_schedules: DataFrame) -> DataFrame:
    """Compute each market's growth, peak and post-peak low per reward epoch of its coin."""
    schedule = IssuanceSchedule.from_columns()
    block_height = estimated_block_height("date_local", schedule)
    epoch_key = ["symbol", "epoch_no"]
    peak_date = _earliest_date_of_min(-F.col("close")).over(series_window(epoch_key))
    post_peak_close = F.when(F.col("date_local") >= F.col("peak_date"), F.col("close"))
    return (
        closes.join(broadcast_if_small(coin_schedules), "coin")
        .where(F.col("date_local") >= F.col("genesis_date"))
        .withColumn("epoch_no", reward_epoch(block_height, schedule))
        .withColumn("peak_date", peak_date)
        .groupBy(*epoch_key)
        .agg(
            F.min("date_local").alias("first_date"),
            F.max("date_local").alias("last_date"),
            F.count("*").alias("day_count"),
            (F.max_by("close", "date_local") / F.min_by("close", "date_local")).alias(
                "growth"
            ),
            F.max("close").alias("peak_close"),
            F.min("peak_date").alias("peak_date"),
            F.min(post_peak_close).alias("low_after_peak"),
        )
    )


def drawdown_episodes(closes: DataFrame) -> DataFrame:
    """Find each drawdown from an all-time high close, with its trough and recovery date."""
    is_peak = F.col("close") >= F.col("peak_close")
    peak_window = Window.partitionBy("symbol").orderBy("peak_date")
    episodes = (
        closes.withColumn("peak_close", F.max("close").over(date_ordered_window()))
        .withColumn(
            "peak_date",
            F.max(F.when(is_peak, F.col("date_local"))).over(date_ordered_window()),
        )
        .groupBy("symbol", "peak_date", "peak_close")
        .agg(
            _earliest_date_of_min(F.col("close")).alias("trough_date"),
            F.min("close").alias("trough_close"),
            F.count_if(~is_peak).alias("day_count"),
        )
    )
    return episodes.select(
        *episodes.drop("day_count").columns,
        percent_change("peak_close", "trough_close").alias("depth_pct"),
        F.lead("peak_date").over(peak_window).alias("recovery_date"),
        "day_count",
    ).where(F.col("day_count") > 0)


def bull_bear_cycles(
    closes: DataFrame, bear_ratio: float = 0.8, bull_ratio: float = 1.2
) -> DataFrame:
    """Segment each market's price history into bull and bear phases.

    A phase ends when the close falls to ``bear_ratio`` times its peak or rises to ``bull_ratio``
    times its trough. Each phase starts at the previous phase's extreme, so a symbol's rows are
    processed sequentially by date.
    """

    def segment_history(pdf: pd.DataFrame) -> pd.DataFrame:
        history = sorted(zip(pdf["date_local"], pdf["close"].tolist(), strict=True))
        symbol = pdf["symbol"].iloc[0]
        phases = enumerate(detect_phases(history, bear_ratio, bull_ratio), start=1)
        return pd.DataFrame([(symbol, phase_no, *phase) for phase_no, phase in phases])

    return (
        closes.select("symbol", "date_local", "close")
        .groupBy("symbol")
        .applyInPandas(
            segment_history,
            "symbol string, phase_no long, phase string, start_date date, start_close double, "
            "extreme_date date, extreme_close double, reversal_date date",
        )
    )


def detect_phases(
    history: list[tuple[date, float]], bear_ratio: float, bull_ratio: float
) -> Iterator[tuple]:
    """Yield each phase's name, start, extreme and reversal date from date-ordered closes."""
    phase = "bull"
    start = history[0]
    extreme = history[0]
    for day, close in history[1:]:
        extreme_close = extreme[1]
        if phase == "bull":
            is_extreme = close > extreme_close
            is_reversal = close <= extreme_close * bear_ratio
            next_phase = "bear"
        else:
            is_extreme = close < extreme_close
            is_reversal = close >= extreme_close * bull_ratio
            next_phase = "bull"
        if is_reversal:
            yield phase, *start, *extreme, day
            phase, start = next_phase, extreme
        if is_reversal or is_extreme:
            extreme = (day, close)
    yield phase, *start, *extreme, None


def power_law_trend(
    closes: DataFrame, coin_schedules: DataFrame, min_days: int = 30
) -> DataFrame:
    """Fit each market's price as a power law of coin age and compare the last close to the trend."""
    fit = LinearFit("log_age", F.log("close"))
    trend_price = F.exp(fit.intercept + fit.slope * F.max_by("log_age", "date_local"))
    return (
        closes.join(broadcast_if_small(coin_schedules), "coin")
        .where(F.col("date_local") > F.col("genesis_date"))
        .withColumn("log_age", F.log(F.datediff("date_local", "genesis_date")))
        .groupBy("symbol")
        .agg(
            fit.count.alias("day_count"),
            fit.intercept.alias("intercept"),
            fit.slope.alias("exponent"),
            (fit.correlation**2).alias("r_squared"),
            F.max("date_local").alias("last_date"),
            trend_price.alias("trend_price"),
            F.try_divide(F.max_by("close", "date_local"), trend_price).alias(
                "price_to_trend"
            ),
            fit.supported_by(min_days).alias("is_supported"),
        )
        .where("is_supported")
        .drop("is_supported")
    )


def _earliest_date_of_min(value: Column) -> Column:
    return F.min_by("date_local", F.struct(value, "date_local"))
