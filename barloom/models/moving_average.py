"""Long-term moving average of weekly closes, and the daily price-to-average ratio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import ratio_to_baseline, round_half_away
from barloom.operators.bars import weekly_close
from barloom.operators.windows import rolling_count, rolling_mean
from barloom.settings import AVERAGE_WEEKS, MONEY_PLACES
from barloom.sources.tables import Table

WEEKLY_MOVING_AVERAGE = Table(
    "marts",
    "weekly_moving_average",
    {
        "symbol": "string",
        "date_local": "date",
        "price_usd": "double",
        "moving_avg": "double",
        "weeks_in_window": "bigint",
        "weekly_close": "double",
        "price_to_avg_ratio": "double",
    },
    spread_by=("symbol",),
    sort_by=("symbol", "date_local"),
)


def weekly_moving_average(daily: DataFrame, weeks: int = AVERAGE_WEEKS) -> DataFrame:
    """Return each daily close with the mean of the last ``weeks`` weekly closes.

    The window includes the current week's final close, so Monday's row uses Sunday's close. This
    look-ahead is fine for charts; for backtests use :func:`moving_average_point_in_time`.
    """
    mean = rolling_mean("weekly_close", weeks, "week_start")
    weekly = weekly_close(daily).withColumns(
        {
            "moving_avg": round_half_away(mean, MONEY_PLACES),
            "weeks_in_window": rolling_count(weeks, "week_start"),
        }
    )
    daily_averages = with_price_ratio(weekly.select("*", F.inline("days")))
    return daily_averages.select(*WEEKLY_MOVING_AVERAGE.columns)


def moving_average_point_in_time(
    daily: DataFrame, weeks: int = AVERAGE_WEEKS
) -> DataFrame:
    """Compute the point-in-time average, using each day's close as the current week's close."""
    if weeks < 2:
        raise ValueError("the average must span at least two weeks")
    prior_weeks = (
        Window.partitionBy("symbol").orderBy("week_start").rowsBetween(1 - weeks, -1)
    )
    weekly = weekly_close(daily).withColumns(
        {
            "finished_sum": F.sum("weekly_close").over(prior_weeks),
            "finished_closes": F.count("weekly_close").over(prior_weeks),
            "weeks_in_window": F.count("*").over(prior_weeks) + 1,
        }
    )
    mean = F.try_divide(
        F.zeroifnull("finished_sum") + F.zeroifnull("close"),
        F.col("finished_closes") + F.col("close").isNotNull().cast("long"),
    )
    daily_averages = weekly.select("*", F.inline("days")).withColumn(
        "moving_avg", round_half_away(mean, MONEY_PLACES)
    )
    return (
        with_price_ratio(daily_averages)
        .select(*WEEKLY_MOVING_AVERAGE.columns)
        .drop("weekly_close")
    )


def with_price_ratio(df: DataFrame) -> DataFrame:
    """Add ``price_usd`` (a copy of ``close``) and its ratio to the rounded ``moving_avg``."""
    return df.withColumns(
        {
            "price_usd": F.col("close"),
            "price_to_avg_ratio": ratio_to_baseline("close", "moving_avg"),
        }
    )
