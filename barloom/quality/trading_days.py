"""Infer the exchange's trading calendar from the equity bars, as no source table provides it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.bars import DAY_KEY, with_local_date
from barloom.operators.versions import deduplicate_by_max
from barloom.settings import SESSION_END_HOUR


def trading_calendar(equity_daily: DataFrame, equity_hourly: DataFrame) -> DataFrame:
    """Classify every date in the daily history as 'open', 'early_close', 'holiday' or 'weekend'.

    ``last_hour`` is the most common local open hour of the equities' last bars of the day. On
    early closes, the session mart pairs a shortened equity day with a full asset session. Early
    closes can only be detected on dates that have hourly bars.
    """
    day = F.unix_date("date_local")
    start, end = equity_daily.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day) + 1)
    ).first()
    date_spine = equity_daily.sparkSession.range(start, end).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("date_local")
    )
    equity_counts = equity_daily.groupBy("date_local").agg(
        F.count_distinct("symbol").alias("equities")
    )
    last_hour_counts = (
        with_local_date(equity_hourly)
        .groupBy(*DAY_KEY)
        .agg(F.max(F.hour("open_time_local")).cast("long").alias("last_hour"))
        .groupBy("date_local", "last_hour")
        .count()
    )
    day_type = (
        F.when(F.col("equities").isNull() & (F.weekday("date_local") >= 5), "weekend")
        .when(F.col("equities").isNull(), "holiday")
        .when(F.col("last_hour") < SESSION_END_HOUR - 1, "early_close")
        .otherwise("open")
    )
    return (
        date_spine.join(equity_counts, "date_local", "left")
        .join(
            deduplicate_by_max(
                last_hour_counts, ["date_local"], ["count", "last_hour"]
            ),
            "date_local",
            "left",
        )
        .select(
            "date_local",
            day_type.alias("day_type"),
            F.zeroifnull("equities").alias("equities"),
            "last_hour",
        )
    )
