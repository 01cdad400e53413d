"""Volume and latency of past loads, and the current freshness of each series.

Rows are first aggregated to one per series and load, so window partitions grow with the number
of loads rather than the number of rows in a series.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import local_to_epoch_ms, to_local_date, weekdays_between
from barloom.operators.conform import union_labelled
from barloom.storage import materialize

_LOAD_TIME_COLUMN = "load_datetime_local"


def load_summary(bar_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, time range and cumulative row count per series and load."""
    cumulative_window = Window.partitionBy("source", "symbol").orderBy(
        _LOAD_TIME_COLUMN
    )
    return (
        _bar_load_times(bar_tables)
        .groupBy("source", "symbol", _LOAD_TIME_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
        )
        .withColumn("rows_after", F.sum("row_count").over(cumulative_window))
    )


def source_freshness(bar_tables: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Report each series' lag behind the run date and its table, and its missed weekday loads."""
    series = (
        _bar_load_times(bar_tables)
        .groupBy("source", "symbol")
        .agg(
            to_local_date(F.max("bar_time")).alias("last_bar_date"),
            F.max(_LOAD_TIME_COLUMN).alias("last_load"),
        )
    )
    series = materialize(series, "series")
    latest_by_source = series.groupBy("source").agg(
        F.max("last_bar_date").alias("source_date")
    )
    return series.join(F.broadcast(latest_by_source), "source").select(
        *series.columns,
        F.datediff(F.lit(run_date), "last_bar_date").cast("long").alias("days_stale"),
        F.datediff("source_date", "last_bar_date")
        .cast("long")
        .alias("days_behind_source"),
        weekdays_between(to_local_date("last_load"), F.lit(run_date)).alias(
            "missed_runs"
        ),
    )


def load_delays(asset_hourly: DataFrame) -> DataFrame:
    """Report each load's delay since bar close and its number of out-of-order bars."""
    close_ms = F.unix_millis("close_time_utc")
    prior_loads_window = (
        Window.partitionBy("symbol")
        .orderBy(_LOAD_TIME_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batches = (
        asset_hourly.groupBy("symbol", _LOAD_TIME_COLUMN)
        .agg(
            F.count("*").alias("rows"),
            F.min("open_time_utc").alias("first_open"),
            F.max("open_time_utc").alias("last_open"),
            F.min(close_ms).alias("first_close_ms"),
            F.max(close_ms).alias("last_close_ms"),
            F.sum(close_ms.cast("decimal(18, 0)")).alias("close_ms_sum"),
        )
        .withColumn("loaded_up_to", F.max("last_open").over(prior_loads_window))
    )
    batches = materialize(batches, "batches")

    batches_with_late_rows = batches.filter(
        F.col("first_open") <= F.col("loaded_up_to")
    )
    late_counts = (
        asset_hourly.join(batches_with_late_rows, ["symbol", _LOAD_TIME_COLUMN])
        .groupBy(_LOAD_TIME_COLUMN)
        .agg(
            F.count_if(F.col("open_time_utc") <= F.col("loaded_up_to")).alias(
                "late_rows"
            )
        )
    )
    load_ms = local_to_epoch_ms(_LOAD_TIME_COLUMN)
    delay_sum = load_ms.cast("decimal(18, 0)") * F.sum("rows") - F.sum("close_ms_sum")
    loads = batches.groupBy(_LOAD_TIME_COLUMN).agg(
        load_ms.alias("load_ms"),
        F.sum("rows").alias("row_count"),
        F.count("*").alias("symbols"),
        (load_ms - F.max("last_close_ms")).alias("min_delay_ms"),
        (delay_sum.cast("double") / F.sum("rows")).alias("mean_delay_ms"),
        (load_ms - F.min("first_close_ms")).alias("max_delay_ms"),
    )
    return loads.join(late_counts, _LOAD_TIME_COLUMN, "left").fillna({"late_rows": 0})


def _bar_load_times(bar_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the load times and local open times of all tables. Daily bars open at midnight."""

    def select_times(bars: DataFrame) -> DataFrame:
        time_column = (
            "open_time_local" if "open_time_local" in bars.columns else "date_local"
        )
        bar_time = F.col(time_column).cast("timestamp_ntz").alias("bar_time")
        return bars.select("symbol", _LOAD_TIME_COLUMN, bar_time)

    return union_labelled(
        "source", {name: select_times(bars) for name, bars in bar_tables.items()}
    )
