"""Crash recovery drills: inject failures at critical points to verify that a rerun recovers."""

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from barloom.operators.conform import union_labelled
from barloom.plans.asset_load import load_candles
from barloom.plans.refresh import refresh
from barloom.sources.landing import Landing
from barloom.sources.tables import ASSET_HOURLY, EQUITY_DAILY, Table
from barloom.sources.warehouse import Warehouse
from barloom.storage import StoragePath, materialize


class SimulatedCrash(BaseException):
    """Simulates a kill signal: aborts the job immediately, bypassing its retries."""


def interrupt_refresh(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> None:
    """Crash a refresh after the asset load, then between the equity tables, then let it finish."""
    for last_table in (ASSET_HOURLY, EQUITY_DAILY):
        with suppress(SimulatedCrash):
            refresh(landing, warehouse, run_time, on_written=_crash_after(last_table))
    refresh(landing, warehouse, run_time)


def interrupt_append(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Crash the asset load mid-append, then rerun it.

    Returns row counts per symbol and month before the load, after the crash and after the rerun.
    """

    def snapshot_monthly_counts() -> DataFrame:
        month = F.trunc("open_time_local", "month").alias("month_start")
        by_month = warehouse.read(ASSET_HOURLY).groupBy("symbol", month)
        counts = by_month.agg(
            F.count("*").alias("rows"), F.sum("trades").alias("trades")
        )
        return materialize(counts, "census")

    snapshots = {"before": snapshot_monthly_counts()}
    with suppress(SimulatedCrash):
        crashing_warehouse = _CrashOnAppendWarehouse(
            warehouse.spark, str(warehouse.root), warehouse.prefix
        )
        load_candles(landing, crashing_warehouse, run_time)
    snapshots["at_stop"] = snapshot_monthly_counts()
    load_candles(landing, warehouse, run_time)
    snapshots["after"] = snapshot_monthly_counts()

    totals = [
        F.sum(F.when(F.col("moment") == phase, F.col(measure)).otherwise(0)).alias(
            f"{measure}_{phase}"
        )
        for measure, phase in [
            *(("rows", phase) for phase in snapshots),
            ("trades", "after"),
        ]
    ]
    return (
        union_labelled("moment", snapshots)
        .groupBy("symbol", "month_start")
        .agg(*totals)
    )


class _CrashOnAppendWarehouse(Warehouse):
    """Crashes while appending hourly bars, after moving only the file with the latest bar."""

    def _append_writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = super()._append_writer(table, df)
        if table != ASSET_HOURLY:
            return writer
        return writer.option("maxRecordsPerFile", (df.count() + 1) // 2)

    def _move_files(self, source: StoragePath, target: StoragePath) -> None:
        if str(target) != self.location(ASSET_HOURLY):
            return super()._move_files(source, target)
        bars = self._files(ASSET_HOURLY, source).select(
            "_metadata.file_path", "open_time_utc"
        )
        latest_file = bars.agg(F.max_by("file_path", "open_time_utc")).first()[0]
        year, month, file_name = latest_file.split("/")[-3:]
        (target / year / month).make_folder()
        (source / year / month / file_name).move_to(target / year / month / file_name)
        raise SimulatedCrash


def _crash_after(last_table: Table) -> Callable[[Table], None]:
    def on_written(table: Table) -> None:
        if table == last_table:
            raise SimulatedCrash

    return on_written
