"""Entry points that run each warehouse job against a working copy of a dataset directory."""

import uuid
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import instant_literal
from barloom.models.pairs import PAIR_DAILY
from barloom.models.periods import DAILY_BARS, daily_bars
from barloom.operators.bars import DAY_KEY
from barloom.operators.conform import union_labelled
from barloom.operators.versions import compacted_bars
from barloom.plans import (
    asset_load,
    deliveries,
    drills,
    equity_load,
    groups,
    model_build,
    upkeep,
)
from barloom.plans.market_cap_load import load_reported_market_cap
from barloom.plans.refresh import refresh
from barloom.quality.landing import FEEDS
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.charts import CHART_PAGES
from barloom.sources.dataset import DEFAULT_RUN_TIME, Dataset
from barloom.sources.downloads import DAILY, EQUITY_DOWNLOADS, HOURLY
from barloom.sources.tables import (
    ASSET_HOURLY,
    BAR_TABLES,
    EQUITY_DAILY,
    EQUITY_HOURLY,
    REPORTED_MARKET_CAP,
    SYMBOL_PAIRS,
)
from barloom.storage import materialize

_REFRESH_INPUTS = (*BAR_TABLES, SYMBOL_PAIRS, CANDLE_PAGES, EQUITY_DOWNLOADS)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp from which each symbol's next load resumes."""
    dataset = Dataset(spark, data_dir)
    watermarks = asset_load.high_water_marks(
        dataset.asset_hourly, dataset.read(CANDLE_PAGES)
    )
    return watermarks.drop("stored_rows")


def candle_request_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the page requests needed to bring each symbol up to date from its high-water mark."""
    return asset_load.plan_candle_requests(high_water_mark(spark, data_dir), run_time)


def full_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run an initial load of the landed pages and return the hourly table."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(CANDLE_PAGES)
    asset_load.load_candles(landing, warehouse, run_time)
    return warehouse.read(ASSET_HOURLY)


def incremental_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append the candles past each symbol's high-water mark and return the hourly table."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(
        CANDLE_PAGES, ASSET_HOURLY
    )
    asset_load.load_candles(landing, warehouse, run_time)
    return warehouse.read(ASSET_HOURLY)


def atomic_append(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Crash the asset load mid-append, rerun it, and return monthly row counts for each phase."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(
        CANDLE_PAGES, ASSET_HOURLY
    )
    return drills.interrupt_append(landing, warehouse, run_time)


def scheduled_loads(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the 18:15 asset loads for the five weekdays up to the run date; return the run log."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(
        CANDLE_PAGES, ASSET_HOURLY
    )
    run_date = run_time.date()
    run_times = asset_load.weekday_run_times(
        run_date - timedelta(days=6), run_date, time(18, 15)
    )
    return asset_load.catch_up(landing, warehouse, run_times)


def equity_daily_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Overwrite each symbol with its latest usable download and return the daily equity table."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(
        EQUITY_DOWNLOADS, EQUITY_DAILY
    )
    equity_load.reload_equities(landing, warehouse, run_time, grains=(DAILY,))
    return warehouse.read(EQUITY_DAILY)


def equity_hourly_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Overwrite each symbol with its trailing 729 days and return the hourly equity table."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(
        EQUITY_DOWNLOADS, EQUITY_HOURLY
    )
    equity_load.reload_equities(landing, warehouse, run_time, grains=(HOURLY,))
    return warehouse.read(EQUITY_HOURLY)


def snapshot_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reload both equity tables and return the outcome per grain and symbol."""
    dataset = Dataset(spark, data_dir)
    landing, warehouse = dataset.working_copy(
        EQUITY_DOWNLOADS, EQUITY_DAILY, EQUITY_HOURLY
    )
    return equity_load.reload_equities(landing, warehouse, run_time)


def merge_equity_history(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge incoming hourly equity bars with the older stored bars, back-adjusted to match."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(
        EQUITY_DOWNLOADS, EQUITY_HOURLY
    )
    return equity_load.extend_equity_history(landing, warehouse, run_time)


def reported_market_cap(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load and return the table of vendor-reported daily price, market cap and volume."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(CHART_PAGES)
    load_reported_market_cap(landing, warehouse, run_time)
    return warehouse.read(REPORTED_MARKET_CAP)


def load_new_responses(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report what each response added to the raw tables over two deliveries and an empty run.

    The first delivery contains the responses fetched before the run date, except every third one.
    Those arrive late, in the second delivery, along with the remaining responses.
    """
    dataset = Dataset(spark, data_dir)
    landing, warehouse = dataset.working_copy(*BAR_TABLES)
    is_before_run_date = F.col("fetched_at") < instant_literal(run_time.date())
    for run_no in (1, 2):
        for feed in FEEDS:
            delivery_no = F.when(
                is_before_run_date & (F.col(feed.id_column) % 3 != 0), 1
            ).otherwise(2)
            landing.deliver(feed, dataset.read(feed).filter(delivery_no == run_no))
        deliveries.load_new_responses(landing, warehouse, run_time, run_no)
    return deliveries.load_new_responses(landing, warehouse, run_time, run_no=3)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine models from the stored raw tables and return a summary."""
    dataset = Dataset(spark, data_dir)
    return model_build.summarize_models(
        model_build.build_models(dataset.warehouse, raw=dataset)
    )


def serve_models_by_name(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize the catalog's models from a new session after a build, the loads and a rebuild."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(*_REFRESH_INPUTS)
    warehouse.prefix = f"rehearsal_{uuid.uuid4().hex}_"

    def summarize_in_new_session() -> DataFrame:
        models = model_build.models_by_name(spark.newSession(), warehouse.prefix)
        return materialize(model_build.summarize_models(models), "seen", reader=spark)

    try:
        model_build.build_models(warehouse)
        summaries = {"built": summarize_in_new_session()}
        asset_load.load_candles(landing, warehouse, run_time)
        equity_load.reload_equities(landing, warehouse, run_time)
        summaries["loaded"] = summarize_in_new_session()
        model_build.build_models(warehouse)
        return union_labelled(
            "stage", summaries | {"rebuilt": summarize_in_new_session()}
        )
    finally:
        for schema in spark.catalog.listDatabases(f"{warehouse.prefix}*"):
            spark.sql(f"DROP SCHEMA {schema.name} CASCADE")


def refresh_all(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the refresh end to end and return a summary of the raw tables and models."""
    landing, warehouse = Dataset(spark, data_dir).working_copy(*_REFRESH_INPUTS)
    return refresh(landing, warehouse, run_time)


def refresh_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Crash a refresh twice, rerun it to completion, and return the daily pair mart.

    It crashes after the asset bars are appended, and again between the two equity tables.
    """
    landing, warehouse = Dataset(spark, data_dir).working_copy(*_REFRESH_INPUTS)
    drills.interrupt_refresh(landing, warehouse, run_time)
    return warehouse.read(PAIR_DAILY)


def refresh_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the instruments by connected component of the pair graph."""
    return groups.refresh_groups(Dataset(spark, data_dir).symbol_pairs)


def compact_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the hourly table and return it with each bar's year partition."""
    _, warehouse = Dataset(spark, data_dir).working_copy(ASSET_HOURLY)
    upkeep.compact_hourly_bars(warehouse)
    return warehouse.read(ASSET_HOURLY).withColumn(
        "year", ASSET_HOURLY.partition_columns()["year"]
    )


def upsert_corrected_candles(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert all landed candles and return the current hourly bars with each bar's outcome."""
    dataset = Dataset(spark, data_dir)
    landing, warehouse = dataset.working_copy(CANDLE_PAGES)
    warehouse.replace(ASSET_HOURLY, compacted_bars(dataset.asset_hourly))
    changes = upkeep.merge_corrected_candles(landing, warehouse, run_time)
    return upkeep.bars_with_outcomes(warehouse.read(ASSET_HOURLY), changes)


def daily_bars_incremental(
    spark: SparkSession, data_dir: str, last_built: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Incrementally update the daily mart from ``last_built``; return each day with its outcome."""
    dataset = Dataset(spark, data_dir)
    bars = dataset.asset_hourly
    warehouse = dataset.warehouse
    warehouse.replace(
        DAILY_BARS, daily_bars(bars.filter(~upkeep.is_loaded_since(last_built)))
    )
    changes = upkeep.update_daily_bars(bars, warehouse, last_built)
    return upkeep.with_outcomes(warehouse.read(DAILY_BARS), changes, DAY_KEY)
