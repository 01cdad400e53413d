"""Entry points that run the data quality checks on a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.models.market_cap import scheduled_market_cap
from barloom.operators.bars import daily_closes
from barloom.plans.model_build import build_models
from barloom.quality import bars, cleaning, gaps, loads, reconcile, trading_days
from barloom.quality.landing import audit_landing
from barloom.quality.marts import check_marts
from barloom.sources.charts import CHART_PAGES, decode_market_chart, last_daily_values
from barloom.sources.dataset import DEFAULT_RUN_TIME, Dataset
from barloom.sources.downloads import EQUITY_DOWNLOADS, scan_equity_daily
from barloom.sources.tables import BAR_TABLES


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed response and quarantine the invalid ones."""
    dataset = Dataset(spark, data_dir)
    return audit_landing(dataset, dataset.warehouse)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of every stored load batch."""
    return loads.load_summary(_bar_tables(Dataset(spark, data_dir)))


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's delay since bar close and its number of out-of-order bars."""
    return loads.load_delays(Dataset(spark, data_dir).asset_hourly)


def source_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the freshness of each stored series."""
    return loads.source_freshness(
        _bar_tables(Dataset(spark, data_dir)), run_time.date()
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and invalid bars per series, and quarantine the failing rows."""
    dataset = Dataset(spark, data_dir)
    return bars.audit_bars(dataset, dataset.warehouse)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of every hourly bar that changed between loads."""
    return bars.bar_revision_history(Dataset(spark, data_dir).asset_hourly)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly closes that are outliers relative to the median of the surrounding bars."""
    return bars.price_spikes(Dataset(spark, data_dir).asset_hourly)


def clean_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free hourly series per market: exclude invalid bars and forward-fill closes."""
    dataset = Dataset(spark, data_dir)
    return cleaning.publish_clean_series(dataset.asset_hourly, dataset.warehouse)


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of missing hours in each market's history."""
    return gaps.hourly_gaps(Dataset(spark, data_dir).asset_hourly)


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest requests needed to backfill all missing hours."""
    return gaps.backfill_request_plan(Dataset(spark, data_dir).asset_hourly)


def hourly_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of listed markets that reported in each hour."""
    return gaps.hourly_feed_coverage(Dataset(spark, data_dir).asset_hourly)


def equity_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the next daily equity reload will add, remove or restate."""
    dataset = Dataset(spark, data_dir)
    snapshots = scan_equity_daily(dataset.parsed(EQUITY_DOWNLOADS))
    return reconcile.equity_restatements(dataset.equity_daily, snapshots)


def equity_grain_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each equity's hourly bars with its daily bars."""
    dataset = Dataset(spark, data_dir)
    return reconcile.equity_grain_reconcile(dataset.equity_daily, dataset.equity_hourly)


def market_cap_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare modelled market caps with the reported ones."""
    dataset = Dataset(spark, data_dir)
    modelled = scheduled_market_cap(
        daily_closes(dataset.asset_hourly), dataset.coin_schedules
    )
    reported = last_daily_values(
        decode_market_chart(CHART_PAGES.parse(dataset.read(CHART_PAGES)))
    )
    return reconcile.market_cap_reconcile(modelled, reported)


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and hours that match between the two sides of each pair."""
    dataset = Dataset(spark, data_dir)
    return reconcile.pair_coverage(
        dataset.paired_asset_hourly,
        dataset.equity_daily,
        dataset.equity_hourly,
        dataset.symbol_pairs,
    )


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and reconcile each series with the raw tables."""
    dataset = Dataset(spark, data_dir)
    build_models(dataset.warehouse, raw=dataset)
    return check_marts(dataset, dataset.warehouse)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the exchange's holidays and early closes from the equity bars."""
    dataset = Dataset(spark, data_dir)
    return trading_days.trading_calendar(dataset.equity_daily, dataset.equity_hourly)


def _bar_tables(dataset: Dataset) -> dict[str, DataFrame]:
    return {table.name: dataset.read(table) for table in BAR_TABLES}
