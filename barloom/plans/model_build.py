"""Build the three staging views and six marts from the raw tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.concurrency import run_concurrently
from barloom.functions.clock import to_local_date
from barloom.models.market_cap import MODELLED_MARKET_CAP, modelled_market_cap
from barloom.models.moving_average import WEEKLY_MOVING_AVERAGE, weekly_moving_average
from barloom.models.pairs import (
    PAIR_DAILY,
    PAIR_HOURLY,
    PAIR_SESSION,
    pair_daily,
    pair_hourly,
    pair_session,
)
from barloom.models.periods import DAILY_BARS, daily_bars
from barloom.models.staging import STAGING_VIEWS
from barloom.operators.conform import union_labelled
from barloom.operators.pairing import prefilter_paired_markets
from barloom.sources.tables import SYMBOL_PAIRS, Table
from barloom.sources.warehouse import TableSource, Warehouse, publish_view

STAGING = "staging"

MARTS = (
    DAILY_BARS,
    WEEKLY_MOVING_AVERAGE,
    MODELLED_MARKET_CAP,
    PAIR_DAILY,
    PAIR_HOURLY,
    PAIR_SESSION,
)


def build_models(
    warehouse: Warehouse, raw: TableSource | None = None
) -> dict[str, DataFrame]:
    """Publish all nine models and return the published DataFrames, keyed by name.

    Raw tables are read from ``raw`` if given, otherwise from the warehouse. The daily mart is
    built once and then read by its three downstream marts. If a mart fails, the error names it,
    its downstream marts are skipped, and it keeps its previous data.
    """
    if raw is None:
        raw = warehouse
        define_staging_views(warehouse)
    views = {
        view.name: publish_view(
            raw.read(view.source).selectExpr(*view.columns), view.name
        )
        for view in STAGING_VIEWS
    }
    asset_hourly, equity_daily, equity_hourly = views.values()
    pairs = raw.read(SYMBOL_PAIRS)
    paired_hourly = prefilter_paired_markets(asset_hourly, pairs)

    _publish_marts(
        warehouse,
        (DAILY_BARS, daily_bars(asset_hourly)),
        (PAIR_HOURLY, pair_hourly(paired_hourly, equity_hourly, pairs, sifted=True)),
        (PAIR_SESSION, pair_session(paired_hourly, equity_daily, pairs, sifted=True)),
    )
    asset_daily = warehouse.read(DAILY_BARS)
    paired_daily = prefilter_paired_markets(asset_daily, pairs)
    _publish_marts(
        warehouse,
        (WEEKLY_MOVING_AVERAGE, weekly_moving_average(asset_daily)),
        (MODELLED_MARKET_CAP, modelled_market_cap(asset_daily)),
        (PAIR_DAILY, pair_daily(paired_daily, equity_daily, pairs, sifted=True)),
    )
    return {**views, **{mart.name: warehouse.read(mart) for mart in MARTS}}


def define_staging_views(warehouse: Warehouse) -> None:
    """Register the staging views in the catalog. They reflect later changes to the raw tables."""
    if warehouse.prefix is None:
        return
    for view in STAGING_VIEWS:
        warehouse.register(view.source)
        source = f"`{warehouse.prefix}{view.source.namespace}`.{view.source.name}"
        warehouse.define_view(
            STAGING, view.name, f"SELECT {', '.join(view.columns)} FROM {source}"
        )


def models_by_name(spark: SparkSession, prefix: str = "") -> dict[str, DataFrame]:
    """Read the nine models by name from any session that shares the catalog."""
    table_names = {view.name: f"{STAGING}.{view.name}" for view in STAGING_VIEWS}
    table_names |= {mart.name: str(mart) for mart in MARTS}
    return {model: spark.table(prefix + name) for model, name in table_names.items()}


def summarize_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, date range and a checksum of closes per model and symbol or pair."""
    combined = union_labelled(
        "model", {name: _summary_input(df) for name, df in models.items()}
    )
    return combined.groupBy("model", "symbol", "paired_symbol").agg(
        F.count("*").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("close").alias("close_sum"),
    )


def _publish_marts(warehouse: Warehouse, *marts: tuple[Table, DataFrame]) -> None:
    jobs = {str(table): partial(warehouse.replace, table, df) for table, df in marts}
    run_concurrently(warehouse.spark, jobs)


def _summary_input(model: DataFrame) -> DataFrame:
    def resolve_column(*candidates: str) -> str:
        return next(name for name in candidates if name in model.columns)

    is_pair = "equity_symbol" in model.columns
    return model.select(
        F.col(resolve_column("asset_symbol", "symbol")).alias("symbol"),
        (F.col("equity_symbol") if is_pair else F.lit("")).alias("paired_symbol"),
        to_local_date(resolve_column("date_local", "open_time_local")).alias("day"),
        F.col(
            resolve_column("asset_close", "equity_close", "close", "price_usd")
        ).alias("close"),
    )
