"""Reconcile the published marts with the raw tables to detect stale data or partial updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.models import pairs
from barloom.models.market_cap import MODELLED_MARKET_CAP, modelled_market_cap
from barloom.models.moving_average import WEEKLY_MOVING_AVERAGE, weekly_moving_average
from barloom.models.periods import DAILY_BARS, daily_bars
from barloom.models.staging import stage_equity_daily, stage_equity_hourly
from barloom.operators.conform import union_labelled
from barloom.sources.tables import (
    ASSET_HOURLY,
    EQUITY_DAILY,
    EQUITY_HOURLY,
    SYMBOL_PAIRS,
    Table,
)
from barloom.sources.warehouse import TableSource
from barloom.storage import materialize

# Floating-point sums depend on row order and need a tolerance. Other columns must match exactly.
_SUM_COLUMNS = {"volume": ("volume", "asset_volume"), "quote_volume": ("quote_volume",)}
_SUM_TOLERANCE = 1e-11


def check_marts(raw: TableSource, marts: TableSource) -> DataFrame:
    """Report, per market, whether each of the six marts ``agrees`` with the raw tables.

    Every column of every row is compared with values recomputed from the raw tables, never from
    another mart. Rows are reduced to a hash and their volumes before the shuffle.
    """
    hourly = raw.read(ASSET_HOURLY)
    symbol_pairs = raw.read(SYMBOL_PAIRS)
    equity_daily = stage_equity_daily(raw.read(EQUITY_DAILY))
    equity_hourly = stage_equity_hourly(raw.read(EQUITY_HOURLY))
    daily = materialize(daily_bars(hourly), "raw-days")
    expected_marts = [
        (DAILY_BARS, daily),
        (WEEKLY_MOVING_AVERAGE, weekly_moving_average(daily)),
        (MODELLED_MARKET_CAP, modelled_market_cap(daily)),
        (pairs.PAIR_DAILY, pairs.pair_daily(daily, equity_daily, symbol_pairs)),
        (pairs.PAIR_HOURLY, pairs.pair_hourly(hourly, equity_hourly, symbol_pairs)),
        (pairs.PAIR_SESSION, pairs.pair_session(hourly, equity_daily, symbol_pairs)),
    ]
    digests_by_mart = {
        mart.name: _row_digests(mart, marts.read(mart), 1).union(
            _row_digests(mart, expected, -1)
        )
        for mart, expected in expected_marts
    }

    def is_within_tolerance(name: str) -> Column:
        difference = F.sum(F.col("side") * F.col(name))
        magnitude = F.sum(F.abs(name))
        return F.abs(difference) <= _SUM_TOLERANCE * magnitude

    return (
        union_labelled("mart", digests_by_mart)
        .groupBy("mart", "symbol", "digest")
        .agg(
            F.count_if(F.col("side") > 0).alias("mart_rows"),
            F.count_if(F.col("side") < 0).alias("source_rows"),
            F.least(F.sum("side") == 0, *map(is_within_tolerance, _SUM_COLUMNS)).alias(
                "agrees"
            ),
        )
        .groupBy("mart", "symbol")
        .agg(
            F.sum("mart_rows").alias("mart_rows"),
            F.sum("source_rows").alias("source_rows"),
            F.bool_and("agrees").alias("agrees"),
        )
    )


def _row_digests(mart: Table, df: DataFrame, sign: int) -> DataFrame:
    """Reduce each row to its symbol, a hash of its exact-match columns, and its volume sums."""
    sums = {
        alias: [n for n in names if n in mart.columns]
        for alias, names in _SUM_COLUMNS.items()
    }
    approx_columns = sum(sums.values(), [])
    hash_inputs = [
        F.isnull(name) if name in approx_columns else F.col(name)
        for name in mart.columns
    ]
    return df.select(
        F.lit(sign).alias("side"),
        hash_inputs[0].alias("symbol"),
        F.xxhash64(*hash_inputs, *map(F.isnull, hash_inputs)).alias("digest"),
        *(F.coalesce(*names, F.lit(0.0)).alias(alias) for alias, names in sums.items()),
    )
