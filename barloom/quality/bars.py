"""Detect invalid, unfinished, revised and outlier bars in the stored tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.concurrency import run_concurrently
from barloom.functions.clock import epoch_week
from barloom.functions.statistics import array_median
from barloom.operators.bars import OHLCV, PRICE_COLUMNS
from barloom.operators.chunked import with_surrounding_values
from barloom.operators.conform import union_labelled
from barloom.operators.versions import BAR_KEY, current_bars
from barloom.sources.tables import ASSET_MEASURES, BAR_TABLES, Table
from barloom.sources.warehouse import TableSource, Warehouse
from barloom.storage import materialize

QUALITY_RULES = ("null_price", "nonpositive", "bad_range", "bad_volume", "unfinished")


def broken_rules(bars: DataFrame) -> dict[str, Column]:
    """Return a violation predicate for each rule. A comparison with null is not a violation."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in bars.columns else F.lit(None)

    volume = F.col("volume")
    predicates = {
        "null_price": F.greatest(*map(F.isnull, PRICE_COLUMNS)),
        "nonpositive": F.least(*PRICE_COLUMNS) <= 0,
        "bad_range": (F.col("high") < F.greatest(*PRICE_COLUMNS))
        | (F.col("low") > F.least(*PRICE_COLUMNS)),
        "bad_volume": (volume < 0) | (volume < col_or_null("taker_buy_base")),
        "unfinished": F.col("load_datetime_local") <= col_or_null("close_time_local"),
    }
    return {rule: F.coalesce(predicates[rule], F.lit(False)) for rule in QUALITY_RULES}


def quarantine_bars(bars: DataFrame, table: Table, warehouse: Warehouse) -> DataFrame:
    """Copy a raw table's invalid rows to a quarantine table, with the rules they violate."""
    rules = broken_rules(bars)
    rule_names = F.array_compact(
        F.array(*[F.when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    invalid_bars = bars.filter(F.greatest(*rules.values())).withColumn(
        "broken_rules", rule_names
    )
    quarantine = Table(
        "quarantine", table.name, {**table.columns, "broken_rules": "array<string>"}
    )
    return warehouse.replace(quarantine, invalid_bars)


def audit_bars(raw: TableSource, warehouse: Warehouse) -> DataFrame:
    """Quarantine the invalid rows of all bar tables, and count them per table and symbol."""
    jobs = {
        t.name: partial(quarantine_bars, raw.read(t), t, warehouse) for t in BAR_TABLES
    }
    invalid_by_table = run_concurrently(warehouse.spark, jobs)
    reports = {
        t.name: _quality_counts(raw.read(t), invalid_by_table[t.name])
        for t in BAR_TABLES
    }
    return union_labelled("source", reports)


def _quality_counts(bars: DataFrame, invalid_bars: DataFrame) -> DataFrame:
    time_column = "open_time_utc" if "open_time_utc" in bars.columns else "date_local"
    row_counts = bars.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct(time_column)).alias("surplus_rows"),
    )
    violation_counts = invalid_bars.groupBy("symbol").agg(
        *[
            F.count_if(F.array_contains("broken_rules", r)).alias(f"{r}_rows")
            for r in QUALITY_RULES
        ],
        F.count("*").alias("offending_rows"),
    )
    return (
        row_counts.join(violation_counts, "symbol", "left")
        .fillna(0)
        .withColumn("clean_rows", F.col("row_count") - F.col("offending_rows"))
        .drop("offending_rows")
    )


def bar_revision_history(asset_hourly: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of every bar that changed between loads.

    Few bars are loaded more than once, so those are found first, using only keys and load times.
    """
    load_time = F.col("load_datetime_local")
    bar_keys = asset_hourly.groupBy(*BAR_KEY).agg(
        (F.min(load_time) < F.max(load_time)).alias("is_reloaded")
    )
    reloaded_keys = materialize(bar_keys.filter("is_reloaded"), "reloaded-bars")
    # A distinct on a struct doesn't rely on the join's partitioning, so Spark can split skewed
    # join partitions.
    versions = (
        asset_hourly.join(reloaded_keys, BAR_KEY, "left_semi")
        .select(
            F.struct(*BAR_KEY, load_time.alias("valid_from"), *ASSET_MEASURES).alias(
                "load"
            )
        )
        .distinct()
        .select("load.*")
    )
    version_window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    values = F.struct(*ASSET_MEASURES)
    return (
        versions.withColumn(
            "is_change", ~values.eqNullSafe(F.lag(values).over(version_window))
        )
        .filter("is_change")
        .select(
            *BAR_KEY,
            F.row_number().over(version_window).cast("long").alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            *OHLCV,
            "trades",
        )
        .filter((F.col("version_no") > 1) | F.col("valid_to").isNotNull())
    )


def price_spikes(
    asset_hourly: DataFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    factor: float = 2.0,
) -> DataFrame:
    """Find closes more than ``factor`` times above or below the median of neighbouring closes."""
    closes = (
        current_bars(asset_hourly).filter(F.col("close") > 0).select(*BAR_KEY, "close")
    )
    bars = with_surrounding_values(
        closes,
        ["symbol"],
        "open_time_utc",
        epoch_week("open_time_utc"),
        "close",
        radius,
    )

    def exceeds_threshold(low: Column, high: Column) -> Column:
        return (F.col("close") > low * factor) | (F.col("close") < high / factor)

    # Prefilter on the neighbours' min and max, which rules out nearly all bars without a sort.
    candidates = bars.filter(
        exceeds_threshold(F.array_min("surrounding"), F.array_max("surrounding"))
    )
    median = F.col("median_close")
    return (
        candidates.select(
            *closes.columns,
            array_median("surrounding").alias("median_close"),
            F.size("surrounding").cast("long").alias("neighbours"),
        )
        .filter(
            (F.col("neighbours") >= min_neighbours) & exceeds_threshold(median, median)
        )
        .withColumn("ratio", F.col("close") / median)
    )
