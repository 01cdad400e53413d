"""Reload the equity tables from landed downloads.

The vendor back-adjusts the full price history after every split or dividend, so equities are
overwritten rather than appended to. The overwrite is per symbol: a symbol whose download failed
or was empty keeps its existing rows.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import all_positive
from barloom.operators.bars import OHLCV, PRICE_COLUMNS, with_local_date
from barloom.operators.conform import with_load_time, union_labelled
from barloom.operators.median import group_with_median
from barloom.operators.skew import join_aggregate
from barloom.operators.versions import BAR_KEY, deduplicate_equity_bars
from barloom.plans.reports import snapshot_idempotency_key
from barloom.sources.downloads import (
    DAILY,
    EQUITY_DOWNLOADS,
    HOURLY,
    choose_snapshots,
    scan_equity_daily,
    scan_equity_hourly,
)
from barloom.sources.landing import Landing
from barloom.sources.ledger import Ledger
from barloom.sources.tables import EQUITY_DAILY, EQUITY_HOURLY, Table, double_columns
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize

GRAIN_TABLES = {DAILY: EQUITY_DAILY, HOURLY: EQUITY_HOURLY}

EQUITY_HISTORY = Table(
    "marts",
    "equity_hourly_history",
    {
        "symbol": "string",
        "open_time_utc": "timestamp",
        "open_time_local": "timestamp_ntz",
        **double_columns(PRICE_COLUMNS),
        "volume": "bigint",
        "origin": "string",
    },
    spread_by=("symbol",),
    sort_by=("symbol", "open_time_utc"),
)


def reload_equities(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    grains: tuple[str, ...] = (DAILY, HOURLY),
    on_written: Callable[[Table], None] = lambda table: None,
) -> DataFrame:
    """Reload each grain with the same load time and return the outcome per grain and symbol.

    Only new files are parsed. Snapshots are selected from the ledger's validation results, and
    only the selected downloads are read. Repeating a completed reload writes nothing.
    """
    ledger = Ledger(EQUITY_DOWNLOADS, warehouse).update(landing)
    selected = materialize(
        choose_snapshots(ledger.verdicts(), run_time), "chosen-downloads"
    )
    downloads = ledger.responses_of(selected)
    idempotency_key = snapshot_idempotency_key(ledger, run_time)
    scans = {
        DAILY: scan_equity_daily(downloads),
        HOURLY: scan_equity_hourly(downloads, run_time),
    }
    outcomes = {}
    for grain in grains:
        table = GRAIN_TABLES[grain]
        grain_filter = F.col("grain") == grain
        before = after = warehouse.read_or_empty(table)
        if idempotency_key not in warehouse.notes(table):
            bars = with_load_time(scans[grain], run_time)
            after = warehouse.replace_series(
                table, bars, selected.filter(grain_filter).select("symbol")
            )
            warehouse.add_note(table, idempotency_key)
        on_written(table)
        fetched = ledger.verdicts().filter(grain_filter)
        outcomes[grain] = _reload_outcomes(
            fetched, selected.filter(grain_filter), before, after
        )
    return union_labelled("grain", outcomes)


def extend_equity_history(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Maintain a history of hourly equity bars that extends beyond the vendor's lookback window.

    The first run seeds it from the raw hourly table; later runs merge into the existing history.
    """
    ledger = Ledger(EQUITY_DOWNLOADS, warehouse).update(landing)
    selected = choose_snapshots(
        ledger.verdicts().filter(F.col("grain") == HOURLY), run_time
    )
    downloads = ledger.responses_of(materialize(selected, "chosen-downloads"))
    source = EQUITY_HISTORY if warehouse.exists(EQUITY_HISTORY) else EQUITY_HOURLY
    stored = warehouse.read_or_empty(source)
    snapshots = scan_equity_hourly(downloads, run_time)
    return warehouse.replace(EQUITY_HISTORY, splice_history(stored, snapshots))


def splice_history(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union the snapshot bars with the older stored bars, back-adjusted to the snapshot's prices.

    The adjustment factor is the median ratio of closes over the overlapping bars, so it is robust
    to a few corrected bars.
    """
    columns = [*BAR_KEY, "open_time_local", *OHLCV]
    incoming = materialize(
        deduplicate_equity_bars(snapshots.select(*columns), "open_time_utc"), "fresh"
    )
    stored = materialize(
        deduplicate_equity_bars(stored.select(*columns), "open_time_utc"), "stored"
    )

    ratios = (
        incoming.join(
            stored.select(*BAR_KEY, F.col("close").alias("stored_close")), BAR_KEY
        )
        .filter(all_positive("close", "stored_close"))
        .select("symbol", (F.col("close") / F.col("stored_close")).alias("ratio"))
    )
    adjustments = (
        incoming.groupBy("symbol")
        .agg(F.min("open_time_utc").alias("fresh_from"))
        .join(
            group_with_median(ratios, ["symbol"], "ratio", "factor"), "symbol", "left"
        )
    )
    back_adjusted = (
        join_aggregate(stored, adjustments, ["symbol"], "left")
        .filter(
            F.col("fresh_from").isNull()
            | (F.col("open_time_utc") < F.col("fresh_from"))
        )
        .withColumns(
            {
                name: F.col(name) * F.coalesce("factor", F.lit(1.0))
                for name in PRICE_COLUMNS
            }
        )
    )
    merged = union_labelled(
        "origin", {"fresh": incoming, "stored": back_adjusted.select(*columns)}
    )
    return merged.select(*EQUITY_HISTORY.columns)


def _reload_outcomes(
    fetched: DataFrame, selected: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    after_with_date = after if "date_local" in after.columns else with_local_date(after)
    stats_after = after_with_date.groupBy("symbol").agg(
        F.count("*").alias("rows_after"),
        F.min("date_local").alias("first_date"),
        F.max("date_local").alias("last_date"),
    )
    download_counts = fetched.groupBy("symbol").agg(F.count("*").alias("downloads"))
    counts_before = before.groupBy("symbol").agg(F.count("*").alias("rows_before"))
    outcome = (
        F.when(F.col("download_id").isNotNull(), "loaded")
        .when(F.col("downloads").isNotNull(), "refused")
        .otherwise("not_fetched")
    )
    return (
        stats_after.join(counts_before, "symbol", "left")
        .join(selected.select("symbol", "download_id"), "symbol", "left")
        .join(download_counts, "symbol", "full")
        .select(
            "symbol",
            outcome.alias("outcome"),
            "download_id",
            F.zeroifnull("rows_before").alias("rows_before"),
            F.zeroifnull("rows_after").alias("rows_after"),
            "first_date",
            "last_date",
        )
    )
