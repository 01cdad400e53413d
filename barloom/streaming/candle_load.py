"""Stream candle pages into the raw table, handling out-of-order arrival."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.sieve import split_bars_by_week_overlap
from barloom.operators.skew import join_aggregate
from barloom.operators.versions import BAR_KEY, current_bars
from barloom.plans.asset_load import get_incremental_candles, high_water_marks
from barloom.sources.candles import CANDLE_PAGES, FETCH_ORDER, deduplicate_candles
from barloom.sources.landing import Landing
from barloom.sources.quarantine import parse_and_quarantine
from barloom.sources.tables import ASSET_HOURLY, ASSET_MEASURES, Table
from barloom.sources.warehouse import INSERTED, UPDATED, Warehouse
from barloom.storage import materialize
from barloom.streaming.runner import process_available_batches

START_OFFSETS = Table(
    "live", "candle_starting_points", {"symbol": "string", "resume_ms": "bigint"}
)

# The raw table doesn't record each bar's source page, so late pages are compared against this
# table. It is partitioned like the raw table but stores no measures.
CANDLE_LINEAGE = Table(
    "live",
    "candle_origins",
    {
        "symbol": "string",
        "open_time_utc": "timestamp",
        "open_time_local": "timestamp_ntz",
        "fetched_at": "timestamp",
        "page_id": "bigint",
        "candle_index": "bigint",
    },
    spread_by=ASSET_HOURLY.spread_by,
    sort_by=ASSET_HOURLY.sort_by,
    partition_by=ASSET_HOURLY.partition_by,
)


def stream_candle_pages(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    max_files_per_batch: int | None = None,
) -> None:
    """Load the pages that have landed since the last call. Batch loads may run between calls.

    Each symbol's start offset is fixed on the first call. Advancing the high-water mark with
    every batch would skip the candles in out-of-order pages.
    """
    if not warehouse.exists(START_OFFSETS):
        existing_bars = warehouse.read_or_empty(ASSET_HOURLY)
        warehouse.replace(START_OFFSETS, high_water_marks(existing_bars))
    process_available_batches(
        landing.read_stream(CANDLE_PAGES, max_files_per_batch),
        warehouse.stream_checkpoint(CANDLE_LINEAGE),
        lambda pages, _: load_page_batch(pages, warehouse, run_time),
    )


def load_page_batch(pages: DataFrame, warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert into the raw table: insert new bars and update those revised by a later fetch.

    Only the months of the batch's candles are read, and only their symbols' weeks are shuffled.
    Changes are computed against the current table state, so a partially applied batch is safe
    to retry.
    """
    for table in (ASSET_HOURLY, CANDLE_LINEAGE):
        warehouse.recover(table)
    parsed = parse_and_quarantine(pages, CANDLE_PAGES, warehouse)
    candles = get_incremental_candles(parsed, warehouse.read(START_OFFSETS), run_time)
    changes = materialize(
        _classify_candle_changes(materialize(candles, "candles"), warehouse), "winners"
    )
    if not changes.isEmpty():
        warehouse.upsert(ASSET_HOURLY, changes, BAR_KEY)
        warehouse.append(CANDLE_LINEAGE, changes)


def streamed_bars(warehouse: Warehouse) -> DataFrame:
    """Return the raw table rows that have a lineage record from the stream."""
    lineage = warehouse.read_or_empty(CANDLE_LINEAGE)
    candidates = split_bars_by_week_overlap(
        warehouse.read_or_empty(ASSET_HOURLY), lineage
    ).candidates
    matched_bars = join_aggregate(candidates, lineage, BAR_KEY, "left_semi")
    return matched_bars.select(*ASSET_HOURLY.columns)


def _classify_candle_changes(candles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return candles fetched later than any recorded version, each with its upsert ``outcome``."""

    def read_candidates(table: Table) -> DataFrame:
        return split_bars_by_week_overlap(
            warehouse.read_touched(table, candles), candles
        ).candidates

    fetch_order = F.struct(*FETCH_ORDER)
    values = F.struct("coin", "close_time_utc", *ASSET_MEASURES)
    lineage = deduplicate_candles(read_candidates(CANDLE_LINEAGE))
    existing_bars = current_bars(read_candidates(ASSET_HOURLY))
    existing_fetch_order = F.col("held_fetch")
    existing_values = F.col("held_values")
    outcome = F.when(existing_values.isNull(), INSERTED).when(
        values != existing_values, UPDATED
    )
    return (
        candles.join(
            lineage.select(*BAR_KEY, fetch_order.alias("held_fetch")), BAR_KEY, "left"
        )
        .filter(existing_fetch_order.isNull() | (fetch_order > existing_fetch_order))
        .join(
            existing_bars.select(*BAR_KEY, values.alias("held_values")), BAR_KEY, "left"
        )
        .select(*candles.columns, outcome.alias("outcome"))
    )
