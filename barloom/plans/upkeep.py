"""Table maintenance between full rebuilds: compaction, corrections and incremental updates."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import instant_literal, instant_to_local, opens_on_or_after
from barloom.models.periods import DAILY_BARS, daily_bars
from barloom.operators.bars import DAY_KEY, with_local_date
from barloom.operators.conform import with_load_time
from barloom.operators.sieve import split_bars_by_week_overlap
from barloom.operators.skew import join_aggregate
from barloom.operators.versions import BAR_KEY, compacted_bars, current_bars
from barloom.sources.candles import CANDLE_PAGES, deduplicate_candles, scan_candle_range
from barloom.sources.landing import Landing
from barloom.sources.ledger import Ledger
from barloom.sources.tables import ASSET_HOURLY, ASSET_MEASURES
from barloom.sources.warehouse import INSERTED, UPDATED, Warehouse
from barloom.storage import materialize

log = logging.getLogger(__name__)

_MERGED = "merged"
_KEPT = "kept"


def compact_hourly_bars(warehouse: Warehouse) -> int:
    """Rewrite the hourly table with only current bar versions; return the count of rows removed."""
    before = warehouse.read(ASSET_HOURLY)
    after = warehouse.replace(ASSET_HOURLY, compacted_bars(before))
    removed_count = before.count() - after.count()
    log.info("%s: compaction removed %d rows", ASSET_HOURLY, removed_count)
    return removed_count


def merge_corrected_candles(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Upsert missing and corrected bars anywhere in the history, and return the changed bars.

    A stored bar is updated only if the candle has different values and was fetched after the bar
    was loaded. Each returned bar has the ``outcome`` 'inserted' or 'updated'. Only bars that
    appear in deliveries since the last merge are considered.
    """
    warehouse.recover(ASSET_HOURLY)
    ledger = Ledger(CANDLE_PAGES, warehouse).update(landing)
    candles = materialize(_get_upsert_candidates(ledger), "reported-candles")
    values = F.struct("close_time_utc", *ASSET_MEASURES)
    overlapping = split_bars_by_week_overlap(
        warehouse.read_touched(ASSET_HOURLY, candles), candles
    ).candidates
    stored = current_bars(overlapping).select(
        *BAR_KEY,
        F.col("load_datetime_local").alias("stored_at"),
        values.alias("stored_values")
    )
    is_correction = (instant_to_local("fetched_at") > F.col("stored_at")) & (
        values != F.col("stored_values")
    )
    outcome = F.when(F.col("stored_at").isNull(), INSERTED).when(is_correction, UPDATED)
    changes = (
        with_load_time(candles, run_time)
        .join(stored, BAR_KEY, "left")
        .select(*ASSET_HOURLY.columns, outcome.alias("outcome"))
        .filter(F.col("outcome").isNotNull())
    )
    changes = materialize(changes, "corrections")
    warehouse.upsert(ASSET_HOURLY, changes, BAR_KEY)
    ledger.advance(ASSET_HOURLY, _MERGED, ledger.last_delivery())
    return changes


def is_loaded_since(cutoff: datetime) -> Column:
    """Return a predicate matching raw rows loaded at or after ``cutoff``."""
    return F.col("load_datetime_local") >= instant_to_local(instant_literal(cutoff))


def update_daily_bars(
    asset_hourly: DataFrame, warehouse: Warehouse, since: datetime
) -> DataFrame:
    """Rebuild and return only the daily mart's days with rows loaded at or after ``since``.

    A day is rebuilt from all its rows, old and new, which handles both late-arriving bars and
    revisions to past days. Each returned day has the ``outcome`` 'inserted' or 'updated'.
    """
    affected_days = (
        with_local_date(asset_hourly.filter(is_loaded_since(since)))
        .select(*DAY_KEY)
        .distinct()
    )
    affected_days = materialize(affected_days, "touched-days")

    recent_bars = asset_hourly.filter(
        opens_on_or_after(affected_days.agg(F.min("date_local")).first()[0])
    )
    # Spark pushes this join below the aggregation if the affected days are few enough to broadcast.
    # Otherwise it is cheaper after the aggregation, on daily rather than hourly rows.
    rebuilt = daily_bars(recent_bars).join(affected_days, DAY_KEY, "left_semi")

    existing = warehouse.read_touched(DAILY_BARS, affected_days).withColumn(
        "outcome", F.lit(UPDATED)
    )
    changes = materialize(
        with_outcomes(rebuilt, existing, DAY_KEY, INSERTED), "rebuilt-days"
    )
    warehouse.upsert(DAILY_BARS, changes, DAY_KEY)
    return changes


def with_outcomes(
    df: DataFrame, outcomes: DataFrame, keys: Sequence[str], default: str = _KEPT
) -> DataFrame:
    """Join the ``outcome`` column from ``outcomes``, using ``default`` for unmatched rows."""
    joined = df.join(outcomes.select(*keys, "outcome"), list(keys), "left")
    return joined.select(
        *df.columns, F.coalesce("outcome", F.lit(default)).alias("outcome")
    )


def bars_with_outcomes(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``outcome`` to the full hourly history, shuffling only the weeks with ``changes``."""
    overlapping, unaffected = split_bars_by_week_overlap(bars, changes)
    unchanged = unaffected.withColumn("outcome", F.lit(_KEPT))
    return with_outcomes(overlapping, changes, BAR_KEY).unionByName(unchanged)


def _get_upsert_candidates(ledger: Ledger) -> DataFrame:
    """Return the latest-fetched version, across all deliveries, of each newly delivered candle.

    A previously merged page can only contain a later version if it was fetched at or after the
    earliest new page for its symbol.
    """
    pages = ledger.responses()
    is_new = F.col("delivery") > ledger.progress(ASSET_HOURLY, _MERGED)
    earliest_fetch = (
        pages.filter(is_new)
        .groupBy("symbol")
        .agg(F.min("fetched_at").alias("earliest"))
    )
    merged_pages = join_aggregate(
        ledger.verdicts().filter(~is_new), earliest_fetch, ["symbol"]
    )
    pages_to_rescan = materialize(
        merged_pages.filter(F.col("fetched_at") >= F.col("earliest")), "rival-pages"
    )

    incoming = scan_candle_range(pages.filter(is_new))
    other_versions = scan_candle_range(ledger.responses_of(pages_to_rescan)).join(
        incoming, BAR_KEY, "left_semi"
    )
    return deduplicate_candles(incoming.unionByName(other_versions))
