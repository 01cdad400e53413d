"""Incrementally load landed candle pages into the raw table of hourly asset bars.

Each symbol resumes after its last stored bar, and new bars are appended atomically. Loads are
therefore idempotent and can be restarted at any point without losing or duplicating bars.
"""

from collections.abc import Callable, Iterable
from datetime import date, datetime, time, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import (
    HOUR_MS,
    epoch_ms_to_local,
    instant_literal,
    instant_to_local,
)
from barloom.operators.conform import with_load_time
from barloom.operators.skew import broadcast_if_small
from barloom.plans.reports import LoadReport, report_load
from barloom.settings import CANDLES_PER_REQUEST, HISTORY_START
from barloom.sources.candles import (
    CANDLE_PAGES,
    last_open_column,
    deduplicate_candles,
    scan_candle_range,
)
from barloom.sources.landing import Landing
from barloom.sources.ledger import Ledger
from barloom.sources.tables import ASSET_HOURLY, Table
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize

# Resume points are first looked up in bars that closed within this period before the run.
_RECENT_LOOKBACK = timedelta(days=14)

LOAD_RUNS = Table(
    "logs",
    "asset_load_runs",
    {
        "run_time_local": "timestamp_ntz",
        "symbol": "string",
        "resume_ms": "bigint",
        "load_mode": "string",
        "rows_appended": "bigint",
        "table_rows": "bigint",
    },
)


def high_water_marks(
    stored_bars: DataFrame, requested_symbols: DataFrame | None = None
) -> DataFrame:
    """Return the watermark where the next load resumes for each stored or requested symbol.

    A stored symbol resumes 1 ms after its last close, and a new one at the start of history.
    The watermark is an instant, since local time is ambiguous for an hour when DST ends.
    """
    return _marks_from_stats(_symbol_stats(stored_bars), requested_symbols)


def resume_points(
    stored_bars: DataFrame, requested_symbols: DataFrame, lookback_start: datetime
) -> DataFrame:
    """Return ``resume_ms`` for at least the requested symbols, scanning as little as possible.

    File statistics let the scan skip bars that closed before ``lookback_start``. Those are read
    only if some symbols have no later bar, and only for those symbols.
    """
    is_recent = F.col("close_time_utc") >= instant_literal(lookback_start)
    watermarks = materialize(
        high_water_marks(stored_bars.filter(is_recent), requested_symbols), "marks"
    )
    missing_symbols = watermarks.filter(F.col("stored_rows") == 0).select("symbol")
    if not missing_symbols.isEmpty():
        older_stats = _symbol_stats(stored_bars).join(
            missing_symbols, "symbol", "left_semi"
        )
        watermarks = watermarks.filter(F.col("stored_rows") > 0).union(
            _marks_from_stats(older_stats, missing_symbols)
        )
    return watermarks.select("symbol", "resume_ms")


def plan_candle_requests(watermarks: DataFrame, run_time: datetime) -> DataFrame:
    """Generate the page requests covering each symbol from its watermark up to ``run_time``.

    Requests are independent of each other, so they can be fetched in parallel.
    """
    page_ms = CANDLES_PER_REQUEST * HOUR_MS
    run_ms = F.unix_millis(instant_literal(run_time))
    page_starts = F.sequence("resume_ms", run_ms - 1, F.lit(page_ms))
    return (
        watermarks.filter(F.col("resume_ms") < run_ms)
        .select("symbol", F.posexplode(page_starts).alias("place", "start_ms"))
        .select(
            "symbol",
            (F.col("place") + 1).cast("long").alias("request_no"),
            "start_ms",
            F.least(F.col("start_ms") + page_ms, run_ms).alias("end_ms"),
        )
    )


def get_incremental_candles(
    parsed_pages: DataFrame,
    watermarks: DataFrame,
    run_time: datetime,
    closed_only: bool = True,
) -> DataFrame:
    """Return the latest version of each candle from its symbol's watermark up to ``run_time``.

    ``run_time`` is also added as the load timestamp. Pages before the watermark are not decoded,
    and only candles from the watermark onwards are shuffled.
    """
    resume_ms = F.coalesce("resume_ms", _history_start_ms())
    # Joining on the plain symbol column would already satisfy the partitioning that deduplication
    # requires, so Spark would skip that shuffle and leave all candles of a hot symbol in one task.
    join_key = F.struct("symbol").alias("series")
    watermarks = watermarks.select(join_key, "resume_ms")
    joined = parsed_pages.select("*", join_key).join(watermarks, "series", "left")
    pages = joined.filter(F.col(last_open_column(closed_only)) >= resume_ms)
    candles = scan_candle_range(
        pages, None, run_time, closed_only, carried=["resume_ms"]
    )
    new_candles = candles.filter(F.unix_millis("open_time_utc") >= resume_ms).drop(
        "resume_ms"
    )
    return with_load_time(deduplicate_candles(new_candles), run_time)


def load_candles(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    closed_only: bool = True,
    on_written: Callable[[Table], None] = lambda table: None,
    before_append: Callable[
        [DataFrame, DataFrame], None
    ] = lambda watermarks, bars: None,
) -> LoadReport:
    """Load new candles from the landed pages, or run a full load if the table is missing or empty.

    Candles before a symbol's watermark are ignored, including corrections; see
    :func:`barloom.plans.upkeep.merge_corrected_candles` for those. ``before_append`` is called
    just before the write with the watermarks and the new bars, each with its ``page_id``.
    """
    warehouse.recover(ASSET_HOURLY)
    ledger = Ledger(CANDLE_PAGES, warehouse).update(landing)
    pages = _pending_pages(ledger, closed_only)
    watermarks = resume_points(
        warehouse.read_or_empty(ASSET_HOURLY), pages, run_time - _RECENT_LOOKBACK
    )
    watermarks = materialize(watermarks, "resume-points")
    candles = get_incremental_candles(
        pages, broadcast_if_small(watermarks), run_time, closed_only
    )
    bars = _append_candles(
        candles, warehouse, lambda bars: before_append(watermarks, bars)
    )
    on_written(ASSET_HOURLY)
    _mark_deliveries_processed(ledger, pages, run_time, closed_only)
    stored_bars = warehouse.read(ASSET_HOURLY)
    counts_by_page = bars.groupBy("page_id").count()
    return report_load(
        ASSET_HOURLY, bars, "open_time_local", stored_bars, counts_by_page
    )


def catch_up(
    landing: Landing, warehouse: Warehouse, run_times: Iterable[datetime]
) -> DataFrame:
    """Backfill missed loads in order, each using only the pages fetched by its run time.

    Each run appends one row per symbol with a page to the run log, which is returned. The log
    includes each symbol's stored row count. To compute it, the existing table is scanned once,
    and after that only newly added files are read.
    """
    warehouse.recover(ASSET_HOURLY)
    ledger = Ledger(CANDLE_PAGES, warehouse).update(landing)
    pages = _pending_pages(ledger, True)
    history = warehouse.read_or_empty(ASSET_HOURLY)
    initial_stats = materialize(_symbol_stats(history), "extents")
    for run_time in run_times:
        stats = initial_stats
        is_fetched = F.col("fetched_at") <= instant_literal(run_time)
        files = warehouse.read_or_empty(ASSET_HOURLY).inputFiles()
        if new_files := set(files) - set(history.inputFiles()):
            stats = stats.union(
                _symbol_stats(warehouse.spark.read.parquet(*map(unquote, new_files)))
            )
        fetched_pages = ledger.verdicts().filter(is_fetched)
        watermarks = materialize(_marks_from_stats(stats, fetched_pages), "marks")
        bars = _append_candles(
            get_incremental_candles(pages.filter(is_fetched), watermarks, run_time),
            warehouse,
        )
        warehouse.append(
            LOAD_RUNS, _build_run_log(fetched_pages, watermarks, bars, run_time)
        )
    return warehouse.read_or_empty(LOAD_RUNS)


def weekday_run_times(
    start_date: date, end_date: date, time_of_day: time
) -> list[datetime]:
    """Return a datetime at ``time_of_day`` for each Monday to Friday in an inclusive date range."""
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    return [datetime.combine(day, time_of_day) for day in days if day.weekday() < 5]


def _history_start_ms() -> Column:
    return F.unix_millis(instant_literal(HISTORY_START))


def _symbol_stats(stored_bars: DataFrame) -> DataFrame:
    return stored_bars.groupBy("symbol").agg(
        F.max("close_time_utc").alias("last_close"), F.count("*").alias("stored_rows")
    )


def _marks_from_stats(
    stats: DataFrame, requested_symbols: DataFrame | None = None
) -> DataFrame:
    """Compute watermarks from the per-symbol statistics of one or more parts of the table."""
    if requested_symbols is not None:
        stats = stats.unionByName(
            requested_symbols.select("symbol"), allowMissingColumns=True
        )
    merged_stats = stats.groupBy("symbol").agg(
        F.max("last_close").alias("last_close"),
        F.zeroifnull(F.sum("stored_rows")).alias("stored_rows"),
    )
    is_new = F.col("stored_rows") == 0
    resume_ms = F.coalesce(
        F.when(is_new, _history_start_ms()),
        F.unix_millis("last_close") + 1,
        F.raise_error(
            "stored bars have no close time, so their resume point is unknown"
        ),
    )
    return merged_stats.withColumn("resume_ms", resume_ms).select(
        "symbol",
        "resume_ms",
        epoch_ms_to_local("resume_ms").alias("resume_local"),
        F.when(is_new, "full").otherwise("incremental").alias("load_mode"),
        "stored_rows",
    )


def _pending_pages(ledger: Ledger, closed_only: bool) -> DataFrame:
    """Return the pages with usable candles, excluding fully processed deliveries."""
    is_usable = F.col(last_open_column(closed_only)).isNotNull()
    last_processed = ledger.progress(ASSET_HOURLY, _job_name(closed_only))
    return ledger.responses().filter(is_usable & (F.col("delivery") > last_processed))


def _mark_deliveries_processed(
    ledger: Ledger, pages: DataFrame, run_time: datetime, closed_only: bool
) -> None:
    """Advance the checkpoint, stopping before any delivery with candles left for a later run."""
    is_pending = F.col(last_open_column(closed_only)) >= F.unix_millis(
        instant_literal(run_time)
    )
    first_pending = pages.filter(is_pending).agg(F.min("delivery")).first()[0]
    last_processed = first_pending - 1 if first_pending else ledger.last_delivery()
    ledger.advance(ASSET_HOURLY, _job_name(closed_only), last_processed)


def _job_name(closed_only: bool) -> str:
    return "loaded" if closed_only else "loaded-with-forming"


def _append_candles(
    candles: DataFrame,
    warehouse: Warehouse,
    before_append: Callable[[DataFrame], None] = lambda bars: None,
) -> DataFrame:
    """Append the candles as bars and return them. An empty batch leaves existing files unchanged."""
    bars = materialize(candles.select(*ASSET_HOURLY.columns, "page_id"), "new-bars")
    if not (warehouse.exists(ASSET_HOURLY) and bars.isEmpty()):
        before_append(bars)
        warehouse.append(ASSET_HOURLY, bars)
    return bars


def _build_run_log(
    pages: DataFrame, watermarks: DataFrame, bars: DataFrame, run_time: datetime
) -> DataFrame:
    appended_counts = (
        bars.select("symbol", "open_time_utc")
        .unionByName(pages.select("symbol"), allowMissingColumns=True)
        .groupBy("symbol")
        .agg(F.count("open_time_utc").alias("rows_appended"))
    )
    return appended_counts.join(watermarks, "symbol").withColumns(
        {
            "run_time_local": instant_to_local(instant_literal(run_time)),
            "table_rows": F.col("stored_rows") + F.col("rows_appended"),
        }
    )
