"""Load all three feeds in one run and log the number of rows loaded from each response."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.conform import union_labelled
from barloom.plans.asset_load import load_candles
from barloom.plans.equity_load import reload_equities
from barloom.plans.market_cap_load import load_reported_market_cap
from barloom.quality.landing import FEEDS, normalize_validation_results
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.charts import CHART_PAGES
from barloom.sources.downloads import EQUITY_DOWNLOADS
from barloom.sources.landing import Landing
from barloom.sources.ledger import Ledger
from barloom.sources.tables import Table
from barloom.sources.warehouse import Warehouse

RESPONSE_LOG = Table(
    "logs",
    "responses",
    {
        "source": "string",
        "response_id": "bigint",
        "subject": "string",
        "status": "string",
        "run_no": "bigint",
        "rows_loaded": "bigint",
    },
)
PAGE_CLAIMS = Table(
    "logs",
    "page_claims",
    {"page_id": "bigint", "symbol": "string", "resume_ms": "bigint", "bars": "bigint"},
)
_RESPONSE_KEY = ["source", "response_id"]


def load_new_responses(
    landing: Landing, warehouse: Warehouse, run_time: datetime, run_no: int
) -> DataFrame:
    """Update the four raw tables and return the full response log.

    Each response is logged by the first run that sees it, with that run's ``rows_loaded`` count.
    ``rows_kept`` is how many of those rows are still stored: appended bars are retained, whereas
    a snapshot is overwritten by the next one. A run with no new data writes nothing. If a run
    fails before writing its log, the next run logs its bars.
    """
    load_candles(
        landing,
        warehouse,
        run_time,
        before_append=partial(_record_page_claims, warehouse),
    )
    loaded_equities = reload_equities(landing, warehouse, run_time).filter(
        "outcome = 'loaded'"
    )
    market_cap_report = load_reported_market_cap(landing, warehouse, run_time)
    counts_by_source = {
        CANDLE_PAGES.name: warehouse.read_or_empty(PAGE_CLAIMS)
        .groupBy("page_id")
        .sum("bars"),
        EQUITY_DOWNLOADS.name: loaded_equities.select("download_id", "rows_after"),
        CHART_PAGES.name: market_cap_report.origins,
    }
    written_counts = union_labelled(
        "source",
        {
            name: df.toDF("response_id", "written")
            for name, df in counts_by_source.items()
        },
    )

    validation_results = {
        feed.name: normalize_validation_results(
            Ledger(feed, warehouse).verdicts(), feed
        )
        for feed in FEEDS
    }
    logged_responses = warehouse.read_or_empty(RESPONSE_LOG)
    new_responses = union_labelled("source", validation_results).join(
        logged_responses, _RESPONSE_KEY, "left_anti"
    )
    if not new_responses.isEmpty():
        entries = new_responses.dropDuplicates(_RESPONSE_KEY).join(
            written_counts, _RESPONSE_KEY, "left"
        )
        audit_cols = {"run_no": F.lit(run_no), "rows_loaded": F.zeroifnull("written")}
        warehouse.append(RESPONSE_LOG, entries.withColumns(audit_cols))

    rows_appended = F.when(F.col("source") == CANDLE_PAGES.name, F.col("rows_loaded"))
    rows_kept = F.coalesce(rows_appended, F.zeroifnull("written")).alias("rows_kept")
    response_log = warehouse.read_or_empty(RESPONSE_LOG)
    return response_log.join(written_counts, _RESPONSE_KEY, "left").select(
        *RESPONSE_LOG.columns, rows_kept
    )


def _record_page_claims(
    warehouse: Warehouse, marks: DataFrame, bars: DataFrame
) -> None:
    """Record each page's bar count as a write-ahead claim, keeping earlier claims not yet logged.

    A claim is dropped if its symbol's watermark has not advanced, as its append never committed.
    """
    logged_pages = warehouse.read_or_empty(RESPONSE_LOG).filter(
        F.col("source") == CANDLE_PAGES.name
    )
    unlogged_claims = (
        warehouse.read_or_empty(PAGE_CLAIMS)
        .join(
            logged_pages.select(F.col("response_id").alias("page_id")),
            "page_id",
            "left_anti",
        )
        .join(marks, ["symbol", "resume_ms"], "left_anti")
    )
    new_claims = (
        bars.groupBy("page_id", "symbol")
        .agg(F.count("*").alias("bars"))
        .join(marks, "symbol")
    )
    warehouse.replace(PAGE_CLAIMS, unlogged_claims.unionByName(new_claims))
