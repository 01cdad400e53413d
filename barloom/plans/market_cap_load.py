"""Load vendor-reported market caps. This job runs independently of the refresh."""

from datetime import datetime

from barloom.operators.conform import with_load_time
from barloom.plans.reports import LoadReport, report_load, snapshot_idempotency_key
from barloom.sources.charts import (
    CHART_PAGES,
    decode_market_chart,
    merge_series,
    latest_usable_charts,
)
from barloom.sources.landing import Landing
from barloom.sources.ledger import Ledger
from barloom.sources.tables import REPORTED_MARKET_CAP
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize


def load_reported_market_cap(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> LoadReport:
    """Overwrite the reported price, market cap and volume table with each coin's latest history.

    The ledger retains earlier responses, so a day of rate-limited requests causes no data loss.
    """
    ledger = Ledger(CHART_PAGES, warehouse).update(landing)
    latest_charts = materialize(
        latest_usable_charts(ledger.verdicts()), "chosen-charts"
    )
    idempotency_key = snapshot_idempotency_key(ledger, run_time)
    if idempotency_key not in warehouse.notes(REPORTED_MARKET_CAP):
        market_caps = merge_series(
            decode_market_chart(ledger.responses_of(latest_charts))
        )
        warehouse.replace(REPORTED_MARKET_CAP, with_load_time(market_caps, run_time))
        warehouse.add_note(REPORTED_MARKET_CAP, idempotency_key)

    stored = warehouse.read(REPORTED_MARKET_CAP)
    lineage = (
        stored.groupBy("coin")
        .count()
        .join(latest_charts, "coin")
        .select("chart_id", "count")
    )
    return report_load(REPORTED_MARKET_CAP, stored, "date_local", stored, lineage)
