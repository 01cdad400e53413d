"""Load metrics that are logged and returned to the caller."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.sources.ledger import Ledger
from barloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row count and local time range of a loaded batch, and the table's row count after the load.

    ``origins`` holds the batch's lineage: each source response's ID and its row count.
    """

    table: str
    rows_loaded: int
    first_time: datetime | date | None
    last_time: datetime | date | None
    table_rows: int
    origins: DataFrame | None = field(default=None, compare=False, repr=False)


def report_load(
    table: Table,
    batch: DataFrame,
    time_column: str,
    stored: DataFrame,
    lineage: DataFrame,
) -> LoadReport:
    """Compute and log the metrics of a batch that has been written to ``table``."""
    row_count, min_time, max_time = batch.agg(
        F.count("*"), F.min(time_column), F.max(time_column)
    ).first()
    report = LoadReport(
        str(table), row_count, min_time, max_time, stored.count(), lineage
    )
    log.info(
        "%s: loaded %d rows, %s to %s; now %d",
        table,
        row_count,
        min_time,
        max_time,
        report.table_rows,
    )
    return report


def snapshot_idempotency_key(ledger: Ledger, run_time: datetime) -> str:
    """Build a key from the inputs that determine a snapshot, so reruns can skip the reload."""
    return f"delivery-{ledger.last_delivery()}-at-{run_time:%Y%m%dT%H%M%S.%f%z}"
