"""The scheduled refresh: append new candles, reload the equities, rebuild the models."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from barloom.plans.asset_load import load_candles
from barloom.plans.equity_load import reload_equities
from barloom.plans.model_build import build_models, summarize_models
from barloom.sources.landing import Landing
from barloom.sources.tables import BAR_TABLES, Table
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum retries for each type of step, and the delay between load attempts."""

    loads: int = 2
    model_build: int = 1
    load_delay_seconds: float = 30


class RefreshError(RuntimeError):
    """Raised when a refresh step exhausts its retries. No later step has run."""


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    retries: RetryPolicy | None = None,
    on_written: Callable[[Table], None] = lambda table: None,
) -> DataFrame:
    """Run the three steps in order and return a summary of the raw tables and models.

    Every step is idempotent, so an interrupted refresh can be completed by rerunning it.
    ``on_written`` is called as soon as a raw table's new rows are committed.
    """
    retries = retries or RetryPolicy()
    for name, load in (("asset load", load_candles), ("equity load", reload_equities)):
        step = partial(load, landing, warehouse, run_time, on_written=on_written)
        _run_with_retries(name, step, retries.loads, retries.load_delay_seconds)
    models = _run_with_retries(
        "model build", partial(build_models, warehouse), retries.model_build
    )
    return summarize_models(
        {table.name: warehouse.read(table) for table in BAR_TABLES} | models
    )


def _run_with_retries(
    name: str, step: Callable[[], Result], max_retries: int, delay: float = 0
) -> Result:
    log.info("starting the %s", name)
    for _ in range(max_retries):
        try:
            return step()
        except Exception:
            log.exception("the %s failed; trying again in %g s", name, delay)
            time.sleep(delay)
    try:
        return step()
    except Exception as error:
        raise RefreshError(f"the {name} failed after {max_retries} retries") from error
