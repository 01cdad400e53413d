"""Validate the landed vendor responses before anything is loaded."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.concurrency import run_concurrently
from barloom.operators.conform import union_labelled
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.charts import CHART_PAGES
from barloom.sources.dataset import Dataset
from barloom.sources.downloads import EQUITY_DOWNLOADS
from barloom.sources.landing import Feed, Landing
from barloom.sources.quarantine import parse_and_quarantine
from barloom.sources.warehouse import Warehouse

FEEDS = (CANDLE_PAGES, EQUITY_DOWNLOADS, CHART_PAGES)


def audit_landing(landing: Landing | Dataset, warehouse: Warehouse) -> DataFrame:
    """Classify every response as 'ok', 'empty' or 'bad', and quarantine the bad ones."""

    def validate_feed(feed: Feed) -> DataFrame:
        return normalize_validation_results(
            parse_and_quarantine(landing.read(feed), feed, warehouse), feed
        )

    jobs = {feed.name: partial(validate_feed, feed) for feed in FEEDS}
    return union_labelled("source", run_concurrently(warehouse.spark, jobs))


def normalize_validation_results(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the validation results of parsed responses in a schema common to all feeds."""
    status = (
        F.when(F.col("reason").isNotNull(), "bad")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("ok")
    )
    return parsed.select(
        F.col(feed.id_column).alias("response_id"),
        F.col(feed.subject_column).alias("subject"),
        status.alias("status"),
        "record_count",
        "reason",
    )
