"""Quarantine invalid vendor responses, so that a load neither fails on them nor loses them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.sources.landing import Feed
from barloom.sources.tables import Table
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize

log = logging.getLogger(__name__)


def quarantine_table(feed: Feed) -> Table:
    """Define a feed's quarantine table: the raw responses plus a rejection ``reason``."""
    return Table("quarantine", feed.name, {**feed.columns, "reason": "string"})


def parse_and_quarantine(
    responses: DataFrame, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    """Parse responses once, quarantine the invalid ones, and return all of them, valid or not."""
    parsed_df = materialize(clear_valid_payloads(feed.parse(responses)), feed.name)
    quarantine_bad_responses(parsed_df, feed, warehouse)
    return parsed_df.drop("payload")


def clear_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid responses, keeping it only for invalid ones."""
    return parsed_df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def quarantine_bad_responses(
    parsed_df: DataFrame, feed: Feed, warehouse: Warehouse
) -> None:
    """Append the invalid responses that are not yet quarantined, so that reruns are idempotent."""
    table = quarantine_table(feed)
    envelope = F.struct(*[name for name in feed.columns if name != "payload"])
    quarantined_df = warehouse.read_or_empty(table).select(envelope.alias("held"))
    invalid_df = parsed_df.filter(F.col("reason").isNotNull())
    new_invalid_df = invalid_df.join(
        quarantined_df, envelope == F.col("held"), "left_anti"
    )
    count = new_invalid_df.count()
    if count:
        warehouse.append(table, new_invalid_df)
        log.warning("%s: %d bad responses set aside in %s", feed.name, count, table)
