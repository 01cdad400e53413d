"""An ingestion ledger that parses each landed response once, so that loads are incremental."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.skew import broadcast_if_small
from barloom.sources.landing import Feed, Landing
from barloom.sources.quarantine import quarantine_bad_responses, clear_valid_payloads
from barloom.sources.tables import Table
from barloom.sources.warehouse import Warehouse


class Ledger:
    """A table of a feed's responses with their validation results and parsed ``records``.

    The responses ingested by one update share a ``delivery`` ID, starting from 1. Landed files
    are read once and must be immutable.
    """

    def __init__(self, feed: Feed, warehouse: Warehouse):
        self.feed, self.warehouse = feed, warehouse
        self.table = Table(
            "ledger",
            feed.name,
            {
                **feed.columns,
                **feed.parsed_columns,
                "file": "string",
                "delivery": "bigint",
            },
            spread_by=None,
            sort_by=(feed.id_column,),
            partition_by={"delivery": "delivery"},
        )

    def update(self, landing: Landing) -> "Ledger":
        """Ingest new files and ensure that every invalid response is quarantined."""
        self.warehouse.recover(self.table)
        ingested_files = (
            self.verdicts().select("file") if self.last_delivery() else None
        )
        responses = landing.read_new(self.feed, ingested_files)
        if responses is not None:
            parsed_df = clear_valid_payloads(self.feed.parse(responses))
            delivery_id = F.lit(self.last_delivery() + 1)
            self.warehouse.append(
                self.table, parsed_df.withColumn("delivery", delivery_id)
            )
        quarantine_bad_responses(
            self.warehouse.read(self.table), self.feed, self.warehouse
        )
        return self

    def last_delivery(self) -> int:
        return max(self.warehouse.partitions(self.table), default=0)

    def progress(self, table: Table, job: str) -> int:
        """Return the last delivery ID that a job has processed for a table, or 0.

        This high-water mark is only an optimization. Replacing the table resets it, so all
        deliveries are reprocessed.
        """
        markers = (marker.rpartition("-") for marker in self.warehouse.notes(table))
        return max(
            (int(delivery_id) for name, _, delivery_id in markers if name == job),
            default=0,
        )

    def advance(self, table: Table, job: str, delivery_id: int) -> None:
        if delivery_id > self.progress(table, job):
            self.warehouse.add_note(table, f"{job}-{delivery_id}")

    def responses(self) -> DataFrame:
        return self.warehouse.read_or_empty(self.table).drop("payload")

    def verdicts(self) -> DataFrame:
        """Return each response's metadata, omitting ``records`` to keep the scan cheap."""
        return self.responses().drop("records")

    def responses_of(self, metadata_df: DataFrame) -> DataFrame:
        """Return the responses matching ``metadata_df``, which must be materialized.

        The scan is pruned to the relevant delivery partitions and ID ranges.
        """
        key = self.feed.id_column
        id_ranges = (
            metadata_df.groupBy("delivery").agg(F.min(key), F.max(key)).collect()
        )
        predicates = [
            f"delivery = {delivery_id} AND {key} BETWEEN {low} AND {high}"
            for delivery_id, low, high in id_ranges
        ]
        candidates_df = self.responses().filter(" OR ".join(predicates) or "false")
        keys_df = broadcast_if_small(metadata_df.select("delivery", key))
        return candidates_df.join(keys_df, keys_df.columns, "left_semi")
