"""Process a file stream's available data and merge its micro-batches into a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.sources.tables import Table, ddl
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize, scratch_scope

# Data type of the sort key that selects a period's opening or closing row.
RANK_TYPE = "struct<time:bigint,load_datetime_local:timestamp_ntz>"


def read_bar_stream(
    spark: SparkSession, table: Table, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using a raw table's schema."""
    reader = spark.readStream.schema(ddl(table.columns)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(str(path))


def process_available_batches(
    stream: DataFrame, checkpoint_dir: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call ``batch_fn`` on each micro-batch available since the checkpoint, then return.

    After an interruption the last batch is replayed with the same batch ID, so ``batch_fn`` must
    be idempotent. Any scratch space it uses is freed after each batch.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class LiveTable:
    """A partitioned table that incrementally aggregates a stream, regardless of arrival order.

    ``summarize`` aggregates a batch into table rows, and ``merge`` combines those rows within a
    partition. ``stitch`` runs at read time to combine rows split across partition boundaries.
    """

    table: Table
    summarize: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    stitch: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def _stamped(self) -> Table:
        return replace(self.table, columns={**self.table.columns, "batch_id": "bigint"})

    def follow(self, stream: DataFrame, warehouse: Warehouse) -> None:
        """Update the table with all available data from the stream."""
        process_available_batches(
            stream,
            warehouse.stream_checkpoint(self.table),
            lambda batch, batch_id: self.fold(batch, batch_id, warehouse),
        )

    def fold(self, batch: DataFrame, batch_id: int, warehouse: Warehouse) -> DataFrame:
        """Merge one batch into the affected partitions, and return the batch's summary.

        Each partition records the ID of the last batch merged into it. When a batch is replayed,
        partitions that already include it are skipped, so no row is counted twice.
        """
        columns = list(self.table.columns)
        partition_label = self.table.partition_label()
        batch_summary = materialize(
            self.summarize(batch).select(*columns), self.table.name
        )
        existing = warehouse.read_touched(self._stamped, batch_summary)
        committed = (
            existing.filter(F.col("batch_id") >= batch_id)
            .select(partition_label)
            .distinct()
            .collect()
        )
        pending = (
            existing.select(*columns)
            .union(batch_summary)
            .filter(~partition_label.isin([row[0] for row in committed]))
        )
        merged = self.merge(pending).withColumn("batch_id", F.lit(batch_id))
        warehouse.overwrite_partitions(self._stamped, merged)
        return batch_summary

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.stitch(warehouse.read_or_empty(self.table))
