"""Parquet tables on shared storage, addressed by logical name."""

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from barloom.operators.conform import conform_schema
from barloom.operators.skew import fits_broadcast, join_aggregate
from barloom.sources.tables import Table, ddl
from barloom.storage import OwnedFolder, StoragePath

INSERTED = "inserted"
UPDATED = "updated"

_EDITION_PATTERN = re.compile(r"edition-(\d{6})")
_PUBLISHED, _NOTE = "_PUBLISHED", "_note-"
_PENDING, _APPLIED = "_PENDING", "_APPLIED"
# Swaps and patches both overwrite partitions, but patch rows are already clustered by partition.
_BATCH_KINDS = _APPEND, _SWAP, _PATCH = "_append", "_swap", "_patch"
_CATALOG_NAMESPACES = ("raw", "marts")


class TableError(RuntimeError):
    """Raised when a table is missing or corrupt, or its directory has unexpected entries."""


class TableSource(Protocol):
    """A source of tables that can be read by logical name."""

    def read(self, table: Table, /) -> DataFrame: ...


class Warehouse:
    """Versioned tables under ``<root>/<namespace>/<name>/edition-<n>``, with one writer at a time.

    Each write is atomic, wherever a job fails. A full overwrite is written to a staging directory
    and then renamed to the next edition (table version). Any other change is first staged as a
    batch next to the table's files, and is committed once marked as pending: readers merge it in
    until a writer has finished applying it. A job deletes only its own applied batches;
    :meth:`superseded` lists the remaining obsolete directories.

    Every write to a raw table or mart refreshes its catalog view, such as ``marts.daily_bars``,
    with ``prefix`` prepended. If ``prefix`` is ``None``, the catalog is not updated.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = ""):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.prefix = prefix

    def exists(self, table: Table) -> bool:
        return self._published(table) is not None

    def location(self, table: Table) -> str:
        """Return the directory of the table's current version."""
        return str(self._edition(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table. Corrupt or missing files fail the job instead of being skipped."""
        return conform_schema(self._scan(table), table.columns)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return self.read(table) if self.exists(table) else table.empty(self.spark)

    def read_touched(self, table: Table, changes: DataFrame) -> DataFrame:
        """Read only the partitions affected by ``changes``."""
        if not self.exists(table):
            return table.empty(self.spark)
        return conform_schema(
            self._scan(table).filter(_affected_partitions_filter(table, changes)),
            table.columns,
        )

    def partitions(self, table: Table) -> list[int]:
        """List the values of a table's first partition column."""
        names = self._edition(table).children() if self.exists(table) else []
        return [int(name.partition("=")[2]) for name in names if "=" in name]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table, creating its namespace if missing, and return what was written."""
        versions = [
            int(_EDITION_PATTERN.fullmatch(name)[1]) for name in self._editions(table)
        ]
        staging_dir = OwnedFolder(self.spark, str(self._folder(table)), "_draft")
        _table_writer(table, rows).mode("append").parquet(str(staging_dir))
        (staging_dir / _PUBLISHED).touch()
        staging_dir.move_to(
            self._folder(table) / f"edition-{max(versions, default=0) + 1:06d}"
        )
        self.register(table)
        return self.read(table)

    def replace_series(
        self, table: Table, rows: DataFrame, series_keys: DataFrame
    ) -> DataFrame:
        """Overwrite a table with ``rows`` plus the existing rows not matching ``series_keys``."""
        retained_df = join_aggregate(
            self.read_or_empty(table), series_keys, series_keys.columns, "left_anti"
        )
        return self.replace(
            table, retained_df.unionByName(conform_schema(rows, table.columns))
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, creating it if missing."""
        self._change(table, rows, _APPEND)

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which may be derived from them."""
        self._change(table, rows, _SWAP)

    def upsert(self, table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows whose ``outcome`` is 'updated' or 'inserted' into a partitioned table.

        Updated rows replace the existing rows with the same keys, and only their partitions
        are rewritten. Inserted rows are appended. ``changes`` must be materialized.
        """
        outcome = F.col("outcome")
        updates_df = changes.filter(outcome == UPDATED)
        inserts_df = changes.filter(outcome == INSERTED)
        if not updates_df.isEmpty():
            self._update(table, updates_df.select(*table.columns), list(keys))
        if not (inserts_df.isEmpty() and self.exists(table)):
            self.append(table, inserts_df)

    def recover(self, table: Table) -> None:
        """Finish applying the table's pending batch, if any. Readers see the same rows."""
        if not (self.exists(table) and (pending := self._pending(table))):
            return
        kind, batch_dir = pending
        if kind == _APPEND:
            self._move_files(batch_dir / "rows", self._edition(table))
        else:
            make_writer = _sorted_writer if kind == _PATCH else _batch_writer
            writer = make_writer(table, self._files(table, batch_dir / "rows")).mode(
                "overwrite"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.location(table)
            )
        (batch_dir / _PENDING).move_to(batch_dir / _APPLIED)
        self.register(table)

    def notes(self, table: Table) -> list[str]:
        """List the notes that jobs have saved as marker files since the table was last replaced."""
        names = self._edition(table).children() if self.exists(table) else []
        return [name.removeprefix(_NOTE) for name in names if name.startswith(_NOTE)]

    def add_note(self, table: Table, note: str) -> None:
        (self._edition(table) / f"{_NOTE}{note}").touch()

    def superseded(self, table: Table) -> list[str]:
        """List obsolete directories: old versions and staging data orphaned by interrupted jobs."""
        table_dir = self._folder(table)
        version_dir = self._edition(table)
        active_paths = {str(version_dir), *map(str, self._pending(table) or ())}
        paths = [
            f"{parent}/{name}"
            for parent in (table_dir, version_dir)
            for name in parent.children()
        ]
        managed_pattern = re.compile(
            rf"/(edition|_draft|{'|'.join(_BATCH_KINDS)})-\w+$"
        )
        return [
            path
            for path in paths
            if managed_pattern.search(path) and path not in active_paths
        ]

    def stream_checkpoint(self, table: Table) -> str:
        """Return a table's streaming checkpoint location. Always reset the two together."""
        return f"{self.root}/checkpoints/{table}"

    def register(self, table: Table) -> None:
        """Point a table's catalog view at its current version."""
        if self.prefix is None or table.namespace not in _CATALOG_NAMESPACES:
            return
        version_dir = self._edition(table)
        source = f"parquet.`{version_dir.uri()}`"
        if all(name[0] in "._" for name in version_dir.children()):
            source = f"(SELECT {', '.join(f'NULL AS {name}' for name in table.columns)} LIMIT 0)"
        columns = ", ".join(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
        self.define_view(table.namespace, table.name, f"SELECT {columns} FROM {source}")

    def define_view(self, namespace: str, name: str, query: str) -> None:
        """Create or replace a persistent view in the catalog."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.prefix}{namespace}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.prefix}{namespace}`.{name} AS {query}"
        )

    def _update(self, table: Table, updates_df: DataFrame, keys: list[str]) -> None:
        """Update rows by key. Unchanged rows are shuffled only if the keys can't be broadcast."""
        existing_df = self.read_touched(table, updates_df)
        keys_df = updates_df.select(*keys)
        if fits_broadcast(keys_df):
            retained_df = existing_df.join(F.broadcast(keys_df), keys, "left_anti")
            rebalanced_df = _with_partition_columns(table, updates_df).hint(
                "rebalance", *table.partition_by
            )
            self._change(
                table,
                retained_df.unionByName(rebalanced_df.select(*table.columns)),
                _PATCH,
            )
        else:
            retained_df = existing_df.join(keys_df, keys, "left_anti")
            self.overwrite_partitions(table, retained_df.unionByName(updates_df))

    def _change(self, table: Table, rows: DataFrame, kind: str) -> None:
        if not self.exists(table):
            self.replace(table, rows)
            return
        batch_dir = OwnedFolder(self.spark, self.location(table), kind)
        if kind == _APPEND:
            self._append_writer(table, rows).parquet(f"{batch_dir}/rows")
        else:
            _with_partition_columns(table, rows).write.parquet(f"{batch_dir}/rows")
        # Apply any earlier pending batch only after staging, as the rows may be read from it.
        self.recover(table)
        (batch_dir / _PENDING).touch()
        self.recover(table)
        batch_dir.remove()

    def _append_writer(self, table: Table, rows: DataFrame) -> DataFrameWriter:
        return _batch_writer(table, rows)

    def _move_files(self, source: StoragePath, target: StoragePath) -> None:
        for name in source.children():
            if "=" in name and (target / name).exists():
                self._move_files(source / name, target / name)
            elif name[0] not in "._":
                (source / name).move_to(target / name)

    def _folder(self, table: Table) -> StoragePath:
        return self.root / table.namespace / table.name

    def _editions(self, table: Table) -> list[str]:
        names = [name for name in self._folder(table).children() if name[0] not in "._"]
        unexpected = [name for name in names if not _EDITION_PATTERN.fullmatch(name)]
        if unexpected:
            raise TableError(
                f"the folder of {table} holds {unexpected[0]}, which is not an edition"
            )
        return names

    def _published(self, table: Table) -> StoragePath | None:
        if not (versions := self._editions(table)):
            return None
        latest_dir = self._folder(table) / versions[-1]
        if not (latest_dir / _PUBLISHED).exists():
            raise TableError(
                f"{table} is damaged: {latest_dir} has lost its {_PUBLISHED} marker"
            )
        return latest_dir

    def _edition(self, table: Table) -> StoragePath:
        version_dir = self._published(table)
        if version_dir is None:
            raise TableError(f"{table} does not exist in {self.root}")
        return version_dir

    def _pending(self, table: Table) -> tuple[str, StoragePath] | None:
        version_dir = self._edition(table)
        for name in version_dir.children():
            kind = name.partition("-")[0]
            if kind in _BATCH_KINDS and (version_dir / name / _PENDING).exists():
                return kind, version_dir / name
        return None

    def _scan(self, table: Table) -> DataFrame:
        existing_df = self._files(table, self._edition(table))
        if not (pending := self._pending(table)):
            return existing_df
        kind, batch_dir = pending
        pending_df = self._files(table, batch_dir / "rows")
        retained_df = (
            existing_df
            if kind == _APPEND
            else existing_df.filter(~_affected_partitions_filter(table, pending_df))
        )
        return retained_df.unionByName(pending_df)

    def _files(self, table: Table, path: StoragePath) -> DataFrame:
        columns = {**table.columns, **dict.fromkeys(table.partition_by, "bigint")}
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.schema(ddl(columns)).parquet(str(path))


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as a session-scoped temporary view, and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def _with_partition_columns(table: Table, rows: DataFrame) -> DataFrame:
    return conform_schema(rows, table.columns).withColumns(table.partition_columns())


def _table_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    if table.spread_by is None:
        return _sorted_writer(table, _with_partition_columns(table, rows))
    # Unlike a repartition, a rebalance splits the rows of a skewed symbol across several tasks.
    return _sorted_writer(
        table, _with_partition_columns(table, rows).hint("rebalance", *table.spread_by)
    )


def _batch_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    """Build a batch writer, range-partitioning sorted tables distributed by partition columns.

    A batch may fall into one partition, so those columns alone can't parallelize the write. Ranges
    of the sort keys split it evenly even under skew, but sampling them reads the rows twice.
    """
    if not (
        table.sort_by
        and table.partition_by
        and table.spread_by == tuple(table.partition_by)
    ):
        return _table_writer(table, rows)
    repartitioned_df = _with_partition_columns(table, rows).repartitionByRange(
        *table.partition_by, *table.sort_by
    )
    return _sorted_writer(table, repartitioned_df)


def _sorted_writer(table: Table, spread: DataFrame) -> DataFrameWriter:
    if sort_columns := [*table.partition_by, *table.sort_by]:
        spread = spread.sortWithinPartitions(*sort_columns)
    return spread.write.partitionBy(*table.partition_by)


def _affected_partitions_filter(table: Table, changes: DataFrame) -> Column:
    labels = [
        row[0] for row in changes.select(table.partition_label()).distinct().collect()
    ]
    return F.concat_ws("/", *table.partition_by).isin(labels)
