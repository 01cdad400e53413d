"""A read-only set of tables that any job can safely run against."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from barloom.concurrency import run_concurrently
from barloom.operators.pairing import prefilter_paired_markets
from barloom.sources import tables
from barloom.sources.landing import Feed, Landing
from barloom.sources.quarantine import parse_and_quarantine
from barloom.sources.tables import Table, ddl
from barloom.sources.warehouse import Warehouse
from barloom.storage import StoragePath, scratch_folder

# Default run time for queries over a dataset, in New York local time.
DEFAULT_RUN_TIME = datetime(2025, 7, 30, 18, 0)


class Dataset:
    """A folder with one ``<name>.parquet`` per raw table and per feed.

    A warehouse root is also accepted, with its feeds in a ``landing`` subfolder.
    The folder is never written to. Jobs that write get their own warehouse and landing folder
    in scratch space, populated from the dataset.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = StoragePath(spark, folder)

    def read(self, source: Table | Feed) -> DataFrame:
        """Read a raw table or a feed using its declared schema."""
        parquet_path = self.folder / f"{source.name}.parquet"
        if parquet_path.exists():
            return self.spark.read.schema(ddl(source.columns)).parquet(
                str(parquet_path)
            )
        if isinstance(source, Feed):
            return Landing(self.spark, f"{self.folder}/landing").read(source)
        return Warehouse(self.spark, str(self.folder)).read(source)

    @property
    def asset_hourly(self) -> DataFrame:
        return self.read(tables.ASSET_HOURLY)

    @property
    def paired_asset_hourly(self) -> DataFrame:
        """Hourly bars prefiltered to paired markets. Unpaired markets may still be included."""
        return prefilter_paired_markets(self.asset_hourly, self.symbol_pairs)

    @property
    def equity_daily(self) -> DataFrame:
        return self.read(tables.EQUITY_DAILY)

    @property
    def equity_hourly(self) -> DataFrame:
        return self.read(tables.EQUITY_HOURLY)

    @property
    def symbol_pairs(self) -> DataFrame:
        return self.read(tables.SYMBOL_PAIRS)

    @property
    def coin_schedules(self) -> DataFrame:
        return self.read(tables.COIN_SCHEDULES)

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty scratch warehouse whose tables are not registered in the catalog."""
        return Warehouse(
            self.spark, str(scratch_folder(self.spark, "warehouse")), prefix=None
        )

    def working_copy(self, *sources: Table | Feed) -> tuple[Landing, Warehouse]:
        """Copy the given feeds and tables into a scratch landing folder and warehouse."""
        landing = Landing(
            self.spark, str(scratch_folder(self.spark, "landing")), compress=True
        )
        copy_jobs = {}
        for source in sources:
            write = (
                landing.deliver if isinstance(source, Feed) else self.warehouse.replace
            )
            copy_jobs[source.name] = partial(write, source, self.read(source))
        run_concurrently(self.spark, copy_jobs)
        return landing, self.warehouse

    def parsed(self, feed: Feed) -> DataFrame:
        """Parse a feed's responses. Invalid ones are reported and quarantined in scratch space."""
        return parse_and_quarantine(self.read(feed), feed, self.warehouse)
