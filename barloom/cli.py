"""Load, maintain and query a warehouse of market price bars."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from barloom import catalog
from barloom.operators.conform import with_load_time
from barloom.plans import (
    asset_load,
    equity_load,
    market_cap_load,
    model_build,
    refresh,
    upkeep,
)
from barloom.quality.landing import audit_landing
from barloom.quality.marts import check_marts
from barloom.session import build_session
from barloom.settings import MARKET_ZONE
from barloom.sources import tables
from barloom.sources.exports import read_equity_export
from barloom.sources.landing import Landing
from barloom.sources.warehouse import Warehouse
from barloom.streaming import candle_load, pair_matches, summaries
from barloom.streaming.runner import read_bar_stream

_RAW_TABLES = {
    table.name: table
    for table in (
        *tables.BAR_TABLES,
        tables.SYMBOL_PAIRS,
        tables.COIN_SCHEDULES,
        tables.REPORTED_MARKET_CAP,
    )
}
_LIVE_TABLES = {live.table.name: live for live in summaries.LIVE_TABLES}


@dataclass(frozen=True)
class Jobs:
    """The commands that work on a warehouse. Their docstrings are their help texts."""

    spark: SparkSession
    landing: Landing
    warehouse: Warehouse
    run_time: datetime
    options: Namespace

    def refresh(self) -> DataFrame:
        """Append new candles, reload the equities and rebuild all models."""
        return refresh.refresh(self.landing, self.warehouse, self.run_time)

    def load_assets(self) -> None:
        """Append the landed candles that lie past each symbol's resume point."""
        closed_only = not self.options.keep_forming
        asset_load.load_candles(
            self.landing, self.warehouse, self.run_time, closed_only
        )

    def catch_up(self) -> DataFrame:
        """Run the asset load once for each weekday from --since to the run time."""
        now = self.run_time
        run_times = asset_load.weekday_run_times(
            self.options.since, now.date(), now.timetz()
        )
        return asset_load.catch_up(self.landing, self.warehouse, run_times)

    def load_equities(self) -> DataFrame:
        """Replace each equity's daily and hourly bars with its newest usable download."""
        return equity_load.reload_equities(self.landing, self.warehouse, self.run_time)

    def extend_equity_history(self) -> None:
        """Add the hourly downloads to a history that outlasts the vendor's window."""
        equity_load.extend_equity_history(self.landing, self.warehouse, self.run_time)

    def load_market_caps(self) -> None:
        """Replace the table of vendor-reported market caps."""
        market_cap_load.load_reported_market_cap(
            self.landing, self.warehouse, self.run_time
        )

    def build_models(self) -> DataFrame:
        """Rebuild the staging views and marts from the raw tables."""
        return model_build.summarize_models(model_build.build_models(self.warehouse))

    def check_marts(self) -> DataFrame:
        """Count the series in which a mart disagrees with the raw tables as they are now."""
        return check_marts(self.warehouse, self.warehouse)

    def update_daily_bars(self) -> DataFrame:
        """Rebuild only the days of the daily mart that got rows from --since on."""
        bars = self.warehouse.read(tables.ASSET_HOURLY)
        return upkeep.update_daily_bars(bars, self.warehouse, self.options.since)

    def merge_corrections(self) -> DataFrame:
        """Merge landed candles into the hourly table, also behind the resume points."""
        return upkeep.merge_corrected_candles(
            self.landing, self.warehouse, self.run_time
        )

    def compact(self) -> None:
        """Rewrite the hourly table with only the current version of each bar."""
        upkeep.compact_hourly_bars(self.warehouse)

    def audit_landing(self) -> DataFrame:
        """Grade every landed response and quarantine the bad ones."""
        return audit_landing(self.landing, self.warehouse)

    def stream_candles(self) -> None:
        """Load the candle pages that have landed since this command last ran."""
        candle_load.stream_candle_pages(self.landing, self.warehouse, self.run_time)

    def stream_summary(self) -> None:
        """Fold the hourly bars that have landed in --assets into a live table."""
        bars = read_bar_stream(self.spark, tables.ASSET_HOURLY, self.options.assets)
        _LIVE_TABLES[self.options.table].follow(bars, self.warehouse)

    def stream_pairs(self) -> None:
        """Match the hourly bars that have landed in --assets and --equities."""
        pair_matches.stream_pair_matches(
            read_bar_stream(self.spark, tables.ASSET_HOURLY, self.options.assets),
            read_bar_stream(self.spark, tables.EQUITY_HOURLY, self.options.equities),
            self.warehouse.read(tables.SYMBOL_PAIRS),
            self.warehouse,
        )

    def import_table(self) -> None:
        """Replace a raw table, such as the pair list, with a CSV or Parquet file."""
        path, reader = self.options.path, self.spark.read
        rows = (
            reader.csv(path, header=True)
            if path.endswith(".csv")
            else reader.parquet(path)
        )
        self.warehouse.replace(_RAW_TABLES[self.options.table], rows)

    def import_equity(self) -> None:
        """Replace one equity's daily or hourly bars with a download client's CSV or Parquet."""
        bars = read_equity_export(self.spark, self.options.path, self.options.symbol)
        table = (
            tables.EQUITY_DAILY
            if "date_local" in bars.columns
            else tables.EQUITY_HOURLY
        )
        symbols = bars.select("symbol").distinct()
        self.warehouse.replace_series(
            table, with_load_time(bars, self.run_time), symbols
        )

    def register(self) -> None:
        """Name the raw tables, views and marts in a new catalog. Jobs keep the names current."""
        for table in self._stored_tables():
            self.warehouse.register(table)
        model_build.define_staging_views(self.warehouse)

    def superseded(self) -> None:
        """List replaced editions and leftovers of stopped jobs, for a retention policy."""
        for table in self._stored_tables():
            for folder in self.warehouse.superseded(table):
                print(folder)

    def _stored_tables(self) -> list[tables.Table]:
        live = [live.table for live in summaries.LIVE_TABLES]
        known = [*_RAW_TABLES.values(), *model_build.MARTS, *live]
        return [table for table in known if self.warehouse.exists(table)]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, so the process ends with a non-zero status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in catalog.get_all_queries().items():
            print(f"{name:30} {_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(conf.split("=", 1) for conf in options.conf)
    )
    if options.command == "query":
        result = catalog.get_all_queries()[options.name](spark, options.data)
    else:
        landing = Landing(spark, options.landing or f"{options.warehouse}/landing")
        run_time = options.run_time or datetime.now(ZoneInfo(MARKET_ZONE))
        warehouse = Warehouse(spark, options.warehouse, options.prefix)
        result = options.job(Jobs(spark, landing, warehouse, run_time, options))

    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    on_spark = ArgumentParser(add_help=False)
    on_spark.add_argument("--master", help="Spark master, unless spark-submit sets it")
    on_spark.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    on_spark.add_argument(
        "--output", help="new Parquet folder for the result; default: show it"
    )

    on_warehouse = ArgumentParser(add_help=False, parents=[on_spark])
    on_warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    on_warehouse.add_argument(
        "--landing", help="folder of the feeds; default: WAREHOUSE/landing"
    )
    on_warehouse.add_argument(
        "--prefix", default="", help="put before each catalog schema name"
    )
    on_warehouse.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, in New York unless it has an offset; default: now",
    )

    parser = ArgumentParser(prog="barloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser("query", parents=[on_spark], help="Run a named query.")
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="dataset folder or warehouse; only read"
    )

    def add(job: Callable) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        text = _docstring_summary(job)
        command = commands.add_parser(
            name, parents=[on_warehouse], help=text, description=text
        )
        command.set_defaults(job=job)
        return command

    add(Jobs.refresh)
    add(Jobs.load_assets).add_argument(
        "--keep-forming",
        action="store_true",
        help="also store candles fetched before they closed",
    )
    add(Jobs.catch_up).add_argument("--since", type=date.fromisoformat, required=True)
    add(Jobs.load_equities)
    add(Jobs.extend_equity_history)
    add(Jobs.load_market_caps)
    add(Jobs.build_models)
    add(Jobs.check_marts)
    add(Jobs.update_daily_bars).add_argument(
        "--since", type=datetime.fromisoformat, required=True
    )
    add(Jobs.merge_corrections)
    add(Jobs.compact)
    add(Jobs.audit_landing)
    add(Jobs.stream_candles)

    command = add(Jobs.stream_summary)
    command.add_argument("table", choices=_LIVE_TABLES)
    command.add_argument(
        "--assets", required=True, help="folder where Parquet files land"
    )

    command = add(Jobs.stream_pairs)
    command.add_argument(
        "--assets", required=True, help="folder where Parquet files land"
    )
    command.add_argument(
        "--equities", required=True, help="folder where Parquet files land"
    )

    command = add(Jobs.import_table)
    command.add_argument("table", choices=_RAW_TABLES)
    command.add_argument("path")

    command = add(Jobs.import_equity)
    command.add_argument("symbol")
    command.add_argument("path")

    add(Jobs.register)
    add(Jobs.superseded)
    return parser
