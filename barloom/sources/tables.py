"""The ``Table`` class, schema helpers and raw table definitions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.bars import OHLCV, PRICE_COLUMNS


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def struct_type(fields: Mapping[str, str]) -> str:
    """Build a struct type string in the format used by ``DataFrame.dtypes``."""
    return f"struct<{','.join(f'{name}:{data_type}' for name, data_type in fields.items())}>"


def double_columns(names: Iterable[str], prefix: str = "") -> dict[str, str]:
    """Declare several columns of type double."""
    return {prefix + name: "double" for name in names}


def year_month_partitions(time_expr: str) -> dict[str, str]:
    """Return year and month partition expressions, so a correction rewrites only its month."""
    return {"year": f"year({time_expr})", "month": f"month({time_expr})"}


def utc_month_partitions(timestamp_expr: str) -> dict[str, str]:
    """Return UTC year and month partition expressions, independent of the session time zone."""
    return year_month_partitions(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"
    )


@dataclass(frozen=True)
class Table:
    """A table's logical name, fixed schema and physical layout.

    ``partition_by`` maps each partition column to the SQL expression that computes its integer
    value. ``spread_by`` lists the rebalance keys: rows with equal keys are written together,
    unless there are too many for one file. If it is ``None``, rows are written by the tasks that
    computed them, without a shuffle. Every file is sorted by ``sort_by``.
    """

    namespace: str
    name: str
    columns: Mapping[str, str]
    spread_by: tuple[str, ...] | None = ()
    sort_by: tuple[str, ...] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    def partition_columns(self) -> dict[str, Column]:
        """Return the expressions that derive the partition columns from the data columns."""
        return {
            name: F.expr(sql).cast("long") for name, sql in self.partition_by.items()
        }

    def partition_label(self) -> Column:
        """Return a string column that identifies each row's partition, such as ``2025/7``."""
        return F.concat_ws("/", *self.partition_columns().values())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)


ASSET_HOURLY = Table(
    "raw",
    "asset_hourly",
    {
        "symbol": "string",
        "coin": "string",
        "open_time_local": "timestamp_ntz",
        **double_columns(OHLCV),
        "close_time_local": "timestamp_ntz",
        "quote_volume": "double",
        "trades": "bigint",
        "taker_buy_base": "double",
        "taker_buy_quote": "double",
        "load_datetime_local": "timestamp_ntz",
        "open_time_utc": "timestamp",
        "close_time_utc": "timestamp",
    },
    spread_by=("year", "month"),
    sort_by=("symbol", "open_time_utc"),
    partition_by=year_month_partitions("open_time_local"),
)

# All measure columns of an hourly candle.
ASSET_MEASURES = (*OHLCV, "quote_volume", "trades", "taker_buy_base", "taker_buy_quote")

EQUITY_DAILY = Table(
    "raw",
    "equity_daily",
    {
        "symbol": "string",
        "date_local": "date",
        **double_columns(PRICE_COLUMNS),
        "volume": "bigint",
        "load_datetime_local": "timestamp_ntz",
    },
    spread_by=("symbol",),
    sort_by=("symbol", "date_local"),
)

EQUITY_HOURLY = Table(
    "raw",
    "equity_hourly",
    {
        "symbol": "string",
        "open_time_local": "timestamp_ntz",
        **double_columns(PRICE_COLUMNS),
        "volume": "bigint",
        "load_datetime_local": "timestamp_ntz",
        "open_time_utc": "timestamp",
    },
    spread_by=("symbol",),
    sort_by=("symbol", "open_time_utc"),
)

BAR_TABLES = (ASSET_HOURLY, EQUITY_DAILY, EQUITY_HOURLY)

SYMBOL_PAIRS = Table(
    "raw", "symbol_pairs", {"asset_symbol": "string", "equity_symbol": "string"}
)

COIN_SCHEDULES = Table(
    "raw",
    "coin_schedules",
    {
        "coin": "string",
        "genesis_date": "date",
        "blocks_per_day": "bigint",
        "first_reward": "double",
        "epoch_blocks": "bigint",
        "epochs": "bigint",
    },
)

REPORTED_MARKET_CAP = Table(
    "raw",
    "reported_market_cap",
    {
        "coin": "string",
        "date_local": "date",
        **double_columns(["price_usd", "market_cap_usd", "volume_usd"]),
        "load_datetime_local": "timestamp_ntz",
    },
    spread_by=("coin",),
    sort_by=("coin", "date_local"),
)
