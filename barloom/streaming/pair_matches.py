"""Join streams of asset and equity bars by UTC hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_hour
from barloom.operators.conform import prefix_columns, union_labelled
from barloom.operators.pairing import PAIR_KEY, prefilter_paired_markets, with_pairs
from barloom.sources.tables import Table, utc_month_partitions, double_columns
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize
from barloom.streaming.runner import process_available_batches

# A matching bar may arrive arbitrarily late, so all rows are kept, partitioned by event month.
ARRIVALS = Table(
    "live",
    "pair_arrivals",
    {
        "side": "string",
        "symbol": "string",
        "hour": "bigint",
        "time": "timestamp",
        **double_columns(["open", "close", "asset_volume"]),
        "equity_volume": "bigint",
        "batch_id": "bigint",
    },
    spread_by=("year", "month"),
    sort_by=("side", "hour", "symbol"),
    partition_by=utc_month_partitions("time"),
)

PAIR_MATCHES = Table(
    "live",
    "pair_hourly",
    {
        "asset_symbol": "string",
        "equity_symbol": "string",
        "equity_time": "timestamp",
        "asset_time": "timestamp",
        **double_columns(
            ["asset_open", "asset_close", "asset_volume", "equity_open", "equity_close"]
        ),
        "equity_volume": "bigint",
        "batch_id": "bigint",
    },
    spread_by=("year", "month"),
    sort_by=(*PAIR_KEY, "equity_time"),
    partition_by=utc_month_partitions("equity_time"),
)


def stream_pair_matches(
    asset_stream: DataFrame,
    equity_stream: DataFrame,
    symbol_pairs: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Append the matches produced by newly landed bars, with no limit on lateness.

    The pair list must stay the same for the lifetime of the checkpoint.
    """

    def to_arrival_schema(bars: DataFrame, side: str, other_side: str) -> DataFrame:
        return bars.select(
            "symbol",
            epoch_hour("open_time_utc").alias("hour"),
            F.col("open_time_utc").alias("time"),
            "open",
            "close",
            F.col("volume").alias(f"{side}_volume"),
            F.lit(None).alias(f"{other_side}_volume"),
        )

    streams_by_side = {
        "asset": to_arrival_schema(
            prefilter_paired_markets(asset_stream, symbol_pairs), "asset", "equity"
        ),
        "equity": to_arrival_schema(equity_stream, "equity", "asset"),
    }
    process_available_batches(
        union_labelled("side", streams_by_side),
        warehouse.stream_checkpoint(PAIR_MATCHES),
        lambda batch, batch_id: match_batch(batch, batch_id, symbol_pairs, warehouse),
    )


def match_batch(
    batch: DataFrame, batch_id: int, symbol_pairs: DataFrame, warehouse: Warehouse
) -> None:
    """Append a batch of arrivals and the matches that it completes.

    Only the monthly partitions of the batch's bars are read.
    """
    batch = materialize(batch.withColumn("batch_id", F.lit(batch_id)), "arrivals")
    _append_idempotently(ARRIVALS, batch, batch, batch_id, warehouse)
    # Small enough to broadcast: at most 8,784 hours per year of history.
    batch_hours = F.broadcast(batch.select("hour").distinct())
    candidates = warehouse.read_touched(ARRIVALS, batch).join(
        batch_hours, "hour", "left_semi"
    )

    def select_side(side: str) -> DataFrame:
        side_columns = ["time", "open", "close", "batch_id"]
        columns = ["symbol", "hour", f"{side}_volume", *side_columns]
        return prefix_columns(
            candidates.filter(F.col("side") == side).select(*columns),
            f"{side}_",
            side_columns,
        )

    matches = (
        with_pairs(select_side("equity"), symbol_pairs)
        .join(
            select_side("asset").withColumnRenamed("symbol", "asset_symbol"),
            ["asset_symbol", "hour"],
        )
        .withColumn("batch_id", F.greatest("asset_batch_id", "equity_batch_id"))
        .filter(F.col("batch_id") == batch_id)
    )
    partition_source = batch.withColumnRenamed("time", "equity_time")
    _append_idempotently(PAIR_MATCHES, matches, partition_source, batch_id, warehouse)


def _append_idempotently(
    table: Table,
    df: DataFrame,
    partition_source: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
) -> None:
    """Append ``df`` unless this batch has already been written.

    Appends are atomic, so any row with this ``batch_id`` means the whole batch was committed.
    """
    warehouse.recover(table)
    if (
        warehouse.read_touched(table, partition_source)
        .filter(F.col("batch_id") == batch_id)
        .isEmpty()
    ):
        warehouse.append(table, df)
