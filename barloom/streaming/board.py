"""A live table of each market's latest price and its long-term moving average.

Weekly closes are stored in a separate table, partitioned by month. Each board row holds the sum of
the completed weeks in its window, so a bar in the current week updates it without a history scan.
The window is recomputed only when a market enters a new week, or a late bar revises a week in it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.aggregates import closing_sort_key
from barloom.functions.clock import week_start
from barloom.functions.numbers import round_half_away
from barloom.models.moving_average import with_price_ratio
from barloom.operators.bars import with_local_date
from barloom.operators.versions import deduplicate_by_max
from barloom.settings import AVERAGE_WEEKS, MONEY_PLACES
from barloom.sources.tables import Table, year_month_partitions
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize
from barloom.streaming.runner import RANK_TYPE, LiveTable, process_available_batches

_OUTPUT_COLUMNS = {
    "symbol": "string",
    "date_local": "date",
    "price_usd": "double",
    "moving_avg": "double",
    "weeks_in_window": "bigint",
    "price_to_avg_ratio": "double",
}
_WINDOW_STATE_COLUMNS = {
    "week": "date",
    "first_week": "date",
    "weeks_in_window": "bigint",
    "finished_sum": "double",
    "finished_closes": "bigint",
}
_WEEK_KEY = ["symbol", "week"]


def _last_closes(closes: DataFrame) -> DataFrame:
    return deduplicate_by_max(closes, _WEEK_KEY, ["closed"])


def _summarize_weeks(bars: DataFrame) -> DataFrame:
    dedup_columns = {"week": week_start("date_local"), "closed": closing_sort_key()}
    return _last_closes(with_local_date(bars).withColumns(dedup_columns))


LIVE_WEEKLY_CLOSES = LiveTable(
    Table(
        "live",
        "weekly_closes",
        {
            "symbol": "string",
            "week": "date",
            "date_local": "date",
            "close": "double",
            "closed": RANK_TYPE,
        },
        spread_by=("year", "month"),
        sort_by=tuple(_WEEK_KEY),
        partition_by=year_month_partitions("week"),
    ),
    summarize=_summarize_weeks,
    merge=_last_closes,
)


class AverageBoard:
    """Moving average table with one row per market and the :class:`LiveTable` interface."""

    # Use a single partition so each batch overwrites in place and leaves no old table version.
    table = Table(
        "live",
        "moving_average_board",
        _OUTPUT_COLUMNS | _WINDOW_STATE_COLUMNS,
        spread_by=("symbol",),
        sort_by=("symbol",),
        partition_by={"board": "1"},
    )

    def follow(self, stream: DataFrame, warehouse: Warehouse) -> None:
        process_available_batches(
            stream,
            warehouse.stream_checkpoint(self.table),
            lambda batch, batch_id: self.fold(batch, batch_id, warehouse),
        )

    def fold(self, batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        """Update the weekly closes, then refresh the board from them. Both steps are idempotent."""
        batch_closes = LIVE_WEEKLY_CLOSES.fold(batch, batch_id, warehouse)
        board = warehouse.read_or_empty(self.table)
        changed_windows = materialize(
            _changed_windows(batch_closes, board), "shifted-windows"
        )

        latest_closes = warehouse.read_touched(
            LIVE_WEEKLY_CLOSES.table, batch_closes
        ).select(*_WEEK_KEY, F.struct("date_local", "close").alias("latest"))
        existing_close = F.struct("date_local", F.col("price_usd").alias("close"))
        repriced = (
            board.join(changed_windows, "symbol", "left_anti")
            .join(latest_closes, _WEEK_KEY, "left")
            .withColumn("latest", F.coalesce("latest", existing_close))
            .select("symbol", *_WINDOW_STATE_COLUMNS, "latest.*")
        )
        window_state = repriced.unionByName(
            _recompute_windows(changed_windows, warehouse)
        )
        moving_avg = F.try_divide(
            F.zeroifnull("finished_sum") + F.zeroifnull("close"),
            F.col("finished_closes") + F.col("close").isNotNull().cast("long"),
        )
        averages = window_state.withColumn(
            "moving_avg", round_half_away(moving_avg, MONEY_PLACES)
        )
        warehouse.overwrite_partitions(self.table, with_price_ratio(averages))

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read_or_empty(self.table).select(*_OUTPUT_COLUMNS)


def _changed_windows(batch_closes: DataFrame, board: DataFrame) -> DataFrame:
    """Return the markets whose window must be recomputed, with the range of weeks to read."""
    week = F.col("week")
    last_week = F.col("last_week")
    first_week = F.col("first_week")
    is_before_window = (week < first_week) & (F.col("weeks_in_window") == AVERAGE_WEEKS)
    return (
        batch_closes.select(_WEEK_KEY)
        .join(board.withColumnRenamed("week", "last_week"), "symbol", "left")
        .filter(last_week.isNull() | ((week != last_week) & ~is_before_window))
        .groupBy("symbol")
        .agg(
            F.min(F.least(week, first_week)).alias("since"),
            F.max(F.greatest(week, last_week)).alias("until"),
        )
    )


def _recompute_windows(changed_windows: DataFrame, warehouse: Warehouse) -> DataFrame:
    week_ranges = changed_windows.select("since", "until").distinct()
    weeks = week_ranges.selectExpr(
        "explode(sequence(since, until, INTERVAL 7 DAYS)) AS week"
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("week"))
    )
    completed_week_close = F.when(F.col("age") > 1, F.col("close"))
    return (
        warehouse.read_touched(LIVE_WEEKLY_CLOSES.table, weeks)
        .join(changed_windows, "symbol", "left_semi")
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= AVERAGE_WEEKS)
        .groupBy("symbol")
        .agg(
            F.max("week").alias("week"),
            F.min("week").alias("first_week"),
            F.count("*").alias("weeks_in_window"),
            F.sum(completed_week_close).alias("finished_sum"),
            F.count(completed_week_close).alias("finished_closes"),
            F.max("date_local").alias("date_local"),
            F.max_by("close", "week").alias("close"),
        )
    )
