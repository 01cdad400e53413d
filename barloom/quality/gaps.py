"""Detect gaps in the stored hourly bars and plan the requests to backfill them."""

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import HOUR_MS, hour_start
from barloom.operators.chunked import running_sums
from barloom.operators.conform import union_batches
from barloom.operators.intervals import covered_hour_intervals
from barloom.session import register_pickle_by_value
from barloom.settings import CANDLES_PER_REQUEST
from barloom.storage import materialize

register_pickle_by_value(__name__)

_HOURS_PER_YEAR = 8760


def missing_spans(asset_hourly: DataFrame) -> DataFrame:
    """Return each symbol's gaps as epoch-hour intervals ``[first_missing, next_present)``."""
    previous_end = F.lag("last_hour").over(
        Window.partitionBy("symbol").orderBy("first_hour")
    )
    return (
        covered_hour_intervals(asset_hourly)
        .select(
            "symbol",
            (previous_end + 1).alias("first_missing"),
            F.col("first_hour").alias("next_present"),
        )
        .where(F.col("first_missing") < F.col("next_present"))
    )


def hourly_gaps(asset_hourly: DataFrame) -> DataFrame:
    """Return the intervals of missing UTC hours between each symbol's first and last bar."""
    return missing_spans(asset_hourly).select(
        "symbol",
        hour_start("first_missing").alias("gap_start"),
        hour_start("next_present").alias("gap_end"),
        (F.col("next_present") - F.col("first_missing")).alias("missing_hours"),
    )


def backfill_request_plan(
    asset_hourly: DataFrame, request_hours: int = CANDLES_PER_REQUEST
) -> DataFrame:
    """Plan the fewest requests that cover all gaps, each starting at the first uncovered hour.

    Each request depends on the previous one, so a symbol's gaps are processed sequentially.
    Group size is bounded: a symbol has at most one gap per two hours of history.
    """

    def plan_requests(gaps: pd.DataFrame) -> pd.DataFrame:
        spans = sorted(gaps[["first_missing", "next_present"]].to_numpy().tolist())
        return pd.DataFrame(cover_spans(spans, request_hours)).assign(
            symbol=gaps["symbol"].iloc[0]
        )

    return (
        missing_spans(asset_hourly)
        .groupBy("symbol")
        .applyInPandas(
            plan_requests,
            "symbol string, number long, start long, last long, missing long",
        )
        .select(
            "symbol",
            F.col("number").alias("request_no"),
            (F.col("start") * HOUR_MS).alias("start_ms"),
            (F.col("last") * HOUR_MS).alias("last_missing_ms"),
            F.col("missing").alias("missing_hours"),
        )
    )


def cover_spans(
    spans: Iterable[Sequence[int]], request_hours: int
) -> list[dict[str, int]]:
    """Greedily cover sorted, half-open spans of hours with fixed-length requests."""
    requests = []
    for hour, span_end in spans:
        while hour < span_end:
            if not requests or hour >= requests[-1]["start"] + request_hours:
                requests.append(
                    {"number": len(requests) + 1, "start": hour, "missing": 0}
                )
            request = requests[-1]
            covered_end = min(span_end, request["start"] + request_hours)
            request["missing"] += covered_end - hour
            request["last"] = covered_end - 1
            hour = covered_end
    return requests


def hourly_feed_coverage(asset_hourly: DataFrame) -> DataFrame:
    """Count the listed and the reporting markets for every hour.

    Each interval emits +1 at its start and -1 after its end, so both counts are running sums
    over one row per hour. This avoids exploding each market's intervals into hourly rows.
    """
    intervals = covered_hour_intervals(asset_hourly)
    symbol_window = Window.partitionBy("symbol").orderBy("first_hour")

    def build_delta(hour: Column, sign: int, is_listing_boundary: Column) -> Column:
        return F.struct(
            hour.alias("hour"),
            F.when(is_listing_boundary, sign).otherwise(0).alias("listed"),
            F.lit(sign).alias("reporting"),
        )

    flagged = intervals.withColumns(
        {
            "is_first": F.lag("first_hour").over(symbol_window).isNull(),
            "is_last": F.lead("first_hour").over(symbol_window).isNull(),
        }
    )
    events = F.array(
        build_delta(F.col("first_hour"), 1, F.col("is_first")),
        build_delta(F.col("last_hour") + 1, -1, F.col("is_last")),
    )
    totals = [F.sum(name).alias(name) for name in ("listed", "reporting")]
    deltas = materialize(
        flagged.select(F.inline(events)).groupBy("hour").agg(*totals), "feed-steps"
    )

    start, end = deltas.agg(
        F.zeroifnull(F.min("hour")), F.zeroifnull(F.max("hour"))
    ).first()
    hour_spine = deltas.sparkSession.range(start, end).select(
        F.col("id").alias("hour"), F.lit(0).alias("listed"), F.lit(0).alias("reporting")
    )
    hours = (
        union_batches(deltas.where(F.col("hour") < end), hour_spine)
        .groupBy("hour")
        .agg(*totals)
    )
    counts = {name: F.col(name) for name in ("listed", "reporting")}
    return running_sums(
        hours, [], "hour", F.floor(F.col("hour") / _HOURS_PER_YEAR), counts
    ).select(
        hour_start("hour").alias("hour_start"),
        "listed",
        "reporting",
        F.try_divide("reporting", "listed").alias("coverage"),
    )
