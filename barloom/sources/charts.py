"""The chart feed: a coin's full reported history as three lists of ``[epoch ms, value]``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_ms_to_local_date
from barloom.functions.parsing import any_not_finite, is_epoch_ms, parse_strict_json
from barloom.operators.versions import deduplicate_by_max
from barloom.sources.landing import Feed
from barloom.sources.tables import struct_type

# Maps each series in a response to its output column.
SERIES_COLUMNS = {
    "prices": "price_usd",
    "market_caps": "market_cap_usd",
    "total_volumes": "volume_usd",
}

_CHART_SCHEMA = struct_type(dict.fromkeys(SERIES_COLUMNS, "array<array<double>>"))


def _parse_charts(charts: DataFrame) -> DataFrame:
    """Parse and validate each response without a shuffle. ``record_count`` counts its prices."""
    chart = F.col("records")
    reason = F.when(F.col("payload").isNull(), "no payload")
    reason = reason.when(chart.isNull(), "not one JSON object")
    for name in SERIES_COLUMNS:
        is_malformed = chart[name].isNull() | F.exists(chart[name], _is_bad_point)
        reason = reason.when(
            is_malformed, f"{name} is not a list of [epoch ms, number]"
        )
    parsed_payload = parse_strict_json(
        F.col("payload"),
        _CHART_SCHEMA,
        '{"prices":[[%d]]}',
        lambda doc: F.get(F.get(doc.prices, 0), 0),
    )
    return charts.withColumn("records", parsed_payload).withColumns(
        {"record_count": F.size(chart.prices), "reason": reason}
    )


CHART_PAGES = Feed(
    name="chart_pages",
    columns={
        "chart_id": "bigint",
        "coin": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    id_column="chart_id",
    subject_column="coin",
    parser=_parse_charts,
    contents={"records": _CHART_SCHEMA},
)


def latest_usable_charts(parsed_charts: DataFrame) -> DataFrame:
    """Return each coin's latest valid response that has at least one price."""
    non_empty = parsed_charts.filter(F.col("record_count") > 0)
    return deduplicate_by_max(non_empty, ["coin"], ["fetched_at", "chart_id"])


def decode_market_chart(parsed_charts: DataFrame) -> DataFrame:
    """Explode each coin's latest usable response into one row per data point."""
    points = (
        latest_usable_charts(parsed_charts)
        .select("coin", "chart_id", "records.*")
        .unpivot(["coin", "chart_id"], list(SERIES_COLUMNS), "series", "points")
        .select(
            "coin", "series", "chart_id", F.posexplode("points").alias("place", "point")
        )
    )
    epoch_ms = F.get("point", 0).cast("long")
    return points.select(
        "coin",
        "series",
        F.col("place").cast("long").alias("point_index"),
        "chart_id",
        F.timestamp_millis(epoch_ms).alias("point_time"),
        epoch_ms_to_local_date(epoch_ms).alias("date_local"),
        F.get("point", 1).alias("point_value"),
    )


def merge_series(
    points: DataFrame, columns: Mapping[str, str] = SERIES_COLUMNS
) -> DataFrame:
    """Pivot the series into columns, equivalent to an inner join on coin and timestamp.

    Duplicate timestamps yield every combination; timestamps missing from any series are dropped.
    """
    keys = ["coin", "point_time", "date_local"]
    value_lists = [
        F.collect_list(F.when(F.col("series") == name, F.struct("point_value"))).alias(
            column
        )
        for name, column in columns.items()
    ]
    merged = points.groupBy(*keys).agg(*value_lists)
    for column in columns.values():
        merged = merged.withColumn(column, F.explode(f"{column}.point_value"))
    return merged


def last_daily_values(points: DataFrame) -> DataFrame:
    """Return the last positive ``price_usd`` and ``market_cap_usd`` per coin and date, or null."""

    def get_last_value(series: str) -> Column:
        sortable_point = F.struct("point_time", "point_index", "point_value")
        return F.max(F.when(F.col("series") == series, sortable_point))["point_value"]

    series_names = ["prices", "market_caps"]
    return (
        points.filter(F.col("series").isin(series_names) & (F.col("point_value") > 0))
        .groupBy("coin", "date_local")
        .agg(
            *[
                get_last_value(series).alias(SERIES_COLUMNS[series])
                for series in series_names
            ]
        )
    )


def _is_bad_point(point: Column) -> Column:
    return (
        ~F.size(point).eqNullSafe(2)
        | ~is_epoch_ms(F.get(point, 0))
        | any_not_finite(F.get(point, 1))
    )
