"""The candle feed: JSON pages of hourly bars, each bar an array of twelve values."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_ms_to_local, instant_literal
from barloom.functions.parsing import (
    any_not_finite,
    is_epoch_ms,
    parse_strict_json,
    number_or_nan,
    whole_number,
)
from barloom.operators.versions import BAR_KEY, deduplicate_by_max
from barloom.settings import HISTORY_START
from barloom.sources.landing import Feed
from barloom.sources.tables import struct_type

# Candle fields in feed order. The twelfth field is ignored.
CANDLE_FIELDS = {
    "open_ms": "bigint",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "close_ms": "bigint",
    "quote_volume": "double",
    "trades": "bigint",
    "taker_buy_base": "double",
    "taker_buy_quote": "double",
}
CANDLE_FIELD_COUNT = 12

# Deduplication order: the row that sorts highest by these columns is a candle's latest version.
FETCH_ORDER = ["fetched_at", "page_id", "candle_index"]


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate each page without a shuffle. One invalid candle fails the whole page."""
    raw_candles = F.col("cells")
    candles = F.col("records")
    has_bad_length = F.exists(
        raw_candles, lambda values: ~F.size(values).eqNullSafe(CANDLE_FIELD_COUNT)
    )
    reason = (
        F.when(F.col("payload").isNull(), "no payload")
        .when(raw_candles.isNull(), "not one JSON array of arrays")
        .when(has_bad_length, f"a candle does not have {CANDLE_FIELD_COUNT} values")
        .when(
            F.exists(candles, _has_bad_integer_field),
            "a time or trade count is not a whole number",
        )
        .when(
            F.exists(candles, _has_bad_measure),
            "a price or volume is not a finite number",
        )
    )
    parsed_payload = parse_strict_json(
        F.col("payload"),
        "array<array<string>>",
        "[[%d]]",
        lambda page: F.get(F.get(page, 0), 0),
    )
    fetched_ms = F.ceil(F.unix_micros("fetched_at") / 1000)
    closed_candles = F.filter(candles, lambda candle: candle.close_ms < fetched_ms)
    return (
        pages.withColumn("cells", parsed_payload)
        .withColumn("records", F.transform(raw_candles, _parse_candle))
        .withColumns(
            {
                "record_count": F.size(candles),
                "reason": reason,
                "last_open_ms": F.array_max(candles.open_ms),
                "last_closed_open_ms": F.array_max(closed_candles.open_ms),
            }
        )
    )


CANDLE_PAGES = Feed(
    name="candle_pages",
    columns={
        "page_id": "bigint",
        "symbol": "string",
        "coin": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    id_column="page_id",
    subject_column="symbol",
    parser=_parse_pages,
    contents={
        "records": f"array<{struct_type(CANDLE_FIELDS)}>",
        "last_open_ms": "bigint",
        "last_closed_open_ms": "bigint",
    },
)


def last_open_column(closed_only: bool) -> str:
    """Return the name of the column holding the open time of a page's last usable candle."""
    return "last_closed_open_ms" if closed_only else "last_open_ms"


def decode_candles(parsed_pages: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Explode valid pages into one row per candle, including duplicate and incomplete candles.

    ``carried`` lists additional page columns to pass through.
    """
    candles = parsed_pages.select(
        "page_id",
        "symbol",
        "coin",
        "fetched_at",
        *carried,
        F.posexplode("records").alias("place", "candle"),
    )
    return candles.select(
        "page_id",
        F.col("place").cast("long").alias("candle_index"),
        "symbol",
        "coin",
        "fetched_at",
        epoch_ms_to_local("candle.open_ms").alias("open_time_local"),
        "candle.open",
        "candle.high",
        "candle.low",
        "candle.close",
        "candle.volume",
        epoch_ms_to_local("candle.close_ms").alias("close_time_local"),
        "candle.quote_volume",
        "candle.trades",
        "candle.taker_buy_base",
        "candle.taker_buy_quote",
        F.timestamp_millis("candle.open_ms").alias("open_time_utc"),
        F.timestamp_millis("candle.close_ms").alias("close_time_utc"),
        *carried,
    )


def scan_candle_range(
    parsed_pages: DataFrame,
    start: datetime | date | None = HISTORY_START,
    end: datetime | None = None,
    closed_only: bool = True,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the candles that open in ``[start, end)``; ``None`` leaves that side unbounded.

    With ``closed_only``, candles that had not closed at fetch time are excluded. Storing one
    would advance the watermark past that hour, so its final values would never be loaded.
    """
    candles = decode_candles(parsed_pages, carried)
    if start is not None:
        candles = candles.filter(F.col("open_time_utc") >= instant_literal(start))
    if end is not None:
        candles = candles.filter(F.col("open_time_utc") < instant_literal(end))
    if closed_only:
        candles = candles.filter(F.col("close_time_utc") < F.col("fetched_at"))
    return candles


def deduplicate_candles(candles: DataFrame) -> DataFrame:
    """Keep the latest candle per symbol and open time across overlapping or corrected pages."""
    return deduplicate_by_max(candles, BAR_KEY, FETCH_ORDER)


def _parse_candle(values: Column) -> Column:
    parsers = {"bigint": whole_number, "double": number_or_nan}
    return F.struct(
        *[
            parsers[data_type](F.get(values, index)).alias(name)
            for index, (name, data_type) in enumerate(CANDLE_FIELDS.items())
        ]
    )


def _has_bad_integer_field(candle: Column) -> Column:
    return (
        ~is_epoch_ms(candle.open_ms)
        | ~is_epoch_ms(candle.close_ms)
        | candle.trades.isNull()
    )


def _has_bad_measure(candle: Column) -> Column:
    return any_not_finite(
        *[
            candle[name]
            for name, data_type in CANDLE_FIELDS.items()
            if data_type == "double"
        ]
    )
