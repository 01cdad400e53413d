"""The equity feed: daily or hourly CSV downloads, each with one symbol's full history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import (
    instant_literal,
    instant_to_local,
    lookback_start,
    to_local_date,
)
from barloom.functions.parsing import (
    any_not_finite,
    parse_csv_rows,
    header_name,
    parse_iso_date,
    parse_iso_instant,
    number_or_nan,
    whole_number,
)
from barloom.operators.bars import OHLCV, PRICE_COLUMNS
from barloom.operators.versions import deduplicate_by_max
from barloom.settings import HISTORY_START, HOURLY_LOOKBACK_DAYS
from barloom.sources.landing import Feed
from barloom.sources.tables import double_columns, struct_type

DAILY = "1d"
HOURLY = "1h"

_LINE_SCHEMA = struct_type(
    {
        "day": "date",
        "instant": "timestamp",
        **double_columns(PRICE_COLUMNS),
        "volume": "bigint",
    }
)


def _parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse and validate each download without exploding it. One bad line invalidates it."""
    header = F.col("header")
    body = F.col("body")
    records = F.col("records")
    time_header = F.when(F.col("grain") == DAILY, "date").otherwise("datetime")
    required_columns = F.array(time_header, *[F.lit(name) for name in OHLCV])
    missing = F.array_except(required_columns, header)
    reason = (
        F.when(~F.col("grain").isin(DAILY, HOURLY), "unknown grain")
        .when(header.isNull(), "no payload")
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("no column "), F.array_join(missing, ", ")),
        )
        .when(
            F.exists(body, lambda cells: F.size(cells) != F.size(header)),
            "a line is not as wide as the header",
        )
        .when(F.exists(records, _is_missing_time), "a date or time is unreadable")
        .when(F.exists(records, _has_bad_price), "a price is not a finite number")
        .when(
            F.exists(records, lambda line: line.volume.isNull()),
            "a volume is not a whole number",
        )
    )
    last_day = F.coalesce(
        F.array_max(records.day),
        to_local_date(instant_to_local(F.array_max(records.instant))),
    )
    return (
        downloads.withColumn("rows", parse_csv_rows(F.col("payload")))
        .withColumns(
            {
                "header": F.transform(F.get("rows", 0), header_name),
                "body": F.slice("rows", 2, F.array_size("rows")),
            }
        )
        .withColumn(
            "places",
            F.transform(
                required_columns,
                lambda name: F.array_position(header, name).cast("int") - 1,
            ),
        )
        .withColumn("records", F.transform(body, _parse_line))
        .withColumns(
            {"record_count": F.size(records), "reason": reason, "last_day": last_day}
        )
    )


EQUITY_DOWNLOADS = Feed(
    name="equity_downloads",
    columns={
        "download_id": "bigint",
        "symbol": "string",
        "grain": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    id_column="download_id",
    subject_column="symbol",
    parser=_parse_downloads,
    contents={"records": f"array<{_LINE_SCHEMA}>", "last_day": "date"},
)


def decode_downloads(parsed_downloads: DataFrame) -> DataFrame:
    """Explode valid downloads into one row per data line, with one schema for both grains."""
    lines_df = parsed_downloads.select(
        "download_id",
        "symbol",
        "grain",
        "fetched_at",
        F.posexplode("records").alias("place", "line"),
    ).withColumn("open_time_local", instant_to_local("line.instant"))
    return lines_df.select(
        "download_id",
        (F.col("place") + 1).cast("long").alias("line_no"),
        "symbol",
        "grain",
        "fetched_at",
        F.coalesce("line.day", to_local_date("open_time_local")).alias("date_local"),
        "open_time_local",
        *[f"line.{name}" for name in OHLCV],
        F.col("line.instant").alias("open_time_utc"),
    )


def scan_equity_daily(
    parsed_downloads: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return the daily bars on or after ``start`` from each symbol's latest usable download."""
    return _decode_snapshots(parsed_downloads, DAILY, F.lit(start))


def scan_equity_hourly(
    parsed_downloads: DataFrame,
    run_time: datetime,
    lookback_days: int = HOURLY_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the hourly bars in the lookback window from each symbol's latest usable download."""
    return _decode_snapshots(
        parsed_downloads,
        HOURLY,
        lookback_start(instant_literal(run_time), lookback_days),
    )


def choose_snapshots(metadata_df: DataFrame, run_time: datetime) -> DataFrame:
    """Select the downloads the daily and hourly scans use by default, from metadata alone."""
    hourly_start = lookback_start(instant_literal(run_time), HOURLY_LOOKBACK_DAYS)
    start_date = F.when(F.col("grain") == DAILY, HISTORY_START).otherwise(hourly_start)
    return _latest_usable_downloads(metadata_df, start_date)


def _latest_usable_downloads(downloads: DataFrame, start_date: Column) -> DataFrame:
    """Return the latest usable download for each symbol and grain.

    A usable download is valid and has data on or after ``start_date``, so empty ones are excluded.
    """
    usable_df = downloads.filter(F.col("last_day") >= start_date)
    return deduplicate_by_max(
        usable_df, ["symbol", "grain"], ["fetched_at", "download_id"]
    )


def _decode_snapshots(
    parsed_downloads: DataFrame, grain: str, start_date: Column
) -> DataFrame:
    latest_df = _latest_usable_downloads(
        parsed_downloads.filter(F.col("grain") == grain), start_date
    )
    return decode_downloads(latest_df).filter(F.col("date_local") >= start_date)


def _parse_line(cells: Column) -> Column:
    time, *prices, volume = [
        F.trim(F.get(cells, F.get("places", index))) for index in range(1 + len(OHLCV))
    ]
    return F.struct(
        F.when(F.col("grain") == DAILY, parse_iso_date(time)).alias("day"),
        F.when(F.col("grain") == HOURLY, parse_iso_instant(time)).alias("instant"),
        *[
            F.when(text != "", number_or_nan(text)).alias(name)
            for name, text in zip(PRICE_COLUMNS, prices, strict=True)
        ],
        whole_number(volume).alias("volume"),
    )


def _is_missing_time(line: Column) -> Column:
    return line.day.isNull() & line.instant.isNull()


def _has_bad_price(line: Column) -> Column:
    return any_not_finite(*[line[name] for name in PRICE_COLUMNS])
