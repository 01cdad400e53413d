"""Test data builders. All symbols, prices and payloads are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from barloom.quality.landing import FEEDS
from barloom.sources.tables import BAR_TABLES, COIN_SCHEDULES, SYMBOL_PAIRS, ddl

NEW_YORK = ZoneInfo("America/New_York")
RUN_TIME = datetime(2025, 7, 30, 18)
HOUR = timedelta(hours=1)
BAR_LENGTH = HOUR - timedelta(milliseconds=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def instant(time: str | datetime) -> datetime:
    """Convert an ISO string or datetime to UTC, treating naive values as New York time."""
    dt = datetime.fromisoformat(time) if isinstance(time, str) else time
    return (dt if dt.tzinfo else dt.replace(tzinfo=NEW_YORK)).astimezone(UTC)


def to_local_time(dt: datetime) -> datetime:
    return dt.astimezone(NEW_YORK).replace(tzinfo=None, fold=0)


def epoch_ms(time: str | datetime) -> int:
    return round(instant(time).timestamp() * 1000)


def bar(
    time, symbol="AAA", loaded="2025-07-23 18:00", length=BAR_LENGTH, **measures
) -> dict:
    open_time = instant(time)
    return {
        "symbol": symbol,
        "coin": symbol.lower(),
        "open_time_local": to_local_time(open_time),
        "close_time_local": to_local_time(open_time + length),
        "open_time_utc": open_time,
        "close_time_utc": open_time + length,
        "load_datetime_local": datetime.fromisoformat(str(loaded)),
        **dict(
            open=10.0, high=12.0, low=9.0, close=11.0, volume=1.0, quote_volume=10.0
        ),
        **dict(trades=1, taker_buy_base=0.5, taker_buy_quote=5.0),
        **measures,
    }


def equity_daily_bar(day, symbol="EQ", **measures) -> dict:
    return _equity_bar(symbol) | {"date_local": date.fromisoformat(str(day))} | measures


def equity_hour(time, symbol="EQ", **measures) -> dict:
    timestamps = {
        "open_time_utc": instant(time),
        "open_time_local": to_local_time(instant(time)),
    }
    return _equity_bar(symbol) | timestamps | measures


def _equity_bar(symbol: str) -> dict:
    metadata = {"symbol": symbol, "load_datetime_local": datetime(2025, 7, 23, 18)}
    return metadata | dict(open=50.0, high=52.0, low=49.0, close=51.0, volume=100)


def pair(asset="AAA", equity="EQ") -> dict:
    return {"asset_symbol": asset, "equity_symbol": equity}


def candle(time, close=11.0) -> list:
    open_ms = epoch_ms(time)
    close_ms = open_ms + 3_599_999
    return [
        open_ms,
        "10.0",
        "12.0",
        "9.0",
        close,
        "1.0",
        close_ms,
        "10.0",
        1,
        "0.5",
        "5.0",
        "0",
    ]


def page(page_id, payload, symbol="AAA", fetched="2025-07-30 17:30") -> dict:
    return {
        "page_id": page_id,
        "symbol": symbol,
        "coin": symbol.lower(),
        "fetched_at": instant(fetched),
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
    }


def download(
    download_id, payload, symbol="EQ", grain="1d", fetched="2025-07-30 17:30"
) -> dict:
    return {
        "download_id": download_id,
        "symbol": symbol,
        "grain": grain,
        "fetched_at": instant(fetched),
        "payload": payload,
    }


def equity_csv(*times, close=51.0) -> str:
    """Build a CSV payload with one row per value: daily for dates, hourly for timestamps."""
    time_header = "Datetime" if times and len(str(times[0])) > 10 else "Date"
    lines = [f"{time},50,52,49,{close},100" for time in times]
    return "\n".join([f"{time_header},Open,High,Low,Close,Volume", *lines])


def chart(chart_id, payload, coin="aaa", fetched="2025-07-30 17:30") -> dict:
    return {
        "chart_id": chart_id,
        "coin": coin,
        "fetched_at": instant(fetched),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_dataframe(spark, source, rows):
    """Create a DataFrame with the schema of ``source``: a table, feed or column-to-type mapping."""
    columns = getattr(source, "columns", source)
    return spark.createDataFrame(_to_arrow(columns, rows), ddl(columns))


def write_dataset(output_dir: Path, **rows_by_name) -> str:
    """Write a dataset directory of Parquet files. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for source in (*BAR_TABLES, SYMBOL_PAIRS, COIN_SCHEDULES, *FEEDS):
        table = _to_arrow(source.columns, rows_by_name.get(source.name, []))
        pq.write_table(table, output_dir / f"{source.name}.parquet")
    return str(output_dir)


def records(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns or ["*"]).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow(columns, rows) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)
