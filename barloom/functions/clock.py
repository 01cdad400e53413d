"""Conversions between instants, epoch values and the market's local time.

Casting between ``timestamp`` and ``timestamp_ntz`` depends on the session time zone. These
functions do not, so results are the same in every session.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnOrName, as_column
from barloom.settings import (
    HOURLY_LOOKBACK_DAYS,
    MARKET_ZONE,
    SESSION_END_HOUR,
    SESSION_START_HOUR,
)

HOUR_MS = 3_600_000


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def instant_literal(value: datetime | date, zone: str = MARKET_ZONE) -> Column:
    """Build a timestamp literal. Dates (at midnight) and naive datetimes are read in ``zone``."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(zone))
    micros = (value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_ntz_to_instant(utc_ntz: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` that represents UTC to an instant.

    ``timestamp_diff`` would cast through the session time zone and shift times in its DST gap.
    """
    return F.timestamp_seconds((as_column(utc_ntz) - _epoch()).cast("decimal(18, 6)"))


def instant_to_local(instant: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Convert an instant to local time in ``zone``.

    ``convert_timezone`` would look up its time zones for every row, at seven times the cost.
    """
    local_micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.timestamp_add("MICROSECOND", local_micros, _epoch())


def epoch_ms_to_local(epoch_ms: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Convert epoch milliseconds to local time in ``zone``."""
    return instant_to_local(F.timestamp_millis(epoch_ms), zone)


def epoch_ms_to_local_date(epoch_ms: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Convert epoch milliseconds to a date in ``zone``. In New York, 00:00 UTC is the prior day."""
    return to_local_date(epoch_ms_to_local(epoch_ms, zone))


def local_to_epoch_ms(local_time: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Convert a local time to epoch milliseconds, rounded down.

    An ambiguous time in the DST overlap resolves to the earlier instant, and a nonexistent time
    in the DST gap is treated as standard time.
    """
    utc_ntz = F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time)
    return F.unix_millis(utc_ntz_to_instant(utc_ntz))


def to_local_date(local_time: ColumnOrName) -> Column:
    """Return the date of a local time, without time zone conversion."""
    return as_column(local_time).cast("date")


def calendar_parts(local_time: ColumnOrName) -> list[Column]:
    """Extract ``year``, ``month`` and ``hour`` columns from a local time."""
    extractors = {"year": F.year, "month": F.month, "hour": F.hour}
    return [
        extract(local_time).cast("long").alias(name)
        for name, extract in extractors.items()
    ]


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def enclosing_periods(day: ColumnOrName, grains: tuple[str, ...]) -> Column:
    """Generate one ``(grain, period_start)`` row per grain: day, week, month, quarter or year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (as_column(day) if grain == "day" else F.trunc(day, grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def lookback_start(instant: ColumnOrName, days: int = HOURLY_LOOKBACK_DAYS) -> Column:
    """Return the first local date of the lookback window ending at an instant."""
    return F.date_sub(to_local_date(instant_to_local(instant)), days)


def in_session(
    local_time: ColumnOrName,
    start_hour: int = SESSION_START_HOUR,
    end_hour: int = SESSION_END_HOUR,
) -> Column:
    """Check whether the hour of a local time is in ``[start_hour, end_hour)``."""
    hour = F.hour(local_time)
    return (hour >= start_hour) & (hour < end_hour)


def opens_on_or_after(day: date | None) -> Column:
    """Check whether a bar opens on or after a local date; always false if ``day`` is None.

    Compares the UTC instant, because Spark has no Parquet predicate pushdown for ``timestamp_ntz``.
    """
    return F.col("open_time_utc") >= instant_literal(day) if day else F.lit(False)


def epoch_hour(instant: ColumnOrName) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(instant) / 3600)


def epoch_week(instant: ColumnOrName) -> Column:
    """Return the number of seven-day periods since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(instant) / (7 * 24 * 3600))


def hour_start(hour_index: ColumnOrName) -> Column:
    """Convert hours since the Unix epoch to the instant at which that hour starts."""
    return F.timestamp_seconds(as_column(hour_index) * 3600)


def weekdays_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the weekdays (Monday to Friday) strictly between two dates; 0 if there are none."""

    def count_weekdays_to(day: Column) -> Column:
        whole_weeks = F.floor(F.unix_date(week_start(day)) / 7)
        return whole_weeks * 5 + F.least(F.weekday(day) + 1, F.lit(5))

    count = count_weekdays_to(F.date_sub(end_date, 1)) - count_weekdays_to(
        as_column(start_date)
    )
    return F.greatest(count, F.lit(0))
