"""Read equity bars exported by a download client as CSV or Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import instant_to_local, to_local_date, utc_ntz_to_instant
from barloom.functions.parsing import parse_iso_date, parse_iso_instant, whole_number
from barloom.operators.bars import PRICE_COLUMNS
from barloom.operators.conform import cast_measures, normalize_headers
from barloom.sources.tables import double_columns


def read_equity_export(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read one symbol's typed bars: hourly if the file has a ``datetime`` column, else daily.

    Headers may be in any case and order, or have two levels. Manually specified files are not
    quarantined: an unparseable value fails the job.
    """
    is_parquet = path.rstrip("/").endswith(".parquet")
    raw_df = (
        spark.read.parquet(path) if is_parquet else spark.read.csv(path, header=True)
    )
    normalized_df = normalize_headers(raw_df)
    dtypes = dict(normalized_df.dtypes)
    if "datetime" in dtypes:
        instant = _required(
            _parse_instant(F.col("datetime"), dtypes["datetime"]), "datetime"
        )
        time_columns = [
            instant_to_local(instant).alias("open_time_local"),
            instant.alias("open_time_utc"),
        ]
    else:
        time_columns = [
            _required(_parse_date(F.col("date"), dtypes.get("date")), "date").alias(
                "date_local"
            )
        ]
    volume = _required(whole_number(F.col("volume").cast("string")), "volume")
    return cast_measures(normalized_df, double_columns(PRICE_COLUMNS)).select(
        F.lit(symbol).alias("symbol"),
        *time_columns,
        *PRICE_COLUMNS,
        volume.alias("volume"),
    )


def _parse_instant(value: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        return value
    return (
        utc_ntz_to_instant(value)
        if data_type == "timestamp_ntz"
        else parse_iso_instant(value)
    )


def _parse_date(value: Column, data_type: str | None) -> Column:
    if data_type == "string":
        return parse_iso_date(value)
    return to_local_date(instant_to_local(value) if data_type == "timestamp" else value)


def _required(value: Column, name: str) -> Column:
    return F.coalesce(value, F.raise_error(f"a {name} is missing or unreadable"))
