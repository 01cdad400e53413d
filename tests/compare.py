"""Order-insensitive comparison of Spark results with DuckDB's or with each other."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.crosscheck import build_statement

TABLES = (
    "asset_hourly",
    "equity_daily",
    "equity_hourly",
    "symbol_pairs",
    "coin_schedules",
    "candle_pages",
    "equity_downloads",
    "chart_pages",
)


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir, name: str) -> pa.Table:
    """Run the named cross-check query in DuckDB and return its result."""
    return run_sql(data_dir, build_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance to allow for floating-point summation error.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _normalize_and_sort(actual),
        _normalize_and_sort(expected),
        rtol=1e-9,
        atol=1e-11,
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_timestamp(dtype):
            return "timestamp" if dtype.tz else "timestamp_ntz"
        return str(dtype).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_and_sort(table: pa.Table) -> pd.DataFrame:
    """Sort rows and cast non-float columns to strings, so the tolerance applies only to floats."""
    columns, exact_keys, float_keys = {}, {}, {}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_floating(values.type):
            columns[name] = values
            columns[f"{name} is null"] = values.is_null()
            float_keys[name] = values.cast(pa.float32(), safe=False)
        else:
            exact_values = (
                values.cast(pa.int64())
                if pa.types.is_timestamp(values.type)
                else values
            )
            columns[name] = exact_keys[name] = exact_values.cast(pa.string())
    sorted_index = (
        pa.table(exact_keys | float_keys)
        .to_pandas()
        .sort_values([*exact_keys, *float_keys])
        .index
    )
    return pa.table(columns).to_pandas().loc[sorted_index].reset_index(drop=True)
