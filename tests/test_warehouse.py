"""Tests for warehouse tables and scratch space on shared storage."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barloom.concurrency import run_concurrently
from barloom.operators.versions import BAR_KEY
from barloom.sources.tables import ASSET_HOURLY
from barloom.sources.warehouse import TableError, Warehouse, publish_view
from barloom.storage import (
    StoragePath,
    discard,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tests.builders import HOUR, bar, make_dataframe, instant, records


@pytest.fixture
def two_years(spark, warehouse):
    rows = [
        bar("2023-06-01", close=1.0),
        bar("2024-06-01", close=2.0),
        bar("2024-06-02", close=3.0),
    ]
    return warehouse.replace(ASSET_HOURLY, make_dataframe(spark, ASSET_HOURLY, rows))


def read_close_prices(warehouse):
    return [close for (close,) in records(warehouse.read(ASSET_HOURLY), "close")]


def test_missing_table_raises_unless_using_read_or_empty(warehouse):
    with pytest.raises(TableError, match="raw.asset_hourly does not exist"):
        warehouse.read(ASSET_HOURLY)
    assert dict(warehouse.read_or_empty(ASSET_HOURLY).dtypes) == ASSET_HOURLY.columns


def test_append_creates_namespace_and_keeps_duplicates(spark, warehouse):
    for _ in range(2):
        warehouse.append(
            ASSET_HOURLY, make_dataframe(spark, ASSET_HOURLY, [bar("2024-06-01")])
        )
    assert read_close_prices(warehouse) == [11.0, 11.0]


def test_replace_supports_reading_from_target_table(warehouse, two_years):
    old_location = warehouse.location(ASSET_HOURLY)
    warehouse.replace(ASSET_HOURLY, two_years.filter(F.col("close") > 1))
    assert read_close_prices(warehouse) == [2.0, 3.0]
    assert two_years.count() == 3
    assert warehouse.superseded(ASSET_HOURLY) == [old_location]


@pytest.mark.parametrize("write", ["replace", "append", "overwrite_partitions"])
def test_failed_write_leaves_table_unchanged(warehouse, two_years, write):
    failing_expr = F.when(F.col("close") > 2, F.raise_error("stopped")).otherwise(0.0)
    with pytest.raises(Exception, match="stopped"):
        getattr(warehouse, write)(
            ASSET_HOURLY, two_years.withColumn("close", failing_expr)
        )
    assert read_close_prices(warehouse) == [1.0, 2.0, 3.0]
    warehouse.replace(ASSET_HOURLY, two_years.limit(0))
    assert read_close_prices(warehouse) == []


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_append_interrupted_between_file_moves_is_fully_visible(
    monkeypatch, spark, warehouse, two_years, moves
):
    original_move = StoragePath.move_to
    remaining_moves = [True] * moves

    def move_or_fail(source, target):
        remaining_moves.pop()
        original_move(source, target)

    rows = [bar("2024-06-03", close=4.0), bar("2025-06-01", close=5.0)]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(StoragePath, "move_to", move_or_fail)
        warehouse.append(ASSET_HOURLY, make_dataframe(spark, ASSET_HOURLY, rows))
    assert read_close_prices(warehouse) == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert warehouse.superseded(ASSET_HOURLY) == []

    warehouse.append(ASSET_HOURLY, warehouse.read(ASSET_HOURLY).filter("close = 5"))
    assert read_close_prices(warehouse) == [1.0, 2.0, 3.0, 4.0, 5.0, 5.0]
    assert len(warehouse.superseded(ASSET_HOURLY)) == 1


def test_overwrite_interrupted_after_partition_delete_loses_no_data(
    monkeypatch, warehouse, two_years
):
    original_write = DataFrameWriter.parquet
    location = warehouse.location(ASSET_HOURLY)

    def delete_partition_and_fail(writer, path):
        if path == location:
            shutil.rmtree(Path(location, "year=2024/month=6"))
            raise OSError("stopped")
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", delete_partition_and_fail)
        warehouse.overwrite_partitions(ASSET_HOURLY, two_years.filter("close = 3"))
    assert read_close_prices(warehouse) == [1.0, 3.0]
    warehouse.recover(ASSET_HOURLY)
    assert records(warehouse.spark.read.parquet(location), "close") == [(1.0,), (3.0,)]


def test_failed_first_write_does_not_create_table(spark, warehouse):
    df = make_dataframe(spark, ASSET_HOURLY, [bar("2024-06-01")]).repartition(2)
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            ASSET_HOURLY, df.withColumn("close", F.raise_error("stopped"))
        )
    assert not warehouse.exists(ASSET_HOURLY)


def test_upsert_rewrites_only_partitions_with_updates(spark, warehouse, two_years):
    changes = [
        bar("2024-06-01", close=5.0, outcome="updated"),
        bar("2023-06-09", close=6.0, outcome="inserted"),
    ]
    schema = {**ASSET_HOURLY.columns, "outcome": "string"}
    warehouse.upsert(ASSET_HOURLY, make_dataframe(spark, schema, changes), BAR_KEY)
    assert read_close_prices(warehouse) == [1.0, 3.0, 5.0, 6.0]
    unchanged_files = set(two_years.inputFiles()) & set(
        warehouse.read(ASSET_HOURLY).inputFiles()
    )
    assert {Path(file).parts[-3:-1] for file in unchanged_files} == {
        ("year=2023", "month=6")
    }


def test_files_are_sorted_by_symbol_and_time(spark, warehouse):
    rows = [
        bar(instant("2024-06-01") - i * HOUR, symbol)
        for i in range(50)
        for symbol in "BCA"
    ]
    warehouse.replace(
        ASSET_HOURLY, make_dataframe(spark, ASSET_HOURLY, rows).repartition(5)
    )
    files = list(Path(warehouse.location(ASSET_HOURLY)).rglob("*.parquet"))
    assert files
    for file in files:
        keys = [
            tuple(row.values())
            for row in pq.read_table(file, columns=BAR_KEY).to_pylist()
        ]
        assert keys == sorted(keys)


@pytest.mark.parametrize("write", ["append", "overwrite_partitions"])
def test_skewed_single_month_batch_is_split_evenly_without_aqe(spark, tmp_path, write):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path), prefix=None)
    warehouse.replace(ASSET_HOURLY, ASSET_HOURLY.empty(session))
    hours = [instant("2024-06-01") + i * HOUR for i in range(200)]
    rows = [
        bar(hour, symbol) for i, hour in enumerate(hours) for symbol in ("HOT", f"S{i}")
    ]
    getattr(warehouse, write)(ASSET_HOURLY, make_dataframe(session, ASSET_HOURLY, rows))
    files = Path(warehouse.location(ASSET_HOURLY)).rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == len(rows) and max(row_counts) < len(rows) / 4


def test_unmanaged_files_are_not_treated_as_missing_table(warehouse, tmp_path):
    table_dir = tmp_path / "warehouse" / "raw" / "asset_hourly"
    table_dir.mkdir(parents=True)
    (table_dir / "part-0.parquet").touch()
    with pytest.raises(TableError, match="not an edition"):
        warehouse.read_or_empty(ASSET_HOURLY)


def test_tables_and_views_can_be_queried_by_name(spark, tmp_path, two_years):
    trial_warehouse = Warehouse(spark, str(tmp_path / "trial"), prefix="trial_")
    trial_warehouse.replace(ASSET_HOURLY, two_years.limit(0))
    assert spark.table("trial_raw.asset_hourly").dtypes == two_years.dtypes
    trial_warehouse.append(ASSET_HOURLY, two_years)
    publish_view(two_years.filter(F.col("close") > 1), "dear_bars")
    assert (
        spark.sql("SELECT * FROM trial_raw.asset_hourly EXCEPT TABLE dear_bars").count()
        == 1
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_is_freed_when_discarded_or_out_of_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3), "kept")
    paths_before = set(checkpoint_dir.iterdir())
    discard(materialize(retained_df, "discarded"))
    with scratch_scope():
        run_concurrently(
            spark, {"in a thread": lambda: materialize(retained_df, "scoped")}
        )
    assert set(checkpoint_dir.iterdir()) == paths_before and retained_df.count() == 3


def test_scratch_space_requires_checkpoint_dir_or_shared_warehouse(
    monkeypatch, spark, tmp_path
):
    settings = {"spark.sql.warehouse.dir": str(tmp_path)}
    monkeypatch.setattr(type(spark.conf), "get", lambda _, *args: settings.get(*args))
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(str(scratch_folder(spark, "anything"))).is_relative_to(tmp_path)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "anything")
