"""End-to-end CLI tests, from setting up an empty warehouse to querying it."""

from pathlib import Path

import pytest

from barloom.catalog import PACKAGES, get_all_queries, get_package_queries
from barloom.cli import main
from barloom.models.pairs import PAIR_SESSION
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.downloads import EQUITY_DOWNLOADS
from barloom.sources.tables import EQUITY_DAILY
from tests.builders import (
    RUN_TIME,
    candle,
    download,
    equity_csv,
    equity_daily_bar,
    page,
    records,
)


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        common_args = ["--warehouse", warehouse.root, "--run-time", RUN_TIME]
        main([str(arg) for arg in (*args, *common_args)])

    return run_command


def test_list_describes_every_query_once(capsys):
    main(["list"])
    listed_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_names == [
        name for package in PACKAGES for name in get_package_queries(package)
    ]


def test_readme_lists_every_query():
    queries_section = (
        (Path(__file__).parents[1] / "README.md").read_text().split("## Queries")[1]
    )
    assert [
        name for name in get_all_queries() if f"`{name}`" not in queries_section
    ] == []


def test_import_refresh_and_query_on_new_warehouse(
    spark, run, land, warehouse, tmp_path
):
    (tmp_path / "pairs.csv").write_text("equity_symbol,asset_symbol\nEQ,AAA\n")
    land(
        CANDLE_PAGES,
        page(1, [candle("2025-07-29 09:00"), candle("2025-07-29 12:00", 12)]),
    )
    land(EQUITY_DOWNLOADS, download(1, equity_csv("2025-07-29")))
    run("import-table", "symbol_pairs", tmp_path / "pairs.csv")
    run("refresh")
    assert records(
        warehouse.read(PAIR_SESSION), "asset_return_pct", "equity_return_pct"
    ) == [(20, 2)]

    output_path = str(tmp_path / "gaps")
    main(
        ["query", "hourly_gaps", "--data", str(warehouse.root), "--output", output_path]
    )
    assert records(spark.read.parquet(output_path), "symbol", "missing_hours") == [
        ("AAA", 2)
    ]


def test_import_equity_overwrites_only_given_symbol(
    run, store, warehouse, tmp_path, capsys
):
    store(
        EQUITY_DAILY,
        equity_daily_bar("2024-01-02"),
        equity_daily_bar("2024-01-02", "OTHER"),
    )
    previous_location = warehouse.location(EQUITY_DAILY)
    (tmp_path / "saved.csv").write_text(equity_csv("2024-01-03", close=7))
    run("import-equity", "EQ", tmp_path / "saved.csv")
    assert records(warehouse.read(EQUITY_DAILY), "symbol", "close") == [
        ("EQ", 7),
        ("OTHER", 51),
    ]
    run("superseded")
    assert capsys.readouterr().out.split() == [previous_location]
