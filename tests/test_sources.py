"""Tests for parsing vendor formats. All payloads, including malformed ones, are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.quality.queries import landing_audit
from barloom.sources import candles, charts, downloads
from barloom.sources.candles import CANDLE_PAGES
from barloom.sources.charts import CHART_PAGES
from barloom.sources.downloads import EQUITY_DOWNLOADS
from barloom.sources.exports import read_equity_export
from barloom.sources.quarantine import quarantine_table, parse_and_quarantine
from tests.builders import (
    RUN_TIME,
    candle,
    chart,
    download,
    equity_csv,
    make_dataframe,
    instant,
    page,
    records,
)
from tests.compare import assert_same_rows, run_reference_query

VALID_CANDLE = candle("2024-01-01 00:00")
VALID_CHART = {
    "prices": [[1704067200000, 100.0], [1704153600000, 110]],
    "market_caps": [[1704153600000, 2200.0], [1704067200000, 2000.0]],
    "total_volumes": [[1704153600000, None]],
}


def parse(spark, feed, responses):
    return feed.parse(make_dataframe(spark, feed, responses))


def assert_all_rejected(parsed_df):
    for payload, reason, count in records(
        parsed_df, "payload", "reason", "record_count"
    ):
        assert reason and count is None, payload


def make_corrupt_page(index, value) -> list:
    return [VALID_CANDLE, [*VALID_CANDLE[:index], value, *VALID_CANDLE[index + 1 :]]]


def test_decodes_candle_with_typed_columns_and_new_york_times(zoned_spark):
    parsed_df = parse(zoned_spark, CANDLE_PAGES, [page(7, [VALID_CANDLE])])
    assert candles.decode_candles(parsed_df).toArrow().to_pylist() == [
        {
            **dict(page_id=7, candle_index=0, symbol="AAA", coin="aaa"),
            **dict(
                open=10.0, high=12.0, low=9.0, close=11.0, volume=1.0, quote_volume=10.0
            ),
            **dict(trades=1, taker_buy_base=0.5, taker_buy_quote=5.0),
            "fetched_at": instant("2025-07-30 17:30"),
            "open_time_local": datetime(2024, 1, 1),
            "close_time_local": datetime(2024, 1, 1, 0, 59, 59, 999000),
            "open_time_utc": instant("2024-01-01 05:00Z"),
            "close_time_utc": instant("2024-01-01 05:59:59.999Z"),
        }
    ]


def test_accepts_empty_pages_quoted_numbers_and_nulls(spark):
    payloads = [
        " [ ] \n",
        json.dumps([[str(value) for value in VALID_CANDLE]], indent=2),
        make_corrupt_page(4, None),
        make_corrupt_page(8, 3.0),
        make_corrupt_page(11, {"any": ["thing"]}),
    ]
    parsed_df = parse(
        spark, CANDLE_PAGES, [page(i, payload) for i, payload in enumerate(payloads)]
    )
    assert records(parsed_df, "page_id", "record_count") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_rejects_entire_page_on_any_parse_error(spark):
    text = json.dumps([VALID_CANDLE])
    payloads = [
        *[
            None,
            "",
            "null",
            "<html></html>",
            '{"code": -1}',
            "[null]",
            "[1]",
            '[""]',
            '"[]"',
        ],
        *[text[:-1], text + "]", text + text, f"{text},{text}", text + " x"],
        text.replace('"', "'"),
        [VALID_CANDLE, VALID_CANDLE[:-1]],
        [VALID_CANDLE, [*VALID_CANDLE, 0]],
        *[
            make_corrupt_page(1, value)
            for value in ("n/a", "", "NaN", float("inf"), "1e999", True, [1])
        ],
        *[
            make_corrupt_page(index, value)
            for index in (0, 6, 8)
            for value in (None, 1.5, "x", 10**30)
        ],
        make_corrupt_page(0, 9 * 10**18),
    ]
    parsed_df = parse(
        spark, CANDLE_PAGES, [page(i, payload) for i, payload in enumerate(payloads)]
    )
    assert_all_rejected(parsed_df)
    assert candles.decode_candles(parsed_df).isEmpty()


def test_accepts_mixed_case_reordered_and_multilevel_download_headers(zoned_spark):
    names = ("Datetime", "Close", "High", "Low", "Open", "Volume")
    multilevel_header = ",".join(f"\"('{name}', 'EQ')\"" for name in names)
    responses = [
        download(
            1,
            f"{multilevel_header}\r\n\r\n2024-01-03T02:30:00Z,4,2,3,1,5.0\r\n",
            grain="1h",
        ),
        download(
            2,
            'VOLUME,Adj Close,LOW,DATE,HIGH,OPEN,CLOSE\n"5",x,3,2024-01-02 00:00:00,2,1,',
        ),
    ]
    decoded_df = downloads.decode_downloads(
        parse(zoned_spark, EQUITY_DOWNLOADS, responses)
    )
    columns = ("line_no", "date_local", "open_time_local", "open", "close", "volume")
    assert records(decoded_df, *columns) == [
        (1, date(2024, 1, 2), None, 1.0, None, 5),
        (1, date(2024, 1, 2), datetime(2024, 1, 2, 21, 30), 1.0, 4.0, 5),
    ]


def test_rejects_entire_download_on_any_parse_error(spark):
    valid_csv = equity_csv("2024-01-02")
    bad_fields = [
        "1,2,3",
        "1,2,3,4,5,6",
        "n/a,2,3,4,5",
        "1,2,3,inf,5",
        "1,2,3,4,",
        "1,2,3,4,5.5",
    ]
    bad_lines = [f"2024-01-03,{fields}" for fields in bad_fields]
    bad_lines += ["2024-02-30,1,2,3,4,5", ",1,2,3,4,5"]
    payloads = [
        None,
        "",
        "<html>\n</html>",
        valid_csv.replace("Low", "Lo"),
        "Date,Open",
    ]
    payloads += [f"{valid_csv}\n{line}" for line in bad_lines]
    responses = [download(i, payload) for i, payload in enumerate(payloads)]
    responses += [
        download(98, valid_csv, grain="1wk"),
        download(99, valid_csv, grain="1h"),
    ]
    parsed_df = parse(spark, EQUITY_DOWNLOADS, responses)
    assert_all_rejected(parsed_df)
    assert downloads.decode_downloads(parsed_df).isEmpty()


def test_snapshot_uses_latest_download_with_rows_in_window(spark):
    responses = [
        download(
            1, equity_csv("2023-08-01 03:59:59", "2023-08-01 04:00:00"), grain="1h"
        ),
        download(
            2, equity_csv("2025-07-01 14:00:00"), grain="1h", fetched="2025-07-29"
        ),
        download(3, equity_csv("2023-08-01 03:59:59"), grain="1h"),
        download(4, None, grain="1h"),
    ]
    snapshot_df = downloads.scan_equity_hourly(
        parse(spark, EQUITY_DOWNLOADS, responses), RUN_TIME
    )
    assert records(snapshot_df, "download_id", "open_time_local") == [
        (1, datetime(2023, 8, 1))
    ]


def test_merges_chart_series_by_timestamp_not_position(zoned_spark):
    empty_chart = {name: [] for name in VALID_CHART}
    responses = [
        chart(1, {"note": [1], **VALID_CHART}),
        chart(2, empty_chart),
        chart(3, "{}"),
    ]
    points_df = charts.decode_market_chart(parse(zoned_spark, CHART_PAGES, responses))
    assert points_df.count() == 5
    merged_df = charts.merge_series(points_df).drop("point_time")
    assert records(merged_df) == [("aaa", date(2024, 1, 1), 110.0, 2200.0, None)]


def test_rejects_entire_chart_on_any_parse_error(spark):
    text = json.dumps(VALID_CHART)
    bad_points = [
        [1],
        [1, 2, 3],
        [None, 1],
        [1.5, 1],
        [1, "2"],
        ["1", 2],
        [1e300, 1],
        None,
        1,
        {},
    ]
    payloads = [
        None,
        "",
        "[]",
        f"[{text}]",
        text[:-1],
        text + "}",
        text.replace("110", "1e999"),
    ]
    payloads += [{**VALID_CHART, "market_caps": value} for value in (None, 1, "[]", {})]
    payloads += [
        {**VALID_CHART, name: [[1, 1], point, [2, 2]]}
        for name in VALID_CHART
        for point in bad_points
    ]
    assert_all_rejected(
        parse(spark, CHART_PAGES, [chart(i, p) for i, p in enumerate(payloads)])
    )


def test_parsers_reject_pathological_payloads_without_raising(spark):
    size = 200_000
    payloads = [
        "[" * size,
        '{"a":' * size,
        '"' * size,
        ',"' * size,
        '""x' * size,
        "\0" * size,
    ]
    for number in ("9" * size, "1e999999999", "1e-999999999", "1e-99999999999"):
        payloads += [
            json.dumps(make_corrupt_page(8, number)),
            f"{equity_csv()}\n2024-01-02,1,2,3,4,{number}",
        ]
    for feed, make_response in (
        (CANDLE_PAGES, page),
        (EQUITY_DOWNLOADS, download),
        (CHART_PAGES, chart),
    ):
        assert_all_rejected(
            parse(spark, feed, [make_response(i, p) for i, p in enumerate(payloads)])
        )


def test_rejects_response_with_null_symbol(spark):
    assert_all_rejected(
        parse(spark, CANDLE_PAGES, [page(1, [VALID_CANDLE]) | {"symbol": None}])
    )


def test_responses_round_trip_through_landing_directory(spark, landing):
    edge_case_page = page(
        1, 'a\r\n"b"\\ é \u2028', fetched="2025-07-30 17:30:00.000001"
    )
    responses = [edge_case_page, page(2, None), page(3, "")]
    pages_df = make_dataframe(spark, CANDLE_PAGES, responses)
    landing.deliver(CANDLE_PAGES, pages_df)
    assert_same_rows(landing.read(CANDLE_PAGES), pages_df)


def test_malformed_envelope_fails_job(landing, warehouse, tmp_path):
    landing_dir = tmp_path / "warehouse" / "landing" / "candle_pages"
    landing_dir.mkdir(parents=True)
    (landing_dir / "cut-off.jsonl").write_text('{"page_id": 1, "symb')
    with pytest.raises(Exception, match="cut-off.jsonl"):
        parse_and_quarantine(landing.read(CANDLE_PAGES), CANDLE_PAGES, warehouse)


def test_bad_response_is_quarantined_once_with_its_payload(spark, warehouse, caplog):
    pages_df = make_dataframe(
        spark, CANDLE_PAGES, [page(1, [VALID_CANDLE]), page(2, "<html>")]
    )
    for _ in range(2):
        parse_and_quarantine(pages_df, CANDLE_PAGES, warehouse)
    quarantine_df = warehouse.read(quarantine_table(CANDLE_PAGES))
    assert records(quarantine_df, "page_id", "payload", "reason") == [
        (2, "<html>", "not one JSON array of arrays")
    ]
    assert "1 bad responses" in caplog.text


def test_audit_assigns_status_to_every_response(spark, data_dir):
    audit_df = landing_audit(spark, data_dir)
    assert_same_rows(
        audit_df.drop("reason"), run_reference_query(data_dir, "landing_verdicts")
    )
    assert all(
        (status == "bad") == bool(reason)
        for status, reason in records(audit_df, "status", "reason")
    )


@pytest.mark.parametrize(
    "time_type", [pa.timestamp("us"), pa.timestamp("us", "UTC"), pa.string()]
)
def test_reads_parquet_export_with_naive_utc_or_string_timestamps(
    zoned_spark, tmp_path, time_type
):
    columns = {
        f"('{name}', 'EQ.B')": [2.0]
        for name in ("Close", "High", "Low", "Open", "Volume")
    }
    columns["Datetime"] = pa.array([datetime(2024, 1, 2, 14, 30)]).cast(time_type)
    pq.write_table(pa.table(columns), tmp_path / "saved.parquet")
    bars_df = read_equity_export(zoned_spark, str(tmp_path / "saved.parquet"), "EQ")
    assert records(bars_df, "open_time_local", "volume") == [
        (datetime(2024, 1, 2, 9, 30), 2)
    ]


def test_csv_export_raises_on_unparseable_value(spark, tmp_path):
    path = tmp_path / "saved.csv"
    path.write_text(equity_csv("2024-01-02"))
    assert records(read_equity_export(spark, str(path), "EQ")) == [
        ("EQ", date(2024, 1, 2), 50.0, 52.0, 49.0, 51.0, 100)
    ]
    path.write_text(equity_csv("2024-01-02", close="n/a"))
    with pytest.raises(Exception, match="close must be double, not n/a"):
        read_equity_export(spark, str(path), "EQ").collect()
