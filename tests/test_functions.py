"""Test column expressions against expected values computed by hand or in plain Python."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.functions import clock, issuance, numbers, parsing
from barloom.functions.statistics import LinearFit
from tests.builders import epoch_ms, make_dataframe, instant, to_local_time


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression for each input value, supplied as column ``x``."""
    df = make_dataframe(spark, {"x": data_type}, [(value,) for value in values])
    return df.select(expression.alias("y")).toArrow()["y"].to_pylist()


def assert_evaluates_to(spark, expression, data_type, cases: dict):
    assert (
        dict(zip(cases, evaluate(spark, expression, data_type, cases), strict=True))
        == cases
    )


def test_epoch_ms_converts_to_new_york_time_in_any_session_timezone(zoned_spark):
    cases = {
        1704067200000: datetime(2023, 12, 31, 19),
        1710050400000: datetime(2024, 3, 10, 1),
        1710054000000: datetime(2024, 3, 10, 3),
        1730610000000: datetime(2024, 11, 3, 1),
        1730613599999: datetime(2024, 11, 3, 1, 59, 59, 999000),
        1730613600000: datetime(2024, 11, 3, 1),
        -1: datetime(1969, 12, 31, 18, 59, 59, 999000),
        None: None,
    }
    assert_evaluates_to(zoned_spark, clock.epoch_ms_to_local("x"), "bigint", cases)
    date_cases = {ms: time and time.date() for ms, time in cases.items()}
    assert_evaluates_to(
        zoned_spark, clock.epoch_ms_to_local_date("x"), "bigint", date_cases
    )


def test_dst_overlap_uses_earlier_instant_and_dst_gap_uses_standard_time(zoned_spark):
    cases = {
        datetime(2017, 1, 1): 1483246800000,
        datetime(2024, 11, 3, 1, 30): epoch_ms("2024-11-03 01:30-04:00"),
        datetime(2024, 3, 10, 2, 30): epoch_ms("2024-03-10 02:30-05:00"),
        datetime(1969, 12, 31, 18, 59, 59, 999500): -1,
    }
    assert_evaluates_to(
        zoned_spark, clock.local_to_epoch_ms("x"), "timestamp_ntz", cases
    )


def test_epoch_and_local_conversions_over_full_year_in_any_session_timezone(
    zoned_spark,
):
    timestamps = [
        instant("2024-01-01") + timedelta(minutes=30 * n) for n in range(48 * 366)
    ]
    epoch_to_local = {epoch_ms(ts): to_local_time(ts) for ts in timestamps}
    assert_evaluates_to(
        zoned_spark, clock.epoch_ms_to_local("x"), "bigint", epoch_to_local
    )
    local_to_epoch = {local: epoch_ms(local) for local in epoch_to_local.values()}
    assert_evaluates_to(
        zoned_spark, clock.local_to_epoch_ms("x"), "timestamp_ntz", local_to_epoch
    )


def test_lookback_start_uses_local_date(zoned_spark):
    cases = {
        instant("2025-07-30 18:00"): date(2023, 8, 1),
        instant("2025-07-30 23:30"): date(2023, 8, 1),
    }
    assert_evaluates_to(zoned_spark, clock.lookback_start("x"), "timestamp", cases)


def test_weeks_start_on_monday(spark):
    cases = {date(2024, 1, 1): date(2024, 1, 1), date(2023, 1, 1): date(2022, 12, 26)}
    assert_evaluates_to(spark, clock.week_start("x"), "date", cases)


@pytest.mark.parametrize("end", [date(1970, 1, 4), date(2025, 7, 28), date(2025, 8, 2)])
def test_weekdays_between_matches_brute_force_count(spark, end):
    start_dates = [end + timedelta(days=offset) for offset in range(-30, 5)]
    cases = {
        start: sum(
            (start + timedelta(days=n)).weekday() < 5
            for n in range(1, (end - start).days)
        )
        for start in start_dates
    }
    assert_evaluates_to(spark, clock.weekdays_between("x", F.lit(end)), "date", cases)


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.5: 2.5,
        0.1249999999999: 0.13,
        1e300: 1e300,
        None: None,
    }
    assert_evaluates_to(spark, numbers.round_half_away("x", 2), "double", cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=200))
def test_rounding_matches_decimal_arithmetic(spark, values):
    context = Context(prec=50, rounding=ROUND_HALF_UP)
    cases = {
        value: float(
            context.quantize(
                context.quantize(Decimal(repr(value)), Decimal("1e-9")), Decimal("1e-4")
            )
        )
        for value in values
    }
    assert_evaluates_to(spark, numbers.round_half_away("x", 4), "double", cases)


def test_zero_or_null_divisor_returns_null(spark):
    return_cases = {102.0: 3.9216, 0.0: None, None: None, -106.0: -200.0}
    assert_evaluates_to(
        spark, numbers.return_pct("x", F.lit(106.0)), "double", return_cases
    )
    ratio_cases = {30.0: 0.3333, 0.0: None, -1.0: None, None: None}
    assert_evaluates_to(
        spark, numbers.ratio_to_baseline(F.lit(10.0), "x"), "double", ratio_cases
    )


def test_clamp_preserves_null(spark):
    assert_evaluates_to(
        spark, numbers.clamp("x", 0, 10), "bigint", {-1: 0, 5: 5, 11: 10, None: None}
    )


def test_default_supply_schedule(spark):
    cases = {
        date(2009, 1, 2): 0,
        date(2009, 1, 3): 0,
        date(2009, 1, 4): 7_200,
        date(2020, 12, 26): 18_375_000,
        date(2020, 12, 27): 18_375_900,
        date(2024, 12, 23): 19_687_200,
        date(2024, 12, 24): 19_687_800,
        date(2032, 12, 18): 20_671_875,
        date(2040, 1, 1): 20_671_875,
        None: None,
    }
    assert_evaluates_to(
        spark,
        issuance.circulating_supply(issuance.estimated_block_height("x")),
        "date",
        cases,
    )


def test_supply_equals_sum_of_block_rewards(spark):
    schedule = issuance.IssuanceSchedule(first_reward=12.5, epoch_blocks=7, epochs=4)
    cases = {
        height: sum(12.5 / 2 ** (block // 7) for block in range(min(height, 28)))
        for height in range(-3, 40)
    }
    assert_evaluates_to(
        spark, issuance.circulating_supply("x", schedule), "bigint", cases
    )


def test_linear_fit_returns_null_instead_of_raising_on_constant_series(spark):
    def fit(points):
        linear_fit = LinearFit("x", "y")
        df = make_dataframe(spark, {"x": "double", "y": "double"}, points)
        return tuple(
            df.agg(
                linear_fit.intercept, linear_fit.slope, linear_fit.correlation
            ).first()
        )

    assert fit([(1, 3), (2, 5), (4, 9)]) == pytest.approx((1, 2, 1))
    assert fit([(0.1, 3), (0.1, 5), (0.1, 9)]) == (None, None, None)
    assert fit([(1, 3), (2, 3)]) == (3, 0, None)


def test_number_or_nan_parses_only_plain_numbers(spark):
    parse_expr = parsing.number_or_nan(F.col("x"))
    assert_evaluates_to(
        spark,
        parse_expr,
        "string",
        {"1": 1.0, "-1.50": -1.5, "2e-3": 0.002, ".5": 0.5, None: None},
    )
    invalid_values = [
        "",
        "n/a",
        "1d",
        "1f ",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1,5",
        "true",
    ]
    assert not any(
        map(math.isfinite, evaluate(spark, parse_expr, "string", invalid_values))
    )


def test_whole_number_parses_only_integers_in_bigint_range(spark):
    valid_cases = {
        "12": 12,
        "12.0": 12,
        "-3": -3,
        "1.2e1": 12,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["12.5", "", "n/a", "9223372036854775808", "1e999", None]
    )
    assert_evaluates_to(
        spark, parsing.whole_number(F.col("x")), "string", valid_cases | invalid_cases
    )


def test_iso_timestamps_without_offset_default_to_utc(zoned_spark):
    iso_strings = [
        "2024-01-02 09:30:00-05:00",
        "2024-01-02T14:30:00Z",
        "2024-01-02 14:30:00",
        "2024-01-02T14:30:00.000",
        "2024-01-02T15:30:00+0100",
        "2024-01-02T09:30-05",
        "2024-01-02 14:30",
    ]
    cases = dict.fromkeys(iso_strings, instant("2024-01-02 09:30"))
    cases["2024-01-02"] = instant("2024-01-02 00:00Z")
    cases |= dict.fromkeys(
        ["2024", "2024-02-30 10:00:00", "2024-01-02 25:00:00", "now", "", None]
    )
    assert_evaluates_to(
        zoned_spark, parsing.parse_iso_instant(F.col("x")), "string", cases
    )


def test_iso_dates_are_parsed_without_timezone_conversion(zoned_spark):
    cases = dict.fromkeys(["2024-01-02", "2024-01-02 23:00:00-05:00"], date(2024, 1, 2))
    cases |= dict.fromkeys(
        ["2024-01", "2024-13-02", "2024-01-02 noon", "2024-01-02 99:00:00"]
    )
    assert_evaluates_to(
        zoned_spark, parsing.parse_iso_date(F.col("x")), "string", cases
    )


def test_quoted_csv_fields_can_contain_commas_and_newlines(spark):
    cases = {
        "a,b\r\n\r\n1,\n  \n": [["a", "b"], ["1", ""]],
        '\ufeff"a,1",b\n"x\ny",""': [["a,1", "b"], ["x\ny", ""]],
        'a,5" disk\nb,3" disk': [["a", '5" disk'], ["b", '3" disk']],
        "": [],
        None: None,
    }
    assert_evaluates_to(spark, parsing.parse_csv_rows(F.col("x")), "string", cases)
