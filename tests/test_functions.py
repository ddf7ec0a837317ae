"""Unit tests for column expressions on scalar values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from formcurve.functions import numeric, statistics, text
from formcurve.functions.expressions import literal
from tests.support import collect_rows, parse_utc


def evaluate_sql_expressions(spark, expressions):
    return collect_rows(spark.sql(f"SELECT array({', '.join(expressions)}) AS values"))[
        0
    ]["values"]


def assert_converts(spark, converter, cases):
    results = evaluate_sql_expressions(
        spark, (converter(f"string({literal(raw_value)})") for raw_value in cases)
    )
    assert dict(zip(cases, results)) == cases


def test_sql_literals_round_trip(spark):
    strings = ["it's", "back\\slash", "line\nbreak", "%_", ""]
    assert evaluate_sql_expressions(spark, map(literal, strings)) == strings
    assert evaluate_sql_expressions(spark, map(literal, [0.1, 1e-300, -2.5])) == [
        0.1,
        1e-300,
        -2.5,
    ]


def test_ties_and_near_ties_round_away_from_zero(spark):
    cases = {0.25: 0.3, -0.25: -0.3, 0.35 - 5e-10: 0.4, 0.35 - 2e-9: 0.3, 1e300: 1e300}
    rounded = evaluate_sql_expressions(
        spark, (numeric.round_half_away(literal(value), 1) for value in cases)
    )
    assert rounded == list(cases.values())
    assert (
        str(evaluate_sql_expressions(spark, [numeric.round_half_away("-0.01D", 1)]))
        == "[0.0]"
    )


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["", "NaN", "inf", "1e999", "80d", "0x10", "1,5", "1\n", "١٢", None]
    )
    assert_converts(
        spark, text.to_double, {"68.": 68, ".5": 0.5, "+7.85e1": 78.5} | invalid_cases
    )
    integer_cases = {"1800.0": 1800, "1.8e3": 1800, "-2147483648": -(2**31)}
    assert_converts(
        spark,
        text.to_int,
        integer_cases | {"2147483648": None, "1.5": None} | invalid_cases,
    )


def test_high_precision_readings_compare_correctly_with_bounds(spark):
    above_bound, at_bound, underflow = evaluate_sql_expressions(
        spark,
        map(
            text.to_reading,
            [f"'300.{'0' * 60}1'", f"'300.{'0' * 60}'", "'1e-999999999'"],
        ),
    )
    assert above_bound > at_bound == Decimal(300)
    assert underflow is None


def test_to_date_requires_valid_yyyy_mm_dd(spark):
    invalid_cases = dict.fromkeys(
        ["2025", "2026-2-03", "2026-02-30", "0000-01-01", "2026-02-03 10:00"]
    )
    assert_converts(
        spark, text.to_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_timestamps_parse_as_local_time_or_utc_instant(spark):
    dst_gap_timestamp = "2026-09-06T00:30:00"
    invalid_cases = dict.fromkeys(
        ["2026-01-01", "2026-01-01T25:00:00", "now", "2026-01-01T10:00+25:00"]
    )
    local_time_cases = {
        dst_gap_timestamp: datetime(2026, 9, 6, 0, 30),
        "2026-01-01T10:00+02:00": datetime(2026, 1, 1, 10),
        "20261001T080000": datetime(2026, 10, 1, 8),
        "2026-10-01T08:00:00,5": datetime(2026, 10, 1, 8, 0, 0, 500_000),
    }
    instant_cases = {
        dst_gap_timestamp: parse_utc(dst_gap_timestamp),
        "2026-01-01T10:00+02:00": parse_utc("2026-01-01T08:00"),
        "20260101T1000+0200": parse_utc("2026-01-01T08:00"),
        "2026-01-01T10:00:00.25-0130": parse_utc("2026-01-01T11:30:00.25"),
    }
    assert_converts(spark, text.to_wall_clock, local_time_cases | invalid_cases)
    assert_converts(spark, text.to_instant, instant_cases | invalid_cases)


def test_unicode_whitespace_is_trimmed(spark):
    assert_converts(
        spark, text.blank_to_null, {"\t1 2\xa0\r": "1 2", text.WHITE_SPACE: None}
    )


def test_p_values_match_published_values(spark):
    cases = {
        statistics.correlation_p_value("0.118D", "34"): 0.493083,
        statistics.correlation_p_value("0.216D", "33"): 0.212677,
        statistics.correlation_p_value("0D", "5"): 1,
        statistics.correlation_p_value("-1D", "1"): 0,
        statistics.student_t_p_value("1.959964D", "1e11D"): 0.05,
        statistics.student_t_p_value("double(NULL)", "3"): None,
        statistics.chi_square_p_value("3.841459D", "1"): 0.05,
        statistics.chi_square_p_value("0D", "0"): 1,
    }
    assert evaluate_sql_expressions(spark, cases) == pytest.approx(
        list(cases.values()), abs=2e-6
    )
