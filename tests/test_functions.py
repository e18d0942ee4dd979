"""Tests for row-level SQL expressions, using Python's parsing, formatting and date arithmetic as the reference."""

import hashlib
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from evenkeel.functions import (
    all_matches,
    clock,
    first_match,
    formats,
    numbers,
    payloads,
)


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over a column ``x`` of the given values."""

    def evaluate_expression(
        expression: str, values, data_type: pa.DataType | None = None
    ) -> list:
        df = spark.createDataFrame(pa.table({"x": pa.array(list(values), data_type)}))
        return [value for (value,) in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_integer_parsing(evaluate):
    valid = {"12": 12, " -7 ": -7, "+0042": 42, "9" * 15: 10**15 - 1}
    invalid = [
        None,
        "",
        " ",
        "12.0",
        "1,200",
        "1e3",
        "9" * 16,
        "7\n",
        "\t7",
        "１２",
        "- 1",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate(numbers.integer_text("x"), cases) == list(cases.values())


def test_decimal_parsing(evaluate):
    valid = {
        "12": 12,
        ".25": 0.25,
        "3.": 3,
        " 2.5e-01 ": 0.25,
        "-1E2": -100,
        "1e308": 1e308,
    }
    invalid = [
        None,
        "",
        ".",
        "12%",
        "0,2",
        "0.2d",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "0x10",
        "1e",
        "1\n",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate(numbers.decimal_text("x"), cases) == list(cases.values())


def test_safe_arithmetic_does_not_raise_on_invalid_input(evaluate):
    assert evaluate(
        numbers.truncate_to_bigint("x"), [9.99, -9.99, 1e30, float("nan")]
    ) == [9, -9, None, None]
    assert evaluate(
        numbers.finite_or_zero("x"), [-1.5, None, float("nan"), float("-inf")]
    ) == [-1.5, 0, 0, 0]
    assert evaluate(numbers.share("1", "x"), [4.0, 0.0, -4.0, None]) == [
        0.25,
        None,
        None,
        None,
    ]


def test_rule_matching(evaluate):
    rules = {"small": "x < 10", "even": "mod(x, 2) = 0"}
    assert evaluate(first_match(rules, "other"), [2, 12, 13, None]) == [
        "small",
        "even",
        "other",
        "other",
    ]
    assert evaluate(all_matches(rules), [2, 12, None]) == [
        ["small", "even"],
        ["even"],
        [],
    ]


def test_number_formatting_matches_python_rounding(evaluate):
    rng = random.Random(1)
    values = [n / 200 for n in range(-2000, 2001)] + [
        rng.uniform(-1e9, 1e9) for _ in range(500)
    ]
    assert evaluate(formats.format_fixed("x"), values) == [f"{v:.1f}" for v in values]
    assert evaluate(formats.format_signed("x"), values) == [f"{v:+.1f}" for v in values]
    assert evaluate(formats.amount("x"), values) == [f"{v:,.0f}" for v in values]


def test_plain_number_format_round_trips(evaluate):
    assert evaluate(formats.plain("x"), [35_944_000.0, -0.125, 0.0, None]) == [
        "35944000",
        "-0.125",
        "0",
        None,
    ]
    rng = random.Random(2)
    values = [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-25, 25) for _ in range(2000)
    ] + [1e-10, 1e300]
    assert [float(text) for text in evaluate(formats.plain("x"), values)] == values


def test_template_formatting_and_ascii_lowercasing(evaluate):
    assert evaluate(
        formats.format_template("it's {x}\\\n{twice}%", twice="x * 2"), [4]
    ) == ["it's 4\\\n8%"]
    assert evaluate(formats.ascii_lower("x"), ["AbÄİ z"]) == ["abÄİ z"]


def test_clock_functions_ignore_session_time_zone(evaluate):
    # Boundary cases: KST midnight, a DST transition in the session time zone, and the epoch.
    boundaries = [
        datetime(2025, 6, 30, 15),
        datetime(2025, 3, 9, 10),
        datetime(1969, 12, 31, 15),
    ]
    utc_times = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0)
    ]
    kst_times = [ts + timedelta(hours=9) for ts in utc_times]
    data_type = pa.timestamp("us", "UTC")
    assert evaluate(clock.kst_date("x"), utc_times, data_type) == [
        ts.date() for ts in kst_times
    ]
    assert evaluate(clock.utc_date("x"), utc_times, data_type) == [
        ts.date() for ts in utc_times
    ]
    assert evaluate(clock.format_kst("x"), utc_times, data_type) == [
        f"{ts:%Y-%m-%d %H:%M}" for ts in kst_times
    ]
    assert set(
        evaluate(
            clock.minutes_between("x", clock.add_minutes("x", 90)), utc_times, data_type
        )
    ) == {90}
    assert evaluate(clock.kst_midnight("x"), [date(2025, 7, 1)]) == [boundaries[0]]


def test_payload_must_be_a_single_well_formed_json_object(evaluate):
    # The invalid payloads are synthetic.
    valid = ["{}", ' {"a": [1, {"b": -2.5e3}]}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "[]",
        '"x"',
        "null",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 01}',
    ]
    invalid += [
        '{"a": "0"},{"end of payload":0}] cut off',
        f'{{}},"{hashlib.md5(b"{}").hexdigest()}"]',
    ]
    nonstandard = [
        "{'a': 1}",
        "{a: 1}",
        "{1: 2}",
        '{"a": NaN}',
        '{"a": 1,}',
        "<html></html>",
    ]
    is_parsed = evaluate(
        f"{payloads.parse_json_object('x')} IS NOT NULL", valid + invalid + nonstandard
    )
    assert is_parsed == [True] * len(valid) + [False] * len(invalid + nonstandard)


@pytest.mark.parametrize("depth", [999, 1000, 1001, 1200, 20_000])
def test_parses_deeply_nested_payloads(evaluate, depth):
    def build_nested(inner: str, closing: str = "]") -> str:
        return f'{{"deep": {"[" * (depth - 1)}{inner}{closing}{"]" * (depth - 2)}, "a": 4.0}}'

    valid = [build_nested(""), build_nested('"\\\\", "]\\"[", {"n": 1}')]
    invalid = [
        build_nested("", "}"),
        build_nested("", ""),
        build_nested("", "]]"),
        build_nested("1,"),
        build_nested('"'),
        build_nested("")[: depth + 300],
    ]
    values = evaluate(
        payloads.get_member_text(payloads.parse_json_object("x"), "a"), valid + invalid
    )
    assert values == ["4.0"] * len(valid) + [None] * len(invalid)


def test_json_members_preserve_original_formatting(evaluate):
    cases = {
        '{"a": 42.0}': "42.0",
        '{"z": "q\\": 1,", "y": [1], "a": 1.50E+2}': "1.50E+2",
        '{"a": " \\uc794 :1}"}': " 잔 :1}",
        '{"a": null}': None,
        '{"A": 1}': None,
    }
    assert evaluate(
        payloads.get_member_text(payloads.parse_json_object("x"), "a"), cases
    ) == list(cases.values())


def test_single_record_is_parsed_as_one_element_array(evaluate):
    cases = {
        '{"n": 1}': ["1"],
        '[{"n": 1}]': ["1"],
        '[7, {}, {"n": "x"}]': [None, None, "x"],
        "{}": [],
        '""': [],
    }
    records_expr = payloads.get_member_records(
        payloads.parse_json_object("x"), "out", ("n",)
    )
    assert evaluate(
        f"{records_expr}.n", [f'{{"out": {value}}}' for value in cases]
    ) == list(cases.values())
