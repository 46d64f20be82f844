"""Tests for string parsing and timestamp arithmetic."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paceline.functions import clock
from paceline.functions.text import is_blank, lenient_int, strict_int, utc_time
from tests.building import frame

SENSOR_VALUE_CASES = {
    **{
        "30.9": 30,
        "-2.7": -2,
        " 45\t": 45,
        "+007": 7,
        "5.": 5,
        ".5": 0,
        "-.": 0,
        "12\n": 12,
    },
    **{"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None},
    **dict.fromkeys(
        [
            "1e2",
            "12,5",
            "NA",
            "",
            " ",
            "-",
            "1 2",
            "0x1F",
            "٣٠",
            "\N{NO-BREAK SPACE}5",
            None,
        ]
    ),
}
REGISTRY_VALUE_CASES = {
    " +30 ": 30,
    "-1": -1,
    **dict.fromkeys(["30.0", "3e1", "2147483648", " ", "\x0130", None]),
}
BLANK_CASES = {
    None: True,
    "": True,
    " \t": True,
    "\N{NO-BREAK SPACE}\N{EM SPACE}": True,
    " 0 ": False,
}
TIMESTAMP_CASES = {
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-06-03 09:00:03.25Z": datetime(2025, 6, 3, 9, 0, 3, 250000),
    "2025-06-03T01:00:00.000001+02:30": datetime(2025, 6, 2, 22, 30, 0, 1),
    **dict.fromkeys(
        ["2025-02-30T00:00:00", "2025-06-03T24:00:00", "2025-06-03", "2025-06-03T09:00"]
    ),
    **dict.fromkeys(
        [
            "2025-06-03T09:00:00.1234567",
            " 2025-06-03T09:00:00",
            "2025-06-03T09:00:00\n",
            "now",
        ]
    ),
}


def evaluate(spark, function, values: list, dtype: str = "string") -> list:
    df = frame(spark, list(enumerate(values)), f"n bigint, value {dtype}")
    return [
        result for _, result in sorted(df.select("n", function(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (lenient_int, SENSOR_VALUE_CASES),
        (strict_int, REGISTRY_VALUE_CASES),
        (is_blank, BLANK_CASES),
        (utc_time, TIMESTAMP_CASES),
    ],
)
def test_text_functions_return_expected_values(spark, function, expected):
    assert dict(zip(expected, evaluate(spark, function, list(expected)))) == expected


def reference_lenient_int(text: str) -> int | None:
    match = re.fullmatch(
        r"([+-]?)(?:([0-9]+)|([0-9]*)\.[0-9]*)", text.strip(" \t\n\r\f\v")
    )
    value = match and int(match[1] + (match[2] or match[3] or "0"))
    return value if match and -(2**31) <= value < 2**31 else None


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789.+-e \n", max_size=12), min_size=40, max_size=60))
def test_lenient_int_matches_python_reference(spark, texts):
    assert evaluate(spark, lenient_int, texts) == [
        reference_lenient_int(text) for text in texts
    ]


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    """02:30 on 2025-03-09 falls in a daylight saving gap in the test session's time zone."""
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999900),
    ]
    expected_hours = [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]

    def apply_to_timestamps(function):
        return evaluate(spark, function, timestamps, "timestamp_ntz")

    assert (
        apply_to_timestamps(lambda ts: clock.from_instant(clock.to_instant(ts)))
        == timestamps
    )
    assert (
        apply_to_timestamps(lambda ts: clock.floor_timestamp(ts, clock.MICROS_PER_HOUR))
        == expected_hours
    )
    assert apply_to_timestamps(clock.iso_text) == [
        "2025-03-09T02:30:00.000000",
        "1969-12-31T23:59:59.999900",
    ]
    assert apply_to_timestamps(lambda ts: clock.iso_text(ts, 3)) == [
        "2025-03-09T02:30:00.000",
        "1969-12-31T23:59:59.999",
    ]
