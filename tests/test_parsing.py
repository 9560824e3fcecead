"""Tests for the string parsers. The malformed values are synthetic."""

import math
import re
from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pedalcast.functions.parsing import (
    WHITE_SPACE,
    normalise_station_id,
    parse_hour,
    parse_number,
    parse_hour_column,
)
from pedalcast.runtime import create_report_df

STATION_ID_CASES = {
    "7.0": "7",
    " 7 ": "7",
    "007": "7",
    "\xa07\t": "7",
    "1e3": "1000",
    "+1.00e2": "100",
    "700e-2": "7",
    "-0.0": "0",
    "0e999999999999": "0",
    "9.00000000001025026e17": "900000000001025026",
    "9223372036854775807.0": "9223372036854775807",
    "-9223372036854775808.0": "-9223372036854775808",
    "1" + "0" * 60 + "e-60": "1",
    " ": "",
    None: None,
    **{
        text: text
        for text in [
            "12D",
            "12.50",
            "x9",
            "inf",
            ".",
            "e5",
            "\u0667",
            "9223372036854775808.0",
            "1.00000000000000000000000000000000000000001",
            "-0.9999999999999999999",
            "1e-999999999",
            "1e999999999",
        ]
    },
}
NUMBER_CASES = {
    "1.5": 1.5,
    " -2e1\xa0": -20.0,
    "+.5": 0.5,
    "3.": 3.0,
    "INF": math.inf,
    "-Infinity": -math.inf,
    **dict.fromkeys(
        [
            "12d",
            "12F",
            "0x1p3",
            "12,5",
            "NaN",
            "n/a",
            "",
            "--",
            "1.2.3",
            "1e",
            "1 2",
            "\u0663",
            None,
        ]
    ),
}
HOURS = {
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2),
    "2025-03-09T02:30": datetime(2025, 3, 9, 2),
    " 2025-03-09 23:59:59.999999999-02:00\n": datetime(2025, 3, 9, 23),
    "2024-02-29\xa0": datetime(2024, 2, 29),
    "1678-01-01T00:00Z": datetime(1678, 1, 1),
    "2261-12-31 23:00": datetime(2261, 12, 31, 23),
    **dict.fromkeys(
        [
            "1677-12-31",
            "2262-01-01",
            "2025-02-29 10:00:00",
            "2025-03-09 24:00:00",
            "2025-03-09 10:60",
            "2025-03-09 10:00:60",
            "2025-03-09 10",
            "2025-03-09Z",
            "2025-3-9",
            "17/03/2025 08:10",
            "today",
            "",
            None,
        ]
    ),
}


def apply(spark, parser, texts) -> dict:
    df = create_report_df(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    return dict(df.select("text", parser(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (normalise_station_id, STATION_ID_CASES),
        (parse_number, NUMBER_CASES),
        (parse_hour, HOURS),
    ],
)
def test_parsers_accept_only_supported_formats(
    spark, configured, reader, expected, ansi
):
    with configured({"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, reader, expected) == expected


def normalise_with_exact_arithmetic(text: str) -> str:
    text = text.strip(WHITE_SPACE)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        value = Fraction(text)
        if value.denominator == 1 and -(2**63) <= value < 2**63:
            return str(value)
    return text


NUMBER_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0019]{0,21}\.?[0009]{0,21}([eE][+-]?[012]?[0-9])?[\tD]?", fullmatch=True
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(NUMBER_LIKE_STRINGS, min_size=60, max_size=60))
def test_station_id_normalisation_matches_exact_arithmetic_and_is_idempotent(
    spark, texts
):
    expected = {text: normalise_with_exact_arithmetic(text) for text in texts}
    expected |= {normalised: normalised for normalised in expected.values()}
    assert apply(spark, normalise_station_id, expected) == expected


def test_timestamp_and_date_columns_are_truncated_to_hour_without_time_zone(spark):
    rows = [
        (datetime(2025, 3, 9, 2, 45), date(2025, 3, 9)),
        (datetime(2300, 1, 1), None),
    ]
    df = create_report_df(spark, rows, "time timestamp_ntz, day date")
    hours = df.select(
        parse_hour_column(df, "time"), parse_hour_column(df, "day")
    ).collect()
    assert hours == [(datetime(2025, 3, 9, 2), datetime(2025, 3, 9)), (None, None)]
