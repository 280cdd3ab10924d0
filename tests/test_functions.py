"""Test numeric and timestamp conversions against Python's exact arithmetic."""

import itertools
import math
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from reelkin.functions.numbers import exact_integer, finite_number, whole_number
from reelkin.functions.times import to_epoch_seconds
from reelkin.settings import session_settings
from tests.helpers import make_df

INVALID_NUMBERS = [
    None,
    "",
    " 1",
    "1\n",
    "+",
    ".",
    "1e",
    "4,5",
    "NaN",
    "inf",
    "0x10",
    "1d",
    "1f",
    "１",
]
NUMBERS = [
    "".join(parts)
    for parts in itertools.product(
        ["", "-", "+"],
        [
            "0",
            "007",
            "10",
            "9007199254740993",
            "9223372036854775807",
            "9223372036854775808",
        ],
        ["", ".", ".0", ".5", ".000000000000000000000000000000000000000001"],
        ["", "e0", "E+1", "e-1", "e17", "e400", "e-400"],
    )
] + [".5", ".5e1", "0e99999999999", "1e-999999999", "1" + "0" * 60 + "e-60"]


def apply_conversion(spark, conversion, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", conversion(col("text"))).collect())


def test_whole_number_parses_without_precision_loss(spark):
    def parse_int64(text):
        value = Decimal(text)
        return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None

    expected = {text: parse_int64(text) for text in NUMBERS} | dict.fromkeys(
        INVALID_NUMBERS
    )
    assert apply_conversion(spark, whole_number, expected) == expected


def test_finite_number_matches_python_float(spark):
    expected = {
        text: float(text) if math.isfinite(float(text)) else None for text in NUMBERS
    }
    expected |= dict.fromkeys(INVALID_NUMBERS)
    assert apply_conversion(spark, finite_number, expected) == expected


def test_exact_integer_accepts_only_canonical_decimal_form(spark):
    expected = {"17": 17, "-3": -3, "0": 0}
    expected |= dict.fromkeys([None, "", "017", "+17", "-0", " 17", "17.0", "9" * 20])
    assert apply_conversion(spark, exact_integer, expected) == expected


def test_epoch_seconds_round_half_to_even_in_any_time_zone(spark):
    seconds = [0.5, 1.5, 2.5, 2.500001, 3.499999, -0.5, -1.5, 1640995200.5]
    timestamps = make_df(
        spark, [(datetime.fromtimestamp(s, UTC),) for s in seconds], "at timestamp"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = [
            row[0] for row in timestamps.select(to_epoch_seconds(col("at"))).collect()
        ]
    assert actual == [round(s) for s in seconds]
