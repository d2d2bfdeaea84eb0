"""Tests for key normalization, hashing, time arithmetic and strict parsing."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strongroom import MAX_TIME, MIN_TIME
from strongroom.functions.hashing import change_hash, hash_key
from strongroom.functions.keys import key_is_complete
from strongroom.functions.text import parse_as
from strongroom.functions.times import (
    end_before,
    seconds_between,
    ticks_between,
    format_timestamp,
    week_start,
)
from strongroom.operators.staging import normalize_keys
from tests.support import create_df


def md5(text: str) -> bytes:
    return hashlib.md5(text.encode("utf-16-le")).digest()


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_string_keys_are_normalized(spark):
    df = create_df(
        spark,
        "k string",
        [(" de ",), ("",), ("   ",), (None,), ("straße",), ("a\t",), ("a\xa0",)],
    )
    assert values(normalize_keys(df, ["k"]), "k") == [
        "DE",
        "-1",
        "-1",
        "-1",
        "STRASSE",
        "A\t",
        "A\xa0",
    ]


def test_missing_key_parts_are_replaced_with_placeholders(spark):
    df = create_df(
        spark,
        "n int, d date, t timestamp_ntz",
        [(None, None, None), (0, date(2024, 1, 1), MAX_TIME)],
    )
    normalized_df = normalize_keys(df, df.columns)
    assert normalized_df.dtypes == df.dtypes
    assert tuple(normalized_df.first()) == (-1, date.min, MIN_TIME)
    assert values(normalized_df, key_is_complete(normalized_df, df.columns)) == [
        False,
        True,
    ]


@pytest.mark.parametrize("data_type", ["double", "decimal(5,2)", "boolean", "binary"])
def test_unsupported_key_types_are_rejected(spark, data_type):
    with pytest.raises(TypeError, match="keys are text"):
        normalize_keys(create_df(spark, f"k {data_type}", []), ["k"])


def test_hash_keys_match_known_values(spark):
    df = create_df(
        spark,
        "shop string, sid bigint, request int",
        [(" de ", 42, 7), (None, None, None)],
    )
    normalized_df = normalize_keys(df, df.columns)
    expected = ["53CC65B42C5882743D821B800E01E7DC", "AEE7E8E431A26E660938EDEF22474863"]
    assert (
        values(normalized_df, hash_key(normalized_df, df.columns, as_hex=True))
        == expected
    )
    assert values(normalized_df, hash_key(normalized_df, df.columns)) == [
        bytes.fromhex(digest) for digest in expected
    ]


def test_hash_key_is_null_when_any_input_is_null(spark):
    df = create_df(spark, "a string, b string", [("x", None), ("🍵", "ü")])
    assert values(df, hash_key(df, ["b", "a"])) == [None, md5("ü||🍵")]


def test_change_hash_sorts_columns_and_uses_canonical_strings(spark):
    ddl = "e boolean, D timestamp_ntz, c decimal(12,8), B date, a string"
    df = create_df(
        spark,
        ddl,
        [(True, datetime(2024, 3, 31, 2, 30), Decimal(0), date.min, " x"), (None,) * 5],
    )
    hash_inputs = [
        " x||0001-01-01||0.00000000||2024-03-31 02:30:00.0000000||1",
        "||||||||",
    ]
    assert values(df, change_hash(df, df.columns)) == [
        md5(text) for text in hash_inputs
    ]


def test_long_strings_are_hashed_without_truncation(spark):
    text = "é" * 100_000 + "!"
    df = create_df(spark, "a string", [(text,)])
    assert values(df, change_hash(df, ["a"])) == [md5(text)]


def test_change_hash_rejects_floats(spark):
    with pytest.raises(TypeError, match="no stable text"):
        change_hash(create_df(spark, "a double", []), ["a"])


def test_timestamps_are_formatted_with_fixed_width(spark):
    timestamps = [
        MIN_TIME,
        MAX_TIME,
        datetime(2024, 3, 31, 2, 30, 0, 500_000),
        datetime(2024, 1, 1, 0, 0, 0, 1),
    ]
    df = create_df(spark, "t timestamp_ntz", [(ts,) for ts in timestamps])
    assert values(df, format_timestamp(F.col("t"))) == [
        ts.isoformat(" ", "microseconds") for ts in timestamps
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    pairs = [
        (datetime(2024, 3, 31, 1), datetime(2024, 3, 31, 3)),
        (datetime(2024, 1, 1, 0, 0, 0, 500_000), datetime(2024, 1, 1)),
        (MIN_TIME, None),
    ]
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", pairs)
    start = F.col("a")
    end = F.col("b")
    assert values(df, seconds_between(start, end)) == [7200, -1, None]
    assert values(df, ticks_between(start, end)) == [7_200_000_000, -500_000, None]
    assert values(df, end_before(end))[::2] == [
        datetime(2024, 3, 31, 2, 59, 59, 999_999),
        MAX_TIME,
    ]
    assert values(df, week_start(start)) == [
        date(2024, 3, 25),
        date(2024, 1, 1),
        date.min,
    ]


@pytest.mark.parametrize(
    ("declared", "fitting", "misfits"),
    [
        ("varchar(2)", {"🍵🍵": "🍵🍵"}, ["abc"]),
        (
            "decimal(4,2)",
            {"-12.5": Decimal("-12.50"), "7": 7},
            ["123", "1.234", "1,5", ".5", "1.", "+1", "1e1", "1\n"],
        ),
        ("decimal(2,2)", {"0.25": Decimal("0.25")}, ["1.25"]),
        ("unsigned tinyint", {"007": 7, "255": 255}, ["256", "-1", "0001", "１"]),
        ("int", {"-2147483648": -(2**31)}, ["2147483648", "1.0"]),
        ("boolean", {"1": True, "0": False}, ["yes"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "0000-01-01", "2024-1-5", "2024-01-05 10:00"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)},
            ["2024-03-31 25:00:00"],
        ),
    ],
)
def test_text_is_parsed_strictly(spark, declared, fitting, misfits):
    # The values in `misfits` are deliberately invalid and should parse to null.
    df = create_df(spark, "text string", [(text,) for text in [*fitting, *misfits]])
    assert values(df, parse_as(F.col("text"), declared)) == [
        *fitting.values(),
        *[None] * len(misfits),
    ]
