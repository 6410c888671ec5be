"""Tests for column expressions. The corrupt payloads are synthetic."""

import math
import re
from datetime import UTC, date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermopeak.functions import payloads, times
from thermopeak.functions.folders import folder_name
from thermopeak.functions.window_keys import key_name, key_window_start, pack_window_key

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
NUMBER_LIKE = st.text("0123456789" * 2 + "+-. \n٢", max_size=12)


def evaluate(spark, expression, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression(*map(F.col, columns))).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, value=list(cases)))) == cases


def int32_or_none(number: int) -> int | None:
    return number if -(2**31) <= number < 2**31 else None


def test_parse_reading_accepts_valid_integer_formats(spark):
    cases = {"23": 23, "+23": 23, "023": 23, "0" * 500 + "23": 23, "-5": -5, "-0": 0}
    boundary_cases = {"2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    assert_maps(spark, payloads.parse_reading, cases | boundary_cases)


def test_parse_reading_returns_null_for_invalid_input(spark):
    invalid_texts = [
        "2147483648",
        "-2147483649",
        "23.5",
        "23.0",
        "1e2",
        "abc",
        "+",
        "",
        None,
    ]
    integer_like_texts = [" 23", "23\n", "23\0", "\ufeff23", "٢٣"]
    assert_maps(
        spark, payloads.parse_reading, dict.fromkeys(invalid_texts + integer_like_texts)
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(NUMBER_LIKE, min_size=100, max_size=200))
def test_parse_and_repair_match_python_reference(spark, texts):
    def reference_parse(text):
        return int32_or_none(int(text)) if re.fullmatch("[+-]?[0-9]+", text) else None

    def reference_repair(text):
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" \n")):
            return int32_or_none(math.floor(Fraction(text)))
        return None

    assert evaluate(spark, payloads.parse_reading, text=texts) == list(
        map(reference_parse, texts)
    )
    assert evaluate(spark, payloads.repair_reading, text=texts) == list(
        map(reference_repair, texts)
    )


def test_repair_reading_floors_decimals(spark):
    floor_cases = {
        " 23\r\n": 23,
        "23.9": 23,
        "-0.5": -1,
        "-3.000": -3,
        "-1." + "0" * 60 + "1": -2,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648.1": None,
        "-9223372036854775808.5": None,
    }
    invalid_cases = dict.fromkeys(
        ["23.", ".5", "2 3", "23,5", "\x0b23", "9" * 30, None]
    )
    assert_maps(
        spark, payloads.repair_reading, floor_cases | boundary_cases | invalid_cases
    )


def test_classifies_payload_errors(spark):
    cases = {
        None: "missing",
        b"\xff2": "not_utf8",
        b"": "not_integer",
        b"9" * 10: "out_of_range",
    }
    assert_maps(spark, payloads.payload_fault, cases | {b"+07": None})


def test_window_key_byte_layout(spark):
    keys = evaluate(
        spark, pack_window_key, name=["temp", ""], start=[1_704_065_000_000, -1]
    )
    assert [key.hex().upper() for key in keys] == ["74656D700000018CC2306240", "F" * 16]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.text(max_size=6), st.integers(-(2**63), 2**63 - 1)), min_size=30
    )
)
def test_window_keys_round_trip(spark, pairs):
    names, starts = map(list, zip(*pairs))
    keys = evaluate(spark, pack_window_key, name=names, start=starts)
    assert keys == [
        name.encode() + start.to_bytes(8, signed=True) for name, start in pairs
    ]
    assert evaluate(spark, key_name, key=keys) == names
    assert evaluate(spark, key_window_start, key=keys) == starts


def test_key_name_is_null_for_malformed_keys(spark):
    assert_maps(
        spark, key_name, dict.fromkeys([None, b"", b"1234567", b"\xc3" + bytes(8)])
    )


def test_window_start_and_utc_day_handle_pre_epoch_timestamps(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    assert evaluate(
        spark, lambda time: times.window_start(time, 5_000), time=timestamps
    ) == [-5_000]
    assert evaluate(spark, times.utc_day, time=timestamps) == [date(1969, 12, 31)]


def test_window_start_requires_positive_duration(spark):
    with pytest.raises(ValueError, match="positive"):
        times.window_start("arrived_at", 0)


def test_similar_addresses_map_to_distinct_safe_folder_names(spark):
    addresses = [
        "max",
        "MAX",
        "max ",
        "max/a",
        "max_a",
        "máx",
        "",
        "..",
        "x" * 300,
        "x" * 301,
    ]
    folders = evaluate(spark, folder_name, name=addresses)
    assert folders[0] == "max"
    assert len({folder.lower() for folder in folders}) == len(addresses)
    assert all(re.fullmatch(r"[\w.~-]{1,64}", folder, re.ASCII) for folder in folders)
