"""Tests that strings are cast to typed values only when they match the documented formats."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portal_lake.functions.conversion import (
    NULL_MARKERS,
    STORED_TYPES,
    convert,
    is_invalid,
)
from portal_lake.operators.casting import cast_rows
from tests.helpers import evaluate_column_function, make_df, collect_sorted_rows

VALID_CONVERSIONS = {
    "bigint": {
        "0": 0,
        " +7 ": 7,
        "007": 7,
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
    },
    "double": {
        "1.5": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1e-3": -0.001,
        " 2E+2 ": 200.0,
        "16777217": 16777217.0,
    },
    "timestamp_ntz": {
        "2020-02-29": datetime(2020, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 0001-01-01T00:00:00.000001 ": datetime(1, 1, 1, 0, 0, 0, 1),
        "9999-12-31T23:59:59.5": datetime(9999, 12, 31, 23, 59, 59, 500_000),
    },
    "boolean": {"true": True, "FALSE": False, " 1": True, "0": False},
    "string": {" padded ": " padded ", "NA": "NA", "": ""},
}
INVALID_TEXTS = {
    "bigint": [
        "3.0",
        "1e3",
        "1,204",
        "9223372036854775808",
        "\t1",
        "1\n",
        "١",
        "1L",
        "+",
    ],
    "double": ["1,204.5", "1e999", "Infinity", "nan", "1d", "0x1p3", ".", "<5"],
    "timestamp_ntz": [
        "2020",
        "2021-02-30",
        "2020-1-1",
        "2020-01-01T24:00:00",
        "2020-01-01 00:00:00Z",
        "0000-01-01",
    ],
    "boolean": ["yes", "t", "2", "01"],
}


@pytest.mark.parametrize("spark_type", VALID_CONVERSIONS)
def test_valid_values_convert_exactly(spark, spark_type):
    texts, expected = map(
        list, zip(*VALID_CONVERSIONS[spark_type].items(), strict=True)
    )
    assert (
        evaluate_column_function(spark, lambda text: convert(text, spark_type), texts)
        == expected
    )


@pytest.mark.parametrize("spark_type", INVALID_TEXTS)
def test_unsupported_formats_are_invalid(spark, spark_type):
    assert all(
        evaluate_column_function(
            spark,
            lambda text: is_invalid(text, F.lit(spark_type)),
            INVALID_TEXTS[spark_type],
        )
    )


@pytest.mark.parametrize("spark_type", STORED_TYPES)
def test_nulls_and_null_markers_are_valid(spark, spark_type):
    texts = [None, " NA ", *NULL_MARKERS]
    assert evaluate_column_function(
        spark, lambda text: is_invalid(text, F.lit(spark_type)), texts
    ) == [False] * len(texts)


@given(
    texts=st.lists(st.text("0123456789+-.eE ", max_size=7), min_size=60, max_size=60)
)
def test_double_conversion_matches_python_float(spark, texts):
    def parse_double(text: str) -> float | None:
        is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_number and math.isfinite(float(text)) else None

    assert evaluate_column_function(
        spark, lambda text: convert(text, "double"), texts
    ) == list(map(parse_double, texts))


def test_rejects_unsupported_storage_type(spark):
    with pytest.raises(ValueError, match="cannot store int"):
        convert(F.lit("1"), "int")


def test_cast_rows_applies_schema_and_reports_each_cast_error(spark):
    raw_df = make_df(
        spark,
        "id bigint, `a.b` string, order string, unused string",
        [(1, "1.5", "true", ""), (2, "NA", None, ""), (3, " x ", "maybe", "")],
    )
    typed_df, rejected_df = cast_rows(raw_df, "order boolean, `a.b` double, id bigint")
    assert typed_df.dtypes == [
        ("order", "boolean"),
        ("a.b", "double"),
        ("id", "bigint"),
    ]
    assert collect_sorted_rows(typed_df) == [(None, None, 2), (True, 1.5, 1)]
    assert collect_sorted_rows(rejected_df.select("id", F.inline("faults"))) == [
        (3, "a.b", "bad_value", "double", " x "),
        (3, "order", "bad_value", "boolean", "maybe"),
    ]
