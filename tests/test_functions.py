"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import geometry, parsing, times
from blotter.functions.names import normalize_column_name, plain_name_of
from tests.build import make_dataframe


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_dataframe(spark, f"value {data_type}", ([value] for value in values))
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_parse_time_accepts_only_supported_formats(spark):
    valid = {
        "2025-07-01T18:39:00.000": datetime(2025, 7, 1, 18, 39),
        "2025-7-1 8:9:5": datetime(2025, 7, 1, 8, 9, 5),
        "2025-7-1": datetime(2025, 7, 1),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2025-03-09T02:30:00.123456": datetime(2025, 3, 9, 2, 30, 0, 123_456),
    }
    invalid = (
        *(
            "",
            "unknown",
            "2025",
            "2025-07",
            "0000-01-01",
            "07/01/2025 18:39",
            "２０２５-07-01",
        ),
        *(
            "2025-02-30",
            "2025-07-01T24:00:00",
            "2025-07-01T23:59:60",
            "2025-07-01T18:39",
        ),
        *(
            " 2025-07-01",
            "2025-07-01\n",
            "2025-07-01T18:39:00Z",
            "2025-07-01T18:39:00.1234567",
        ),
        None,
    )
    check(spark, parsing.parse_time, valid | dict.fromkeys(invalid))


def test_numeric_parsers_accept_only_finite_decimals(spark):
    valid = {
        "-141.25": -141.25,
        "+1": 1.0,
        ".5": 0.5,
        "5.": 5.0,
        "1E-3": 0.001,
        "007": 7.0,
    }
    invalid = (
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "38,2",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "REDACTED",
    )
    check(spark, parsing.parse_number, valid | dict.fromkeys(invalid))
    check(
        spark, parsing.parse_integer, {"12": 12, "-3": -3, "1.0": None, "9" * 20: None}
    )


def test_parse_json_requires_single_document_matching_schema(spark):
    invalid = (
        "",
        "null",
        "[1",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1,]",
        '["1"]',
        "1",
        "[NaN]",
        None,
    )
    cases = {" [1, 2] ": [1, 2], "[]": []} | dict.fromkeys(invalid)
    check(spark, lambda col: parsing.parse_json(col, "array<int>"), cases)


def test_elapsed_rounds_down_to_whole_days(spark):
    start = datetime(2025, 3, 8, 23)
    expected_days = {
        timedelta(hours=-1): -1,
        timedelta(microseconds=-1): -1,
        timedelta(days=-1): -1,
        timedelta(hours=2): 0,
        timedelta(days=1, microseconds=-1): 0,
        timedelta(days=1): 1,
        timedelta(days=60, hours=23): 60,
    }
    start_col = F.expr(f"TIMESTAMP_NTZ '{start}'")
    cases = {start + offset: days for offset, days in expected_days.items()}
    check(
        spark,
        lambda end_col: times.elapsed(start_col, end_col, times.DAY),
        cases,
        "timestamp_ntz",
    )


def test_column_name_normalization_matches_in_python_and_spark(spark):
    cases = {
        "NIBRS_Offense_Code": "offense_code",
        "Former NIBRS Group": "former_group",
        "a___b_": "a__b",
    }
    assert {name: normalize_column_name(name) for name in cases} == cases
    check(spark, plain_name_of, cases)


def test_point_wkt_requires_finite_coordinates(spark):
    points = [
        (-1.0, 38.25),
        (-0.0, 1e-4),
        (None, 1.0),
        (float("nan"), 1.0),
        (1.0, float("inf")),
    ]
    wkt_df = make_dataframe(spark, "longitude double, latitude double", points).select(
        geometry.point_wkt()
    )
    assert [wkt for (wkt,) in wkt_df.collect()] == [
        "POINT (-1 38.25)",
        "POINT (0 0.0001)",
        *[None] * 3,
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-180, 180) | st.floats(-1e300, 1e300), min_size=100, max_size=100
    )
)
def test_format_plain_decimal_returns_shortest_round_trip_string(spark, numbers):
    texts = evaluate(
        spark, lambda _: geometry.format_plain_decimal("value"), numbers, "double"
    )
    for number, text in zip(numbers, texts, strict=True):
        assert float(text) == number
        assert len(text) == len(np.format_float_positional(number + 0.0, trim="-"))


def test_mercator_round_trip(spark):
    points_df = make_dataframe(
        spark, "x double, y double", [(180.0, 0.0), (-141.2, 38.2), (0.0, 90.0)]
    )
    mercator_cols = geometry.degrees_to_mercator(F.col("x"), F.col("y"))
    equator, city, pole = points_df.select(
        *mercator_cols, *geometry.mercator_to_degrees(*mercator_cols)
    ).collect()
    assert equator[:2] == pytest.approx((20_037_508.342789, 0), abs=1e-6)
    assert city[2:] == pytest.approx((-141.2, 38.2), abs=1e-12)
    assert pole[1] is None
