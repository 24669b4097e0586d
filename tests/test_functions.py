import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clicklens.functions import clicks, members, numbers, times
from clicklens.storage import create_small_dataframe


@pytest.fixture
def apply(spark):
    def apply(function, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(function(F.col("value"))).collect()]

    return apply


def test_parse_decimal_accepts_spaces_sign_and_exponent(apply):
    assert apply(numbers.parse_decimal, ["12.5", " 45 ", "1.2e+03", "-.5", "5."]) == [
        12.5,
        45,
        1200,
        -0.5,
        5,
    ]


def test_parse_decimal_returns_null_for_invalid_input(apply):
    texts = [
        None,
        "",
        " ",
        "15,50",
        "12 000",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "9\n",
        "\t9",
        "١٢",
        ".",
    ]
    assert apply(numbers.parse_decimal, texts) == [None] * len(texts)


def test_parse_integer_accepts_only_plain_64_bit_integers(apply):
    texts = ["07", "+3", str(-(2**63)), str(2**63), " 1", "1.0", ""]
    assert apply(numbers.parse_integer, texts) == [
        7,
        3,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_fill_missing_replaces_null_nan_and_infinity(apply):
    assert apply(
        numbers.fill_missing, [0.0, None, math.nan, math.inf, -math.inf], "double"
    ) == [0, -1, -1, -1, -1]


def test_fill_missing_preserves_bigint_precision(apply):
    assert apply(numbers.fill_missing, [2**63 - 1, None], "bigint") == [2**63 - 1, -1]


def test_bin_lower_edge_is_inclusive(apply):
    def get_lower_edge(value):
        return numbers.bin_lower_edge(
            numbers.bin_index(value, 5, origin=1), 5, origin=1
        )

    assert apply(get_lower_edge, [1.0, 5.9, 6.0, 0.0], "double") == [1, 1, 6, -4]


def test_parse_time_ignores_fractional_seconds_and_offset(apply):
    texts = [
        "2015-05-01 07:00:00",
        "2015-05-01 07:00:00.9",
        "2015-05-01 07:00:00+03:00",
    ]
    assert apply(times.parse_time, texts) == [datetime(2015, 5, 1, 7)] * 3


def test_parse_time_returns_null_for_invalid_values_and_formats(apply):
    texts = [
        "2015-02-30 10:00:00",
        "2015-05-01",
        "2015-05-01T07:00:00",
        "2015-5-1 07:00:00.00",
        "2015-05-01 24:00:00",
    ]
    assert apply(times.parse_time, [*texts, "junk", "", None]) == [None] * 8


def test_timestamp_in_dst_gap_is_preserved(apply):
    def extract_date_parts(text):
        timestamp = times.parse_time(text)
        return F.struct(
            *times.date_parts(timestamp, "view", as_text=True).values(),
            times.truncate_to_hour(timestamp),
        )

    assert apply(extract_date_parts, ["2024-03-10 02:30:00"]) == [
        ("2024", "03", "10", "02", datetime(2024, 3, 10, 2))
    ]


def test_weeks_start_on_monday(apply):
    timestamps = [datetime(2024, 1, 7, 23, 59), datetime(2024, 1, 8)]
    assert apply(times.week_start, timestamps, "timestamp_ntz") == [
        date(2024, 1, 1),
        date(2024, 1, 8),
    ]


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        (None, [1, 2, None]),
        ([1], [1]),
        ([1, None], [1, None]),
        ([None], [None]),
        ([], []),
    ],
)
def test_filter_matches_null_only_when_selected_or_unset(spark, chosen, expected):
    df = create_small_dataframe(spark, [(1,), (2,), (None,)], "code int").where(
        members.matches_filters({"code": chosen})
    )
    assert [code for (code,) in df.collect()] == expected
    assert members.filters_allow_nulls({"code": chosen}) == (None in expected)


def test_position_in_custom_sort_order(apply):
    assert apply(
        lambda value: members.position_in_order(value, ["b", "a"]), ["a", "b", "c"]
    ) == [2, 1, None]


def test_clip_probability_preserves_null(apply):
    assert apply(clicks.clip_probability, [0.0, 0.3, 1.0, None], "double") == [
        1e-15,
        0.3,
        1 - 1e-15,
        None,
    ]


def test_cross_entropy_is_finite_for_click_with_zero_probability(apply):
    assert apply(
        lambda score: clicks.cross_entropy(F.lit(1), score), [0.0], "double"
    ) == [pytest.approx(34.538776)]
