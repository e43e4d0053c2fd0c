"""Test the CSV dialect and the strict value parsers. All malformed text is synthetic test data."""

import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flightlens.functions.csv import csv_fields
from flightlens.functions.formats import two_decimals
from flightlens.functions.values import (
    normalize_cancelled,
    parse_date,
    parse_hour,
    parse_number,
    parse_time,
)
from flightlens.operators.rankings import CARRIERS_BY_ORIGIN, format_ranking
from tests import support


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame(
        support.create_arrow_table(f"value {data_type}", [(value,) for value in values])
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_csv_fields_handles_edge_cases(spark):
    cases = {
        "": [],
        ",": [""],
        "a,b": ["a", "b"],
        "a,b,": ["a", "b"],
        "a,,": ["a", ""],
        ' a , "b" ': [" a ", ' "b" '],
        '"Chicago, IL","",x': ["Chicago, IL", "", "x"],
        '"a""b",""""': ['a"b', '"'],
        'a"b,c""d': ['a"b', 'c""d'],
        '"a\\",b': ["a\\", "b"],
        'a,"never, closed,': ["a", "never, closed"],
        '"': [""],
    }
    assert evaluate(spark, csv_fields, cases) == list(cases.values())


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'late, "very" late. ' * 50_000
    line = 'a,"' + long_field.replace('"', '""') + '",b'
    assert evaluate(spark, csv_fields, [line]) == [["a", long_field, "b"]]


@settings(max_examples=15, deadline=None, database=None)
@given(
    lines=st.lists(
        st.text('a", \\é\u2028\U0001f6eb', min_size=2, max_size=12),
        min_size=40,
        max_size=100,
    )
)
def test_csv_fields_matches_standard_library(spark, lines):
    expected = [next(csv.reader([line.removesuffix(",")])) for line in lines]
    assert evaluate(spark, csv_fields, lines) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "valid", "invalid"),
    [
        (
            parse_number,
            {"-7": -7.0, "+012.50": 12.5},
            ["", "1e3", " 7", "7\n", ".5", "5.", "NaN", "7d", "７"],
        ),
        (
            parse_time,
            {"0800": 800, "5": 5, "2400": 2400},
            ["", "12:30", "-800", "08000", " 800", "800\u2028"],
        ),
        (parse_hour, {"800": 8, "0859": 8, "59": 0, "2400": 24}, ["TBD"]),
        (
            parse_date,
            {"2008-02-29": date(2008, 2, 29)},
            ["2007-02-29", "0000-01-01", "2008-1-3", "2008", ""],
        ),
        (
            normalize_cancelled,
            {"1": 1, "1.00": 1, "+01": 1, "0.00": 0, "2.00": 0, "-1": 0, "10": 0},
            ["", "N/A"],
        ),
    ],
)
def test_value_parsers_accept_only_valid_formats(spark, ansi, function, valid, invalid):
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function, [*valid, *invalid]) == [
            *valid.values(),
            *[None] * len(invalid),
        ]


def test_delays_are_formatted_with_two_decimals(spark):
    formatted = evaluate(
        spark, two_decimals, [-4.0, 0.0, -0.0, 1440.0, 2.5, -0.126, None], "double"
    )
    assert formatted == ["-4.00", "0.00", "0.00", "1440.00", "2.50", "-0.13", None]


def test_means_use_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    means = [
        15.0,
        1 / 3,
        0.0005,
        *(rng.randint(-500, 90_000) / rng.randint(1, 4000) for _ in range(5000)),
    ]
    schema = "origin string, carrier string, avg_delay double, rnk int"
    ranked = support.create_arrow_table(
        schema, [(f"{index:04d}", "AA", mean, 1) for index, mean in enumerate(means)]
    )
    lines = support.to_sorted_rows(
        format_ranking(spark.createDataFrame(ranked), CARRIERS_BY_ORIGIN)
    )
    formatted = [line.partition(":")[2] for (line,) in lines]
    assert formatted[:3] == ["15.0", "0.3333333333333333", "5.0E-4"]
    assert [Decimal(text) for text in formatted] == [
        Decimal(repr(mean)) for mean in means
    ]
