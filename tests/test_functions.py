"""Tests for column expressions. The malformed CSV and JSON inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.csv_text import strip_bom_and_cr, join_fields, split_fields
from modelyard.functions.dates import parse_short_date, year_from_text
from modelyard.functions.draws import draw
from modelyard.functions.json_values import as_type, parse_document
from modelyard.functions.numbers import (
    finite_or_null,
    parse_decimal,
    parse_integer,
    piecewise_linear_sql,
)
from modelyard.functions.sql_text import double_sql, text_sql
from modelyard.operators.bounded import create_local_dataframe


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, finite_or_null("x"), [1.5, nan, inf, -inf, None], "double"
    ) == [1.5, None, None, None, None]
    assert evaluate(spark, finite_or_null("x"), [-(2**31)], "int") == [-(2**31)]


def test_parse_integer_accepts_only_in_range_integer_strings(spark):
    cases = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "7\n": None,
        "": None,
    }
    assert evaluate(spark, parse_integer("x", "int"), cases) == list(cases.values())


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    cases = {
        " 1.5E+1 ": 15.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e999": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
    }
    assert evaluate(spark, parse_decimal("x"), cases) == list(cases.values())


def test_pivot_determines_century_of_two_digit_years(spark):
    cases = {
        "1/31/68": date(2068, 1, 31),
        "01/31/69": date(1969, 1, 31),
        "2/30/15": None,
        "junk": None,
    }
    assert evaluate(spark, parse_short_date(F.col("x")), cases) == list(cases.values())
    assert evaluate(
        spark, parse_short_date(F.col("x"), pivot=0), ["2/29/00", "1/1/42"]
    ) == [None, date(1942, 1, 1)]
    assert evaluate(spark, year_from_text(F.col("x")), ["1969-01-31", "junk"]) == [
        1969,
        None,
    ]


def test_draw_is_derived_from_md5_prefix(spark):
    assert evaluate(spark, draw(22, "x"), [1], "bigint") == [1530137723 / 2**32]


def test_piecewise_linear_extrapolates(spark):
    expression = F.expr(piecewise_linear_sql("x", {0: 0, 10: 1, 20: 5}))
    assert evaluate(spark, expression, [-10.0, 5.0, 15.0, 30.0, None], "double") == [
        -1,
        0.5,
        3,
        9,
        None,
    ]


def test_sql_literals_round_trip(spark):
    strings = ["", "plain", "it's", "back\\slash", "${env:HOME}", "\U0001f600\n"]
    numbers = [0.1, -1e-300, 1.7976931348623157e308, inf]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(text_sql, strings), *map(double_sql, numbers))
            .first()
        )
        == strings + numbers
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_match_standard_library(spark, quoting):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"\\', k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert (
        evaluate(
            spark,
            split_fields(strip_bom_and_cr(F.col("x"))),
            buffer.getvalue().split("\n")[:-1],
        )
        == rows
    )
    assert (
        evaluate(spark, split_fields(join_fields(F.col("x"))), rows, "array<string>")
        == rows
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate(spark, split_fields(F.col("x")), ['"open', 'a"b', '"a"b', ""])
        == [None] * 4
    )


def test_parse_document_requires_single_valid_json_value(spark):
    documents = [
        '{"a": 1} x',
        '{"a": 1}]',
        '1,"x"]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "",
        None,
        ' {"a": 1}\n',
    ]
    assert evaluate(spark, parse_document(F.col("x")).isNotNull(), documents) == [
        False
    ] * 8 + [True]


def test_mismatched_json_types_are_not_coerced(spark):
    typed_col = as_type(
        parse_document(F.col("x")),
        StructType.fromDDL("s string, i int, d double, b boolean"),
    )
    documents = [
        '{"s": "1", "i": 1, "d": 1, "b": true}',
        '{"s": 1, "i": 1.5, "d": "1", "b": 1}',
        '{"S": "1"}',
        "[]",
    ]
    assert evaluate(spark, typed_col, documents) == [
        ("1", 1, 1.0, True),
        (None,) * 4,
        (None,) * 4,
        None,
    ]
