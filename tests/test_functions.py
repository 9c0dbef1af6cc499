from __future__ import annotations

import csv
import itertools
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import (
    percentage,
    positive_part,
    multiply_columns,
    safe_divide,
    row_mean,
    row_std,
)
from riskloom.functions.csv_text import parse, split_fields, unquote
from riskloom.functions.recoding import recode, sentinel_to_null
from riskloom.functions.sql_text import array_literal, quoted, text_literal
from riskloom.operators.missing import is_dense, is_dense_expr
from riskloom.operators.reshape import create_small_dataframe
from tests.support.odd_tables import EDGE_CASE_LEVELS


def evaluate(spark, column, schema, rows):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema).select(column).collect()
    ]


def test_division_by_zero_returns_null_unless_infinity_is_allowed(spark):
    rows = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (1.0, None), (3.0, 2.0)]
    a, b = F.col("a"), F.col("b")
    assert evaluate(spark, safe_divide(a, b), "a double, b double", rows) == [
        None
    ] * 5 + [1.5]
    with_infinity = evaluate(
        spark, safe_divide(a, b, allow_infinite=True), "a double, b double", rows
    )
    assert with_infinity == [math.inf, -math.inf, None, None, None, 1.5]


def test_row_statistics_skip_nulls_but_product_propagates_them(spark):
    rows = [(1.0, 2.0, 3.0), (1.0, None, 3.0), (5.0, None, None), (None, None, None)]
    schema = "a double, b double, c double"
    columns = ["a", "b", "c"]
    assert evaluate(spark, row_mean(columns), schema, rows) == [2, 2, 5, None]
    assert evaluate(spark, row_std(columns), schema, rows) == [
        1,
        math.sqrt(2),
        None,
        None,
    ]
    assert evaluate(spark, multiply_columns(columns), schema, rows) == [
        6,
        None,
        None,
        None,
    ]


def test_positive_part_of_null_is_zero(spark):
    assert evaluate(
        spark, positive_part(F.col("a")), "a double", [(3.0,), (0.0,), (-2.0,), (None,)]
    ) == [3, 0, 0, 0]


def test_percentage_rounds_exact_quotient_half_to_even(spark):
    counts = [
        (part, total) for total in (3, 800, 20_000) for part in range(min(total, 400))
    ]
    counts.append((3 * 10**13, 7 * 10**13))
    expected = [float(round(Fraction(100 * part, total), 2)) for part, total in counts]
    actual = evaluate(
        spark,
        percentage(F.col("a"), F.col("b")),
        "a bigint, b bigint",
        [*counts, (0, 0)],
    )
    assert actual == [*expected, None]


def test_column_is_sparse_when_rounded_missing_percentage_reaches_sixty(spark):
    expected = {
        (2, 5): True,
        (3, 5): False,
        (59_994, 100_000): True,
        (59_995, 100_000): False,
        (0, 0): False,
    }
    assert evaluate(
        spark, is_dense_expr(F.col("a"), F.col("b")), "a bigint, b bigint", expected
    ) == list(expected.values())
    assert [is_dense(*counts) for counts in expected] == list(expected.values())


def test_sentinel_is_replaced_with_null(spark):
    assert evaluate(
        spark, sentinel_to_null("a", 365243), "a int", [(365243,), (-10,), (None,)]
    ) == [None, -10, None]


@pytest.mark.parametrize("code", ["c", "1 ", None])
def test_recode_raises_on_unknown_code(spark, code):
    recoded = recode("a", {"C": 0, "1": 1})
    assert evaluate(spark, recoded, "a string", [("C",), ("1",)]) == [0, 1]
    with pytest.raises(
        Exception, match=f"a must be one of C, 1, but is {code or 'null'}"
    ):
        evaluate(spark, recoded, "a string", [(code,)])


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    strings = [level for level in EDGE_CASE_LEVELS if level is not None]
    assert (
        list(spark.range(1).selectExpr(*map(text_literal, strings)).first()) == strings
    )
    assert (
        spark.range(1).select(array_literal(EDGE_CASE_LEVELS, "string")).first()[0]
        == EDGE_CASE_LEVELS
    )
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).first()[0] == 0


def test_array_literal_preserves_numeric_precision(spark):
    doubles = [0.1, 1 / 3, 5e-324, 1.7976931348623157e308, None]
    longs = [2**63 - 1, 2**53 + 1]
    row = (
        spark.range(1)
        .select(array_literal(doubles, "double"), array_literal(longs, "bigint"))
        .first()
    )
    assert list(row) == [doubles, longs]


def test_split_fields_accepts_quoted_fields_and_rejects_malformed_quotes(spark):
    # The malformed lines are synthetic.
    fields_by_line = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        'a"b': None,
        '"a': None,
        '"a" ,b': None,
    }
    split_expr = F.transform(split_fields(F.col("a")), unquote)
    assert evaluate(spark, split_expr, "a string", zip(fields_by_line)) == list(
        fields_by_line.values()
    )


def test_split_fields_matches_python_csv_reader_on_all_short_lines(spark):
    def parse_reference(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        valid_encodings = [
            ('"' + f.replace('"', '""') + '"', *([] if '"' in f else [f]))
            for f in fields
        ]
        return (
            fields
            if line in map(",".join, itertools.product(*valid_encodings))
            else None
        )

    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a," ', repeat=length)
    ]
    split_expr = F.transform(split_fields(F.col("a")), unquote)
    assert evaluate(spark, split_expr, "a string", zip(lines)) == list(
        map(parse_reference, lines)
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "int",
            {
                " +7 ": 7,
                "-0": 0,
                "2147483648": None,
                "1.0": None,
                "1e3": None,
                "7\n": None,
            },
        ),
        (
            "double",
            {
                ".5": 0.5,
                "5.": 5,
                " -3E2": -300,
                "1e999": None,
                "1d": None,
                "Infinity": None,
                ".": None,
            },
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, data_type, expected):
    assert evaluate(
        spark, parse(F.col("a"), data_type), "a string", zip(expected)
    ) == list(expected.values())
