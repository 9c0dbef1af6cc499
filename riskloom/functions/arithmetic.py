"""Row-wise arithmetic on nullable numeric columns. These expressions never raise, with or without ANSI mode."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the sum of the terms: null if any term is null, and 0 if there are no terms."""
    return reduce(operator.add, terms, F.lit(0))


def multiply_columns(columns: Iterable[str]) -> Column:
    """Return the product of the columns, or null if any of them is null."""
    return reduce(operator.mul, map(F.col, columns))


def safe_divide(
    dividend: Column, divisor: Column, *, allow_infinite: bool = False
) -> Column:
    """Return the quotient, or null if the divisor is zero.

    With `allow_infinite`, follow floating-point division instead: a non-zero number divided by zero
    is infinite, and only zero divided by zero is null.
    """
    quotient = F.try_divide(dividend, divisor)
    if not allow_infinite:
        return quotient
    return F.when(
        (divisor == 0) & (dividend != 0), F.signum(dividend) * INFINITY
    ).otherwise(quotient)


def positive_part(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return F.when(value > 0, value).otherwise(0.0)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all values are null."""
    return F.try_divide(
        sum_columns(F.coalesce(name, F.lit(0.0)) for name in columns),
        _count_non_null(columns),
    )


def row_std(columns: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation of the non-null values, or null if there are fewer than two."""
    mean = row_mean(columns)
    non_null_count = _count_non_null(columns)
    sum_of_squares = sum_columns(
        F.coalesce((F.col(name) - mean) ** 2, F.lit(0.0)) for name in columns
    )
    return F.when(
        non_null_count > 1, F.sqrt(F.try_divide(sum_of_squares, non_null_count - 1))
    )


def _count_non_null(columns: Sequence[str]) -> Column:
    return sum_columns(F.isnotnull(name).cast("int") for name in columns)


def percentage(count: Column, total: Column) -> Column:
    """Return `100 * count / total`, rounded half to even to two decimal places, or null if `total` is 0.

    Rounding uses integer arithmetic because a double cannot represent a tie such as 59.995 exactly.
    """
    scaled = count.cast("bigint") * 10_000
    divisor = F.nullif(total, F.lit(0))
    hundredths = F.call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (hundredths % 2 == 1)
    )
    return (hundredths + should_round_up.cast("int")) / 100
