"""Strict validation and parsing of CSV lines stored in a string column.

Spark's built-in `from_csv` tolerates misplaced quotes and parses strings such as `1d` or `Infinity` as numbers,
so it cannot distinguish valid lines from malformed ones that must be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import INFINITY

# Strings that represent a missing value in the source files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_split
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def missing_to_null(text: Column) -> Column:
    """Replace any value in `NULL_TOKENS` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional sign, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def parse(text: Column, data_type: str) -> Column:
    """Parse the text as a `string`, `int`, `bigint` or finite `double`. Return null if it is invalid."""
    if data_type == "string":
        return text
    number = text.try_cast(data_type)
    if data_type == "double":
        return F.when(is_decimal(text) & (F.abs(number) < INFINITY), number)
    return F.when(text.rlike(_INTEGER_PATTERN), number)
