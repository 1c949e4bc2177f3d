"""Column expressions for parsing raw text fields.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer, optionally signed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number: digits with an optional fractional part, optionally signed.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Any number, also with an exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return (``\\z`` is the absolute end)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` with no quoting; empty trailing fields are kept."""
    return F.split(line, sep, -1)


def empty_to_null(field: Column) -> Column:
    return F.nullif(field, F.lit(""))


def is_integer_text(field: Column) -> Column:
    return field.rlike(INTEGER_PATTERN)


def is_decimal_text(field: Column) -> Column:
    return field.rlike(DECIMAL_PATTERN)


def parse_int(field: Column) -> Column:
    """A 32-bit integer, or null when the text is not one (or overflows)."""
    return F.when(is_integer_text(field), field.try_cast("int"))


def parse_float(field: Column) -> Column:
    """A 32-bit float from decimal text, else null."""
    return F.when(is_decimal_text(field), field.try_cast("float"))


def parse_double(field: Column) -> Column:
    """A double from decimal text, else null."""
    return F.when(is_decimal_text(field), field.try_cast("double"))


# A token of a whitespace-separated list: a maximal run of non-space, non-tab characters.
LIST_TOKEN_PATTERN = "[^ \t]+"
# A token that is a plain non-negative decimal integer.
DIGITS_PATTERN = r"\A[0-9]+\z"


def list_tokens(line: Column) -> Column:
    """Tokens of a space- or tab-separated line; a blank line gives ``[]``."""
    return F.coalesce(F.regexp_extract_all(line, F.lit(LIST_TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def all_digits(tokens: Column) -> Column:
    """True when every token consists only of the digits 0-9 and fits 64 bits (true for ``[]``)."""
    return F.forall(tokens, lambda t: t.rlike(DIGITS_PATTERN) & t.try_cast("bigint").isNotNull())


def int_set(tokens: Column) -> Column:
    """Tokens as distinct integers in ascending order."""
    return F.array_sort(F.array_distinct(F.transform(tokens, lambda t: t.try_cast("bigint"))))
