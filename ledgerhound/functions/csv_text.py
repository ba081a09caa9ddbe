"""Strict parsing of CSV lines and their numeric fields.

Spark's CSV reader repairs stray quotes, accepts thousands separators and reports all malformed lines
the same way. Financial data must be parsed without guessing, with a reason for each rejection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from ledgerhound.schemas import MONEY

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if a quote is unclosed or misplaced."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as an int. Return null for invalid text or on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def to_money(text: Column) -> Column:
    """Parse a number such as -12.5 or 1.25E7, rounding to cents with ties away from zero.

    Return null for invalid text or values that overflow `MONEY`.
    """
    # Handle extreme magnitudes before casting: as a decimal, 1E-999999999 has a billion digits.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 0.001, "0").when(
        magnitude < 10.0**MONEY.precision, text
    )
    return when(text.rlike(_NUMBER), bounded_text).try_cast(MONEY)
