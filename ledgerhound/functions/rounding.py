"""Division helpers that round the exact quotient only once.

Dividing and then rounding causes double rounding, because Spark limits the scale of a decimal
quotient. When the divisor is a count of billions of rows, this can change the last digit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    lit,
    signum,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

# The widest operand types for which every intermediate value in `divide_decimal` fits in 38 digits.
_DIVIDEND_TYPE = DecimalType(27, 2)
_DIVISOR_TYPE = DecimalType(22, 2)


def _decimal_unit(places: int) -> Column:
    return lit(Decimal(1).scaleb(-places))


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers, rounding half up. Return null if the denominator is 0."""
    doubled_denominator = when(denominator > 0, denominator * 2)
    return call_function("div", numerator * 2 + denominator, doubled_denominator)


def percentage(subset_count: Column, total_count: Column, places: int = 2) -> Column:
    """Return a subset's count as a percentage of the total, rounded half up, or null if the total is 0."""
    unscaled_value = divide_half_up(subset_count * (100 * 10**places), total_count)
    return (
        unscaled_value.cast(DecimalType(places + 3, 0)) * _decimal_unit(places)
    ).cast(DecimalType(places + 3, places))


def divide_decimal(
    dividend: Column, divisor: Column, result_type: DecimalType, half_even: bool = False
) -> Column:
    """Divide signed amounts or counts, rounding to the scale of `result_type` (at most six places).

    Ties round away from zero unless `half_even` is set. Return null if the divisor is 0 or
    the quotient overflows `result_type`.
    """
    dividend = dividend.cast(_DIVIDEND_TYPE)
    divisor = divisor.cast(_DIVISOR_TYPE)
    # Subtracting this remainder truncates the quotient one digit past the target scale.
    remainder = try_mod(dividend, divisor * _decimal_unit(result_type.scale + 1))
    truncated = try_divide(dividend - remainder, divisor)
    if not half_even:
        return F.round(truncated, result_type.scale).try_cast(result_type)
    # A quotient truncated to the midpoint was actually past it, so it must not be treated as a tie.
    sticky_digit = (signum(remainder) * signum(divisor)).cast("int") * _decimal_unit(
        result_type.scale + 2
    )
    return bround(truncated + sticky_digit, result_type.scale).try_cast(result_type)
