"""Test decimal division and rounding against exact fractions."""

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import DecimalType

from ledgerhound.functions.rounding import percentage, divide_decimal

FEW_LARGE_EXAMPLES = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
CENTS = st.integers(-(10**20), 10**20) | st.integers(-800, 800)


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


@FEW_LARGE_EXAMPLES
@given(
    st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=200),
    st.sampled_from([2, 6]),
)
@example(
    [
        (201, 200),
        (-201, 200),
        (100, 800),
        (300, -800),
        (5, 0),
        (10**18 - 1, 200 * 10**18),
    ],
    2,
)
@example(
    [
        (10**18 + 1, 200 * 10**18),
        (-(10**18) - 1, 200 * 10**18),
        (10**18 + 1, -200 * 10**18),
    ],
    2,
)
def test_divide_decimal_rounds_exact_quotient(spark, pairs, scale):
    columns = [
        pa.array([Decimal(cents) / 100 for cents in operands], pa.decimal128(22, 2))
        for operands in zip(*pairs)
    ]
    dividend = col("dividend")
    divisor = col("divisor")
    result_type = DecimalType(30, scale)
    result_df = spark.createDataFrame(
        pa.table(columns, names=["dividend", "divisor"])
    ).select(
        divide_decimal(dividend, divisor, result_type),
        divide_decimal(dividend, divisor, result_type, half_even=True),
    )
    quotients = [
        Fraction(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]
    expected = [
        (
            (None, None)
            if q is None
            else (round_half_away_from_zero(q, scale), round(q, scale))
        )
        for q in quotients
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_divide_decimal_returns_null_on_overflow(spark):
    assert (
        spark.range(1)
        .select(divide_decimal(lit(10**6), lit(1), DecimalType(5, 2)))
        .first()[0]
        is None
    )


def test_percentage_rounds_correctly_for_all_small_counts(spark):
    counts_df = spark.range(0, 170).select(
        col("id").alias("whole"), explode(sequence(lit(0), "id")).alias("part")
    )
    for whole, part, actual in counts_df.select(
        "*", percentage(col("part"), col("whole"))
    ).collect():
        assert actual == (
            round_half_away_from_zero(Fraction(100 * part, whole), 2) if whole else None
        )
