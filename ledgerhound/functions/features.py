"""Per-payment features, as expressions over the ledger's columns.

Payment types are matched exactly, including case and whitespace, and conditions on nulls are treated
as false. No feature reads the fraud label.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    pmod,
    repeat,
    when,
)

from ledgerhound.schemas import MONEY_CHANGE

HOURS_PER_DAY = 24
ID_DIGITS = 8

# Payment types that move money out of the sender's account.
OUTGOING_TYPES = ("TRANSFER", "CASH_OUT")

# Maximum deviation from the expected balance that still counts as consistent.
BALANCE_TOLERANCE = Decimal("0.01")


class SizeBandThresholds(NamedTuple):
    """The minimum amount for each size band above Routine."""

    significant: int | Decimal = 100_000
    high_value: int | Decimal = 441_000
    extreme: int | Decimal = 1_500_000


def transaction_id(position_col: str = "txn_no") -> Column:
    """Return TXN followed by the payment's position, zero-padded to eight digits and never truncated."""
    digits = col(position_col).cast("string")
    return concat(lit("TXN"), repeat(lit("0"), ID_DIGITS - length(digits)), digits)


def zero_based_transaction_id(position_col: str = "txn_no") -> Column:
    """Return TXN_ followed by the payment's zero-based position, the id format used by balance audits."""
    return concat(lit("TXN_"), (col(position_col) - 1).cast("string"))


def hour_of_day(first_step: int = 1) -> Column:
    """Return the hour of day (0 to 23), where day 1 starts at `first_step`."""
    return pmod(col("step").cast("long") - first_step, HOURS_PER_DAY).cast("int")


def day_number(first_step: int = 1, step: str = "step") -> Column:
    """Return the day number, where day 1 starts at `first_step`. Earlier steps map to day 0 or below."""
    return (floor((col(step).cast("long") - first_step) / HOURS_PER_DAY) + 1).cast(
        "int"
    )


def is_in_day_range(first_day: int, last_day: int) -> Column:
    """Check whether a payment is in an inclusive day range, using `step` to allow predicate pushdown."""
    return col("step").between(
        (first_day - 1) * HOURS_PER_DAY + 1, last_day * HOURS_PER_DAY
    )


def size_band(thresholds: SizeBandThresholds = SizeBandThresholds()) -> Column:
    """Return the highest band whose threshold the amount meets, or Routine for smaller and null amounts."""
    amount = col("amount")
    return (
        when(amount >= thresholds.extreme, "Extreme")
        .when(amount >= thresholds.high_value, "High-Value")
        .when(amount >= thresholds.significant, "Significant")
        .otherwise("Routine")
    )


def is_outgoing() -> Column:
    return col("type").isin(*OUTGOING_TYPES)


def type_risk() -> Column:
    """Return High for outgoing payments and Low otherwise."""
    return when(is_outgoing(), "High").otherwise("Low")


def tiered_type_risk() -> Column:
    """Return High for transfers, Medium for cash-outs and Low otherwise."""
    payment_type = col("type")
    return (
        when(payment_type == "TRANSFER", "High")
        .when(payment_type == "CASH_OUT", "Medium")
        .otherwise("Low")
    )


def balance_change() -> Column:
    """Return the change in the sender's balance, negative for outflows."""
    return (col("newbalanceorig") - col("oldbalanceorg")).cast(MONEY_CHANGE)


def account_drained() -> Column:
    """Check whether an outgoing payment reduced a positive balance to zero."""
    is_drained = (
        is_outgoing() & (col("oldbalanceorg") > 0) & (col("newbalanceorig") == 0)
    )
    return coalesce(is_drained, lit(False))


def balance_discrepancy() -> Column:
    """Return the absolute difference between the sender's new and expected balances.

    Only outgoing payments are expected to change the balance, so an ordinary purchase or deposit
    shows a discrepancy equal to its amount.
    """
    expected_balance = col("oldbalanceorg") - when(
        is_outgoing(), col("amount")
    ).otherwise(0)
    return F.abs(col("newbalanceorig") - expected_balance)


def balance_inconsistent() -> Column:
    return coalesce(balance_discrepancy() > BALANCE_TOLERANCE, lit(False))
