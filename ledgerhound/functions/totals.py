"""Monetary aggregates shared across tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerhound.schemas import MONEY_TOTAL


def sum_money(amount: Column | str = "amount") -> Column:
    """Return the exact sum of `amount`, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def fraud_loss_amount() -> Column:
    """Return the amount for fraudulent payments and 0 otherwise."""
    return when(col("is_fraud"), col("amount")).otherwise(0)
