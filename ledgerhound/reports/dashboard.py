"""Datasets for the fraud dashboard's charts and feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when
from pyspark.sql.types import DecimalType

from ledgerhound import schemas
from ledgerhound.functions.rounding import divide_decimal
from ledgerhound.functions.totals import fraud_loss_amount, sum_money
from ledgerhound.operators import views

# Cases must exceed this amount to appear in the dashboard feed and trigger a live alert.
FEED_MIN_AMOUNT = 50_000


def largest_payments(fact: DataFrame, limit: int = 20) -> DataFrame:
    payments = fact.select(
        "transaction_id",
        "sender_account",
        "receiver_account",
        "type",
        "amount",
        "risk_score",
    )
    return payments.orderBy(desc("amount"), "transaction_id").limit(limit)


def size_distribution(fact: DataFrame) -> DataFrame:
    """Return the payment count and total amount for each size band."""
    return fact.groupBy("transaction_size").agg(
        count("*").alias("volume"), sum_money().alias("total_amount")
    )


def moving_average(daily: DataFrame) -> DataFrame:
    """Compute the trailing three-day moving average of fraud losses, skipping days without payments."""
    window = Window.orderBy("day").rowsBetween(-2, Window.currentRow)
    rolling = daily.withColumns(
        {"losses": F.sum("fraud_amount").over(window), "days": count("*").over(window)}
    )
    return rolling.select(
        "day",
        col("fraud_amount").alias("daily_fraud"),
        divide_decimal(col("losses"), col("days"), DecimalType(24, 6)).alias(
            "moving_avg_3_day"
        ),
    ).orderBy("day")


def peak_hours(hourly: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top three-hour windows by fraud count. Windows overlap and don't cross midnight."""
    window = Window.orderBy("hour").rowsBetween(Window.currentRow, 2)
    rolling = hourly.select(
        col("hour").alias("hour_block_start"),
        F.sum("fraud_count").over(window).alias("rolling_3_hour_fraud_count"),
    )
    return rolling.orderBy(
        desc("rolling_3_hour_fraud_count"), "hour_block_start"
    ).limit(limit)


def daily_by_type(fact: DataFrame) -> DataFrame:
    """Return daily totals with separate columns for cash-out and transfer fraud amounts.

    A type's amount is null on days when it has no fraud, so charts show a gap.
    """

    def sum_fraud_amount(payment_type: str) -> Column:
        return sum_money(
            when(col("is_fraud") & (col("type") == payment_type), col("amount"))
        )

    daily_totals = fact.groupBy("day").agg(
        count("*").alias("total_transactions"),
        count_if("is_fraud").alias("fraud_transactions"),
        sum_money(fraud_loss_amount()).alias("fraud_amount"),
        sum_fraud_amount("CASH_OUT").alias("cash_out_fraud_amount"),
        sum_fraud_amount("TRANSFER").alias("transfer_fraud_amount"),
    )
    return daily_totals.orderBy("day")


def case_feed(
    cases: DataFrame, customers: DataFrame, min_amount: int = FEED_MIN_AMOUNT
) -> DataFrame:
    """Return pending Critical and High cases strictly above `min_amount`."""
    return views.priority_cases(
        cases.filter(col("amount") > min_amount), customers
    ).select(schemas.ALERTS.names)
