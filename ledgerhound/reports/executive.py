"""KPIs and trends for executive reporting.

Window functions here run over the daily summary or the five payment types, never over individual payments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag
from pyspark.sql.types import DecimalType

from ledgerhound.functions.rounding import percentage, divide_decimal
from ledgerhound.functions.totals import sum_money
from ledgerhound.schemas import MONEY_TOTAL

# Growth rates and shares of possibly negative amounts are unbounded, so they need a wide decimal type.
_WIDE_PERCENT_TYPE = DecimalType(20, 2)


def exposure(daily: DataFrame) -> DataFrame:
    """Return the all-time payment count, fraud count, fraud rate and fraud loss."""
    payment_count = F.sum("total_transactions")
    fraud_count = F.sum("fraud_transactions")
    return daily.agg(
        payment_count.alias("overall_volume"),
        fraud_count.alias("overall_fraud_volume"),
        percentage(fraud_count, payment_count, places=4).alias("fraud_rate_percentage"),
        sum_money("fraud_amount").alias("total_fraud_exposure_usd"),
    )


def severity(daily: DataFrame) -> DataFrame:
    """Return the average and maximum fraud amount. The average is over all frauds, not over daily averages."""
    average_amount = divide_decimal(
        F.sum("fraud_amount"), F.sum("fraud_transactions"), DecimalType(19, 6)
    )
    return daily.agg(
        average_amount.alias("true_average_fraud_amount"),
        F.max("highest_fraud_amount").alias("all_time_highest_fraud_amount"),
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    return daily.select(
        "day", "total_transactions", "fraud_transactions", "fraud_amount"
    ).orderBy("day")


def hourly_trend(hourly: DataFrame) -> DataFrame:
    return hourly.select("hour", "fraud_count", "fraud_amount").orderBy("hour")


def daily_growth(daily: DataFrame) -> DataFrame:
    """Compute day-over-day growth in fraud losses, skipping days without payments.

    The growth rate is null when the previous loss is 0.
    """
    previous_amount = col("previous_day_amount")
    lagged = daily.select(
        "day",
        "fraud_amount",
        lag("fraud_amount").over(Window.orderBy("day")).alias("previous_day_amount"),
    )
    growth_rate = divide_decimal(
        (col("fraud_amount") - previous_amount) * 100,
        previous_amount,
        _WIDE_PERCENT_TYPE,
    )
    return lagged.withColumn("dod_growth_rate", growth_rate).orderBy("day")


def running_total(daily: DataFrame) -> DataFrame:
    """Return daily and cumulative fraud losses."""
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "day",
        col("fraud_amount").alias("daily_fraud"),
        F.sum("fraud_amount")
        .over(cumulative_window)
        .cast(MONEY_TOTAL)
        .alias("cumulative_fraud"),
    ).orderBy("day")


def type_share(fact: DataFrame) -> DataFrame:
    """Return each payment type's fraud loss and percentage of total losses, largest first."""
    losses = (
        fact.filter("is_fraud")
        .groupBy("type")
        .agg(sum_money().alias("type_fraud_amount"))
    )
    loss = col("type_fraud_amount")
    share = divide_decimal(loss * 100, col("all_losses"), _WIDE_PERCENT_TYPE).alias(
        "percentage_of_total_fraud"
    )
    with_total = losses.withColumn("all_losses", F.sum(loss).over(Window.partitionBy()))
    return with_total.select("type", loss, share).orderBy(loss.desc(), "type")


def type_volume(fact: DataFrame) -> DataFrame:
    """Count payments by type, most frequent first."""
    counts = fact.groupBy("type").agg(count("*").alias("transaction_count"))
    return counts.orderBy(desc("transaction_count"), "type")
