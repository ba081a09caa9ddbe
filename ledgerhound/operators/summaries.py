"""Customer, daily and hourly summaries of the fact table.

Each is a single aggregation with partial aggregation before the shuffle, so a heavily skewed sender
or day contributes at most one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from ledgerhound import schemas
from ledgerhound.functions.risk import HIGH_RISK_SCORE
from ledgerhound.functions.rounding import divide_half_up, percentage, divide_decimal
from ledgerhound.functions.totals import fraud_loss_amount, sum_money

_SUMS = (
    "total_transactions",
    "fraud_transactions",
    "account_drained_count",
    "amount_total",
    "risk_score_total",
)


def aggregate_sender_totals(fact: DataFrame) -> DataFrame:
    """Return the unrounded per-sender totals used to build the customer summary."""
    return fact.groupBy(col("sender_account").alias("customer_id")).agg(
        count("*").alias("total_transactions"),
        count_if("is_fraud").alias("fraud_transactions"),
        count_if("account_drained").alias("account_drained_count"),
        F.sum("amount").alias("amount_total"),
        F.sum("risk_score").alias("risk_score_total"),
        F.max("amount").alias("highest_transaction"),
    )


def compute_sender_deltas(
    added_totals: DataFrame, removed_totals: DataFrame
) -> DataFrame:
    """Union the added sender totals with the negated removed ones, whose maximum becomes `highest_lost`."""
    negated = removed_totals.withColumns({name: -col(name) for name in _SUMS})
    removed_deltas = negated.withColumnRenamed("highest_transaction", "highest_lost")
    return added_totals.unionByName(removed_deltas, allowMissingColumns=True)


def apply_sender_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply `compute_sender_deltas` output to sender totals. The maximum is null if it may have been removed."""
    previous = totals.select(
        "customer_id", *_SUMS, col("highest_transaction").alias("highest_before")
    )
    previous_max, added_max, removed_max = (
        F.max(name)
        for name in ("highest_before", "highest_transaction", "highest_lost")
    )
    is_max_known = (
        removed_max.isNull()
        | (removed_max < previous_max)
        | (added_max >= previous_max)
    )
    sums = [
        F.sum(name).cast(deltas.schema[name].dataType).alias(name) for name in _SUMS
    ]
    by_sender = previous.unionByName(deltas, allowMissingColumns=True).groupBy(
        "customer_id"
    )
    return by_sender.agg(
        *sums,
        when(is_max_known, greatest(previous_max, added_max)).alias(
            "highest_transaction"
        )
    )


def with_customer_metrics(totals: DataFrame) -> DataFrame:
    """Add the fraud rate, averages and high-risk flag to the output of `aggregate_sender_totals`.

    A sender is high-risk if it has any fraud, or an average score of 60 or more before rounding.
    """
    txn_count = col("total_transactions")
    fraud_count = col("fraud_transactions")
    score_sum = col("risk_score_total")
    return totals.withColumns(
        {
            "fraud_percentage": percentage(fraud_count, txn_count),
            "average_amount": divide_decimal(
                col("amount_total"), txn_count, schemas.MONEY
            ),
            "average_risk_score": divide_half_up(score_sum, txn_count).cast("int"),
            "high_risk_customer_flag": (fraud_count > 0)
            | (score_sum >= txn_count * HIGH_RISK_SCORE),
        }
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    """Return one row of lifetime metrics per sender. Accounts that only receive payments are excluded."""
    return with_customer_metrics(aggregate_sender_totals(fact)).select(
        schemas.CUSTOMERS.names
    )


def hour_totals(fact: DataFrame) -> DataFrame:
    """Aggregate payments by day and hour, for `days_of` and `hours_of` to roll up."""
    return _aggregate_by_period(_to_partial_aggregates(fact), "day", "hour")


def build_daily_summary(fact: DataFrame) -> DataFrame:
    """Return one row per day with payments. Days without fraud have zero amounts and a null average."""
    return days_of(_to_partial_aggregates(fact))


def build_hourly_summary(fact: DataFrame) -> DataFrame:
    """Return one row per hour of the day with payments, aggregated across all days."""
    return hours_of(_to_partial_aggregates(fact))


def days_of(totals: DataFrame) -> DataFrame:
    """Roll up the output of `hour_totals` into the daily summary."""
    fraud_count = col("fraud_transactions")
    metrics = {
        "fraud_percentage": percentage(fraud_count, col("total_transactions")),
        "average_fraud_amount": divide_decimal(
            col("fraud_amount"), fraud_count, schemas.MONEY
        ),
    }
    return (
        _aggregate_by_period(totals, "day")
        .withColumns(metrics)
        .select(schemas.DAILY.names)
    )


def hours_of(totals: DataFrame) -> DataFrame:
    """Roll up the output of `hour_totals` into the hourly summary."""
    fraud_count = col("fraud_transactions")
    fraud_rate = percentage(fraud_count, col("total_transactions")).alias("fraud_rate")
    return _aggregate_by_period(totals, "hour").select(
        "hour", fraud_count.alias("fraud_count"), "fraud_amount", fraud_rate
    )


def _to_partial_aggregates(fact: DataFrame) -> DataFrame:
    """Convert each payment to a single-row partial aggregate."""
    return fact.withColumns(
        {
            "total_transactions": lit(1),
            "fraud_transactions": when(col("is_fraud"), 1).otherwise(0),
            "fraud_amount": fraud_loss_amount(),
            "highest_fraud_amount": fraud_loss_amount(),
        }
    )


def _aggregate_by_period(totals: DataFrame, *period_columns: str) -> DataFrame:
    return totals.groupBy(*period_columns).agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("fraud_transactions").alias("fraud_transactions"),
        sum_money("fraud_amount").alias("fraud_amount"),
        F.max("highest_fraud_amount").alias("highest_fraud_amount"),
    )
