"""Reports that answer common analyst questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, desc

from ledgerhound.functions.risk import CRITICAL_SCORE, is_suspect
from ledgerhound.functions.totals import sum_money
from ledgerhound.operators.cases import is_pending
from ledgerhound.sources.scratch import materialize


def summarize_day_fraud(fact: DataFrame, day: int) -> DataFrame:
    """Aggregate one day's fraud by payment type and size band, largest total amount first."""
    return (
        fact.filter(col("is_fraud") & (col("day") == day))
        .groupBy("type", "transaction_size")
        .agg(count("*").alias("fraud_count"), sum_money().alias("fraud_amount"))
        .orderBy(desc("fraud_amount"), "type", "transaction_size")
    )


def get_top_critical_cases(
    cases: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top pending Critical cases by amount, with each sender's account drain count."""
    sort_keys = [desc("amount"), "transaction_id"]
    critical_cases = cases.filter(is_pending() & (col("risk_score") >= CRITICAL_SCORE))
    projected = critical_cases.select("transaction_id", "customer_id", "amount")
    top_cases = materialize(
        projected.orderBy(*sort_keys).limit(limit),
        "largest",
        senders=collect_set("customer_id"),
    )
    # This filter is pushed down to the scan, so an unmaterialized customer summary aggregates only these senders.
    senders = customers.filter(col("customer_id").isin(top_cases.figures["senders"]))
    drain_counts = senders.select(
        "customer_id", col("account_drained_count").alias("sender_prior_drains")
    )
    joined = drain_counts.join(top_cases.for_join(), "customer_id").select(
        *projected.columns, "sender_prior_drains"
    )
    return joined.orderBy(*sort_keys).limit(limit)


def get_most_urgent_customer(customers: DataFrame) -> DataFrame:
    """Return the high-risk sender with the highest average risk score, breaking ties by most account drains."""
    high_risk = customers.filter("high_risk_customer_flag").select(
        "customer_id",
        "total_transactions",
        "fraud_transactions",
        "account_drained_count",
        "average_risk_score",
    )
    return high_risk.orderBy(
        desc("average_risk_score"), desc("account_drained_count"), "customer_id"
    ).limit(1)


def get_riskiest_pending_payment(fact: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the payment for the pending case with the highest risk score, breaking ties by largest amount."""
    top_case = (
        cases.filter(is_pending())
        .orderBy(desc("risk_score"), desc("amount"), "transaction_id")
        .limit(1)
    )
    payment = fact.filter(is_suspect()).join(
        broadcast(top_case), "transaction_id", "left_semi"
    )
    return payment.select(
        "transaction_id",
        "type",
        "amount",
        "sender_account",
        "receiver_account",
        "risk_score",
        "account_drained",
        "balance_change",
    )


def period_summary(daily: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Return totals over an inclusive range of days. All values are null if the range has no payments."""
    return daily.filter(col("day").between(first_day, last_day)).agg(
        F.sum("total_transactions").alias("weekly_volume"),
        F.sum("fraud_transactions").alias("weekly_fraud_volume"),
        sum_money("fraud_amount").alias("weekly_fraud_exposure"),
        F.max("highest_fraud_amount").alias("peak_fraud_event"),
    )
