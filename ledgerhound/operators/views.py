"""Views that the warehouse publishes for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from ledgerhound.functions.risk import HIGH_RISK_SCORE, is_high_risk
from ledgerhound.operators.cases import PENDING, is_pending
from ledgerhound.operators.joins import skew_aware_join

# SQL definitions of the same views for the catalog, parameterized by database name.
CATALOG_VIEWS = {
    "vw_high_risk_transactions": f"""
        SELECT transaction_id, sender_account, receiver_account, amount, risk_score, priority, type
        FROM {{database}}.fact_transactions WHERE risk_score >= {HIGH_RISK_SCORE}""",
    "vw_high_risk_customers": """
        SELECT customer_id, total_transactions, fraud_transactions, average_risk_score, account_drained_count
        FROM {database}.customer_summary WHERE high_risk_customer_flag""",
    "vw_daily_fraud": "SELECT * FROM {database}.daily_fraud_summary ORDER BY day",
    "vw_hourly_fraud": "SELECT * FROM {database}.hourly_fraud_summary ORDER BY hour",
    "vw_cashout_fraud": """
        SELECT transaction_id, sender_account, amount, account_drained
        FROM {database}.fact_transactions WHERE is_fraud AND type = 'CASH_OUT'""",
    "vw_transfer_fraud": """
        SELECT transaction_id, sender_account, receiver_account, amount, account_drained
        FROM {database}.fact_transactions WHERE is_fraud AND type = 'TRANSFER'""",
    "vw_priority_cases": f"""
        SELECT transaction_id, customer_id, amount, priority, investigation_status,
            fraud_percentage AS sender_historic_fraud_rate, account_drained_count AS sender_prior_drains
        FROM {{database}}.fraud_investigation LEFT JOIN {{database}}.customer_summary USING (customer_id)
        WHERE investigation_status = '{PENDING}' AND risk_score >= {HIGH_RISK_SCORE}""",
}


def high_risk_transactions(fact: DataFrame) -> DataFrame:
    """Return payments with a risk score of 60 or more, regardless of their fraud label."""
    return fact.filter(is_high_risk()).select(
        "transaction_id",
        "sender_account",
        "receiver_account",
        "amount",
        "risk_score",
        "priority",
        "type",
    )


def high_risk_customers(customers: DataFrame) -> DataFrame:
    """Return senders with any fraud or a high average risk score."""
    return customers.filter("high_risk_customer_flag").select(
        "customer_id",
        "total_transactions",
        "fraud_transactions",
        "average_risk_score",
        "account_drained_count",
    )


def daily_fraud(daily: DataFrame) -> DataFrame:
    return daily.orderBy("day")


def hourly_fraud(hourly: DataFrame) -> DataFrame:
    return hourly.orderBy("hour")


def _filter_fraud_by_type(fact: DataFrame, payment_type: str) -> DataFrame:
    return fact.filter(col("is_fraud") & (col("type") == payment_type))


def cash_out_fraud(fact: DataFrame) -> DataFrame:
    return _filter_fraud_by_type(fact, "CASH_OUT").select(
        "transaction_id", "sender_account", "amount", "account_drained"
    )


def transfer_fraud(fact: DataFrame) -> DataFrame:
    return _filter_fraud_by_type(fact, "TRANSFER").select(
        "transaction_id",
        "sender_account",
        "receiver_account",
        "amount",
        "account_drained",
    )


def pending_priority_cases(cases: DataFrame) -> DataFrame:
    """Return Critical and High cases that are pending review."""
    return cases.filter(is_pending() & is_high_risk())


def with_sender_metrics(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the sender's fraud rate and account drain count to each case.

    Both are lifetime metrics that include the case itself and later payments, so they leak future
    data and must not be used to train a model. Use `reports.investigation.compute_sender_history`
    for point-in-time values.
    """
    sender_metrics = customers.select(
        "customer_id",
        "total_transactions",
        col("fraud_percentage").alias("sender_historic_fraud_rate"),
        col("account_drained_count").alias("sender_prior_drains"),
    )
    return skew_aware_join(
        cases,
        sender_metrics,
        "customer_id",
        weight="total_transactions",
        row_id="transaction_id",
    )


def priority_cases(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return pending Critical and High cases enriched with sender metrics."""
    return with_sender_metrics(pending_priority_cases(cases), customers).select(
        "transaction_id",
        "customer_id",
        "amount",
        "priority",
        "investigation_status",
        "sender_historic_fraud_rate",
        "sender_prior_drains",
    )


def get_latest_watch_list_entries(entries: DataFrame) -> DataFrame:
    """Return each account's latest entry on the live mule watch list, identified by the highest transfer count."""
    count_column = "total_incoming_transfers"
    metric_columns = ["distinct_victims", "total_stolen_amount", count_column]
    return entries.groupBy("receiver_account").agg(
        *(max_by(name, count_column).alias(name) for name in metric_columns)
    )
