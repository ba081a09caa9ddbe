"""Query entry points for the seven warehouse views."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import views
from ledgerhound.queries.plain_sql import WAREHOUSE_CTES
from ledgerhound.warehouse import open_warehouse


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a risk score of at least 60."""
    return views.high_risk_transactions(open_warehouse(spark, data_dir).fact)


HIGH_RISK_TRANSACTIONS_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, sender_account, receiver_account, amount, risk_score, priority, type
FROM fact WHERE priority IN ('Critical', 'High')
"""


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders with a confirmed fraud or an average risk score of at least 60."""
    return views.high_risk_customers(open_warehouse(spark, data_dir).customers)


HIGH_RISK_CUSTOMERS_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, total_transactions, fraud_transactions, average_risk_score, account_drained_count
FROM customers WHERE high_risk_customer_flag
"""


def daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fraud summary, ordered by day."""
    return views.daily_fraud(open_warehouse(spark, data_dir).daily)


DAILY_FRAUD_SQL = f"{WAREHOUSE_CTES} SELECT * FROM daily ORDER BY day"


def hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fraud summary, ordered by hour."""
    return views.hourly_fraud(open_warehouse(spark, data_dir).hourly)


HOURLY_FRAUD_SQL = f"{WAREHOUSE_CTES} SELECT * FROM hourly ORDER BY hour"


def cash_out_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash-outs confirmed as fraud."""
    return views.cash_out_fraud(open_warehouse(spark, data_dir).fact)


CASH_OUT_FRAUD_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, sender_account, amount, account_drained FROM fact WHERE is_fraud AND type = 'CASH_OUT'
"""


def transfer_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers confirmed as fraud, with their sender and receiver accounts."""
    return views.transfer_fraud(open_warehouse(spark, data_dir).fact)


TRANSFER_FRAUD_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, sender_account, receiver_account, amount, account_drained
FROM fact WHERE is_fraud AND type = 'TRANSFER'
"""


def priority_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending Critical and High cases with the sender's lifetime fraud rate and account drain count."""
    warehouse = open_warehouse(spark, data_dir)
    return views.priority_cases(warehouse.cases, warehouse.customers)


PRIORITY_CASES_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, customer_id, amount, priority, investigation_status,
    sender_historic_fraud_rate, sender_prior_drains
FROM pending WHERE risk_score >= 60
"""
