"""Queries that answer common analyst questions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES
from ledgerhound.reports import questions
from ledgerhound.warehouse import open_warehouse


def day_breakdown(spark: SparkSession, data_dir: str, day: int = 14) -> DataFrame:
    """Summarize one day's fraud by payment type and size band."""
    return questions.summarize_day_fraud(
        open_warehouse(spark, data_dir).fact_of_days(day, day), day
    )


DAY_BREAKDOWN_SQL = f"""{WAREHOUSE_CTES}
SELECT type, transaction_size, count(*) AS fraud_count, sum(amount) AS fraud_amount
FROM fact WHERE is_fraud AND day = 14 GROUP BY ALL ORDER BY 4 DESC, 1, 2
"""


def top_critical(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top Critical cases pending review, ranked by amount."""
    warehouse = open_warehouse(spark, data_dir)
    return questions.get_top_critical_cases(warehouse.cases, warehouse.customers, limit)


TOP_CRITICAL_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, customer_id, amount, sender_prior_drains
FROM pending WHERE risk_score >= 80 ORDER BY amount DESC, transaction_id LIMIT 10
"""


def urgent_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-risk customer to investigate first."""
    return questions.get_most_urgent_customer(open_warehouse(spark, data_dir).customers)


URGENT_CUSTOMER_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, total_transactions, fraud_transactions, account_drained_count, average_risk_score
FROM customers WHERE high_risk_customer_flag ORDER BY 5 DESC, 4 DESC, 1 LIMIT 1
"""


def riskiest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment for the pending case with the highest risk score."""
    warehouse = open_warehouse(spark, data_dir)
    return questions.get_riskiest_pending_payment(warehouse.fact, warehouse.cases)


RISKIEST_PENDING_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, type, amount, sender_account, receiver_account, risk_score, account_drained, balance_change
FROM fact SEMI JOIN pending USING (transaction_id) ORDER BY risk_score DESC, amount DESC, transaction_id LIMIT 1
"""


def period_summary(
    spark: SparkSession, data_dir: str, first_day: int = 1, last_day: int = 7
) -> DataFrame:
    """Return totals for an inclusive range of days, defaulting to the first week."""
    daily_df = open_warehouse(spark, data_dir).daily_of_days(first_day, last_day)
    return questions.period_summary(daily_df, first_day, last_day)


PERIOD_SUMMARY_SQL = f"""{WAREHOUSE_CTES}
SELECT nullif(count(*), 0) AS weekly_volume,
    CAST(sum(if(is_fraud, 1, 0)) AS BIGINT) AS weekly_fraud_volume,
    sum(if(is_fraud, amount, 0)) AS weekly_fraud_exposure,
    max(if(is_fraud, amount, 0)) AS peak_fraud_event
FROM fact WHERE day BETWEEN 1 AND 7
"""
