"""Case queues and investigation reports for fraud analysts and their managers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES, percent
from ledgerhound.reports import investigation
from ledgerhound.reports.investigation import (
    HIGH_VALUE_THRESHOLD,
    LARGE_CASH_OUT_THRESHOLD,
    MULE_MIN_SENDERS,
)
from ledgerhound.sources.inputs import read_input
from ledgerhound.warehouse import open_warehouse

QUEUE_SELECT = """
SELECT transaction_id, customer_id, amount, priority, risk_score, sender_historic_fraud_rate, sender_prior_drains
FROM {cases} WHERE risk_score >= 60 ORDER BY priority <> 'Critical', amount DESC, transaction_id
"""
MULE_SELECT = """
SELECT receiver_account, count(*) AS distinct_victims, sum(sent) AS total_stolen_amount,
    CAST(sum(payments) AS BIGINT) AS total_incoming_transfers
FROM (SELECT receiver_id AS receiver_account, customer_id, sum(amount) AS sent, count(*) AS payments
      FROM cases GROUP BY ALL)
GROUP BY ALL HAVING distinct_victims >= 2
"""


def queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst queue of pending Critical and High cases, highest priority first."""
    warehouse = open_warehouse(spark, data_dir)
    return investigation.queue(warehouse.cases, warehouse.customers)


QUEUE_SQL = WAREHOUSE_CTES + QUEUE_SELECT.format(cases="pending")


def high_value_cases(
    spark: SparkSession, data_dir: str, min_amount: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return pending cases above `min_amount` for escalation to a senior investigator."""
    return investigation.high_value_cases(
        open_warehouse(spark, data_dir).cases, min_amount
    )


HIGH_VALUE_CASES_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, customer_id, amount, transaction_type, priority, risk_score
FROM pending WHERE amount > 441000 ORDER BY amount DESC, transaction_id
"""


def large_cash_outs(
    spark: SparkSession, data_dir: str, min_amount: int = LARGE_CASH_OUT_THRESHOLD
) -> DataFrame:
    """Return pending cash-out cases above `min_amount`, where funds are leaving the system."""
    return investigation.large_cash_outs(
        open_warehouse(spark, data_dir).cases, min_amount
    )


LARGE_CASH_OUTS_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, customer_id, amount, account_drained, risk_score
FROM pending WHERE transaction_type = 'CASH_OUT' AND amount > 100000 ORDER BY amount DESC, transaction_id
"""


def workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate case count and total amount by priority and current status."""
    return investigation.workload(open_warehouse(spark, data_dir).cases)


WORKLOAD_SQL = f"""{WAREHOUSE_CTES}
SELECT priority, investigation_status, count(*) AS case_count, sum(amount) AS total_exposure
FROM cases GROUP BY ALL ORDER BY 1, 2 NULLS FIRST
"""


def mule_accounts(
    spark: SparkSession, data_dir: str, min_senders: int = MULE_MIN_SENDERS
) -> DataFrame:
    """Find likely money mules: accounts that receive suspicious payments from multiple senders."""
    return investigation.mule_accounts(
        open_warehouse(spark, data_dir).fact, min_senders
    )


MULE_ACCOUNTS_SQL = f"{WAREHOUSE_CTES}{MULE_SELECT} ORDER BY 2 DESC, 3 DESC, 1"


def worst_receivers(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the top receivers by confirmed fraud count, as candidates for blocking."""
    return investigation.get_top_fraud_receivers(
        open_warehouse(spark, data_dir).fact, limit
    )


WORST_RECEIVERS_SQL = f"""{WAREHOUSE_CTES}
SELECT receiver_account, count(*) AS incoming_fraud_count, sum(amount) AS total_fraud_received
FROM fact WHERE is_fraud GROUP BY ALL ORDER BY 2 DESC, 3 DESC, 1 LIMIT 50
"""


def receiver_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct sender count per receiver across all payments, as a low-cost mule screen."""
    return investigation.compute_receiver_fan_in(open_warehouse(spark, data_dir).fact)


def sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case with its sender's point-in-time history prior to the transaction."""
    return investigation.compute_sender_history(open_warehouse(spark, data_dir).fact)


SENDER_HISTORY_SQL = f"""{WAREHOUSE_CTES}
SELECT own.transaction_id, own.sender_account AS customer_id, own.step,
    count(earlier.step) AS prior_transactions,
    count(*) FILTER (earlier.is_fraud) AS prior_frauds,
    count(*) FILTER (earlier.account_drained) AS prior_drains,
    {percent("prior_frauds", "prior_transactions")} AS prior_fraud_rate
FROM fact AS own LEFT JOIN fact AS earlier ON earlier.sender_account = own.sender_account AND earlier.step < own.step
WHERE own.is_fraud OR own.risk_score >= 60 GROUP BY 1, 2, 3
"""


def review_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to first review by priority, against a one-hour target."""
    return investigation.compute_review_delay(
        open_warehouse(spark, data_dir).fact,
        read_input(spark, data_dir, "case_updates"),
    )


REVIEW_DELAY_SQL = f"""{WAREHOUSE_CTES}
SELECT priority, count(*) AS case_count, count(delay) AS reviewed_count,
    count(*) FILTER (delay <= 1) AS within_hour_count, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT priority, risk_score, min(CAST(edit_step AS BIGINT) - step) AS delay, transaction_id
      FROM fact LEFT JOIN case_updates ON transaction_id = printf('TXN%08d', txn_no)
      WHERE is_fraud OR risk_score >= 60 GROUP BY ALL)
GROUP BY priority ORDER BY max(risk_score) DESC
"""


def backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, decided and reopened cases and the remaining backlog by day and priority."""
    return investigation.compute_case_backlog(
        open_warehouse(spark, data_dir).fact,
        read_input(spark, data_dir, "case_updates"),
    )


BACKLOG_SQL = f"""{WAREHOUSE_CTES}, dated AS (
    SELECT printf('TXN%08d', txn_no) AS edited,
        CAST(floor((CAST(edit_step AS BIGINT) - 1) / 24) + 1 AS INT) AS edit_day,
        update_seq, coalesce(investigation_status IN ('Approved', 'Flagged'), false) AS decides
    FROM case_updates WHERE edit_step IS NOT NULL
), states AS (
    SELECT today, day, transaction_id, priority, amount,
        coalesce(arg_max(decides, update_seq) FILTER (edit_day <= today), false) AS decided,
        coalesce(arg_max(decides, update_seq) FILTER (edit_day < today AND day < today), false) AS was_decided
    FROM fact JOIN (SELECT day AS today FROM fact UNION SELECT edit_day FROM dated) ON today >= day
    LEFT JOIN dated ON edited = transaction_id
    WHERE is_fraud OR risk_score >= 60 GROUP BY 1, 2, 3, 4, 5
)
SELECT today AS day, priority, count(*) FILTER (states.day = today) AS opened_count,
    count(*) FILTER (decided > was_decided) AS decided_count, count(*) FILTER (decided < was_decided) AS reopened_count,
    count(*) FILTER (NOT decided) AS backlog_count, sum(if(decided, 0, amount)) AS backlog_amount
FROM states GROUP BY 1, 2 HAVING opened_count + decided_count + reopened_count > 0
ORDER BY 1, list_position(['Critical', 'High', 'Medium', 'Low'], priority)
"""
