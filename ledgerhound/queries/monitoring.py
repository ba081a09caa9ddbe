"""Monitoring queries for transaction velocity, daily fraud spikes and risk score drift."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import facts, scoring
from ledgerhound.queries.plain_sql import FEED_WAREHOUSE_CTES, WAREHOUSE_CTES
from ledgerhound.reports import monitoring
from ledgerhound.sources.inputs import read_input
from ledgerhound.warehouse import open_warehouse


def sender_bursts(
    spark: SparkSession, data_dir: str, window_hours: int = 24, min_payments: int = 3
) -> DataFrame:
    """Detect bursts of outgoing payments within `window_hours` and return each sender's peak window."""
    return monitoring.detect_sender_bursts(
        open_warehouse(spark, data_dir).fact, window_hours, min_payments
    )


SENDER_BURSTS_SQL = f"""{WAREHOUSE_CTES}, sent AS (
    SELECT sender_account AS customer_id, * FROM fact WHERE type IN ('TRANSFER', 'CASH_OUT')
)
SELECT DISTINCT ON (customer_id) customer_id, last_step, count(*) AS payment_count, sum(amount) AS total_amount,
    count(*) FILTER (is_fraud) AS fraud_count
FROM (SELECT DISTINCT customer_id, step AS last_step FROM sent) JOIN sent USING (customer_id)
WHERE CAST(last_step AS BIGINT) - step BETWEEN 0 AND 23
GROUP BY 1, 2 HAVING payment_count >= 3 ORDER BY 3 DESC, 4 DESC, 2, 1
"""


def pass_through_accounts(
    spark: SparkSession, data_dir: str, window_hours: int = 24
) -> DataFrame:
    """Detect accounts that cash out within `window_hours` of receiving a transfer, regardless of fraud label."""
    return monitoring.detect_pass_through_accounts(
        open_warehouse(spark, data_dir).fact, window_hours
    )


PASS_THROUGH_ACCOUNTS_SQL = f"""{WAREHOUSE_CTES}, arrivals AS (
    SELECT receiver_account, CAST(step AS BIGINT) AS arrived FROM fact WHERE type = 'TRANSFER'
), withdrawals AS (
    SELECT sender_account AS account, amount,
        (SELECT min(step - arrived) FROM arrivals
         WHERE receiver_account = sender_account AND step - arrived BETWEEN 0 AND 23) AS waited
    FROM fact WHERE type = 'CASH_OUT'
)
SELECT account, (SELECT count(*) FROM arrivals WHERE receiver_account = account) AS transfers_received,
    count(*) AS cash_outs, count(waited) AS quick_cash_outs,
    sum(amount) FILTER (waited IS NOT NULL) AS quickly_withdrawn, CAST(min(waited) AS INT) AS shortest_wait_hours
FROM withdrawals GROUP BY account HAVING quick_cash_outs > 0 ORDER BY 5 DESC, 1
"""


def daily_spikes(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Flag days whose fraud count far exceeds the count expected from the previous `lookback_days` days."""
    return monitoring.detect_daily_spikes(
        open_warehouse(spark, data_dir).daily, lookback_days
    )


DAILY_SPIKES_SQL = f"""{WAREHOUSE_CTES}
SELECT *, (fraud_transactions - expected_frauds) / sqrt(greatest(expected_frauds, 1)) AS deviation,
    deviation >= 3 AS is_spike
FROM (SELECT day, fraud_transactions,
          (SELECT sum(fraud_transactions) / sum(total_transactions)
           FROM daily WHERE today.day - day BETWEEN 1 AND 7 HAVING count(*) >= 3 AND sum(total_transactions) >= 100
          ) * total_transactions AS expected_frauds
      FROM daily AS today)
ORDER BY day
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure risk score drift between the live feed and the baseline ledger used to calibrate the thresholds."""
    feed_fact_df = facts.to_fact(
        scoring.score(read_input(spark, data_dir, "payment_feed"))
    )
    recent_scores_df = feed_fact_df.select("transaction_id", "risk_score").distinct()
    return monitoring.compute_score_drift(
        open_warehouse(spark, data_dir).fact, recent_scores_df
    )


SCORE_DRIFT_SQL = f"""
SELECT *, (recent_share - baseline_share) * ln(recent_share / baseline_share) AS stability_part
FROM (
    SELECT risk_score, coalesce(in_ledger, 0) AS baseline_count, coalesce(in_feed, 0) AS recent_count,
        (baseline_count + 0.5) / sum(baseline_count + 0.5) OVER () AS baseline_share,
        (recent_count + 0.5) / sum(recent_count + 0.5) OVER () AS recent_share
    FROM ({WAREHOUSE_CTES} SELECT risk_score, count(*) AS in_ledger FROM fact GROUP BY ALL)
    FULL JOIN ({FEED_WAREHOUSE_CTES} SELECT risk_score, count(*) AS in_feed FROM fact GROUP BY ALL) USING (risk_score)
)
ORDER BY risk_score
"""
