"""What-if analysis for alternative rule sets, thresholds and size bands."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES
from ledgerhound.reports import calibration
from ledgerhound.sources.inputs import read_input
from ledgerhound.warehouse import open_warehouse


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and frauds for each pair of standard and balance-audit priorities."""
    return calibration.compare_rule_sets(read_input(spark, data_dir, "ledger"))


COMPARE_RULE_SETS_SQL = f"""{WAREHOUSE_CTES}
SELECT scored.priority AS standard_priority, audited.priority AS audit_priority,
    count(*) AS transaction_count, count(*) FILTER (scored.isfraud = 1) AS fraud_count
FROM scored JOIN audited USING (txn_no) GROUP BY ALL
"""


def backtest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts, detected fraud, precision and recall using each distinct risk score as the threshold."""
    return calibration.backtest_thresholds(open_warehouse(spark, data_dir).fact)


BACKTEST_THRESHOLDS_SQL = f"""{WAREHOUSE_CTES}
SELECT threshold, count(*) AS alerts, count(*) FILTER (is_fraud) AS caught_frauds,
    sum(if(is_fraud, amount, 0)) AS caught_amount, caught_frauds / alerts AS alert_precision,
    caught_frauds / (SELECT nullif(count(*), 0) FROM fact WHERE is_fraud) AS fraud_recall
FROM (SELECT DISTINCT risk_score AS threshold FROM fact) JOIN fact ON risk_score >= threshold
GROUP BY threshold ORDER BY threshold
"""


def receiver_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraudulent and legitimate payments stopped by blocking receivers after their Nth fraud."""
    return calibration.backtest_receiver_blocks(open_warehouse(spark, data_dir).fact)


RECEIVER_BLOCKS_SQL = f"""{WAREHOUSE_CTES}, marked AS (
    SELECT *, (SELECT count(*) FROM fact WHERE is_fraud AND receiver_account = own.receiver_account AND step < own.step)
        AS prior
    FROM fact AS own
), limits AS (
    SELECT fraud_limit, count(*) AS blocked_accounts
    FROM (SELECT unnest(generate_series(1, count(*))) AS fraud_limit FROM fact WHERE is_fraud GROUP BY receiver_account)
    GROUP BY ALL
)
SELECT fraud_limit, blocked_accounts,
    count(*) FILTER (is_fraud) AS stopped_frauds, sum(if(is_fraud, amount, 0)) AS stopped_fraud_amount,
    count(*) FILTER (NOT is_fraud) AS stopped_honest, sum(if(NOT is_fraud, amount, 0)) AS stopped_honest_amount,
    count(DISTINCT sender_account) FILTER (NOT is_fraud) AS honest_senders_hit
FROM limits LEFT JOIN marked ON prior >= fraud_limit GROUP BY 1, 2 ORDER BY 1
"""


def size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive size bands from current fraud amounts and count the payments that would change band."""
    fact = open_warehouse(spark, data_dir).fact
    return calibration.summarize_size_band_changes(
        fact, calibration.derive_size_limits_from_fraud(fact)
    )


SIZE_BANDS_SQL = f"""{WAREHOUSE_CTES}, limits AS (
    SELECT coalesce(round(quantile_cont(CAST(amount AS DECIMAL(18, 4)), 0.5), 2), 441000) AS high_value,
        coalesce(round(quantile_cont(CAST(amount AS DECIMAL(18, 4)), 0.75), 2), 1500000) AS extreme
    FROM fact WHERE is_fraud
), banded AS (
    SELECT is_fraud, transaction_size AS old_band,
        CASE WHEN amount >= (SELECT extreme FROM limits) THEN 'Extreme'
             WHEN amount >= (SELECT high_value FROM limits) THEN 'High-Value'
             WHEN amount >= 100000 THEN 'Significant' ELSE 'Routine' END AS band
    FROM fact
)
SELECT band AS transaction_size,
    CAST(CASE band WHEN 'Extreme' THEN (SELECT extreme FROM limits)
        WHEN 'High-Value' THEN (SELECT high_value FROM limits)
        WHEN 'Significant' THEN 100000 END AS DECIMAL(15, 2)) AS lower_limit,
    count(*) AS volume, count(*) FILTER (is_fraud) AS fraud_count, count(*) FILTER (band <> old_band) AS moved_in
FROM banded GROUP BY band
"""
