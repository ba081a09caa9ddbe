"""Reports on risk scores and the legacy fraud detector."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES, percent, rounded_division_sql
from ledgerhound.reports import risk
from ledgerhound.warehouse import open_warehouse


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per risk score, highest score first."""
    return risk.compute_score_histogram(open_warehouse(spark, data_dir).fact)


SCORE_HISTOGRAM_SQL = f"""{WAREHOUSE_CTES}
SELECT risk_score, count(*) AS transaction_count FROM fact GROUP BY ALL ORDER BY 1 DESC
"""


def priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount for each priority."""
    return risk.compute_priority_distribution(open_warehouse(spark, data_dir).fact)


PRIORITY_DISTRIBUTION_SQL = f"""{WAREHOUSE_CTES}
SELECT priority, count(*) AS transaction_count, sum(amount) AS total_amount_at_risk
FROM fact GROUP BY priority ORDER BY max(risk_score) DESC
"""


def score_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk score for each payment type."""
    return risk.compute_mean_score_by_type(open_warehouse(spark, data_dir).fact)


SCORE_BY_TYPE_SQL = f"""{WAREHOUSE_CTES}
SELECT type, {rounded_division_sql("sum(risk_score)", "count(*)", 5, 2)} AS average_risk_score
FROM fact GROUP BY type ORDER BY 2 DESC, 1
"""


def unflagged_critical(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the highest-scoring Critical payments that the legacy detector did not flag."""
    return risk.get_unflagged_critical_payments(
        open_warehouse(spark, data_dir).fact, limit=limit
    )


UNFLAGGED_CRITICAL_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, risk_score, amount, type, priority
FROM fact WHERE priority = 'Critical' AND NOT is_flagged_fraud ORDER BY 2 DESC, 3 DESC, 1 LIMIT 50
"""


def drain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of confirmed frauds that drained the sender's account."""
    return risk.compute_drain_share(open_warehouse(spark, data_dir).fact)


DRAIN_SHARE_SQL = f"""{WAREHOUSE_CTES}
SELECT count(*) AS total_fraud_cases,
    CAST(sum(if(account_drained, 1, 0)) AS BIGINT) AS cases_with_account_drained,
    {percent("cases_with_account_drained", "total_fraud_cases")} AS drained_percentage
FROM fact WHERE is_fraud
"""


def legacy_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of confirmed frauds that the legacy detector missed (its false negative rate)."""
    return risk.compute_legacy_miss_rate(open_warehouse(spark, data_dir).fact)


LEGACY_MISSES_SQL = f"""{WAREHOUSE_CTES}
SELECT count(*) AS total_actual_fraud,
    CAST(sum(if(is_flagged_fraud, 0, 1)) AS BIGINT) AS missed_by_legacy,
    {percent("missed_by_legacy", "total_actual_fraud")} AS legacy_failure_rate
FROM fact WHERE is_fraud
"""


def percentile_bands(spark: SparkSession, data_dir: str, bands: int = 100) -> DataFrame:
    """Return the min and max risk score per percentile band, for setting thresholds by share of volume."""
    return risk.compute_percentile_bands(open_warehouse(spark, data_dir).fact, bands)


PERCENTILE_BANDS_SQL = f"""{WAREHOUSE_CTES}
SELECT CAST(band AS INT) AS risk_percentile,
    min(risk_score) AS min_score_in_percentile, max(risk_score) AS max_score_in_percentile
FROM (SELECT risk_score, ntile(100) OVER (ORDER BY risk_score) AS band FROM fact)
GROUP BY ALL ORDER BY 1 DESC
"""
