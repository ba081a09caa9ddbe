"""Scoring jobs and score statistics. These cover all ledger rows, including invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.operators import scoring
from ledgerhound.plans import scoring_run
from ledgerhound.queries.plain_sql import (
    PAYMENT_COLUMNS,
    WAREHOUSE_CTES,
    rounded_division_sql,
)
from ledgerhound.reports import risk
from ledgerhound.sources.csv_files import read_csv
from ledgerhound.sources.inputs import input_path, read_input
from ledgerhound.sources.scratch import new_scratch_path


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger with the standard rules as a lazy projection, without writing output."""
    return scoring.score(read_input(spark, data_dir, "ledger"))


SCORED_ROWS_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, hour, day, priority, risk_score, account_drained, transaction_size, transaction_risk,
    balance_change, {PAYMENT_COLUMNS}
FROM scored
"""


def audited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger with the balance-audit rules as a lazy projection, without writing output."""
    return scoring.score_with_balance_audit(read_input(spark, data_dir, "ledger"))


AUDITED_ROWS_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, {PAYMENT_COLUMNS}, hour, day, transaction_size, transaction_risk, orig_balance_error,
    balance_inconsistency_flag, CAST(account_drained AS INT) AS account_drained, risk_score, priority
FROM audited
"""


def score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard scoring job, including its checks and report, and read back its CSV output."""
    output_path = new_scratch_path(spark, "scored")
    scoring_run.score_ledger(spark, input_path(data_dir, "ledger"), output_path)
    return read_csv(spark, output_path, schemas.SCORED)


SCORE_LEDGER_SQL = SCORED_ROWS_SQL


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balance-audit job and read back its CSV output."""
    output_path = new_scratch_path(spark, "audited")
    scoring_run.audit_ledger(spark, input_path(data_dir, "ledger"), output_path)
    return read_csv(spark, output_path, schemas.AUDIT_SCORED)


AUDIT_LEDGER_SQL = AUDITED_ROWS_SQL


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min, median, 75th percentile and max of the risk scores."""
    return risk.summarize_scores(risk.count_by_score(scored_rows(spark, data_dir)))


SCORE_SUMMARY_SQL = f"""{WAREHOUSE_CTES}
SELECT avg(risk_score) AS mean_score, min(risk_score) AS min_score, quantile_cont(risk_score, 0.5) AS p50_score,
    quantile_cont(risk_score, 0.75) AS p75_score, max(risk_score) AS max_score
FROM scored
"""


def priority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of ledger rows at each priority."""
    return risk.compute_priority_share(
        risk.count_by_score(scored_rows(spark, data_dir))
    )


PRIORITY_SHARE_SQL = f"""{WAREHOUSE_CTES}
SELECT priority, {rounded_division_sql("100 * count(txn_no)", "(SELECT count(*) FROM ledger)", 5, 2, half_even=True)} AS percent
FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low')) AS queues (priority) LEFT JOIN scored USING (priority)
GROUP BY priority
"""
