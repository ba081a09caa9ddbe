"""Risk score explanations and performance metrics for the standard scoring rules."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES, percent
from ledgerhound.queries.scoring import scored_rows
from ledgerhound.reports import rules

_RULES = (
    ("drained", 40, "account_drained"),
    ("outgoing", 20, "type IN ('TRANSFER', 'CASH_OUT')"),
    ("extreme", 25, "amount >= 1500000"),
    ("high_value", 10, "amount >= 441000 AND amount < 1500000"),
    ("flagged", 15, "is_flagged_fraud"),
)


def explain_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules that contributed to each case's score, so that case decisions can be justified."""
    return rules.explain_cases(scored_rows(spark, data_dir))


_REASON_EXPRESSIONS = ", ".join(
    f"if({condition}, '{name} +{points}', NULL)" for name, points, condition in _RULES
)

EXPLAIN_CASES_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, is_fraud, risk_score, priority, concat_ws(', ', {_REASON_EXPRESSIONS}) AS reasons
FROM fact SEMI JOIN cases USING (transaction_id)
"""


def rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's precision and recall, and the number of alerts and frauds that would be missed without it."""
    return rules.compute_rule_performance(scored_rows(spark, data_dir))


RULE_PERFORMANCE_SQL = WAREHOUSE_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS rule, {points} AS points, count(*) FILTER (fires) AS payment_count,
        count(*) FILTER (fires AND is_fraud) AS fraud_count,
        {percent("fraud_count", "payment_count")} AS precision_percentage,
        {percent("fraud_count", "count(*) FILTER (is_fraud)")} AS recall_percentage,
        count(*) FILTER (decides) AS alerts_it_decides, count(*) FILTER (decides AND is_fraud) AS frauds_it_decides
    FROM (SELECT is_fraud, {condition} AS fires, fires AND risk_score BETWEEN 60 AND {59 + points} AS decides
          FROM fact)"""
    for name, points, condition in _RULES
)
