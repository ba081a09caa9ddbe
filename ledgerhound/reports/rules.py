"""Risk score explanations and per-rule performance metrics.

Both reports read a scored ledger, which contains every column a rule can reference.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from ledgerhound.functions.risk import (
    HIGH_RISK_SCORE,
    STANDARD_RULES,
    Rule,
    is_high_risk,
)
from ledgerhound.functions.rounding import percentage
from ledgerhound.operators.facts import is_valid_row


def explain_cases(
    scored_df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return each case with the rules that fired and their points, such as "drained +40, outgoing +20"."""
    is_fraud = col("isfraud") == 1
    reasons = concat_ws(
        ", ", *(when(rule.fires(), f"{rule.name} {rule.points:+}") for rule in rules)
    )
    cases_df = scored_df.filter(
        is_valid_row() & (is_fraud | is_high_risk())
    ).withColumn("reasons", reasons)
    return cases_df.select(
        "transaction_id",
        is_fraud.alias("is_fraud"),
        "risk_score",
        "priority",
        "reasons",
    )


def compute_rule_performance(
    scored_df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute each rule's match count, precision, recall and the alerts that would be missed without it."""
    rule_flags = [
        coalesce(rule.fires(), lit(False)).alias(f"_{i}")
        for i, rule in enumerate(rules)
    ]
    # Pre-aggregate by rule combination so the many metrics below are computed over very few rows.
    combinations_df = (
        scored_df.filter(is_valid_row())
        .groupBy(*rule_flags, (col("isfraud") == 1).alias("is_fraud"))
        .count()
    )
    total_points = reduce(
        operator.add,
        (col(f"_{i}").cast("int") * rule.points for i, rule in enumerate(rules)),
    )

    def count_payments(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_rule_metrics(has_fired: Column, rule: Rule) -> Column:
        is_decisive = (
            has_fired
            & (total_points >= HIGH_RISK_SCORE)
            & (total_points - rule.points < HIGH_RISK_SCORE)
        )
        true_positives = count_payments(has_fired & col("is_fraud"))
        return struct(
            lit(rule.name).alias("rule"),
            lit(rule.points).alias("points"),
            count_payments(has_fired).alias("payment_count"),
            true_positives.alias("fraud_count"),
            percentage(true_positives, count_payments(has_fired)).alias(
                "precision_percentage"
            ),
            percentage(true_positives, count_payments(col("is_fraud"))).alias(
                "recall_percentage"
            ),
            count_payments(is_decisive).alias("alerts_it_decides"),
            count_payments(is_decisive & col("is_fraud")).alias("frauds_it_decides"),
        )

    rule_metrics = [
        build_rule_metrics(col(f"_{i}"), rule) for i, rule in enumerate(rules)
    ]
    return combinations_df.agg(array(*rule_metrics).alias("rules")).select(
        inline("rules")
    )
