"""Rule-based risk scores and the priority queues they map to.

A risk model is a list of rules, so a score can always be explained by the rules that fired.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr, greatest, least, lit, when

MIN_SCORE = 0
MAX_SCORE = 100

# Minimum score for each priority queue, highest priority first.
PRIORITY_THRESHOLDS = {"Critical": 80, "High": 60, "Medium": 40, "Low": MIN_SCORE}
PRIORITIES = tuple(PRIORITY_THRESHOLDS)
CRITICAL_SCORE = PRIORITY_THRESHOLDS["Critical"]
HIGH_RISK_SCORE = PRIORITY_THRESHOLDS["High"]


class Rule(NamedTuple):
    """A scoring rule that adds `points` when `condition`, a SQL predicate on payment and feature columns, is true."""

    name: str
    condition: str
    points: int

    def fires(self) -> Column:
        return expr(self.condition)


# Rule sets for standard scoring and balance audits.
STANDARD_RULES = (
    Rule("drained", "account_drained", 40),
    Rule("outgoing", "transaction_risk = 'High'", 20),
    Rule("extreme", "transaction_size = 'Extreme'", 25),
    Rule("high_value", "transaction_size = 'High-Value'", 10),
    Rule("flagged", "isflaggedfraud = 1", 15),
)
BALANCE_AUDIT_RULES = (
    Rule("drained", "account_drained", 35),
    Rule("transfer", "type = 'TRANSFER'", 20),
    Rule("cash_out", "type = 'CASH_OUT'", 10),
    Rule("extreme", "transaction_size = 'Extreme'", 25),
    Rule("high_value", "transaction_size = 'High-Value'", 15),
    Rule("inconsistent", "balance_inconsistency_flag = 1", 15),
    Rule("flagged", "isflaggedfraud = 1", 20),
)


def risk_score(rules: Sequence[Rule]) -> Column:
    """Sum the points of all rules that fire and clamp the total to [0, 100]."""
    points = reduce(
        operator.add, (when(rule.fires(), rule.points).otherwise(0) for rule in rules)
    )
    return greatest(least(points, lit(MAX_SCORE)), lit(MIN_SCORE))


def priority(score_col: str = "risk_score") -> Column:
    """Return the highest priority whose threshold the score meets."""
    score = col(score_col)
    return (
        when(score >= PRIORITY_THRESHOLDS["Critical"], "Critical")
        .when(score >= PRIORITY_THRESHOLDS["High"], "High")
        .when(score >= PRIORITY_THRESHOLDS["Medium"], "Medium")
        .otherwise("Low")
    )


def priority_sort_key(priority_col: str = "priority") -> Column:
    """Return a sort key that puts Critical first and Low last."""
    return array_position(lit(list(PRIORITIES)), col(priority_col))


def possible_scores(rules: Sequence[Rule]) -> list[int]:
    """Return the distinct scores of all rule combinations, in ascending order."""
    totals = {0}
    for rule in rules:
        totals |= {total + rule.points for total in totals}
    return sorted({min(max(total, MIN_SCORE), MAX_SCORE) for total in totals})


def is_high_risk() -> Column:
    """Check whether a payment belongs in the High or Critical queue."""
    return col("risk_score") >= HIGH_RISK_SCORE


def is_suspect() -> Column:
    """Check whether a payment in the fact table is confirmed fraud or has a high risk score."""
    return col("is_fraud") | is_high_risk()
