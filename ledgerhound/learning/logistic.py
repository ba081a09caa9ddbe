"""Logistic regression on binary features, trained in a single scan.

Rows with identical features are interchangeable, so one aggregation reduces any table to at most
2^n weighted patterns for n features, which suffice to find the exact optimum. An iterative trainer
would rescan every payment on each iteration.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, exp, lit, when

MAX_TERMS = 16
INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """Weights and training row counts per term. `weights` is empty unless both classes were seen in training."""

    terms: Mapping[str, Column]
    weights: dict[str, float]
    row_counts: dict[str, int]
    base_rate: float

    def probability(self) -> Column:
        """Return the positive-class probability, or the training base rate if there are no weights."""
        if not self.weights:
            return lit(self.base_rate)
        contributions = (
            when(term, self.weights[name]).otherwise(0.0)
            for name, term in self.terms.items()
        )
        return 1 / (
            1 + exp(-reduce(operator.add, contributions, lit(self.weights[INTERCEPT])))
        )


def fit_logistic(
    df: DataFrame, terms: Mapping[str, Column], label_col: str, l2_penalty: float
) -> LogisticModel:
    """Minimise the mean log loss plus `l2_penalty` times the sum of squared weights, excluding the intercept."""
    if len(terms) > MAX_TERMS:
        raise ValueError(
            f"At most {MAX_TERMS} terms keep the number of patterns bounded"
        )
    bitmask = reduce(
        operator.add,
        (when(term, 2 << bit).otherwise(0) for bit, term in enumerate(terms.values())),
    )
    patterns_df = df.groupBy((bitmask + 1).alias("pattern")).agg(
        count("*"), count_if(label_col)
    )
    bitmasks, totals, positives = (
        np.array(sorted(patterns_df.collect()), dtype=np.int64).reshape(-1, 3).T
    )

    names = [INTERCEPT, *terms]
    design = (bitmasks[:, None] >> np.arange(len(names))) & 1
    base_rate = float(positives.sum() / max(totals.sum(), 1))
    weights = (
        _minimise(design, totals, positives, l2_penalty).tolist()
        if 0 < base_rate < 1
        else []
    )
    return LogisticModel(
        terms,
        dict(zip(names, weights)),
        dict(zip(names, (totals @ design).tolist())),
        base_rate,
    )


def _minimise(
    design: np.ndarray, totals: np.ndarray, positives: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Run Newton's method with backtracking line search. Column 0 of the design matrix is the intercept."""
    pattern_freq = totals / totals.sum()
    positive_freq = positives / totals.sum()
    ridge = np.r_[0.0, np.full(design.shape[1] - 1, l2_penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            pattern_freq @ np.logaddexp(0, log_odds)
            - positive_freq @ log_odds
            + ridge @ weights**2
        )

    weights, step = np.zeros(design.shape[1]), np.ones(design.shape[1])
    while np.abs(step).max() > 1e-9:
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = (
            design.T @ (pattern_freq * probs - positive_freq) + 2 * ridge * weights
        )
        hessian = (design.T * (pattern_freq * probs * (1 - probs))) @ design + np.diag(
            2 * ridge
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-9 and loss(weights - step) >= loss(weights):
            step /= 2
        weights -= step
    return weights
