"""Reports on the risk score distribution and on detection by the score and the legacy detector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, percentile, sequence, when

from ledgerhound import schemas
from ledgerhound.functions.risk import (
    CRITICAL_SCORE,
    PRIORITIES,
    priority_sort_key,
    priority,
)
from ledgerhound.functions.rounding import percentage, divide_decimal
from ledgerhound.functions.totals import sum_money
from ledgerhound.operators.ranking import ntile_from_position, with_cumulative_weight


def count_by_score(payments_df: DataFrame) -> DataFrame:
    """Count payments per risk score. Returns at most 101 rows, regardless of table size."""
    return payments_df.groupBy("risk_score").agg(count("*").alias("transaction_count"))


def compute_score_histogram(fact_df: DataFrame) -> DataFrame:
    return count_by_score(fact_df).orderBy(desc("risk_score"))


def summarize_scores(counts_df: DataFrame) -> DataFrame:
    """Compute the mean, min, median, 75th percentile and max score from `count_by_score` output."""
    score = col("risk_score")
    frequency = col("transaction_count")
    return counts_df.agg(
        (F.sum(score * frequency) / F.sum(frequency)).alias("mean_score"),
        F.min(score).alias("min_score"),
        percentile(score, 0.5, frequency).alias("p50_score"),
        percentile(score, 0.75, frequency).alias("p75_score"),
        F.max(score).alias("max_score"),
    )


def compute_priority_share(counts_df: DataFrame) -> DataFrame:
    """Compute each priority's percentage from `count_by_score` output, including zeros, rounded half to even."""
    frequency = col("transaction_count")
    priority_column = priority()
    priority_counts = [
        F.sum(when(priority_column == name, frequency).otherwise(0)).alias(name)
        for name in PRIORITIES
    ]
    priorities_df = counts_df.agg(
        F.sum(frequency).alias("total"), *priority_counts
    ).unpivot("total", None, "priority", "rows")
    share = divide_decimal(
        col("rows") * 100, col("total"), schemas.PERCENT, half_even=True
    )
    return priorities_df.select("priority", share.alias("percent"))


def compute_priority_distribution(fact_df: DataFrame) -> DataFrame:
    """Return the payment count and total amount per priority, most urgent first."""
    priorities_df = fact_df.groupBy("priority").agg(
        count("*").alias("transaction_count"), sum_money().alias("total_amount_at_risk")
    )
    return priorities_df.orderBy(priority_sort_key())


def compute_mean_score_by_type(fact_df: DataFrame) -> DataFrame:
    """Return the mean risk score per payment type, highest first."""
    mean = divide_decimal(F.sum("risk_score"), count("*"), schemas.PERCENT)
    return (
        fact_df.groupBy("type")
        .agg(mean.alias("average_risk_score"))
        .orderBy(desc("average_risk_score"), "type")
    )


def get_unflagged_critical_payments(
    fact_df: DataFrame, min_score: int = CRITICAL_SCORE, limit: int = 50
) -> DataFrame:
    """Return the highest-risk payments that the legacy detector did not flag."""
    return (
        fact_df.filter((col("risk_score") >= min_score) & ~col("is_flagged_fraud"))
        .select("transaction_id", "risk_score", "amount", "type", "priority")
        .orderBy(desc("risk_score"), desc("amount"), "transaction_id")
        .limit(limit)
    )


def _compute_fraud_share(fact_df: DataFrame, condition: Column) -> DataFrame:
    """Return the fraud count and the count and percentage matching `condition`; (0, null, null) if there is no fraud."""
    matching_count = F.sum(condition.cast("int"))
    return fact_df.filter("is_fraud").agg(
        count("*"), matching_count, percentage(matching_count, count("*"))
    )


def compute_drain_share(fact_df: DataFrame) -> DataFrame:
    """Compute the share of confirmed fraud cases that drained the sender's account."""
    share_df = _compute_fraud_share(fact_df, col("account_drained"))
    return share_df.toDF(
        "total_fraud_cases", "cases_with_account_drained", "drained_percentage"
    )


def compute_legacy_miss_rate(fact_df: DataFrame) -> DataFrame:
    """Compute the share of confirmed fraud cases that the legacy detector did not flag."""
    share_df = _compute_fraud_share(fact_df, ~col("is_flagged_fraud"))
    return share_df.toDF(
        "total_actual_fraud", "missed_by_legacy", "legacy_failure_rate"
    )


def compute_percentile_bands(fact_df: DataFrame, num_bands: int = 100) -> DataFrame:
    """Return the score range of each of `num_bands` equal-frequency bands of payments, highest risk first.

    In score order, payments with the same score occupy a contiguous range of positions. Bands are
    derived from the boundaries of those ranges, which avoids sorting individual payments.
    """
    cumulative_df = with_cumulative_weight(
        count_by_score(fact_df), ["risk_score"], col("transaction_count")
    )
    first_position = col("weight_before")
    total = col("weight_total")
    last_position = first_position + col("transaction_count") - 1
    spanned_bands = sequence(
        ntile_from_position(first_position, total, num_bands),
        ntile_from_position(last_position, total, num_bands),
    )
    return (
        cumulative_df.select(
            "risk_score", explode(spanned_bands).alias("risk_percentile")
        )
        .groupBy("risk_percentile")
        .agg(
            F.min("risk_score").alias("min_score_in_percentile"),
            F.max("risk_score").alias("max_score_in_percentile"),
        )
        .orderBy(desc("risk_percentile"))
    )
