"""Reports on sender risk, lifetime value and repeat activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    greatest,
    lit,
    when,
)

from ledgerhound.functions.rounding import percentage
from ledgerhound.functions.totals import sum_money
from ledgerhound.operators.ranking import with_rank_counts
from ledgerhound.operators.sketches import with_approximate_percentile

# A sender needs more payments than this for their average amount to be meaningful in a ranking.
ESTABLISHED_TRANSACTION_THRESHOLD = 5

# Pairs of (tier name, minimum payment count).
VOLUME_TIERS = (
    ("Single Transaction (New/Burner)", 1),
    ("Occasional (2-10)", 2),
    ("Regular (11-50)", 11),
    ("High Volume (50+)", 51),
)


def top_risk(customers: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top high-risk senders by average risk score, then by fraud count."""
    return (
        customers.filter("high_risk_customer_flag")
        .select(
            "customer_id",
            "total_transactions",
            "fraud_transactions",
            "fraud_percentage",
            "average_risk_score",
        )
        .orderBy(desc("average_risk_score"), desc("fraud_transactions"), "customer_id")
        .limit(limit)
    )


def repeat_fraud(customers: DataFrame) -> DataFrame:
    """Return senders with more than one confirmed fraud."""
    return (
        customers.filter(col("fraud_transactions") > 1)
        .select("customer_id", "fraud_transactions", "total_transactions")
        .orderBy(desc("fraud_transactions"), "customer_id")
    )


def repeat_drains(customers: DataFrame, min_drains: int = 2) -> DataFrame:
    """Return senders who repeatedly drained their account, a common sign of money laundering."""
    return (
        customers.filter(col("account_drained_count") >= min_drains)
        .select("customer_id", "account_drained_count", "total_transactions")
        .orderBy(desc("account_drained_count"), "customer_id")
    )


def lifetime_value(fact: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top senders by lifetime spend, excluding fraudulent payments."""
    return (
        fact.filter(~col("is_fraud"))
        .groupBy(col("sender_account").alias("customer_id"))
        .agg(
            count("*").alias("lifetime_transaction_count"),
            sum_money().alias("lifetime_spent_amount"),
        )
        .orderBy(desc("lifetime_spent_amount"), "customer_id")
        .limit(limit)
    )


def _filter_established_customers(
    customers: DataFrame, count_threshold: int
) -> DataFrame:
    return customers.filter(col("total_transactions") > count_threshold).select(
        "customer_id", "average_amount"
    )


def spend_percentile(
    customers: DataFrame, count_threshold: int = ESTABLISHED_TRANSACTION_THRESHOLD
) -> DataFrame:
    """Compute percentile ranks by average amount among senders with more than `count_threshold` payments."""
    ranked = with_rank_counts(
        _filter_established_customers(customers, count_threshold),
        "average_amount",
        row_id="customer_id",
    )
    peer_count = greatest(col("row_total") - 1, lit(1))
    return ranked.select(
        "customer_id",
        "average_amount",
        percentage(col("rows_below"), peer_count).alias("spend_percentile"),
    ).orderBy(desc("spend_percentile"), "customer_id")


def approximate_spend_percentile(
    customers: DataFrame, count_threshold: int = ESTABLISHED_TRANSACTION_THRESHOLD
) -> DataFrame:
    """Estimate `spend_percentile` to within about 0.5 percentage points, without ranking or sorting."""
    return with_approximate_percentile(
        _filter_established_customers(customers, count_threshold), "average_amount"
    )


def loss_rank(fact: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top senders by total fraud loss, with their dense rank."""
    top_losses = (
        fact.filter("is_fraud")
        .groupBy(col("sender_account").alias("customer_id"))
        .agg(sum_money().alias("total_fraud_loss"))
        .orderBy(desc("total_fraud_loss"), "customer_id")
        .limit(limit)
    )
    # A rank depends only on larger losses, so it is safe to rank after applying the limit.
    rank = dense_rank().over(Window.orderBy(desc("total_fraud_loss")))
    return top_losses.select(
        rank.alias("loss_rank"), "customer_id", "total_fraud_loss"
    ).orderBy("loss_rank", "customer_id")


def volume_tiers(customers: DataFrame) -> DataFrame:
    """Compute the percentage of senders with any fraud in each payment volume tier."""
    tier = coalesce(
        *(
            when(col("total_transactions") >= minimum, name)
            for name, minimum in reversed(VOLUME_TIERS)
        )
    )
    fraud_customer_count = count_if(col("fraud_transactions") > 0)
    tier_summary = customers.groupBy(tier.alias("customer_volume_tier")).agg(
        count("*").alias("customer_count"),
        fraud_customer_count.alias("customers_with_fraud"),
        percentage(fraud_customer_count, count("*")).alias("fraud_rate"),
    )
    return tier_summary.orderBy(desc("fraud_rate"), "customer_volume_tier")
