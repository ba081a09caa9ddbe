"""Customer (sender) risk and spending reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES, percent
from ledgerhound.reports import customers
from ledgerhound.warehouse import open_warehouse


def top_risk(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top high-risk senders by average risk score."""
    return customers.top_risk(open_warehouse(spark, data_dir).customers, limit)


TOP_RISK_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, total_transactions, fraud_transactions, fraud_percentage, average_risk_score
FROM customers WHERE high_risk_customer_flag ORDER BY 5 DESC, 3 DESC, 1 LIMIT 100
"""


def repeat_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders with more than one confirmed fraud."""
    return customers.repeat_fraud(open_warehouse(spark, data_dir).customers)


REPEAT_FRAUD_SQL = f"""{WAREHOUSE_CTES}
SELECT sender_account AS customer_id, count(*) FILTER (is_fraud) AS fraud_transactions, count(*) AS total_transactions
FROM fact GROUP BY ALL HAVING fraud_transactions > 1 ORDER BY 2 DESC, 1
"""


def repeat_drains(spark: SparkSession, data_dir: str, min_drains: int = 2) -> DataFrame:
    """Return senders who drained their account at least `min_drains` times, a money laundering indicator."""
    return customers.repeat_drains(
        open_warehouse(spark, data_dir).customers, min_drains
    )


REPEAT_DRAINS_SQL = f"""{WAREHOUSE_CTES}
SELECT sender_account AS customer_id, count(*) FILTER (account_drained) AS account_drained_count,
    count(*) AS total_transactions
FROM fact GROUP BY ALL HAVING account_drained_count >= 2 ORDER BY 2 DESC, 1
"""


def lifetime_value(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the top senders by legitimate spend, for whom false positives are most costly."""
    return customers.lifetime_value(open_warehouse(spark, data_dir).fact, limit)


LIFETIME_VALUE_SQL = f"""{WAREHOUSE_CTES}
SELECT sender_account AS customer_id, count(*) AS lifetime_transaction_count, sum(amount) AS lifetime_spent_amount
FROM fact WHERE NOT is_fraud GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 50
"""


def spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each established sender's exact percentile rank by average payment amount."""
    return customers.spend_percentile(open_warehouse(spark, data_dir).customers)


SPEND_PERCENTILE_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, average_amount, coalesce({percent("place - 1", "peers - 1")}, 0) AS spend_percentile
FROM (SELECT *, rank() OVER (ORDER BY average_amount) AS place, count(*) OVER () AS peers
      FROM customers WHERE total_transactions > 5)
ORDER BY 3 DESC, 1
"""


def approximate_spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `spend_percentile` to within about half a percentile point, at much lower cost."""
    return customers.approximate_spend_percentile(
        open_warehouse(spark, data_dir).customers
    )


def loss_rank(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Rank the senders with the largest fraud losses for the recovery team."""
    return customers.loss_rank(open_warehouse(spark, data_dir).fact, limit)


LOSS_RANK_SQL = f"""{WAREHOUSE_CTES}
SELECT CAST(dense_rank() OVER (ORDER BY sum(amount) DESC) AS INT) AS loss_rank,
    sender_account AS customer_id, sum(amount) AS total_fraud_loss
FROM fact WHERE is_fraud GROUP BY sender_account ORDER BY 1, 2 LIMIT 100
"""


def volume_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of senders involved in fraud for each transaction volume tier."""
    return customers.volume_tiers(open_warehouse(spark, data_dir).customers)


VOLUME_TIERS_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_volume_tier, count(*) AS customer_count,
    count(*) FILTER (fraud_transactions > 0) AS customers_with_fraud,
    {percent("customers_with_fraud", "customer_count")} AS fraud_rate
FROM customers ASOF JOIN (
    VALUES ('Single Transaction (New/Burner)', 1), ('Occasional (2-10)', 2),
        ('Regular (11-50)', 11), ('High Volume (50+)', 51)
) AS tiers (customer_volume_tier, fewest) ON total_transactions >= fewest
GROUP BY customer_volume_tier ORDER BY 4 DESC, 1
"""
