"""Queries for the fraud dashboard's charts and feeds."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES, rounded_division_sql
from ledgerhound.reports import dashboard
from ledgerhound.warehouse import open_warehouse


def largest_payments(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the largest payments and their risk scores, regardless of fraud label."""
    return dashboard.largest_payments(open_warehouse(spark, data_dir).fact, limit)


LARGEST_PAYMENTS_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, sender_account, receiver_account, type, amount, risk_score
FROM fact ORDER BY amount DESC, transaction_id LIMIT 20
"""


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and total amount by size band."""
    return dashboard.size_distribution(open_warehouse(spark, data_dir).fact)


SIZE_DISTRIBUTION_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_size, count(*) AS volume, sum(amount) AS total_amount FROM fact GROUP BY ALL
"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-day moving average of daily fraud losses."""
    return dashboard.moving_average(open_warehouse(spark, data_dir).daily)


MOVING_AVERAGE_SQL = f"""{WAREHOUSE_CTES}
SELECT day, fraud_amount AS daily_fraud,
    (SELECT {rounded_division_sql("sum(fraud_amount)", "count(*)", 24, 6)}
     FROM (SELECT fraud_amount FROM daily WHERE day <= today.day ORDER BY day DESC LIMIT 3)) AS moving_avg_3_day
FROM daily AS today ORDER BY day
"""


def peak_hours(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the three-hour windows of the day with the highest fraud counts, for shift planning."""
    return dashboard.peak_hours(open_warehouse(spark, data_dir).hourly, limit)


PEAK_HOURS_SQL = f"""{WAREHOUSE_CTES}
SELECT hour AS hour_block_start,
    (SELECT CAST(sum(fraud_count) AS BIGINT)
     FROM (SELECT fraud_count FROM hourly WHERE hour >= opening.hour ORDER BY hour LIMIT 3))
        AS rolling_3_hour_fraud_count
FROM hourly AS opening ORDER BY 2 DESC, 1 LIMIT 5
"""


def daily_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day, with fraud losses split into cash-outs and transfers."""
    return dashboard.daily_by_type(open_warehouse(spark, data_dir).fact)


DAILY_BY_TYPE_SQL = f"""{WAREHOUSE_CTES}
SELECT day, total_transactions, fraud_transactions, fraud_amount,
    sum(amount) FILTER (is_fraud AND type = 'CASH_OUT') AS cash_out_fraud_amount,
    sum(amount) FILTER (is_fraud AND type = 'TRANSFER') AS transfer_fraud_amount
FROM daily JOIN fact USING (day) GROUP BY ALL ORDER BY day
"""


def case_feed(
    spark: SparkSession, data_dir: str, min_amount: int = dashboard.FEED_MIN_AMOUNT
) -> DataFrame:
    """Return pending Critical and High cases above `min_amount` for the dashboard feed."""
    warehouse = open_warehouse(spark, data_dir)
    return dashboard.case_feed(warehouse.cases, warehouse.customers, min_amount)


CASE_FEED_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, customer_id, amount, priority, sender_historic_fraud_rate
FROM pending WHERE risk_score >= 60 AND amount > 50000
"""
