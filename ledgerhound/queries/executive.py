"""KPIs and trends for executive reporting."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES, rounded_division_sql
from ledgerhound.reports import executive
from ledgerhound.warehouse import open_warehouse


def exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall transaction count, fraud count, fraud rate and fraud losses."""
    return executive.exposure(open_warehouse(spark, data_dir).daily)


EXPOSURE_SQL = f"""{WAREHOUSE_CTES}
SELECT nullif(count(*), 0) AS overall_volume,
    CAST(sum(CAST(is_fraud AS INT)) AS BIGINT) AS overall_fraud_volume,
    {rounded_division_sql("100 * overall_fraud_volume", "overall_volume", 7, 4)} AS fraud_rate_percentage,
    sum(if(is_fraud, amount, 0)) AS total_fraud_exposure_usd
FROM fact
"""


def severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and maximum fraud amounts."""
    return executive.severity(open_warehouse(spark, data_dir).daily)


SEVERITY_SQL = f"""{WAREHOUSE_CTES}
SELECT {rounded_division_sql("sum(amount) FILTER (is_fraud)", "count(*) FILTER (is_fraud)", 19, 6)} AS true_average_fraud_amount,
    max(if(is_fraud, amount, 0)) AS all_time_highest_fraud_amount
FROM fact
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts, fraud counts and losses, ordered by day."""
    return executive.daily_trend(open_warehouse(spark, data_dir).daily)


DAILY_TREND_SQL = f"""{WAREHOUSE_CTES}
SELECT day, total_transactions, fraud_transactions, fraud_amount FROM daily ORDER BY day
"""


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud counts and losses by hour of day."""
    return executive.hourly_trend(open_warehouse(spark, data_dir).hourly)


HOURLY_TREND_SQL = f"""{WAREHOUSE_CTES}
SELECT * EXCLUDE (fraud_rate) FROM hourly ORDER BY hour
"""


def daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day growth rate of fraud losses."""
    return executive.daily_growth(open_warehouse(spark, data_dir).daily)


DAILY_GROWTH_SQL = f"""{WAREHOUSE_CTES}
SELECT today.day, today.fraud_amount, before.fraud_amount AS previous_day_amount,
    {rounded_division_sql("100 * (today.fraud_amount - before.fraud_amount)", "before.fraud_amount", 20, 2)} AS dod_growth_rate
FROM daily AS today ASOF LEFT JOIN daily AS before ON today.day > before.day
ORDER BY today.day
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative fraud losses by day."""
    return executive.running_total(open_warehouse(spark, data_dir).daily)


RUNNING_TOTAL_SQL = f"""{WAREHOUSE_CTES}
SELECT day, fraud_amount AS daily_fraud,
    (SELECT sum(fraud_amount) FROM daily WHERE day <= today.day) AS cumulative_fraud
FROM daily AS today ORDER BY day
"""


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's share of total fraud losses."""
    return executive.type_share(open_warehouse(spark, data_dir).fact)


TYPE_SHARE_SQL = f"""{WAREHOUSE_CTES}
SELECT type, sum(amount) AS type_fraud_amount,
    {rounded_division_sql("100 * sum(amount)", "(SELECT sum(fraud_amount) FROM daily)", 20, 2)} AS percentage_of_total_fraud
FROM fact WHERE is_fraud GROUP BY type ORDER BY 2 DESC, 1
"""


def type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by type, as context for each type's fraud losses."""
    return executive.type_volume(open_warehouse(spark, data_dir).fact)


TYPE_VOLUME_SQL = f"""{WAREHOUSE_CTES}
SELECT type, count(*) AS transaction_count FROM fact GROUP BY ALL ORDER BY 2 DESC, 1
"""
