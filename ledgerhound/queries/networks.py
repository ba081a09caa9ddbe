"""Graph analysis of transfers between accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.plain_sql import WAREHOUSE_CTES
from ledgerhound.reports import networks
from ledgerhound.warehouse import open_warehouse


def mule_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings (connected components of suspicious transfers) for joint investigation."""
    return networks.mule_rings(open_warehouse(spark, data_dir).fact)


MULE_RINGS_SQL = f"""{WAREHOUSE_CTES}, links AS (
    SELECT customer_id AS one, receiver_id AS other, amount FROM cases WHERE transaction_type = 'TRANSFER'
), neighbours AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), known (account, name) AS (
    SELECT one, one FROM neighbours
    UNION
    SELECT other, name FROM known JOIN neighbours ON one = account WHERE name < other
), members AS (
    SELECT account, min(name) AS ring_id FROM known GROUP BY account
)
SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, ring_amount
FROM members
JOIN (SELECT ring_id, sum(amount) AS ring_amount FROM links JOIN members ON account = one GROUP BY ALL) USING (ring_id)
"""


def trace_stolen_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account that stolen funds could have reached and sum its subsequent cash-outs."""
    return networks.trace_stolen_funds(open_warehouse(spark, data_dir).fact)


TRACE_STOLEN_FUNDS_SQL = f"""{WAREHOUSE_CTES}, arrivals (account, arrived, by_fraud) AS (
    SELECT receiver_account, step, true FROM fact WHERE type = 'TRANSFER' AND is_fraud
    UNION
    SELECT receiver_account, step, false
    FROM arrivals JOIN fact ON type = 'TRANSFER' AND sender_account = account AND step >= arrived
)
SELECT *, (SELECT coalesce(sum(amount), 0) FROM fact
           WHERE type = 'CASH_OUT' AND sender_account = account AND step >= first_step) AS cashed_out
FROM (SELECT account, min(arrived) AS first_step, bool_or(by_fraud) AS received_fraud FROM arrivals GROUP BY ALL)
"""
