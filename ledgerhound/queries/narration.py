"""Lookups, briefs and narratives for the requests in `brief_requests`."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.narration import briefs, dossiers, lookups
from ledgerhound.narration.service import recorded_service
from ledgerhound.plans.narratives import NARRATIVES_SCHEMA, Narrator
from ledgerhound.queries.plain_sql import WAREHOUSE_CTES, percent
from ledgerhound.sources.inputs import read_input
from ledgerhound.sources.scratch import new_scratch_path
from ledgerhound.sources.table import StoredTable
from ledgerhound.warehouse import open_warehouse


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brief_requests")


def transaction_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the details of each requested transaction without building a brief."""
    requests_df = briefs.filter_requests_by_route(
        _read_requests(spark, data_dir), briefs.TRANSACTION_ROUTE
    )
    return lookups.find_transactions(requests_df, open_warehouse(spark, data_dir))


TRANSACTION_LOOKUPS_SQL = f"""{WAREHOUSE_CTES}
SELECT request_id, if(amount IS NULL, 'not_found', 'ok') AS status, asked.transaction_id,
    amount, risk_score, priority, type, account_drained, fraud_percentage
FROM (SELECT request_id, printf('TXN%08d', txn_no) AS transaction_id
      FROM brief_requests WHERE route = 'investigate') AS asked
LEFT JOIN fact USING (transaction_id) LEFT JOIN customers ON customer_id = sender_account
"""


def day_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the metrics for each requested day without building a brief."""
    requests_df = briefs.filter_requests_by_route(
        _read_requests(spark, data_dir), briefs.DAY_ROUTE
    )
    return lookups.find_days(requests_df, open_warehouse(spark, data_dir).daily)


DAY_LOOKUPS_SQL = f"""{WAREHOUSE_CTES}
SELECT request_id, if(daily.day IS NULL, 'not_found', 'ok') AS status, day_no AS day,
    daily.* EXCLUDE (day, average_fraud_amount)
FROM brief_requests LEFT JOIN daily ON daily.day = day_no WHERE route = 'executive-summary'
"""


def customer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile of each requested sender without building a brief."""
    requests_df = briefs.filter_requests_by_route(
        _read_requests(spark, data_dir), briefs.CUSTOMER_ROUTE
    )
    return lookups.find_customers(requests_df, open_warehouse(spark, data_dir))


CUSTOMER_LOOKUPS_SQL = f"""{WAREHOUSE_CTES}
SELECT request_id, if(total_transactions IS NULL, 'not_found', 'ok') AS status, brief_requests.customer_id,
    customers.* EXCLUDE (customer_id, highest_transaction, average_risk_score)
FROM brief_requests LEFT JOIN customers USING (customer_id) WHERE route = 'customer-summary'
"""


def transaction_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction details, sender fraud rate and brief for each investigation request."""
    return briefs.build_transaction_briefs(
        _read_requests(spark, data_dir), open_warehouse(spark, data_dir)
    )


def day_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each executive-summary request, the day's fraud figures and the brief."""
    return briefs.build_day_briefs(
        _read_requests(spark, data_dir), open_warehouse(spark, data_dir).daily
    )


def period_briefs(
    spark: SparkSession, data_dir: str, days: int = briefs.DAYS_PER_PERIOD
) -> DataFrame:
    """For each executive-summary request, the fraud figures of the week up to its day and the brief."""
    return briefs.build_period_briefs(
        _read_requests(spark, data_dir), open_warehouse(spark, data_dir).daily, days
    )


# Returns all columns of `period_briefs` except the brief text.
PERIOD_FIGURES_SQL = f"""{WAREHOUSE_CTES}
SELECT request_id, if(count(day) > 0, 'ok', 'not_found') AS status,
    if(status = 'ok', day_no - 6, NULL) AS first_day, if(status = 'ok', day_no, NULL) AS last_day,
    nullif(count(day), 0) AS total_transactions, CAST(sum(CAST(is_fraud AS INT)) AS BIGINT) AS fraud_transactions,
    {percent("fraud_transactions", "total_transactions")} AS fraud_percentage,
    sum(amount * CAST(is_fraud AS INT)) AS fraud_amount, max(amount * CAST(is_fraud AS INT)) AS highest_fraud_amount
FROM (FROM brief_requests WHERE route = 'executive-summary') LEFT JOIN fact ON day_no BETWEEN day AND day + 6
GROUP BY request_id, day_no
"""


def dossier_briefs(
    spark: SparkSession, data_dir: str, recent: int = dossiers.RECENT_PAYMENT_LIMIT
) -> DataFrame:
    """Return the case details, sender's recent payments and brief for each requested transaction or sender."""
    return dossiers.dossiers(
        _read_requests(spark, data_dir), open_warehouse(spark, data_dir), recent
    )


# Returns all columns of `dossier_briefs` except the brief text.
DOSSIER_FACTS_SQL = f"""{WAREHOUSE_CTES}, placed AS (
    SELECT *, (step, CAST(transaction_id[4:] AS BIGINT)) AS place FROM fact
), subjects AS (
    SELECT request_id, sender_account, transaction_id AS asked, place AS until
    FROM brief_requests JOIN placed ON transaction_id = printf('TXN%08d', txn_no) WHERE route = 'investigate'
    UNION ALL
    SELECT request_id, customer_id, NULL, NULL
    FROM brief_requests SEMI JOIN customers USING (customer_id) WHERE route = 'customer-summary'
), recent AS (
    SELECT request_id, string_agg(transaction_id, ',' ORDER BY place DESC) AS ids, sum(amount) AS total
    FROM (FROM subjects JOIN placed USING (sender_account) WHERE until IS NULL OR place < until
          QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place DESC) <= 10)
    GROUP BY request_id
)
SELECT request_id, if(sender_account IS NULL, 'not_found', 'ok') AS status, sender_account AS customer_id,
    if(status = 'ok', transaction_id IS NOT NULL, NULL) AS has_case,
    investigation_status, analyst_notes, recommendation,
    if(status = 'ok', coalesce(ids, ''), NULL) AS recent_ids,
    if(status = 'ok', coalesce(total, 0), NULL) AS recent_amount
FROM brief_requests LEFT JOIN subjects USING (request_id) LEFT JOIN recent USING (request_id)
LEFT JOIN cases ON transaction_id = asked
WHERE route IN ('investigate', 'customer-summary')
"""


def customer_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer-summary request, the sender's lifetime profile and the brief."""
    return briefs.build_customer_briefs(
        _read_requests(spark, data_dir), open_warehouse(spark, data_dir)
    )


def dashboard_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dashboard request's JSON payload and build a brief if it is valid."""
    return briefs.dashboard_briefs(_read_requests(spark, data_dir))


def replayed_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a narrative for each valid request, replaying `model_replies` instead of calling the service."""
    valid_briefs_df = briefs.build_valid_briefs(
        _read_requests(spark, data_dir), open_warehouse(spark, data_dir)
    )
    briefs_with_replies_df = valid_briefs_df.join(
        read_input(spark, data_dir, "model_replies"), "request_id", "left"
    )
    narratives_table = StoredTable(
        spark, new_scratch_path(spark, "narratives"), NARRATIVES_SCHEMA
    )
    Narrator(recorded_service, threads_per_task=1).narrate(
        briefs_with_replies_df, narratives_table
    )
    return narratives_table.read()


REPLAYED_NARRATIVES_SQL = f"""{WAREHOUSE_CTES}, answerable AS (
    SELECT request_id, route FROM brief_requests
    WHERE CASE route
        WHEN 'investigate' THEN printf('TXN%08d', txn_no) IN (SELECT transaction_id FROM fact)
        WHEN 'executive-summary' THEN day_no IN (SELECT day FROM fact)
        WHEN 'customer-summary' THEN customer_id IN (SELECT sender_account FROM fact)
        WHEN 'dashboard-insights' THEN len(json_keys(TRY_CAST(kpi_payload AS JSON))) > 0 END
), answered AS (
    SELECT *, TRY_CAST(reply_body AS JSON) -> '$.candidates[0].content.parts[0].text' AS text
    FROM answerable LEFT JOIN model_replies USING (request_id)
)
SELECT request_id, route,
    CASE WHEN elapsed_ms > 15000 THEN 'timeout' WHEN coalesce(http_status, 400) >= 400 THEN 'unavailable'
         WHEN json_type(text) = 'VARCHAR' THEN 'ok' ELSE 'bad_reply' END AS status,
    if(status = 'ok', text ->> '$', NULL) AS narrative,
    CASE status WHEN 'timeout' THEN 'No answer within 15 seconds'
        WHEN 'unavailable'
            THEN coalesce('The service refused with status ' || http_status, 'The service did not respond')
        WHEN 'bad_reply' THEN 'The reply holds no readable text' END AS error_text
FROM answered
"""
