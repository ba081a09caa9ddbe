"""Jobs that load, build and update the warehouse tables. Each returns the data it wrote."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.operators import scoring, views
from ledgerhound.plans import loading, publishing, updates
from ledgerhound.queries.plain_sql import (
    PAYMENT_COLUMNS,
    VALID_PAYMENT_PREDICATE,
    WAREHOUSE_CTES,
    build_warehouse_ctes,
)
from ledgerhound.reports import executive
from ledgerhound.sources.csv_files import write_csv
from ledgerhound.sources.database import configured_database
from ledgerhound.sources.inputs import input_path, read_input
from ledgerhound.sources.scratch import new_scratch_path
from ledgerhound.warehouse import DerivedWarehouse, scratch_warehouse


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's valid payments in the fact table schema, without writing them."""
    return DerivedWarehouse(spark, data_dir).fact


FACT_ROWS_SQL = f"{WAREHOUSE_CTES} SELECT * FROM fact"


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the scored ledger as CSV and load it into the fact table."""
    scored_path = new_scratch_path(spark, "scored")
    warehouse = scratch_warehouse(spark)
    write_csv(scoring.score(read_input(spark, data_dir, "ledger")), scored_path)
    loading.load_scored_csv(warehouse, scored_path)
    return warehouse.fact


LOAD_FACT_SQL = FACT_ROWS_SQL


def database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact table to the session's configured SQL database and read it back."""
    database = configured_database(spark)
    table_name = "fact_transactions_copy"
    database.replace_table(table_name, fact_rows(spark, data_dir))
    return database.read_table(spark, table_name, schemas.FACT)


DATABASE_COPY_SQL = FACT_ROWS_SQL


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all six tables and seven views, and return their row counts."""
    return loading.build_warehouse(
        spark, input_path(data_dir, "ledger"), new_scratch_path(spark, "warehouse")
    )


BUILD_WAREHOUSE_SQL = f"""{WAREHOUSE_CTES}
SELECT relation, CAST(row_count AS BIGINT) AS row_count, relation <> 'fact_transactions' OR row_count > 0 AS passed
FROM (VALUES
    ('dim_transaction_type', 5),
    ('fact_transactions', (SELECT count(*) FROM fact)),
    ('customer_summary', (SELECT count(DISTINCT sender_account) FROM fact)),
    ('fraud_investigation', (SELECT count(*) FROM cases)),
    ('daily_fraud_summary', (SELECT count(DISTINCT day) FROM fact)),
    ('hourly_fraud_summary', (SELECT count(DISTINCT hour) FROM fact)),
    ('vw_high_risk_transactions', (SELECT count(*) FROM fact WHERE risk_score >= 60)),
    ('vw_high_risk_customers', (SELECT count(*) FROM customers WHERE high_risk_customer_flag)),
    ('vw_daily_fraud', (SELECT count(*) FROM daily)),
    ('vw_hourly_fraud', (SELECT count(*) FROM hourly)),
    ('vw_cashout_fraud', (SELECT count(*) FROM fact WHERE is_fraud AND type = 'CASH_OUT')),
    ('vw_transfer_fraud', (SELECT count(*) FROM fact WHERE is_fraud AND type = 'TRANSFER')),
    ('vw_priority_cases', (SELECT count(*) FROM cases WHERE risk_score >= 60))
) AS counted (relation, row_count)
"""


def type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add any missing standard types to an existing type dimension and write it to the warehouse."""
    warehouse = scratch_warehouse(spark)
    loading.store_types(warehouse, read_input(spark, data_dir, "transaction_types"))
    return warehouse.types


TYPE_DIMENSION_SQL = """
SELECT * FROM transaction_types
UNION ALL
SELECT * FROM (
    VALUES ('TRANSFER', 'High', 'Outgoing Funds Transfer'), ('CASH_OUT', 'High', 'Withdrawal'),
        ('CASH_IN', 'Low', 'Deposit'), ('PAYMENT', 'Low', 'Merchant Payment'), ('DEBIT', 'Low', 'Direct Debit')
) AS standard (type, risk_level, business_category) ANTI JOIN transaction_types USING (type)
"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lifetime aggregates for each sender to the customer summary."""
    warehouse = scratch_warehouse(spark)
    loading.store_customers(warehouse, fact_rows(spark, data_dir))
    return warehouse.customers


CUSTOMER_SUMMARY_SQL = f"{WAREHOUSE_CTES} SELECT * FROM customers"


def opened_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pending case for every confirmed or suspected fraud."""
    warehouse = scratch_warehouse(spark)
    loading.store_cases(warehouse, fact_rows(spark, data_dir))
    return warehouse.cases


OPENED_CASES_SQL = f"""{WAREHOUSE_CTES}
SELECT * REPLACE ('Pending Review' AS investigation_status,
    CAST(NULL AS TEXT) AS analyst_notes, CAST(NULL AS TEXT) AS recommendation)
FROM cases
"""


def edited_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case table and merge analyst edits into it."""
    warehouse = scratch_warehouse(spark)
    loading.store_cases(warehouse, fact_rows(spark, data_dir))
    updates.merge_case_edits(warehouse, read_input(spark, data_dir, "case_updates"))
    return warehouse.cases


EDITED_CASES_SQL = f"{WAREHOUSE_CTES} SELECT * FROM cases"


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary and register the `vw_daily_fraud` and `daily_trend` temp views."""
    warehouse = scratch_warehouse(spark)
    loading.write_daily_summary(warehouse, fact_rows(spark, data_dir))
    daily_df = views.daily_fraud(warehouse.daily)
    daily_df.createOrReplaceTempView("vw_daily_fraud")
    executive.daily_trend(daily_df).createOrReplaceTempView("daily_trend")
    return daily_df


DAILY_SUMMARY_SQL = f"{WAREHOUSE_CTES} SELECT * FROM daily ORDER BY day"


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly summary and register the `vw_hourly_fraud` and `hourly_trend` temp views."""
    warehouse = scratch_warehouse(spark)
    loading.write_hourly_summary(warehouse, fact_rows(spark, data_dir))
    hourly_df = views.hourly_fraud(warehouse.hourly)
    hourly_df.createOrReplaceTempView("vw_hourly_fraud")
    executive.hourly_trend(hourly_df).createOrReplaceTempView("hourly_trend")
    return hourly_df


HOURLY_SUMMARY_SQL = f"{WAREHOUSE_CTES} SELECT * FROM hourly ORDER BY hour"


def merged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the ledger's fact table and return each payment with its merge action."""
    warehouse = scratch_warehouse(spark)
    warehouse.fact_table.replace(fact_rows(spark, data_dir))
    fact_change = updates.merge_feed(
        warehouse, read_input(spark, data_dir, "payment_feed")
    )
    return fact_change.labelled_fact().select(
        "transaction_id",
        "merge_action",
        "day",
        "type",
        "amount",
        "sender_account",
        "is_fraud",
        "risk_score",
    )


_MERGED_PAYMENTS_SUBQUERY = f"""(
    SELECT DISTINCT txn_no, {PAYMENT_COLUMNS} FROM payment_feed WHERE {VALID_PAYMENT_PREDICATE}
    UNION ALL
    SELECT * FROM ledger WHERE {VALID_PAYMENT_PREDICATE} AND txn_no NOT IN (SELECT txn_no FROM payment_feed WHERE {VALID_PAYMENT_PREDICATE})
)"""

MERGED_FEED_SQL = f"""{build_warehouse_ctes(_MERGED_PAYMENTS_SUBQUERY)}
SELECT transaction_id,
    CASE WHEN txn_no NOT IN (SELECT txn_no FROM payment_feed WHERE {VALID_PAYMENT_PREDICATE}) THEN 'kept'
         WHEN txn_no IN (SELECT txn_no FROM ledger WHERE {VALID_PAYMENT_PREDICATE}) THEN 'replaced'
         ELSE 'inserted' END AS merge_action,
    day, type, amount, nameorig AS sender_account, isfraud = 1 AS is_fraud, risk_score
FROM scored
"""


def refreshed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger's fact table and customer summary, then update both from the feed."""
    warehouse = scratch_warehouse(spark)
    fact_version = warehouse.fact_table.replace(fact_rows(spark, data_dir))
    loading.store_customers(
        warehouse, warehouse.fact, {loading.FACT_VERSION_KEY: fact_version.number}
    )
    updates.refresh_customers(
        warehouse,
        updates.merge_feed(warehouse, read_input(spark, data_dir, "payment_feed")),
    )
    return warehouse.customers


REFRESHED_CUSTOMERS_SQL = (
    f"{build_warehouse_ctes(_MERGED_PAYMENTS_SUBQUERY)} SELECT * FROM customers"
)


def refreshed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger's cases with edits applied, then open, update and close cases based on the feed."""
    warehouse = scratch_warehouse(spark)
    fact_version = warehouse.fact_table.replace(fact_rows(spark, data_dir))
    updates.merge_case_edits(warehouse, read_input(spark, data_dir, "case_updates"))
    loading.store_cases(
        warehouse, warehouse.fact, {loading.FACT_VERSION_KEY: fact_version.number}
    )
    updates.refresh_cases(
        warehouse,
        updates.merge_feed(warehouse, read_input(spark, data_dir, "payment_feed")),
    )
    return warehouse.cases


REFRESHED_CASES_SQL = (
    f"{build_warehouse_ctes(_MERGED_PAYMENTS_SUBQUERY)} SELECT * FROM cases"
)


def published_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse to the catalog and return control totals read by a new session before and after updates."""
    input_dfs = (
        read_input(spark, data_dir, name)
        for name in ("ledger", "case_updates", "payment_feed")
    )
    return publishing.publish_warehouse(
        *input_dfs, new_scratch_path(spark, "warehouse"), f"fraud_{uuid.uuid4().hex}"
    )


_CONTROL_TOTALS_SELECT = """
SELECT '{stage}' AS stage, relation, row_count,
    CAST(if(relation IN ('dim_transaction_type', 'vw_high_risk_customers'), NULL, coalesce(money, 0))
        AS DECIMAL(25, 2)) AS total_amount,
    CAST(if(relation SIMILAR TO '.*(customer|daily).*', coalesce(payments, 0), NULL) AS BIGINT) AS payment_count
FROM (
    SELECT 'dim_transaction_type' AS relation, 5 AS row_count, NULL AS money, NULL AS payments
    UNION ALL SELECT 'fact_transactions', count(*), sum(amount), NULL FROM fact
    UNION ALL SELECT 'customer_summary', count(*), sum(highest_transaction), sum(total_transactions) FROM customers
    UNION ALL SELECT 'fraud_investigation', count(*), sum(amount), NULL FROM cases
    UNION ALL SELECT unnest(['daily_fraud_summary', 'vw_daily_fraud']), count(*), sum(fraud_amount),
        sum(total_transactions) FROM daily
    UNION ALL SELECT unnest(['hourly_fraud_summary', 'vw_hourly_fraud']), count(*), sum(fraud_amount), NULL FROM hourly
    UNION ALL SELECT 'vw_high_risk_transactions', count(*), sum(amount), NULL FROM fact WHERE risk_score >= 60
    UNION ALL SELECT 'vw_high_risk_customers', count(*), NULL, sum(total_transactions)
        FROM customers WHERE high_risk_customer_flag
    UNION ALL SELECT 'vw_cashout_fraud', count(*), sum(amount), NULL FROM fact WHERE is_fraud AND type = 'CASH_OUT'
    UNION ALL SELECT 'vw_transfer_fraud', count(*), sum(amount), NULL FROM fact WHERE is_fraud AND type = 'TRANSFER'
    UNION ALL SELECT 'vw_priority_cases', count(*), sum(amount), NULL FROM {waiting} WHERE risk_score >= 60
)"""

PUBLISHED_WAREHOUSE_SQL = f"""
({WAREHOUSE_CTES} {_CONTROL_TOTALS_SELECT.format(stage="built", waiting="cases")})
UNION ALL ({build_warehouse_ctes(_MERGED_PAYMENTS_SUBQUERY)} {_CONTROL_TOTALS_SELECT.format(stage="refreshed", waiting="pending")})
"""
