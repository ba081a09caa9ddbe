"""Data-quality checks before and after a load."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.operators import quality, scoring
from ledgerhound.plans import loading
from ledgerhound.queries.plain_sql import PAYMENT_COLUMNS, WAREHOUSE_CTES
from ledgerhound.queries.scoring import SCORED_ROWS_SQL
from ledgerhound.reports import ledger_profile, reconciliation
from ledgerhound.sources.inputs import read_input
from ledgerhound.sources.literals import create_literal_df
from ledgerhound.warehouse import (
    CASE_TABLE,
    CUSTOMER_TABLE,
    DAILY_TABLE,
    FACT_TABLE,
    DerivedWarehouse,
    open_warehouse,
    scratch_warehouse,
)


def impossible_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate counts of ledger rows with negative and zero amounts."""
    return ledger_profile.count_non_positive_amounts(
        read_input(spark, data_dir, "ledger")
    )


IMPOSSIBLE_AMOUNTS_SQL = """
SELECT count(*) FILTER (amount < 0) AS negative_amounts, count(*) FILTER (amount = 0) AS zero_amounts FROM ledger
"""


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run null and range checks on the columns derived during scoring."""
    scored_df = scoring.score(read_input(spark, data_dir, "ledger"))
    return quality.run_checks(
        scored_df, quality.build_column_checks(scored_df, quality.SCORED_RULES)
    )


DERIVED_COLUMNS_SQL = f"""{WAREHOUSE_CTES}
SELECT column_name, 'nulls' AS check_name, observed, observed = 0 AS passed
FROM (SELECT count(*) - count(COLUMNS(*)) FROM scored)
    UNPIVOT (observed FOR column_name IN (transaction_id, hour, day, priority, risk_score, account_drained,
        transaction_size, transaction_risk, balance_change))
UNION ALL SELECT 'hour', 'min', min(hour), coalesce(min(hour) >= 0, true) FROM scored
UNION ALL SELECT 'hour', 'max', max(hour), coalesce(max(hour) <= 23, true) FROM scored
UNION ALL SELECT 'day', 'min', min(day), coalesce(min(day) >= 1, true) FROM scored
UNION ALL SELECT 'risk_score', 'min', min(risk_score), coalesce(min(risk_score) >= 0, true) FROM scored
UNION ALL SELECT 'risk_score', 'max', max(risk_score), coalesce(max(risk_score) <= 100, true) FROM scored
"""


def whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table-level checks on the scored ledger for missing values, infinite values and schema violations."""
    scored_df = scoring.score(read_input(spark, data_dir, "ledger"))
    return quality.run_checks(
        scored_df, quality.build_table_checks(scored_df, schemas.DERIVED)
    )


WHOLE_TABLE_SQL = f"""
SELECT '*' AS column_name, 'missing_cells' AS check_name, CAST(sum(missing) AS BIGINT) AS observed,
    observed = 0 AS passed
FROM (SELECT count(*) - count(COLUMNS(*)) FROM ({SCORED_ROWS_SQL})) UNPIVOT (missing FOR name IN (COLUMNS(*)))
"""


def scored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the scored ledger in a single scan and log a warning for each failure."""
    scored_df = scoring.score(read_input(spark, data_dir, "ledger"))
    checks_df = quality.run_checks(
        scored_df, quality.build_scored_ledger_checks(scored_df)
    )
    check_results = checks_df.collect()
    quality.log_failed_checks(check_results)
    return create_literal_df(spark, checks_df.schema, check_results)


SCORED_LEDGER_SQL = f"({DERIVED_COLUMNS_SQL}) UNION ALL ({WHOLE_TABLE_SQL})"


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key and NOT NULL constraint violations that loading the ledger and feed as is would cause."""
    feed_df = read_input(spark, data_dir, "payment_feed").select(schemas.LEDGER.names)
    return quality.count_constraint_violations(
        read_input(spark, data_dir, "ledger").unionByName(feed_df),
        read_input(spark, data_dir, "case_updates"),
        DerivedWarehouse(spark, data_dir).types,
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH candidates AS (SELECT * FROM ledger UNION ALL SELECT * EXCLUDE (sent_at) FROM payment_feed)
SELECT 'primary_key' AS constraint_name, count(*) - count(DISTINCT txn_no) AS violations FROM candidates
UNION ALL SELECT 'not_null_' || name, missing
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM candidates) UNPIVOT (missing FOR name IN ({PAYMENT_COLUMNS}))
UNION ALL SELECT 'type_in_dimension', count(type) FROM candidates ANTI JOIN transaction_types USING (type)
    WHERE type NOT IN ('TRANSFER', 'CASH_OUT', 'CASH_IN', 'PAYMENT', 'DEBIT')
UNION ALL SELECT 'case_in_fact', count(DISTINCT txn_no) FROM case_updates ANTI JOIN candidates USING (txn_no)
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the row counts of the four main tables. Only an empty fact table fails the check."""
    tables = open_warehouse(spark, data_dir).tables()
    main_tables = {
        name: tables[name]
        for name in (FACT_TABLE, CUSTOMER_TABLE, CASE_TABLE, DAILY_TABLE)
    }
    return quality.check_row_counts(main_tables, must_have_rows=[FACT_TABLE])


LOAD_COUNTS_SQL = f"""{WAREHOUSE_CTES}
SELECT 'fact_transactions' AS relation, count(*) AS row_count, count(*) > 0 AS passed FROM fact
UNION ALL SELECT 'customer_summary', count(*), true FROM customers
UNION ALL SELECT 'fraud_investigation', count(*), true FROM cases
UNION ALL SELECT 'daily_fraud_summary', count(*), true FROM daily
"""


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stored warehouse's constraints and reconcile its totals. A raw data directory is loaded first."""
    warehouse = open_warehouse(spark, data_dir)
    if isinstance(warehouse, DerivedWarehouse):
        fact_df = warehouse.fact
        warehouse = scratch_warehouse(spark)
        warehouse.fact_table.replace(fact_df)
        loading.rebuild_stale_tables(warehouse)
    return reconciliation.reconcile(warehouse.tables())


RECONCILE_SQL = f"""{WAREHOUSE_CTES}, sound AS (
    SELECT relation, unnest(checks) AS check_name, coalesce(expected, 0) AS expected FROM (VALUES
        ('dim_transaction_type', ['unique_keys', 'complete_rows'], 5),
        ('fact_transactions', ['unique_keys', 'complete_rows', 'known_types'], (SELECT count(*) FROM fact)),
        ('fraud_investigation', ['unique_keys', 'complete_rows', 'known_payments', 'suspects_covered'],
            (SELECT count(*) FROM cases)),
        ('customer_summary', ['unique_keys', 'complete_rows'], (SELECT count(*) FROM customers)),
        ('customer_summary', ['payments_counted'], (SELECT count(*) FROM fact)),
        ('customer_summary', ['frauds_counted'], (SELECT count(*) FROM fact WHERE is_fraud)),
        ('customer_summary', ['drains_counted'], (SELECT count(*) FROM fact WHERE account_drained)),
        ('customer_summary', ['largest_payment'], (SELECT max(amount) FROM fact)),
        ('fraud_investigation', ['amount_summed'], (SELECT sum(amount) FROM cases)),
        ('daily_fraud_summary', ['amount_summed'], (SELECT sum(amount) FROM fact WHERE is_fraud)),
        ('daily_fraud_summary', ['largest_fraud'], (SELECT max(if(is_fraud, amount, 0)) FROM fact)),
        ('daily_fraud_summary', ['unique_keys', 'complete_rows'], (SELECT count(*) FROM daily)),
        ('daily_fraud_summary', ['payments_counted'], (SELECT count(*) FROM fact)),
        ('daily_fraud_summary', ['frauds_counted'], (SELECT count(*) FROM fact WHERE is_fraud)),
        ('hourly_fraud_summary', ['unique_keys', 'complete_rows'], (SELECT count(*) FROM hourly)),
        ('hourly_fraud_summary', ['amount_summed'], (SELECT sum(amount) FROM fact WHERE is_fraud)),
        ('hourly_fraud_summary', ['frauds_counted'], (SELECT count(*) FROM fact WHERE is_fraud))
    ) AS counted (relation, checks, expected)
)
SELECT *, expected AS observed, true AS passed FROM sound
"""
