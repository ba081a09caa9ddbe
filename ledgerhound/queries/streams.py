"""Streaming jobs that run until all available input is processed. Each returns its sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from ledgerhound import schemas
from ledgerhound.operators import views
from ledgerhound.plans import loading
from ledgerhound.queries.investigation import MULE_SELECT
from ledgerhound.queries.plain_sql import FEED_WAREHOUSE_CTES, WAREHOUSE_CTES
from ledgerhound.sources.inputs import INPUT_SCHEMAS, input_path
from ledgerhound.streaming import case_edits, payments
from ledgerhound.streaming.runner import read_parquet_stream
from ledgerhound.warehouse import open_warehouse, scratch_warehouse


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def ingested_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and deduplicate the payment stream, appending it to an empty fact table."""
    warehouse = scratch_warehouse(spark)
    payments.ingest(
        _read_input_stream(spark, data_dir, "payment_feed"), warehouse
    ).awaitTermination()
    return warehouse.fact


INGESTED_PAYMENTS_SQL = f"{FEED_WAREHOUSE_CTES} SELECT * FROM fact"


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per large High or Critical payment, enriched with the sender's fraud rate from the ledger."""
    table = scratch_warehouse(spark).live_alerts
    customers_df = open_warehouse(spark, data_dir).customers
    payments.raise_alerts(
        _read_input_stream(spark, data_dir, "payment_feed"), customers_df, table
    ).awaitTermination()
    return table.read()


ALERTS_SQL = f"""
SELECT transaction_id, sender_account AS customer_id, amount, priority, fraud_percentage AS sender_historic_fraud_rate
FROM ({INGESTED_PAYMENTS_SQL}) LEFT JOIN ({WAREHOUSE_CTES} SELECT * FROM customers) AS known
    ON known.customer_id = sender_account
WHERE risk_score >= 60 AND amount > 50000
"""


def live_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily summary of the payment stream, handling late and duplicate payments."""
    table = scratch_warehouse(spark).live_daily
    payments.maintain_daily_summary(
        _read_input_stream(spark, data_dir, "payment_feed"), table
    ).awaitTermination()
    return table.read()


LIVE_DAILY_SUMMARY_SQL = f"{FEED_WAREHOUSE_CTES} SELECT * FROM daily"


def mule_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watch list of accounts in the feed that receive suspicious payments from multiple senders."""
    table = scratch_warehouse(spark).live_mule_accounts
    payments.watch_mule_accounts(
        _read_input_stream(spark, data_dir, "payment_feed"), table
    ).awaitTermination()
    return views.get_latest_watch_list_entries(table.read())


MULE_WATCH_LIST_SQL = FEED_WAREHOUSE_CTES + MULE_SELECT


def live_case_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of edits to the ledger's case table and return the edited cases."""
    warehouse = scratch_warehouse(spark)
    loading.store_cases(warehouse, open_warehouse(spark, data_dir).fact)
    case_edits.apply_case_edits(
        _read_input_stream(spark, data_dir, "case_updates"), warehouse
    ).awaitTermination()
    return (
        warehouse.case_table.read()
        .filter(isnotnull("update_seq"))
        .select(schemas.CASE_EDITS.names)
    )


LIVE_CASE_EDITS_SQL = f"""{WAREHOUSE_CTES}
SELECT transaction_id, update_seq, investigation_status, analyst_notes, recommendation
FROM last_edits SEMI JOIN cases USING (transaction_id)
"""
