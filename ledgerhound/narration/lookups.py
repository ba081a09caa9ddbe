"""Bulk key lookups that return one row per request, with a `status` column.

Each request has a unique `request_id`; lookup keys may repeat across requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, to_json, when

from ledgerhound.functions.json_text import is_empty_json_object, is_json_object
from ledgerhound.functions.rounding import percentage
from ledgerhound.functions.totals import sum_money
from ledgerhound.operators.joins import salted_join, skew_aware_join
from ledgerhound.sources.scratch import materialize
from ledgerhound.warehouse import Warehouse

OK = "ok"
NOT_FOUND = "not_found"


def lookup_by_key(requests: DataFrame, table: DataFrame, join_key: str) -> DataFrame:
    """Join requests to `table`, returning `request_id`, `status`, the requested key and the other table columns."""
    joined = salted_join(
        requests.select("request_id", join_key),
        table.withColumn("status", lit(OK)),
        [join_key],
        spread_by=["request_id"],
    )
    return joined.fillna({"status": NOT_FOUND}).select(
        "request_id", "status", *table.columns
    )


def find_transactions(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the payment and its sender's lifetime fraud rate for each requested `transaction_id`."""
    payment_cols = [
        "transaction_id",
        "amount",
        "risk_score",
        "priority",
        "type",
        "account_drained",
    ]
    matched = warehouse.fact.join(
        requests.select("transaction_id").distinct(), "transaction_id", "left_semi"
    )
    payments = materialize(
        matched.select(*payment_cols, col("sender_account").alias("customer_id")),
        "asked-payments",
    )
    enriched = skew_aware_join(
        payments.rows,
        warehouse.customers_among(payments).select(
            "customer_id", "total_transactions", "fraud_percentage"
        ),
        "customer_id",
        weight="total_transactions",
        row_id="transaction_id",
    )
    return lookup_by_key(requests, enriched.drop("customer_id"), "transaction_id")


def find_days(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Look up the fraud metrics for each requested `day`."""
    return lookup_by_key(requests, daily.drop("average_fraud_amount"), "day")


def find_periods(requests: DataFrame, daily: DataFrame, days: int) -> DataFrame:
    """Aggregate fraud metrics over the `days` days ending on each requested `last_day`, if that window has payments."""
    if days < 1:
        raise ValueError("A period has at least one day")
    window_rows = daily.withColumn(
        "last_day", explode(sequence("day", col("day") + (days - 1)))
    )
    payment_count = F.sum("total_transactions")
    fraud_count = F.sum("fraud_transactions")
    periods = window_rows.groupBy(
        (col("last_day") - (days - 1)).alias("first_day"), "last_day"
    ).agg(
        payment_count.alias("total_transactions"),
        fraud_count.alias("fraud_transactions"),
        percentage(fraud_count, payment_count).alias("fraud_percentage"),
        sum_money("fraud_amount").alias("fraud_amount"),
        F.max("highest_fraud_amount").alias("highest_fraud_amount"),
    )
    return lookup_by_key(requests, periods, "last_day")


def find_customers(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the lifetime profile for each requested `customer_id`."""
    customer_ids = materialize(
        requests.select("customer_id").distinct(), "asked-senders"
    )
    profiles = warehouse.customers_among(customer_ids).drop(
        "highest_transaction", "average_risk_score"
    )
    return lookup_by_key(requests, profiles, "customer_id")


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Validate each `kpi_payload`, setting `status` to ok, empty_payload (an empty JSON object) or invalid.

    A payload may be a JSON string, struct or map. Structs and maps are serialised to JSON with nulls preserved.
    """
    payload = col("kpi_payload")
    if dict(requests.dtypes)["kpi_payload"] != "string":
        requests = requests.withColumn(
            "kpi_payload", to_json(payload, {"ignoreNullFields": "false"})
        )
    status = when(is_empty_json_object(payload), "empty_payload").when(
        is_json_object(payload), OK
    )
    return requests.select(
        "request_id", status.otherwise("invalid").alias("status"), payload
    )
