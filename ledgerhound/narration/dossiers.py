"""Build dossiers: payments or senders under investigation, enriched with case details and recent payments."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    greatest,
    isnotnull,
    lit,
    regexp_extract,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerhound import schemas
from ledgerhound.functions.totals import sum_money
from ledgerhound.narration import briefs, lookups
from ledgerhound.operators.joins import skew_aware_join
from ledgerhound.operators.ranking import BLOCK_BITS, with_cumulative_weight
from ledgerhound.sources.scratch import materialize
from ledgerhound.warehouse import Warehouse

RECENT_PAYMENT_LIMIT = 10

_CASE_FIELDS = {
    "has_case": "A case is open or on record",
    "investigation_status": "Status of the case",
    "analyst_notes": "Analyst's notes",
    "recommendation": "Analyst's advice",
}
_RECENT_FIELD = {"recent_payments": "The sender's recent payments, newest first"}
PAYMENT_DOSSIER = replace(
    briefs.TRANSACTION_TEMPLATE,
    fields={**briefs.TRANSACTION_TEMPLATE.fields, **_CASE_FIELDS, **_RECENT_FIELD},
)
CUSTOMER_DOSSIER = replace(
    briefs.CUSTOMER_TEMPLATE,
    fields={**briefs.CUSTOMER_TEMPLATE.fields, **_RECENT_FIELD},
)


def dossiers(
    requests: DataFrame, warehouse: Warehouse, recent: int = RECENT_PAYMENT_LIMIT
) -> DataFrame:
    """Answer investigation and customer-summary requests. One that isn't found has only a status.

    A sender's dossier lists its last `recent` payments by step and position in the ledger, and a
    payment's dossier the last ones before it. Each dossier is assembled once, however often it is asked for.
    """
    if recent < 1:
        raise ValueError("A dossier shows at least one recent payment")
    payment_requests = briefs.filter_requests_by_route(
        requests, briefs.TRANSACTION_ROUTE
    )
    sender_requests = briefs.filter_requests_by_route(requests, briefs.CUSTOMER_ROUTE)
    requested_payment_ids = payment_requests.select("transaction_id").distinct()
    requested_sender_ids = sender_requests.select("customer_id").distinct()

    fact = warehouse.fact.withColumnRenamed("sender_account", "customer_id")
    sender_ids = (
        fact.join(requested_payment_ids, "transaction_id", "left_semi")
        .select("customer_id")
        .union(requested_sender_ids)
    )
    profiles = materialize(
        warehouse.customers_among(materialize(sender_ids.distinct(), "involved")),
        "profiles",
    ).rows
    history = materialize(_build_payment_histories(fact, profiles), "histories").rows

    case_fields = warehouse.cases.select(
        "transaction_id", lit(True).alias("has_case"), *schemas.ANALYST_FIELDS.names
    )
    payments = _with_recent_payments(
        history.join(requested_payment_ids, "transaction_id", "left_semi"),
        history,
        recent,
    )
    payments = payments.join(case_fields, "transaction_id", "left").fillna(
        {"has_case": False}
    )
    senders = profiles.join(
        requested_sender_ids, "customer_id", "left_semi"
    ).withColumn("place", col("total_transactions"))
    senders = _with_recent_payments(senders, history, recent).withColumn(
        "has_case", lit(False)
    )

    output_cols = [
        "customer_id",
        "has_case",
        *schemas.ANALYST_FIELDS.names,
        "recent_ids",
        "recent_amount",
        "brief",
    ]
    payment_dossiers = briefs.with_brief(
        lookups.lookup_by_key(payment_requests, payments, "transaction_id"),
        PAYMENT_DOSSIER,
    )
    sender_dossiers = briefs.with_brief(
        lookups.lookup_by_key(sender_requests, senders, "customer_id"), CUSTOMER_DOSSIER
    )
    sender_dossiers = sender_dossiers.withColumn(
        "customer_id", when(col("status") == lookups.OK, col("customer_id"))
    )
    return payment_dossiers.unionByName(
        sender_dossiers, allowMissingColumns=True
    ).select("request_id", "status", *output_cols)


def _build_payment_histories(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the payments of the senders in `profiles`, with a zero-based row number per sender in `place`.

    Row numbers come from cumulative counts by hour and ledger block, avoiding a large sort for high-volume senders.
    """
    payment_cols = [
        "transaction_id",
        "customer_id",
        "step",
        "type",
        "amount",
        "risk_score",
        "priority",
        "account_drained",
    ]
    fraud_rates = profiles.select(
        "customer_id", "total_transactions", "fraud_percentage"
    )
    enriched = skew_aware_join(
        fact.select(payment_cols),
        fraud_rates,
        "customer_id",
        "total_transactions",
        "transaction_id",
    )
    sort_key = regexp_extract("transaction_id", r"-?[0-9]+\z", 0).try_cast("long")
    sort_key = coalesce(sort_key, xxhash64("transaction_id"))
    sort_levels = {
        "stretch": shiftright(sort_key, BLOCK_BITS),
        "position": struct(sort_key, "transaction_id"),
    }
    sender_payments = materialize(
        enriched.filter(isnotnull("fraud_percentage")).withColumns(sort_levels),
        "payments",
    ).rows
    ranked = with_cumulative_weight(
        sender_payments, ["step", *sort_levels], lit(1), within=["customer_id"]
    )
    return ranked.select(*enriched.columns, col("weight_before").alias("place"))


def _with_recent_payments(df: DataFrame, history: DataFrame, limit: int) -> DataFrame:
    """Add up to `limit` payments by the same sender that immediately precede each row's `place`."""
    preceding_position = explode(
        sequence(greatest(col("place") - limit, lit(0)), col("place") - 1)
    )
    lookup_keys = df.filter("place > 0").select(
        "customer_id", "place", preceding_position.alias("earlier")
    )
    preceding_payments = lookup_keys.join(
        history.withColumnRenamed("place", "earlier"), ["customer_id", "earlier"]
    )
    detail_cols = ["transaction_id", "step", "type", "amount", "risk_score"]
    line = format_string("\n- %s at step %s: %s of %s, score %s", *detail_cols)
    newest_first = sort_array(
        collect_list(struct("earlier", "transaction_id", line.alias("line"))), asc=False
    )
    summaries = preceding_payments.groupBy("customer_id", "place").agg(
        array_join(newest_first["transaction_id"], ",").alias("recent_ids"),
        array_join(newest_first["line"], "").alias("recent_payments"),
        sum_money().alias("recent_amount"),
    )
    defaults = {"recent_ids": "", "recent_payments": "none", "recent_amount": 0}
    return df.join(summaries, ["customer_id", "place"], "left").fillna(defaults)
