"""Case queues and investigation reports for fraud analysts and their managers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
)

from ledgerhound.functions.features import day_number, transaction_id
from ledgerhound.functions.risk import is_suspect, priority_sort_key
from ledgerhound.functions.rounding import percentage
from ledgerhound.functions.totals import sum_money
from ledgerhound.operators import views
from ledgerhound.operators.cases import DECISIONS, is_pending
from ledgerhound.operators.joins import salted_join
from ledgerhound.operators.ranking import sort_without_recompute
from ledgerhound.operators.sketches import approximate_count_distinct
from ledgerhound.schemas import MONEY_TOTAL
from ledgerhound.sources.scratch import materialize

# Pending cases above these amounts appear in dedicated reports.
HIGH_VALUE_THRESHOLD = 441_000
LARGE_CASH_OUT_THRESHOLD = 100_000
# Minimum number of distinct senders of suspect payments to flag a receiver as a likely money mule.
MULE_MIN_SENDERS = 2
# Target time from a payment to the first review of its case.
REVIEW_TARGET_HOURS = 1


def queue(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return pending Critical and High cases with sender metrics, ordered by priority, then largest amount."""
    columns = ["transaction_id", "customer_id", "amount", "priority", "risk_score"]
    pending = views.with_sender_metrics(
        views.pending_priority_cases(cases).select(columns), customers
    )
    return sort_without_recompute(
        pending, priority_sort_key(), desc("amount"), "transaction_id"
    )


def _get_pending_cases_above_amount(
    cases: DataFrame, min_amount: int, *extra_columns: str
) -> DataFrame:
    pending = cases.filter(is_pending() & (col("amount") > min_amount))
    projected = pending.select(
        "transaction_id", "customer_id", "amount", *extra_columns
    )
    return sort_without_recompute(projected, desc("amount"), "transaction_id")


def high_value_cases(
    cases: DataFrame, min_amount: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return pending cases of any priority strictly above `min_amount`, largest first."""
    return _get_pending_cases_above_amount(
        cases, min_amount, "transaction_type", "priority", "risk_score"
    )


def large_cash_outs(
    cases: DataFrame, min_amount: int = LARGE_CASH_OUT_THRESHOLD
) -> DataFrame:
    """Return pending cash-out cases strictly above `min_amount`. These funds are about to leave the system."""
    cash_outs = cases.filter(col("transaction_type") == "CASH_OUT")
    return _get_pending_cases_above_amount(
        cash_outs, min_amount, "account_drained", "risk_score"
    )


def workload(cases: DataFrame) -> DataFrame:
    """Return the case count and total amount by priority and status, both sorted alphabetically."""
    group_keys = ["priority", "investigation_status"]
    totals = cases.groupBy(*group_keys).agg(
        count("*").alias("case_count"), sum_money().alias("total_exposure")
    )
    return totals.orderBy(*group_keys)


def mule_accounts(fact: DataFrame, min_senders: int = MULE_MIN_SENDERS) -> DataFrame:
    """Return accounts that received suspect payments from at least `min_senders` distinct senders."""
    receivers = (
        fact.filter(is_suspect())
        .groupBy("receiver_account")
        .agg(
            count_distinct("sender_account").alias("distinct_victims"),
            sum_money().alias("total_stolen_amount"),
            count("*").alias("total_incoming_transfers"),
        )
    )
    return receivers.filter(col("distinct_victims") >= min_senders).orderBy(
        desc("distinct_victims"), desc("total_stolen_amount"), "receiver_account"
    )


def get_top_fraud_receivers(fact: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top receivers by confirmed fraud count."""
    return (
        fact.filter("is_fraud")
        .groupBy("receiver_account")
        .agg(
            count("*").alias("incoming_fraud_count"),
            sum_money().alias("total_fraud_received"),
        )
        .orderBy(
            desc("incoming_fraud_count"),
            desc("total_fraud_received"),
            "receiver_account",
        )
        .limit(limit)
    )


def compute_receiver_fan_in(fact: DataFrame) -> DataFrame:
    """Return the payment count, total amount and approximate distinct sender count for each receiver."""
    return fact.groupBy("receiver_account").agg(
        count("*").alias("incoming_count"),
        sum_money().alias("incoming_amount"),
        approximate_count_distinct("sender_account").alias("approx_senders"),
    )


def compute_sender_history(fact: DataFrame) -> DataFrame:
    """Compute point-in-time sender metrics for each case, using only hours strictly before its payment.

    Payments are pre-aggregated by sender and hour before computing running totals. This limits
    skew, as each sender's window partition has at most one row per hour.
    """
    metrics = {
        "prior_transactions": count("*"),
        "prior_frauds": count_if("is_fraud"),
        "prior_drains": count_if("account_drained"),
    }
    payments = fact.withColumnRenamed("sender_account", "customer_id")
    hourly = payments.groupBy("customer_id", "step").agg(
        bool_or(is_suspect()).alias("has_case"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    history = hourly.withColumns(
        {name: F.sum(name).over(cumulative_window) - col(name) for name in metrics}
    )
    cases = materialize(
        payments.filter(is_suspect()).select("transaction_id", "customer_id", "step"),
        "cases",
    ).rows
    enriched = salted_join(
        cases,
        history.filter("has_case"),
        ["customer_id", "step"],
        spread_by=["transaction_id"],
    )
    fraud_rate = percentage(col("prior_frauds"), col("prior_transactions"))
    return enriched.select(
        *cases.columns, *metrics, fraud_rate.alias("prior_fraud_rate")
    )


def compute_review_delay(
    fact: DataFrame, case_updates: DataFrame, target_hours: int = REVIEW_TARGET_HOURS
) -> DataFrame:
    """Summarize the delay in hours from payment to first case update, by priority."""
    first_reviews = case_updates.groupBy(transaction_id().alias("transaction_id")).agg(
        F.min("edit_step").cast("long").alias("reviewed_at")
    )
    delay = col("reviewed_at") - col("step")
    return (
        fact.filter(is_suspect())
        .join(first_reviews, "transaction_id", "left")
        .groupBy("priority")
        .agg(
            count("*").alias("case_count"),
            count(delay).alias("reviewed_count"),
            count_if(delay <= target_hours).alias("within_hour_count"),
            avg(delay).alias("mean_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
        .orderBy(priority_sort_key())
    )


def compute_case_backlog(fact: DataFrame, case_updates: DataFrame) -> DataFrame:
    """Compute opened, decided and reopened case counts and the backlog for each day and priority with activity.

    A case's end-of-day status comes from the update with the highest `update_seq` dated on or before that day.
    Undated updates are ignored, and those dated before the payment take effect on the payment's day.
    """
    cases = fact.filter(is_suspect()).select(
        "transaction_id", "day", "priority", "amount"
    )
    is_decision = coalesce(col("investigation_status").isin(*DECISIONS), lit(False))
    update = struct("update_seq", is_decision.cast("int").alias("decided"))
    dated_updates = case_updates.filter(isnotnull("edit_step")).withColumn(
        "edit_day", day_number(step="edit_step")
    )
    # Deduplicate to the latest update per case and day.
    latest_updates = dated_updates.groupBy(
        transaction_id().alias("transaction_id"), "edit_day"
    ).agg(F.max(update).alias("edit"))
    effective_updates = latest_updates.join(cases, "transaction_id").withColumn(
        "day", greatest("day", "edit_day")
    )
    case_window = Window.partitionBy("transaction_id").orderBy("day")
    status_changes = (
        effective_updates.groupBy(*cases.columns)
        .agg(F.max("edit").alias("edit"))
        .withColumn("decided", F.max("edit").over(case_window)["decided"])
        .select(
            *cases.columns,
            (col("decided") - lag("decided", 1, 0).over(case_window)).alias("closed"),
        )
    )

    open_events = cases.withColumns({"closed": lit(0), "opened": lit(1)})
    events = status_changes.withColumn("opened", lit(0)).unionByName(open_events)
    backlog_delta = col("opened") - col("closed")
    daily_totals = (
        events.filter(backlog_delta != 0)
        .groupBy("day", "priority")
        .agg(
            F.sum("opened").alias("opened_count"),
            count_if(col("closed") > 0).alias("decided_count"),
            count_if(col("closed") < 0).alias("reopened_count"),
            F.sum(backlog_delta).alias("backlog_count"),
            F.sum(backlog_delta * col("amount")).alias("backlog_amount"),
        )
    )
    cumulative_window = Window.partitionBy("priority").orderBy("day")
    backlog_columns = {
        "backlog_count": F.sum("backlog_count").over(cumulative_window),
        "backlog_amount": F.sum("backlog_amount")
        .over(cumulative_window)
        .cast(MONEY_TOTAL),
    }
    return daily_totals.withColumns(backlog_columns).orderBy("day", priority_sort_key())
