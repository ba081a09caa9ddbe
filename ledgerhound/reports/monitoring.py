"""Monitoring reports for transaction velocity, daily fraud spikes and risk score drift."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    log,
    sqrt,
    when,
)

from ledgerhound.functions.features import HOURS_PER_DAY, is_outgoing
from ledgerhound.operators.ranking import sort_without_recompute
from ledgerhound.schemas import MONEY_TOTAL

SPIKE_STDDEV_THRESHOLD = 3
# Minimum history required for a meaningful baseline fraud rate.
BASELINE_MIN_DAYS = 3
BASELINE_MIN_PAYMENTS = 100


def _trailing_hours_window(account_column: str, window_hours: int) -> WindowSpec:
    """Return a trailing window per account that includes the current hour.

    Apply it to hourly aggregates to keep window partitions small.
    """
    return (
        Window.partitionBy(account_column)
        .orderBy(col("step").cast("long"))
        .rangeBetween(1 - window_hours, 0)
    )


def detect_sender_bursts(
    fact: DataFrame, window_hours: int = HOURS_PER_DAY, min_payments: int = 3
) -> DataFrame:
    """Return each sender's rolling window with the most outgoing payments, if it has at least `min_payments`.

    Ties are broken by highest total amount, then by earliest window.
    """
    hourly = (
        fact.filter(is_outgoing())
        .groupBy(col("sender_account").alias("customer_id"), "step")
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("amount"),
            count_if("is_fraud").alias("frauds"),
        )
    )
    window = _trailing_hours_window("customer_id", window_hours)
    bursts = hourly.select(
        "customer_id",
        col("step").alias("last_step"),
        F.sum("payments").over(window).alias("payment_count"),
        F.sum("amount").over(window).cast(MONEY_TOTAL).alias("total_amount"),
        F.sum("frauds").over(window).alias("fraud_count"),
    ).filter(col("payment_count") >= min_payments)
    sort_keys = [desc("payment_count"), desc("total_amount"), "last_step"]
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(*sort_keys)
    )
    top_bursts = (
        bursts.withColumn("place", row_number).filter(col("place") == 1).drop("place")
    )
    return sort_without_recompute(top_bursts, *sort_keys, "customer_id")


def detect_pass_through_accounts(
    fact: DataFrame, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return accounts that cash out soon after receiving a transfer, typical of the last money mule in a chain."""
    is_transfer = col("type") == "TRANSFER"
    account = when(is_transfer, col("receiver_account")).otherwise(
        col("sender_account")
    )
    hourly = (
        fact.filter(is_outgoing())
        .groupBy(account.alias("account"), "step")
        .agg(
            count_if(is_transfer).alias("transfers_in"),
            count_if(~is_transfer).alias("cash_outs"),
            F.sum(when(~is_transfer, col("amount"))).alias("withdrawn"),
        )
    )
    last_transfer_step = F.max(when(col("transfers_in") > 0, col("step"))).over(
        _trailing_hours_window("account", window_hours)
    )
    with_delay = hourly.withColumn(
        "waited", when(col("cash_outs") > 0, col("step") - last_transfer_step)
    )
    is_within_window = isnotnull("waited")
    accounts = with_delay.groupBy("account").agg(
        F.sum("transfers_in").alias("transfers_received"),
        F.sum("cash_outs").alias("cash_outs"),
        F.sum(when(is_within_window, col("cash_outs"))).alias("quick_cash_outs"),
        F.sum(when(is_within_window, col("withdrawn")))
        .cast(MONEY_TOTAL)
        .alias("quickly_withdrawn"),
        F.min("waited").alias("shortest_wait_hours"),
    )
    return sort_without_recompute(
        accounts.filter(col("quick_cash_outs") > 0),
        desc("quickly_withdrawn"),
        "account",
    )


def detect_daily_spikes(daily: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Flag spikes by comparing each day's fraud count with the count expected from the baseline fraud rate.

    Deviation is measured in Poisson standard deviations. The standard deviation has a lower bound
    of 1, so a single fraud after a low-fraud week does not trigger an alert.

    The baseline covers the previous `lookback_days` calendar days. It needs at least 100 payments
    and 3 days with payments (or `lookback_days`, if fewer); otherwise the derived columns are null.
    """
    baseline_window = Window.orderBy("day").rangeBetween(-lookback_days, -1)
    payment_count = F.sum("total_transactions").over(baseline_window)
    has_enough_days = count("*").over(baseline_window) >= min(
        BASELINE_MIN_DAYS, lookback_days
    )
    has_baseline = has_enough_days & (payment_count >= BASELINE_MIN_PAYMENTS)
    baseline_rate = when(
        has_baseline, F.sum("fraud_transactions").over(baseline_window) / payment_count
    )
    expected = col("expected_frauds")
    return (
        daily.select(
            "day",
            "fraud_transactions",
            (baseline_rate * col("total_transactions")).alias("expected_frauds"),
        )
        .withColumn(
            "deviation",
            (col("fraud_transactions") - expected) / sqrt(greatest(expected, lit(1.0))),
        )
        .withColumn("is_spike", col("deviation") >= SPIKE_STDDEV_THRESHOLD)
        .orderBy("day")
    )


def compute_score_drift(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute each score's baseline and recent share and its population stability index (PSI) contribution.

    The contributions sum to the PSI; above about 0.25, thresholds tuned on the baseline need recalibrating.
    Counts are smoothed by adding 0.5, so a score present in only one dataset has a finite contribution.
    """
    combined = baseline.select("risk_score", lit(False)).union(
        recent.select("risk_score", lit(True))
    )
    counts = (
        combined.toDF("risk_score", "is_recent")
        .groupBy("risk_score")
        .agg(
            count_if(~col("is_recent")).alias("baseline_count"),
            count_if("is_recent").alias("recent_count"),
        )
    )

    def smoothed_share(count_column: str) -> Column:
        smoothed_count = col(count_column) + 0.5
        return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy())

    shares = counts.withColumns(
        {
            "baseline_share": smoothed_share("baseline_count"),
            "recent_share": smoothed_share("recent_count"),
        }
    )
    baseline_share = col("baseline_share")
    recent_share = col("recent_share")
    return shares.withColumn(
        "stability_part",
        (recent_share - baseline_share) * log(recent_share / baseline_share),
    ).orderBy("risk_score")
