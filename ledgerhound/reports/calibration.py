"""What-if analyses and backtests for scoring rules, thresholds and size bands."""

from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide, when

from ledgerhound import schemas
from ledgerhound.functions.features import SizeBandThresholds, size_band
from ledgerhound.functions.totals import fraud_loss_amount
from ledgerhound.operators import scoring
from ledgerhound.operators.quantiles import exact_quantiles
from ledgerhound.operators.ranking import reverse_cumulative_sum
from ledgerhound.sources.scratch import Materialized, materialize


def compare_rule_sets(ledger: DataFrame) -> DataFrame:
    """Count payments and frauds by their priorities under the standard and balance audit rules."""
    standard_scored = scoring.score(ledger).withColumnRenamed(
        "priority", "standard_priority"
    )
    audit_scored = scoring.score_with_balance_audit(
        standard_scored, keep=["standard_priority"]
    )
    return audit_scored.groupBy(
        "standard_priority", col("priority").alias("audit_priority")
    ).agg(
        count("*").alias("transaction_count"),
        count_if(col("isfraud") == 1).alias("fraud_count"),
    )


def backtest_thresholds(fact: DataFrame) -> DataFrame:
    """Compute alerts, detected fraud, precision and recall using each observed score as an inclusive threshold."""
    per_score = fact.groupBy(col("risk_score").alias("threshold")).agg(
        count("*").alias("payments"),
        count_if("is_fraud").alias("frauds"),
        F.sum(fraud_loss_amount()).alias("lost"),
    )
    # Unpartitioned windows are safe here because there are at most 101 distinct scores.
    global_window = Window.partitionBy()
    cumulative_window = global_window.orderBy(desc("threshold"))
    true_positives = F.sum("frauds").over(cumulative_window)
    alerts = F.sum("payments").over(cumulative_window)
    return per_score.select(
        "threshold",
        alerts.alias("alerts"),
        true_positives.alias("caught_frauds"),
        F.sum("lost")
        .over(cumulative_window)
        .cast(schemas.MONEY_TOTAL)
        .alias("caught_amount"),
        (true_positives / alerts).alias("alert_precision"),
        try_divide(true_positives, F.sum("frauds").over(global_window)).alias(
            "fraud_recall"
        ),
    ).orderBy("threshold")


def backtest_receiver_blocks(fact: DataFrame) -> DataFrame:
    """For each `fraud_limit`, compute the impact of blocking receivers once they reach that many frauds.

    A block takes effect from the next hour. Each metric is attributed to the highest limit at
    which it applies, then summed cumulatively in descending limit order.
    """
    is_fraud = col("is_fraud")
    amount = col("amount")
    metrics = {
        "stopped_frauds": count_if(is_fraud),
        "stopped_fraud_amount": F.sum(when(is_fraud, amount)),
        "stopped_honest": count_if(~is_fraud),
        "stopped_honest_amount": F.sum(when(~is_fraud, amount)),
    }
    payments = _filter_since_first_fraud(fact)
    hourly_keys = ["receiver_account", "step"]
    # Pre-aggregate to limit skew: each receiver's window partition has at most one row per hour.
    hourly = _repartition_and_group(payments, *hourly_keys).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    cumulative_frauds = F.sum("stopped_frauds").over(
        Window.partitionBy("receiver_account").orderBy("step")
    )
    fraud_history = hourly.withColumn("frauds_so_far", cumulative_frauds).filter(
        "frauds_so_far > 0"
    )
    fraud_history = fraud_history.withColumn(
        "fraud_limit", col("frauds_so_far") - col("stopped_frauds")
    )
    receiver_hours = materialize(
        fraud_history, "receiver-hours", most=F.max("frauds_so_far")
    )

    receivers = receiver_hours.rows.groupBy("receiver_account").agg(
        F.max("frauds_so_far").alias("fraud_limit")
    )
    limits = replace(
        receiver_hours,
        rows=receiver_hours.rows.filter("fraud_limit > 0").select(
            *hourly_keys, "fraud_limit"
        ),
    )
    false_positives = (
        payments.filter(~is_fraud)
        .join(_defer_broadcast_decision(limits), hourly_keys)
        .select("sender_account", "fraud_limit")
    )
    senders = _repartition_and_group(false_positives, "sender_account").agg(
        F.max("fraud_limit").alias("fraud_limit")
    )
    contributions = [
        fact.sparkSession.range(1, (receiver_hours.figures["most"] or 0) + 1).toDF(
            "fraud_limit"
        ),
        receivers.select("fraud_limit", lit(1).alias("blocked_accounts")),
        receiver_hours.rows.filter("fraud_limit > 0").select("fraud_limit", *metrics),
        senders.select("fraud_limit", lit(1).alias("honest_senders_hit")),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), contributions
    ).fillna(0)
    per_limit = combined.groupBy("fraud_limit").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
    totals = reverse_cumulative_sum(
        materialize(per_limit, "limits").rows, "fraud_limit"
    )
    amount_columns = {
        name: col(name).cast(schemas.MONEY_TOTAL)
        for name in metrics
        if name.endswith("amount")
    }
    return totals.withColumns(amount_columns).orderBy("fraud_limit")


def _filter_since_first_fraud(fact: DataFrame) -> DataFrame:
    """Keep each receiver's payments from the hour of its first fraud onward.

    No other payments can trigger a block or be blocked.
    """
    frauds = fact.filter("is_fraud").select("receiver_account", "step")
    first_frauds = _repartition_and_group(frauds, "receiver_account").agg(
        F.min("step").alias("first_step")
    )
    joined = fact.join(
        _defer_broadcast_decision(materialize(first_frauds, "first-frauds")),
        "receiver_account",
    )
    blockable = joined.filter("step >= first_step").select(
        *frauds.columns, "sender_account", "is_fraud", "amount"
    )
    return materialize(blockable, "blockable").rows


def _defer_broadcast_decision(table: Materialized) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, and a sort-merge join otherwise.

    Without a hint, Spark broadcasts millions of rows if their files are small.
    """
    return table.rows.hint("broadcast" if table.is_small else "merge")


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Rebalance to Spark's advisory partition size, then group by high-cardinality keys.

    Without rebalancing, each task would hold the keys of an entire file split. Partitioning by a
    hash of the keys rather than the keys themselves lets Spark split skewed partitions.
    """
    return df.withColumn("_lot", F.hash(*keys)).hint("rebalance", "_lot").groupBy(*keys)


def derive_size_limits_from_fraud(
    fact: DataFrame, current: SizeBandThresholds = SizeBandThresholds()
) -> SizeBandThresholds:
    """Return thresholds with High-Value at the median fraud amount and Extreme at the 75th percentile.

    If there is no fraud, the current thresholds are returned unchanged.
    """
    field_by_quantile = {0.5: "high_value", 0.75: "extreme"}
    amounts = materialize(
        fact.filter("is_fraud").select(col("amount").alias("value")), "fraud-amounts"
    ).rows
    thresholds = {}
    for row in exact_quantiles(amounts, [], list(field_by_quantile)).collect():
        interpolated = row.lower + (row.upper - row.lower) * Decimal(row.share)
        thresholds[field_by_quantile[row.fraction]] = interpolated.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    return current._replace(**thresholds)


def summarize_size_band_changes(
    fact: DataFrame, thresholds: SizeBandThresholds
) -> DataFrame:
    """Count total, fraudulent and reclassified payments per size band under new thresholds."""
    band_counts = fact.groupBy(size_band(thresholds).alias("band")).agg(
        count("*").alias("volume"),
        count_if("is_fraud").alias("fraud_count"),
        count_if(size_band(thresholds) != col("transaction_size")).alias("moved_in"),
    )
    band = col("band")
    lower_limit = (
        when(band == "Extreme", thresholds.extreme)
        .when(band == "High-Value", thresholds.high_value)
        .when(band == "Significant", thresholds.significant)
    )
    return band_counts.select(
        band.alias("transaction_size"),
        lower_limit.cast(schemas.MONEY).alias("lower_limit"),
        "volume",
        "fraud_count",
        "moved_in",
    )
