"""Data profiling reports for the raw ledger, in long format with one row per metric.

The reports cover all input rows, including those that the warehouse would reject.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when
from pyspark.sql.types import DecimalType

from ledgerhound.functions.rounding import divide_decimal
from ledgerhound.operators import profiling
from ledgerhound.schemas import PAYMENT_COLUMNS
from ledgerhound.sources.scratch import materialize

log = logging.getLogger(__name__)

MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)


def count_non_positive_amounts(ledger: DataFrame) -> DataFrame:
    """Count payments with negative amounts and payments with zero amounts."""
    amount = col("amount")
    return ledger.agg(
        count_if(amount < 0).alias("negative_amounts"),
        count_if(amount == 0).alias("zero_amounts"),
    )


def fraud_amounts(ledger: DataFrame) -> DataFrame:
    """Return summary statistics for confirmed fraud amounts."""
    amounts = materialize(
        ledger.filter(col("isfraud") == 1).select("amount"), "fraud-amounts"
    ).rows
    return profiling.describe(amounts).drop("column_name")


def summarize_amounts_by_label(ledger: DataFrame) -> DataFrame:
    """Return summary statistics for the amount and the four balance columns, grouped by fraud label."""
    return profiling.describe(ledger, MONEY_COLUMNS, by=["isfraud"])


def compute_fraud_rate_by_type(ledger: DataFrame) -> DataFrame:
    """Compute each payment type's fraud rate as a percentage, using half-even rounding."""
    fraud_rate = divide_decimal(
        F.sum("isfraud") * 100, count("isfraud"), DecimalType(14, 2), half_even=True
    )
    return (
        ledger.filter(isnotnull("type"))
        .groupBy("type")
        .agg(fraud_rate.alias("fraud_rate"))
    )


def explore(ledger: DataFrame) -> DataFrame:
    """Profile the ledger's shape, missing values, duplicates, type and label frequencies, and column statistics."""
    payments = ledger.select(*PAYMENT_COLUMNS)
    log.info(
        "Ledger columns: %s",
        ", ".join(f"{name} {dtype}" for name, dtype in payments.dtypes),
    )
    # Compute all counts in one scan: group identical rows, then aggregate by type and label.
    row_count = col("count")
    null_exprs = [
        F.sum(when(profiling.is_missing(payments, name), row_count)).alias(f"_{name}")
        for name in PAYMENT_COLUMNS
    ]
    grouped = payments.groupBy(*PAYMENT_COLUMNS).count().groupBy("type", "isfraud")
    aggregated = grouped.agg(
        F.sum(row_count).alias("rows"),
        F.sum(row_count - 1).alias("duplicate_rows"),
        *null_exprs,
    )
    group_counts = materialize(aggregated, "tallies").rows
    shape = group_counts.agg(
        *(F.sum(name).alias(name) for name in ("rows", "duplicate_rows"))
    ).fillna(0)
    null_counts = group_counts.agg(
        *(F.sum(f"_{name}").alias(name) for name in PAYMENT_COLUMNS)
    ).fillna(0)
    value_counts = profiling.with_percent(
        profiling.value_counts(group_counts, ["type", "isfraud"], weight=col("rows"))
    )
    frequencies = _unpivot_metrics(value_counts, ["column_name", "item"])
    parts = [
        _unpivot_metrics(shape.withColumn("columns", lit(len(PAYMENT_COLUMNS)))),
        _unpivot_metrics(null_counts, named_in="column_name").withColumn(
            "measure", lit("nulls")
        ),
        frequencies.filter(
            (col("measure") == "value_count") | (col("column_name") == "isfraud")
        ),
        _unpivot_metrics(profiling.describe(payments), ["column_name"]),
    ]
    return _union_parts(parts, ["measure", "column_name", "item"])


def validate_business(ledger: DataFrame) -> DataFrame:
    """Report non-positive amounts, fraud counts by type, fraud amount statistics and legacy flag counts."""
    label_counts = profiling.crosstab(ledger, "type", "isfraud").select(
        "type",
        col("isfraud").cast("string").alias("item"),
        col("row_count").alias("type_by_label"),
    )
    flag_counts = profiling.value_counts(ledger, ["isflaggedfraud"]).select(
        "item", col("value_count").alias("flag_count")
    )
    parts = [
        _unpivot_metrics(count_non_positive_amounts(ledger)),
        _unpivot_metrics(label_counts, ["type", "item"]),
        _unpivot_metrics(fraud_amounts(ledger), named_in="item").withColumn(
            "measure", lit("fraud_amount")
        ),
        _unpivot_metrics(flag_counts, ["item"]),
    ]
    return _union_parts(parts, ["measure", "type", "item"])


def compare_labels(ledger: DataFrame) -> DataFrame:
    """Compare amounts and balances of fraudulent and legitimate payments, and report each type's fraud rate."""
    keys = ["group_value", "column_name"]
    amount_stats = (
        summarize_amounts_by_label(ledger)
        .withColumn("group_value", col("isfraud").cast("string"))
        .drop("isfraud")
    )
    fraud_rates = compute_fraud_rate_by_type(ledger).select(
        col("type").alias("group_value"),
        lit("isfraud").alias("column_name"),
        "fraud_rate",
    )
    return _union_parts(
        [_unpivot_metrics(amount_stats, keys), _unpivot_metrics(fraud_rates, keys)],
        [*keys, "measure"],
    )


def _unpivot_metrics(
    df: DataFrame, keys: Sequence[str] = (), named_in: str = "measure"
) -> DataFrame:
    """Unpivot non-key columns into a name column called `named_in` and a double `value` column."""
    metric_columns = [name for name in df.columns if name not in keys]
    numeric_df = df.withColumns(
        {name: col(name).cast("double") for name in metric_columns}
    )
    return numeric_df.unpivot(list(keys), metric_columns, named_in, "value")


def _union_parts(parts: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Union the DataFrames by column name, filling missing keys with an empty string."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    return combined.fillna("", keys).select(*keys, "value")
