"""Validate warehouse constraints, which Parquet can't enforce, and consistency across tables."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerhound import schemas
from ledgerhound.functions.risk import is_suspect
from ledgerhound.functions.totals import fraud_loss_amount
from ledgerhound.warehouse import (
    CASE_TABLE,
    CUSTOMER_TABLE,
    DAILY_TABLE,
    FACT_TABLE,
    HOURLY_TABLE,
    TYPE_TABLE,
)

NULLABLE_COLUMNS = (
    *schemas.ANALYST_FIELDS.names,
    "average_fraud_amount",
    "balance_change",
)
# Wide enough for any row count and any monetary sum at cent precision.
METRIC_TYPE = DecimalType(27, 2)


def _build_check_metric(
    relation: str,
    check_name: str,
    expected: Column | int = 0,
    observed: Column | int = 0,
) -> Column:
    """Build a struct with one table's contribution to a check's expected and observed values."""
    value_columns = (
        lit(value).cast(METRIC_TYPE).alias(name)
        for name, value in (("expected", expected), ("observed", observed))
    )
    return struct(
        lit(relation).alias("relation"),
        lit(check_name).alias("check_name"),
        *value_columns,
    )


def _aggregate_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    return df.agg(array(*metrics).alias("figures")).select(inline("figures"))


def _measure_table_constraints(table_name: str, df: DataFrame) -> DataFrame:
    required_columns = [
        column for column in df.columns if column not in NULLABLE_COLUMNS
    ]
    is_complete = reduce(operator.and_, map(isnotnull, required_columns))
    return _aggregate_metrics(
        df.select(col(df.columns[0]).alias("key"), is_complete.alias("is_complete")),
        _build_check_metric(
            table_name, "unique_keys", count("*"), count_distinct("key")
        ),
        _build_check_metric(
            table_name, "complete_rows", count("*"), count_if("is_complete")
        ),
    )


def _build_summary_checks() -> dict[str, dict[str, tuple[Column, Column]]]:
    """Return the (fact, summary) aggregate pairs that must match, keyed by summary table and check name."""
    payment_count = count("*")
    fraud_count = count_if("is_fraud")
    fraud_loss = F.sum(fraud_loss_amount())
    return {
        CUSTOMER_TABLE: {
            "payments_counted": (payment_count, F.sum("total_transactions")),
            "frauds_counted": (fraud_count, F.sum("fraud_transactions")),
            "drains_counted": (
                count_if("account_drained"),
                F.sum("account_drained_count"),
            ),
            "largest_payment": (F.max("amount"), F.max("highest_transaction")),
        },
        CASE_TABLE: {
            "amount_summed": (F.sum(when(is_suspect(), col("amount"))), F.sum("amount"))
        },
        DAILY_TABLE: {
            "payments_counted": (payment_count, F.sum("total_transactions")),
            "frauds_counted": (fraud_count, F.sum("fraud_transactions")),
            "amount_summed": (fraud_loss, F.sum("fraud_amount")),
            "largest_fraud": (
                F.max(fraud_loss_amount()),
                F.max("highest_fraud_amount"),
            ),
        },
        HOURLY_TABLE: {
            "frauds_counted": (fraud_count, F.sum("fraud_count")),
            "amount_summed": (fraud_loss, F.sum("fraud_amount")),
        },
    }


def reconcile(tables: dict[str, DataFrame]) -> DataFrame:
    """Reconcile `Warehouse.tables()`, returning exact `expected` and `observed` values for each check.

    `passed` is true when they are equal. The checks cover every table's key and required columns,
    the two foreign keys, and each derived table's counts and amounts against the fact table.
    """
    fact_df = tables[FACT_TABLE]
    cases_df = tables[CASE_TABLE]
    row_count = count("*")
    summary_checks = _build_summary_checks()
    known_type_counts_df = (
        fact_df.groupBy("type").count().join(tables[TYPE_TABLE], "type", "left_semi")
    )
    matched_cases_df = cases_df.join(
        fact_df.filter(is_suspect()), "transaction_id", "left_semi"
    )
    metric_dfs = [
        *(_measure_table_constraints(name, df) for name, df in tables.items()),
        _aggregate_metrics(
            fact_df,
            _build_check_metric(FACT_TABLE, "known_types", expected=row_count),
            _build_check_metric(
                CASE_TABLE, "suspects_covered", expected=count_if(is_suspect())
            ),
            *(
                _build_check_metric(name, check, expected=total)
                for name in summary_checks
                for check, (total, _) in summary_checks[name].items()
            ),
        ),
        _aggregate_metrics(
            known_type_counts_df,
            _build_check_metric(FACT_TABLE, "known_types", observed=F.sum("count")),
        ),
        _aggregate_metrics(
            cases_df,
            _build_check_metric(CASE_TABLE, "known_payments", expected=row_count),
        ),
        _aggregate_metrics(
            matched_cases_df,
            _build_check_metric(CASE_TABLE, "known_payments", observed=row_count),
            _build_check_metric(CASE_TABLE, "suspects_covered", observed=row_count),
        ),
        *(
            _aggregate_metrics(
                tables[name],
                *(
                    _build_check_metric(name, check, observed=total)
                    for check, (_, total) in checks.items()
                ),
            )
            for name, checks in summary_checks.items()
        ),
    ]
    grouped_metrics = (
        reduce(DataFrame.union, metric_dfs).fillna(0).groupBy("relation", "check_name")
    )
    results_df = grouped_metrics.agg(
        F.sum("expected").alias("expected"), F.sum("observed").alias("observed")
    )
    return results_df.withColumn("passed", col("expected") == col("observed"))
