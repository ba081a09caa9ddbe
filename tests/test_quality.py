"""Verify that data quality and reconciliation checks detect injected errors."""

from pyspark.sql.functions import explode, expr, lit

from ledgerhound.operators import quality, scoring
from ledgerhound.queries.quality import constraint_violations
from ledgerhound.reports.reconciliation import reconcile
from ledgerhound.warehouse import (
    CASE_TABLE,
    CUSTOMER_TABLE,
    DAILY_TABLE,
    FACT_TABLE,
    HOURLY_TABLE,
    TYPE_TABLE,
    DerivedWarehouse,
)
from tests.builders import (
    draining_transfer,
    edit,
    make_ledger_df,
    payment,
    write_inputs,
)
from tests.comparing import assert_same_rows


def collect_failed_checks(scored_df):
    results = quality.run_checks(
        scored_df, quality.build_scored_ledger_checks(scored_df)
    ).collect()
    return {
        (row.column_name, row.check_name): row.observed
        for row in quality.log_failed_checks(results)
    }


def test_valid_scored_ledger_passes_all_checks(spark):
    assert (
        collect_failed_checks(scoring.score(make_ledger_df(spark, [payment()]))) == {}
    )


def test_missing_and_mistyped_columns_fail_without_stopping_other_checks(spark):
    scored_df = scoring.score(make_ledger_df(spark, [payment()]))
    invalid_df = scored_df.drop("priority").withColumns(
        {"day": lit("Monday"), "hour": lit(24), "risk_score": lit(-1)}
    )
    expected = {
        ("priority", "present"): None,
        ("day", "type"): None,
        ("hour", "max"): 24,
        ("risk_score", "min"): -1,
    }
    assert collect_failed_checks(invalid_df) == expected


def test_floating_point_columns_are_checked_for_infinity_and_nan(spark):
    amounts = explode(lit([float("inf"), float("-inf"), float("nan"), 1.0]))
    scored_df = scoring.score(make_ledger_df(spark, [payment()])).withColumn(
        "amount", amounts
    )
    assert collect_failed_checks(scored_df) == {
        ("amount", "infinite"): 2,
        ("*", "missing_cells"): 1,
    }


def test_constraint_violations(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        ledger=[
            payment(1),
            payment(2, type="REFUND"),
            payment(3, type=None, step=None),
        ],
        payment_feed=[payment(1, type="debit"), payment(1, type="debit")],
        case_updates=[edit(1, 1, None), edit(8, 1, None), edit(8, 2, None)],
        transaction_types=[
            {"type": "REFUND", "risk_level": "Low", "business_category": "Returns"}
        ],
    )
    violation_counts = dict(
        constraint_violations(spark, data_dir).filter("violations > 0").collect()
    )
    assert violation_counts == dict(
        primary_key=2,
        type_in_dimension=2,
        not_null_type=1,
        not_null_step=1,
        case_in_fact=1,
    )


def test_reconciliation_detects_warehouse_inconsistencies(spark, tmp_path):
    ledger = [
        draining_transfer(1, isfraud=1),
        draining_transfer(2, step=30),
        payment(3),
    ]
    tables = DerivedWarehouse(spark, write_inputs(tmp_path, ledger=ledger)).tables()
    tables[TYPE_TABLE] = tables[TYPE_TABLE].filter("type != 'PAYMENT'")
    tables[CASE_TABLE] = tables[CASE_TABLE].replace("TXN00000002", "TXN00000009")
    tables[DAILY_TABLE] = tables[DAILY_TABLE].withColumn("day", lit(1))
    tables[HOURLY_TABLE] = tables[HOURLY_TABLE].withColumn(
        "fraud_count", lit(None).cast("long")
    )
    assert_same_rows(
        reconcile(tables).filter("NOT passed").drop("passed"),
        [
            (FACT_TABLE, "known_types", 3, 2),
            (CASE_TABLE, "known_payments", 2, 1),
            (CASE_TABLE, "suspects_covered", 2, 1),
            (DAILY_TABLE, "unique_keys", 2, 1),
            (HOURLY_TABLE, "complete_rows", 2, 0),
            (HOURLY_TABLE, "frauds_counted", 1, 0),
        ],
    )


def test_reconciliation_detects_one_cent_and_drain_count_mismatches(spark, tmp_path):
    tables = DerivedWarehouse(
        spark,
        write_inputs(tmp_path, ledger=[draining_transfer(amount=10**12, isfraud=1)]),
    ).tables()
    for name in (DAILY_TABLE, HOURLY_TABLE):
        tables[name] = tables[name].withColumn(
            "fraud_amount", expr("fraud_amount + 0.01")
        )
    tables[CUSTOMER_TABLE] = tables[CUSTOMER_TABLE].withColumn(
        "account_drained_count", lit(0)
    )
    failed_df = reconcile(tables).filter("NOT passed").select("relation", "check_name")
    expected = {
        DAILY_TABLE: "amount_summed",
        HOURLY_TABLE: "amount_summed",
        CUSTOMER_TABLE: "drains_counted",
    }
    assert_same_rows(failed_df, expected.items())
