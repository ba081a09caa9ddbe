"""Test features, risk scores and scoring jobs against manually calculated values."""

import logging
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit

from ledgerhound import schemas
from ledgerhound.functions import risk
from ledgerhound.operators import scoring
from ledgerhound.plans import scoring_run
from ledgerhound.sources.csv_files import read_csv
from tests.builders import (
    HEADER,
    csv_line,
    draining_transfer,
    make_ledger_df,
    payment,
    write_table,
)
from tests.comparing import assert_same_rows

FOUR_PAYMENTS = [
    payment(1, step=1, amount="25.50", oldbalanceorg=1000, newbalanceorig="974.50"),
    draining_transfer(2, step=14, amount=300, oldbalanceorg=300, isfraud=1),
    draining_transfer(
        3,
        step=24,
        type="CASH_OUT",
        amount=1_500_000,
        oldbalanceorg=1_500_000,
        isfraud=1,
        isflaggedfraud=1,
    ),
    draining_transfer(4, step=25, amount=460_000, oldbalanceorg=460_000),
]


def values(df, *columns):
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return rows if len(columns) > 1 else [row[0] for row in rows]


def test_standard_scores(spark):
    scored_df = scoring.score(make_ledger_df(spark, FOUR_PAYMENTS))
    assert values(scored_df, *schemas.DERIVED.names) == [
        ("TXN00000001", 0, 1, "Low", 0, False, "Routine", "Low", Decimal("-25.50")),
        ("TXN00000002", 13, 1, "High", 60, True, "Routine", "High", -300),
        ("TXN00000003", 23, 1, "Critical", 100, True, "Extreme", "High", -1_500_000),
        ("TXN00000004", 0, 2, "High", 70, True, "High-Value", "High", -460_000),
    ]
    assert scored_df.schema.simpleString() == schemas.SCORED.simpleString()


def test_balance_audit_scores(spark):
    audited_df = scoring.score_with_balance_audit(make_ledger_df(spark, FOUR_PAYMENTS))
    assert values(
        audited_df,
        "transaction_id",
        "transaction_risk",
        "orig_balance_error",
        "risk_score",
        "priority",
    ) == [
        ("TXN_0", "Low", Decimal("25.50"), 15, "Low"),
        ("TXN_1", "High", 0, 55, "Medium"),
        ("TXN_2", "Medium", 0, 90, "Critical"),
        ("TXN_3", "High", 0, 70, "High"),
    ]
    assert audited_df.schema.simpleString() == schemas.AUDIT_SCORED.simpleString()


def test_size_band_lower_bounds_are_inclusive(spark):
    amounts = [
        None,
        -1,
        0,
        "99999.99",
        100_000,
        "440999.99",
        441_000,
        "1499999.99",
        1_500_000,
    ]
    bands = values(
        scoring.score(make_ledger_df(spark, [payment(amount=a) for a in amounts])),
        "transaction_size",
    )
    assert bands == ["Routine"] * 4 + ["Significant"] * 2 + ["High-Value"] * 2 + [
        "Extreme"
    ]


def test_hour_is_non_negative_for_zero_and_one_based_steps(spark):
    ledger_df = make_ledger_df(
        spark, [payment(step=step) for step in (-1, 0, 1, 24, 25, None)]
    )
    assert values(scoring.with_hour_and_day(ledger_df), "hour", "day") == [
        (22, 0),
        (23, 0),
        (0, 1),
        (23, 1),
        (0, 2),
        (None, None),
    ]
    zero_based_df = scoring.with_hour_and_day(ledger_df, first_step=0)
    assert values(zero_based_df, "hour", "day") == [
        (23, 0),
        (0, 1),
        (1, 1),
        (0, 2),
        (1, 2),
        (None, None),
    ]


def test_account_drained_requires_all_conditions(spark):
    non_draining_payments = [
        draining_transfer(oldbalanceorg=0),
        draining_transfer(newbalanceorig="0.01"),
        draining_transfer(newbalanceorig=None),
        draining_transfer(type="PAYMENT"),
        draining_transfer(type="transfer"),
        draining_transfer(type=None),
    ]
    assert (
        values(
            scoring.score(make_ledger_df(spark, non_draining_payments)),
            "account_drained",
        )
        == [False] * 6
    )


def test_balance_audit_has_one_cent_tolerance(spark):
    ledger_df = make_ledger_df(
        spark,
        [
            draining_transfer(amount=100, newbalanceorig=balance)
            for balance in ("0.01", "0.02", "-0.02", None)
        ],
    )
    assert values(
        scoring.score_with_balance_audit(ledger_df), "balance_inconsistency_flag"
    ) == [0, 1, 1, 0]


def test_scores_are_clamped_between_0_and_100(spark):
    max_risk_df = make_ledger_df(
        spark, [draining_transfer(amount=2_000_000, isflaggedfraud=1)]
    )
    assert values(scoring.score_with_balance_audit(max_risk_df), "risk_score") == [100]
    assert values(
        scoring.score(max_risk_df, [risk.Rule("trusted", "nameorig = 'C1'", -30)]),
        "risk_score",
    ) == [0]


def test_priority_thresholds(spark):
    scores_df = spark.range(1).select(
        explode(lit([39, 40, 59, 60, 79, 80])).alias("risk_score")
    )
    assert values(scores_df, risk.priority()) == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
        "Critical",
    ]


def test_long_transaction_ids_are_not_truncated(spark):
    assert values(
        scoring.score(make_ledger_df(spark, [payment(123_456_789)])), "transaction_id"
    ) == ["TXN123456789"]


def test_balance_difference_overflow_does_not_fail_scoring(spark):
    ledger_df = make_ledger_df(
        spark,
        [payment(oldbalanceorg="9999999999999.99", newbalanceorig="-9999999999999.99")],
    )
    assert values(scoring.score(ledger_df), "balance_change") == [
        Decimal("-19999999999999.98")
    ]
    audited_df = scoring.score_with_balance_audit(ledger_df)
    assert values(audited_df, "orig_balance_error", "balance_inconsistency_flag") == [
        (None, 1)
    ]


def test_external_ledger_is_conformed_to_schema(spark):
    amounts = explode(lit([float("nan"), float("inf"), 2e6]))
    external_df = (
        make_ledger_df(spark, [payment()])
        .withColumn("amount", amounts)
        .withColumnRenamed("nameorig", "nameOrig")
    )
    scored_df = scoring.score(scoring.conform_payments(external_df))
    assert values(scored_df, "amount", "transaction_size") == [
        (None, "Routine")
    ] * 2 + [(2_000_000, "Extreme")]
    with pytest.raises(ValueError, match="isfraud"):
        scoring.conform_payments(external_df.drop("isfraud"))


def test_score_ledger_reports_metrics_logs_warnings_and_overwrites_output(
    spark, tmp_path, caplog
):
    output = str(tmp_path / "scored")
    first_source = write_table(
        tmp_path / "first.parquet",
        schemas.LEDGER,
        [payment(1, step=0), payment(2, step=None)],
    )
    with caplog.at_level(logging.WARNING):
        failed_checks = scoring_run.score_ledger(
            spark, first_source, output
        ).failed_checks
    assert {(check.column_name, check.check_name) for check in failed_checks} == {
        ("hour", "nulls"),
        ("day", "nulls"),
        ("day", "min"),
        ("*", "missing_cells"),
    }
    assert "Check min failed on day" in caplog.text

    second_source = write_table(
        tmp_path / "second.parquet", schemas.LEDGER, FOUR_PAYMENTS
    )
    report = scoring_run.score_ledger(spark, second_source, output)
    assert (report.row_count, report.failed_checks) == (4, [])
    assert report.scores == {
        "mean_score": 57.5,
        "min_score": 0,
        "p50_score": 65,
        "p75_score": 77.5,
        "max_score": 100,
    }
    assert report.priority_percentages == {
        "Critical": 25,
        "High": 50,
        "Medium": 0,
        "Low": 25,
    }
    assert_same_rows(
        read_csv(spark, output, schemas.SCORED),
        scoring.score(make_ledger_df(spark, FOUR_PAYMENTS)),
    )


def test_score_ledger_numbers_csv_rows_in_file_order(spark, tmp_path):
    source = tmp_path / "ledger.csv"
    source.write_text("\n".join([HEADER, *map(csv_line, FOUR_PAYMENTS)]))
    scoring_run.score_ledger(spark, str(source), str(tmp_path / "scored"))
    output_df = read_csv(spark, str(tmp_path / "scored"), schemas.SCORED)
    assert_same_rows(output_df, scoring.score(make_ledger_df(spark, FOUR_PAYMENTS)))


def test_audit_ledger_preserves_existing_ids_and_drops_extra_columns(spark, tmp_path):
    source = str(tmp_path / "keyed")
    output = str(tmp_path / "audited")
    extra_columns = {"Transaction_ID": lit("own-1"), "branch": lit("north")}
    make_ledger_df(spark, [payment()]).drop("txn_no").withColumns(
        extra_columns
    ).write.parquet(source)
    scoring_run.audit_ledger(spark, source, output)
    assert values(read_csv(spark, output, schemas.AUDIT_SCORED), "transaction_id") == [
        "own-1"
    ]


def test_audit_ledger_preserves_existing_ids_from_csv(spark, tmp_path):
    source = tmp_path / "keyed 100%.csv"
    output = str(tmp_path / "audited")
    source.write_text(
        f"Transaction_ID,{HEADER},Ämter (old)\r\nown-1,{csv_line(draining_transfer())},north\r\n",
        encoding="utf-8",
    )
    scoring_run.audit_ledger(spark, str(source), output)
    assert values(
        read_csv(spark, output, schemas.AUDIT_SCORED), "transaction_id", "type"
    ) == [("own-1", "TRANSFER")]


@pytest.mark.parametrize("job", [scoring_run.score_ledger, scoring_run.audit_ledger])
@pytest.mark.parametrize("name", ["nowhere.parquet", "nowhere/*.csv", "."])
def test_missing_input_raises_file_not_found(spark, tmp_path, job, name):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / name), str(tmp_path / "scored"))
