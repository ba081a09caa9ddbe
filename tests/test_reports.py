"""Test reports on small ledgers against manually calculated results."""

import math
from decimal import Decimal

import pytest

from ledgerhound import schemas
from ledgerhound.operators import cases, scoring, summaries
from ledgerhound.reports import (
    calibration,
    customers,
    dashboard,
    executive,
    investigation,
    ledger_profile,
    monitoring,
    questions,
    rules,
)
from ledgerhound.warehouse import DerivedWarehouse
from tests.builders import (
    draining_transfer,
    edit,
    make_fact_df,
    make_df,
    make_ledger_df,
    payment,
)
from tests.comparing import assert_same_rows


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def first_step_of_day(day: int) -> int:
    return (day - 1) * 24 + 1


def test_queue_sorts_by_priority_before_amount(spark):
    fact_df = make_fact_df(
        spark,
        [
            draining_transfer(1, amount=1_000_000),
            draining_transfer(2, amount=500_000, isflaggedfraud=1, isfraud=1),
            draining_transfer(3, amount=5, nameorig="other"),
            payment(4, isfraud=1),
        ],
    )
    assert collect_tuples(
        investigation.queue(
            cases.open_cases(fact_df), summaries.customer_summary(fact_df)
        )
    ) == [
        ("TXN00000002", "C1", 500_000, "Critical", 85, Decimal("66.67"), 2),
        ("TXN00000001", "C1", 1_000_000, "High", 70, Decimal("66.67"), 2),
        ("TXN00000003", "other", 5, "High", 60, 0, 1),
    ]


def test_trends_skip_days_without_payments(spark):
    losses = {1: 100, 2: 0, 5: 50, 6: 75}
    fact_df = make_fact_df(
        spark,
        [
            payment(day, step=first_step_of_day(day), amount=loss, isfraud=1)
            for day, loss in losses.items()
        ],
    )
    daily_df = summaries.build_daily_summary(fact_df)
    assert [
        row.dod_growth_rate for row in executive.daily_growth(daily_df).collect()
    ] == [None, -100, None, 50]
    averages = [
        row.moving_avg_3_day for row in dashboard.moving_average(daily_df).collect()
    ]
    assert averages == [100, 50, 50, Decimal("41.666667")]


def test_peak_hours_window_does_not_wrap_at_midnight(spark):
    fact_df = make_fact_df(
        spark,
        [payment(i, step=step, isfraud=1) for i, step in enumerate([1, 2, 3, 24, 24])],
    )
    assert collect_tuples(
        dashboard.peak_hours(summaries.build_hourly_summary(fact_df))
    ) == [(1, 4), (0, 3), (2, 3), (23, 2)]


def test_mule_account_requires_two_distinct_senders(spark):
    pairs = [("A", "friend"), ("A", "friend"), ("A", "mule"), ("B", "mule")]
    fact_df = make_fact_df(
        spark,
        [
            draining_transfer(i, nameorig=sender, namedest=receiver)
            for i, (sender, receiver) in enumerate(pairs)
        ],
    )
    assert collect_tuples(investigation.mule_accounts(fact_df)) == [("mule", 2, 20, 2)]


def test_sender_history_excludes_same_hour_payments(spark):
    fact_df = make_fact_df(
        spark,
        [
            draining_transfer(1, step=5, isfraud=1),
            draining_transfer(2, step=5),
            payment(3, step=6),
            draining_transfer(4, step=7),
        ],
    )
    assert_same_rows(
        investigation.compute_sender_history(fact_df).drop("customer_id", "step"),
        [
            ("TXN00000001", 0, 0, 0, None),
            ("TXN00000002", 0, 0, 0, None),
            ("TXN00000004", 3, 1, 2, Decimal("33.33")),
        ],
    )


def test_fraud_rate_by_type_rounds_half_to_even(spark):
    ledger_df = make_ledger_df(
        spark, [payment(txn_no, isfraud=int(txn_no == 0)) for txn_no in range(32)]
    )
    assert collect_tuples(ledger_profile.compute_fraud_rate_by_type(ledger_df)) == [
        ("PAYMENT", Decimal("3.12"))
    ]


def test_derived_size_limits_round_half_up(spark):
    fact_df = make_fact_df(
        spark,
        [payment(1, amount="10.00", isfraud=1), payment(2, amount="10.05", isfraud=1)],
    )
    assert calibration.derive_size_limits_from_fraud(fact_df) == (
        100_000,
        Decimal("10.03"),
        Decimal("10.04"),
    )


def test_case_explanation_lists_triggered_rules(spark):
    scored_df = scoring.score(
        make_ledger_df(spark, [draining_transfer(1, amount=441_000), payment(2)])
    )
    [case] = rules.explain_cases(scored_df).collect()
    assert case.reasons == "drained +40, outgoing +20, high_value +10"
    decisive_rules = {
        row.rule
        for row in rules.compute_rule_performance(scored_df).collect()
        if row.alerts_it_decides
    }
    assert decisive_rules == {"drained", "outgoing"}


@pytest.mark.parametrize(("last_step", "found"), [(24, True), (25, False)])
def test_24_hour_window_bounds_are_inclusive(spark, last_step, found):
    burst = [
        draining_transfer(1, step=1),
        draining_transfer(2, step=1),
        draining_transfer(3, step=last_step, namedest="elsewhere"),
    ]
    fact_df = make_fact_df(
        spark,
        [*burst, draining_transfer(4, step=last_step, type="CASH_OUT", nameorig="C2")],
    )
    assert (
        collect_tuples(monitoring.detect_sender_bursts(fact_df))
        == [("C1", 24, 3, 30, 0)] * found
    )
    assert (
        collect_tuples(monitoring.detect_pass_through_accounts(fact_df))
        == [("C2", 2, 1, 1, 10, 23)] * found
    )


def test_spike_requires_high_fraud_count_and_recent_baseline(spark):
    frauds_per_day = {1: 0, 2: 0, 3: 0, 4: 1, 5: 8, 20: 30}
    ledger = [
        payment(day * 40 + i, step=first_step_of_day(day), isfraud=int(i < fraud_count))
        for day, fraud_count in frauds_per_day.items()
        for i in range(40)
    ]
    spikes = collect_tuples(
        monitoring.detect_daily_spikes(
            summaries.build_daily_summary(make_fact_df(spark, ledger))
        )
    )
    assert spikes[3:5] == [(4, 1, 0, 1, False), (5, 8, 0.25, 7.75, True)]
    assert {row[2:] for row in (*spikes[:3], spikes[5])} == {(None, None, None)}


def test_sparse_payments_before_month_start_do_not_trigger_first_day_spike(
    spark, sample_dir
):
    spikes_df = monitoring.detect_daily_spikes(
        DerivedWarehouse(spark, sample_dir).daily
    ).filter("is_spike")
    spike_days = [row.day for row in spikes_df.collect()]
    assert 14 in spike_days and 1 not in spike_days


@pytest.fixture(scope="module")
def three_senders(spark):
    """Return the fact table and customer summary for three senders.

    A is drained by two fraudulent transfers, B makes many legitimate payments,
    and C loses the same total as A in one critical-priority fraud.
    """
    ledger = [
        draining_transfer(1, nameorig="A", amount=10**6, isfraud=1),
        draining_transfer(2, nameorig="A", step=25, amount=10**6, isfraud=1),
    ]
    ledger += [
        draining_transfer(
            3, nameorig="C", step=25, amount=2 * 10**6, isfraud=1, type="CASH_OUT"
        ),
        payment(4, nameorig="A"),
    ]
    fact_df = make_fact_df(
        spark,
        ledger + [payment(txn_no, nameorig="B", step=49) for txn_no in range(10, 21)],
    )
    return fact_df, summaries.customer_summary(fact_df)


def test_customer_reports(three_senders):
    fact_df, senders_df = three_senders
    assert collect_tuples(customers.top_risk(senders_df)) == [
        ("C", 1, 1, 100, 85),
        ("A", 3, 2, Decimal("66.67"), 47),
    ]
    assert (
        collect_tuples(customers.repeat_fraud(senders_df))
        == collect_tuples(customers.repeat_drains(senders_df))
        == [("A", 2, 3)]
    )
    assert collect_tuples(customers.lifetime_value(fact_df)) == [
        ("B", 11, 110),
        ("A", 1, 10),
    ]
    assert collect_tuples(customers.loss_rank(fact_df)) == [
        (1, "A", 2_000_000),
        (1, "C", 2_000_000),
    ]
    assert collect_tuples(customers.spend_percentile(senders_df, 0)) == [
        ("C", 2_000_000, 100),
        ("A", 666_670, 50),
        ("B", 10, 0),
    ]
    expected_tiers = [
        ("Single Transaction (New/Burner)", 1, 1, 100),
        ("Occasional (2-10)", 1, 1, 100),
    ]
    expected_tiers.append(("Regular (11-50)", 1, 0, 0))
    assert_same_rows(customers.volume_tiers(senders_df), expected_tiers)


def test_analyst_question_reports(three_senders):
    fact_df, senders_df = three_senders
    cases_df = cases.open_cases(fact_df)
    daily_df = summaries.build_daily_summary(fact_df)
    expected_day_2 = [
        ("CASH_OUT", "Extreme", 1, 2_000_000),
        ("TRANSFER", "High-Value", 1, 1_000_000),
    ]
    assert collect_tuples(questions.summarize_day_fraud(fact_df, 2)) == expected_day_2
    assert collect_tuples(questions.get_top_critical_cases(cases_df, senders_df)) == [
        ("TXN00000003", "C", 2_000_000, 1)
    ]
    assert collect_tuples(questions.get_most_urgent_customer(senders_df)) == [
        ("C", 1, 1, 1, 85)
    ]
    expected_riskiest = (
        "TXN00000003",
        "CASH_OUT",
        2_000_000,
        "C",
        "C2",
        85,
        True,
        -100,
    )
    assert collect_tuples(
        questions.get_riskiest_pending_payment(fact_df, cases_df)
    ) == [expected_riskiest]
    assert collect_tuples(questions.period_summary(daily_df, 2, 3)) == [
        (13, 2, 3_000_000, 2_000_000)
    ]


def test_review_delay_uses_earliest_edit(spark):
    fact_df = make_fact_df(
        spark, [draining_transfer(txn_no, step=10) for txn_no in (1, 2, 3)]
    )
    edit_specs = [(1, 1, 30), (1, 2, 11), (2, 1, 14), (3, 1, None)]
    edits = [
        edit(txn_no, sequence, None, edit_step=step)
        for txn_no, sequence, step in edit_specs
    ]
    delays_df = investigation.compute_review_delay(
        fact_df, make_df(spark, schemas.CASE_UPDATES, edits)
    )
    assert collect_tuples(delays_df) == [("High", 3, 2, 1, 2.5, 4)]


def test_drift_is_finite_for_score_in_only_one_dataset(spark):
    drift_df = monitoring.compute_score_drift(
        make_fact_df(spark, [payment()]), make_fact_df(spark, [draining_transfer()])
    )
    assert_same_rows(
        drift_df,
        [
            (0, 1, 0, 0.75, 0.25, math.log(3) / 2),
            (60, 0, 1, 0.25, 0.75, math.log(3) / 2),
        ],
    )


def test_backlog_orders_edits_by_sequence_not_date(spark):
    fact_df = make_fact_df(
        spark,
        [
            draining_transfer(1, step=first_step_of_day(2), amount=5),
            draining_transfer(2, step=first_step_of_day(2), amount=70),
        ],
    )
    edit_specs = [(1, 1, "Approved", 1), (1, 3, "Reviewing", 4), (1, 2, "Flagged", 5)]
    edit_specs += [(2, 1, "Flagged", 6), (2, 2, "Approved", 7)]
    edits = [
        edit(*args, edit_step=first_step_of_day(day)) for *args, day in edit_specs
    ] + [edit(2, 9, "Reviewing")]
    assert collect_tuples(
        investigation.compute_case_backlog(
            fact_df, make_df(spark, schemas.CASE_UPDATES, edits)
        )
    ) == [
        (2, "High", 2, 1, 0, 1, 70),
        (4, "High", 0, 0, 1, 2, 75),
        (6, "High", 0, 1, 0, 1, 5),
    ]


def test_receiver_block_takes_effect_next_hour(spark):
    fraudulent = [
        draining_transfer(txn_no, step=step, amount=100, isfraud=1)
        for txn_no, step in enumerate([1, 1, 2])
    ]
    legitimate = [
        draining_transfer(3, step=1),
        draining_transfer(4, step=2),
        draining_transfer(5, step=3),
        draining_transfer(6, step=2, nameorig="other"),
    ]
    other_receiver_payments = [payment(7, step=9, isfraud=1), payment(8, step=9)]
    backtest_df = calibration.backtest_receiver_blocks(
        make_fact_df(spark, fraudulent + legitimate + other_receiver_payments)
    )
    assert collect_tuples(backtest_df) == [
        (1, 2, 1, 100, 3, 30, 2),
        (2, 1, 1, 100, 3, 30, 2),
        (3, 1, 0, 0, 1, 10, 1),
    ]
