"""Tests for building and updating a stored warehouse, including recovery from interrupted runs."""

from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, when

from ledgerhound import schemas
from ledgerhound.operators import scoring, summaries
from ledgerhound.plans import intake, loading, publishing, updates
from ledgerhound.queries.catalog import all_queries
from ledgerhound.queries.tables import PUBLISHED_WAREHOUSE_SQL
from ledgerhound.sources import csv_files, files
from ledgerhound.sources.csv_files import write_csv
from ledgerhound.sources.inputs import input_path, read_input
from ledgerhound.warehouse import DerivedWarehouse, StoredWarehouse
from tests.builders import (
    HEADER,
    csv_line,
    draining_transfer,
    edit,
    make_fact_df,
    make_df,
    make_ledger_df,
    payment,
    write_inputs,
)
from tests.comparing import assert_matches_sql, assert_same_rows

LEDGER = [
    draining_transfer(1, step=1, nameorig="A", amount=900),
    payment(2, step=2, nameorig="A", amount=5),
    draining_transfer(3, step=30, nameorig="B", isfraud=1),
    payment(4, step=60, nameorig="C"),
    payment(5, step=None),
    draining_transfer(6, step=3, nameorig="E"),
]
FEED = [
    draining_transfer(1, step=1, nameorig="A", amount=2),
    payment(3, step=90, nameorig="D"),
    payment(4, type="REFUND"),
    draining_transfer(5, step=61, nameorig="C"),
    draining_transfer(5, step=61, nameorig="C"),
]
MERGED = [FEED[0], LEDGER[1], FEED[1], LEDGER[3], FEED[3], LEDGER[5]]
EDITS = [
    edit(1, 2, "Flagged", analyst_notes="seen"),
    edit(1, 1, "Reviewing"),
    edit(5, 1, None),
    edit(2, 1, "Approved"),
]


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopping_at(path_part: str):
    """Inject and expect a failure just before committing a write whose path contains `path_part`."""
    original_create_text = files.create_text

    def failing_create_text(spark, path, text):
        if path_part in path:
            raise SimulatedInterruption
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "create_text", failing_create_text)
        yield


def built(spark, base_dir, ledger=LEDGER) -> StoredWarehouse:
    warehouse = StoredWarehouse(spark, str(base_dir / "warehouse"))
    loading.load_fact(warehouse, scoring.score(make_ledger_df(spark, ledger)))
    loading.rebuild_stale_tables(warehouse)
    return warehouse


def assert_built_from(warehouse, base_dir, **inputs):
    expected = DerivedWarehouse(
        warehouse.spark, write_inputs(base_dir / "expected", **inputs)
    ).tables()
    for name, df in warehouse.tables().items():
        assert df.dtypes == expected[name].dtypes
        assert_same_rows(df, expected[name])


def test_high_risk_flag_uses_unrounded_mean_score(spark):
    fact_df = make_fact_df(
        spark,
        [payment(txn_no, amount="1.01" if txn_no % 2 else 1) for txn_no in range(10)],
    )
    risk_score = when(col("transaction_id") == "TXN00000000", 55).otherwise(60)
    sender = summaries.customer_summary(
        fact_df.withColumn("risk_score", risk_score)
    ).first()
    assert (sender.average_risk_score, sender.high_risk_customer_flag) == (60, False)
    assert sender.average_amount == Decimal("1.01")


def test_every_row_is_loaded_or_quarantined_with_reasons(spark, tmp_path):
    ledger = [
        payment(1),
        payment(2, type="Payment"),
        payment(3, amount=None, type="REFUND"),
        payment(4, type=None),
    ]
    write_csv(scoring.score(make_ledger_df(spark, ledger)), str(tmp_path / "scored"))
    warehouse = StoredWarehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        assert loading.load_scored_csv(warehouse, str(tmp_path / "scored")) == (1, 3)
    assert_same_rows(warehouse.fact, make_fact_df(spark, ledger))
    expected_reasons = {
        "TXN00000002": "unknown_type",
        "TXN00000003": "null_amount,unknown_type",
        "TXN00000004": "null_type",
    }
    assert_same_rows(
        warehouse.rejected_payments.read().select("transaction_id", "reason"),
        expected_reasons.items(),
    )


def test_both_loaders_keep_payment_when_balance_change_overflows_decimal(
    spark, tmp_path
):
    ledger = [
        payment(oldbalanceorg="9999999999999.99", newbalanceorig="-9999999999999.99")
    ]
    write_csv(scoring.score(make_ledger_df(spark, ledger)), str(tmp_path / "scored"))
    csv_warehouse = StoredWarehouse(spark, str(tmp_path / "from-csv"))
    loading.load_scored_csv(csv_warehouse, str(tmp_path / "scored"))
    for warehouse in (csv_warehouse, built(spark, tmp_path, ledger)):
        assert_same_rows(
            warehouse.fact.select("transaction_id", "balance_change"),
            [("TXN00000001", None)],
        )


def test_file_with_duplicate_transaction_id_is_rejected(spark, tmp_path):
    warehouse = built(spark, tmp_path)
    write_csv(
        scoring.score(make_ledger_df(spark, [payment(1), payment(1, step=99)])),
        str(tmp_path / "scored"),
    )
    with pytest.raises(ValueError, match="same transaction_id"):
        loading.load_scored_csv(warehouse, str(tmp_path / "scored"))
    assert_same_rows(warehouse.fact, make_fact_df(spark, LEDGER))


def test_loads_balance_audit_csv(spark, tmp_path):
    write_csv(
        scoring.score_with_balance_audit(
            make_ledger_df(spark, [draining_transfer(amount=100)])
        ),
        str(tmp_path / "audited"),
    )
    warehouse = StoredWarehouse(spark, str(tmp_path / "warehouse"))
    loading.load_scored_csv(warehouse, str(tmp_path / "audited"), balance_audit=True)
    loaded_df = warehouse.fact.select(
        "transaction_id", "balance_change", "account_drained", "risk_score"
    )
    assert_same_rows(loaded_df, [("TXN_0", -100, True, 55)])


@pytest.mark.parametrize("table", ["fact_transactions", "customer_summary"])
def test_interrupted_build_can_be_retried(spark, tmp_path, table):
    built(spark, tmp_path)
    with stopping_at(table):
        built(spark, tmp_path, MERGED)
    assert_built_from(built(spark, tmp_path, MERGED), tmp_path, ledger=MERGED)


def test_populating_type_dimension_is_idempotent(spark, tmp_path):
    warehouse = StoredWarehouse(spark, str(tmp_path))
    custom_type = {"type": "DEBIT", "risk_level": "High", "business_category": "Own"}
    loading.store_types(
        warehouse, make_df(spark, schemas.TRANSACTION_TYPES, [custom_type])
    )
    initial_rows = warehouse.types.collect()
    loading.store_types(warehouse)
    assert_same_rows(warehouse.types, initial_rows)
    assert len(initial_rows) == 5 and tuple(custom_type.values()) in initial_rows


@pytest.fixture(scope="module")
def stored_odd_warehouse(spark, odd_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("warehouse"))
    loading.build_warehouse(spark, input_path(odd_dir, "ledger"), location)
    updates.merge_case_edits(
        StoredWarehouse(spark, location), read_input(spark, odd_dir, "case_updates")
    )
    return location


REPORT_PREFIXES = (
    "views.",
    "executive.",
    "dashboard.",
    "questions.",
    "investigation.queue",
    "customers.top_risk",
)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith(REPORT_PREFIXES)]
)
def test_reports_on_stored_warehouse_match_reference_sql(
    spark, odd_dir, stored_odd_warehouse, name
):
    query = all_queries()[name]
    assert_matches_sql(query.run(spark, stored_odd_warehouse), odd_dir, query.sql)


def test_tables_and_views_are_queryable_with_sql(spark, stored_odd_warehouse):
    counts = loading.publish_and_count(
        StoredWarehouse(spark, stored_odd_warehouse)
    ).collect()
    assert len(counts) == 13
    for relation, row_count, passed in counts:
        assert (
            passed
            and len(spark.sql(f"SELECT * FROM {relation}").collect()) == row_count
        )


def test_case_edits_are_idempotent_and_survive_rebuild(spark, tmp_path):
    warehouse = built(spark, tmp_path)
    for edits in (EDITS, EDITS[1:], EDITS):
        updates.merge_case_edits(warehouse, make_df(spark, schemas.CASE_UPDATES, edits))
    expected = [
        ("TXN00000001", "Flagged", "seen"),
        *((f"TXN0000000{n}", "Pending Review", None) for n in (3, 6)),
    ]
    columns = ["transaction_id", "investigation_status", "analyst_notes"]
    assert_same_rows(warehouse.cases.select(columns), expected)
    assert_same_rows(built(spark, tmp_path).cases.select(columns), expected)


def test_incremental_feed_matches_full_rebuild(spark, tmp_path):
    """The feed reduces a sender's maximum payment, removes a sender, leaves a day with no payments and opens a case."""
    warehouse = built(spark, tmp_path)
    feed_df = make_df(spark, schemas.PAYMENT_FEED, FEED)
    updates.merge_case_edits(warehouse, make_df(spark, schemas.CASE_UPDATES, EDITS))
    original_files = set(warehouse.fact.inputFiles())

    merged_rows = (
        updates.apply_feed(warehouse, feed_df)
        .labelled_fact()
        .orderBy("transaction_id")
        .collect()
    )
    assert [row.merge_action for row in merged_rows] == [
        "replaced",
        "kept",
        "replaced",
        "kept",
        "inserted",
        "kept",
    ]
    assert original_files < set(warehouse.fact.inputFiles())
    assert_built_from(warehouse, tmp_path, ledger=MERGED, case_updates=EDITS)

    updates.apply_feed(warehouse, feed_df)
    assert_built_from(warehouse, tmp_path, ledger=MERGED, case_updates=EDITS)
    assert warehouse.rejected_payments.read().count() == 2


@pytest.mark.parametrize(
    "table", ["fact_transactions", "fraud_investigation", "customer_summary"]
)
def test_interrupted_feed_can_be_reapplied(spark, tmp_path, table):
    warehouse = built(spark, tmp_path)
    feed_df = make_df(spark, schemas.PAYMENT_FEED, FEED)
    with stopping_at(table):
        updates.apply_feed(warehouse, feed_df)
    updates.apply_feed(warehouse, feed_df)
    assert_built_from(warehouse, tmp_path, ledger=MERGED)


def test_updates_write_only_changed_rows(spark, tmp_path, as_if_large):
    ledger = [
        draining_transfer(txn_no, nameorig=f"C{txn_no % 50}", amount=txn_no)
        for txn_no in range(1, 201)
    ]
    warehouse = built(spark, tmp_path, ledger)
    correction = draining_transfer(1, nameorig="C1", amount=7)
    change = updates.merge_feed(
        warehouse, make_df(spark, schemas.PAYMENT_FEED, [correction])
    )
    # The sender's maximum payment is unchanged, so the refresh must not read the fact table.
    updates.refresh_customers(warehouse, replace(change, fact=None))
    updates.refresh_cases(warehouse, replace(change, fact=None))
    updated_tables = (
        warehouse.fact_table,
        warehouse.customer_table,
        warehouse.case_table,
    )
    assert [table.version().rows_written for table in updated_tables] == [1, 1, 1]
    assert_same_rows(
        warehouse.customers,
        summaries.customer_summary(make_fact_df(spark, [correction, *ledger[1:]])),
    )

    updates.merge_case_edits(warehouse, make_df(spark, schemas.CASE_UPDATES, EDITS))
    assert (warehouse.case_table.version().rows_written, warehouse.cases.count()) == (
        3,
        200,
    )


def test_feed_refreshes_daily_and_hourly_summaries_from_affected_days_only(
    spark, tmp_path, monkeypatch
):
    warehouse = built(spark, tmp_path)
    correction = payment(3, step=90, nameorig="D", amount=7, isfraud=1)
    monkeypatch.setattr(
        summaries, "hour_totals", hour_totals_spy := Mock(wraps=summaries.hour_totals)
    )
    updates.apply_feed(warehouse, make_df(spark, schemas.PAYMENT_FEED, [correction]))
    [call] = hour_totals_spy.call_args_list
    assert_same_rows(call.args[0], make_fact_df(spark, [correction]))
    daily_df = warehouse.daily.select(
        "day", "total_transactions", "fraud_transactions", "fraud_amount"
    )
    assert_same_rows(daily_df, [(1, 3, 0, 0), (3, 1, 0, 0), (4, 1, 1, 7)])
    assert_same_rows(
        warehouse.hourly,
        [*((hour, 0, 0, 0) for hour in (0, 1, 2, 11)), (17, 1, 7, 100)],
    )


def test_changes_from_multiple_merges_can_be_applied_sequentially(spark, tmp_path):
    warehouse = built(spark, tmp_path)
    new_payment = payment(7, nameorig="A")
    changes = [
        updates.merge_feed(warehouse, make_df(spark, schemas.PAYMENT_FEED, feed))
        for feed in (FEED, [new_payment])
    ]
    for change in changes:
        assert change.follows(warehouse.customer_table)
        updates.refresh_customers(warehouse, change)
    assert_same_rows(
        warehouse.customers,
        summaries.customer_summary(make_fact_df(spark, [*MERGED, new_payment])),
    )


def write_ledger_delivery(source_dir, ledger):
    source_dir.mkdir(exist_ok=True)
    (source_dir / "1.csv").write_text(
        "\n".join([HEADER, *map(csv_line, ledger[:2]), "made-up,cut,line"])
    )
    (source_dir / "2.csv").write_text("\n".join([HEADER, *map(csv_line, ledger[2:])]))
    return str(source_dir)


@pytest.mark.parametrize(
    "stage",
    [
        "scored_ledger",
        "fact_transactions",
        "quarantine/payments",
        "daily_fraud_summary",
    ],
)
def test_file_ingestion_resumes_after_interruption(spark, tmp_path, stage):
    source_dir = write_ledger_delivery(tmp_path / "files", LEDGER)
    warehouse = StoredWarehouse(spark, str(tmp_path / "warehouse"))
    with stopping_at(f"warehouse/{stage}"):
        intake.ingest_files(spark, source_dir, warehouse.location)
    queue_df = intake.ingest_files(spark, source_dir, warehouse.location)

    assert [row.transaction_id for row in queue_df.collect()] == [
        "TXN00000001",
        "TXN00000003",
        "TXN00000006",
    ]
    assert_built_from(warehouse, tmp_path, ledger=LEDGER)
    assert (
        warehouse.rejected_lines.read().count(),
        warehouse.rejected_payments.read().count(),
    ) == (1, 1)
    tables_written_once = (
        warehouse.rejected_lines,
        warehouse.fact_table,
        warehouse.customer_table,
    )
    assert [table.version().number for table in tables_written_once] == [1, 1, 1]


def test_ingestion_parses_only_new_files_and_preserves_ids_and_case_edits(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "files"
    warehouse = StoredWarehouse(spark, str(tmp_path / "warehouse"))
    ledger = [
        draining_transfer(1, nameorig="A"),
        draining_transfer(2, nameorig="B", isfraud=1),
    ]
    approval_edits = [edit(1, 1, "Approved")]
    source_dir.mkdir()
    (source_dir / "9.csv").write_text(
        f"{HEADER}\n{csv_line(ledger[0])}\nmade-up,cut,line"
    )
    intake.ingest_files(spark, str(source_dir), warehouse.location)
    updates.merge_case_edits(
        warehouse, make_df(spark, schemas.CASE_UPDATES, approval_edits)
    )

    (source_dir / "10 [late].csv").write_text(
        f"{HEADER}\nmade-up,cut,line\n{csv_line(ledger[1])}"
    )
    monkeypatch.setattr(
        csv_files, "scan_lines", scan_lines_spy := Mock(wraps=csv_files.scan_lines)
    )
    queue_df = intake.ingest_files(spark, str(source_dir), warehouse.location)
    assert [row.customer_id for row in queue_df.collect()] == ["B"]
    scan_lines_spy.assert_called_once_with(spark, [f"file:{source_dir}/10 [late].csv"])
    assert_built_from(warehouse, tmp_path, ledger=ledger, case_updates=approval_edits)
    assert_same_rows(
        warehouse.rejected_lines.read().select("file_no", "position"), [(1, 2), (2, 1)]
    )

    (source_dir / "9.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="9.csv has changed"):
        intake.ingest_files(spark, str(source_dir), warehouse.location)


def test_published_views_expose_only_current_rows_to_other_sessions(spark, tmp_path):
    warehouse = built(spark, tmp_path / "the team's folder")
    reader_session = spark.newSession()
    warehouse.publish_as("published")
    assert reader_session.table("published.fact_transactions").count() == 5

    updates.merge_case_edits(
        StoredWarehouse(spark, warehouse.location),
        make_df(spark, schemas.CASE_UPDATES, EDITS),
    )
    updates.apply_feed(
        warehouse,
        make_df(
            spark,
            schemas.PAYMENT_FEED,
            [*FEED, draining_transfer(7, type="CASH_OUT", isfraud=1)],
        ),
    )
    for name, df in warehouse.relations().items():
        assert reader_session.table(f"published.{name}").dtypes == df.dtypes
        assert_same_rows(reader_session.table(f"published.{name}"), df)
    updates.maintain(warehouse)
    assert not any(
        "retired" in path
        for path in reader_session.table("published.fact_transactions").inputFiles()
    )
    assert_same_rows(
        reader_session.table("published.fact_transactions"), warehouse.fact
    )


def test_maintenance_compacts_appends_and_refreshes_stale_summaries(spark, tmp_path):
    warehouse = built(spark, tmp_path, LEDGER[:1])
    for row in LEDGER[1:4]:
        warehouse.fact_table.append(make_fact_df(spark, [row]))
    unused_folders = updates.maintain(warehouse, compact_above=3)
    assert len(warehouse.fact_table.version().folders) == 1
    assert (
        len([folder for folder in unused_folders if "/fact_transactions/" in folder])
        == 4
    )
    assert_built_from(warehouse, tmp_path, ledger=LEDGER[:4])


def test_retrying_interrupted_publish_produces_same_totals(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "inputs", ledger=LEDGER, case_updates=EDITS, payment_feed=FEED
    )
    input_dfs = [
        read_input(spark, data_dir, name)
        for name in ("ledger", "case_updates", "payment_feed")
    ]
    with stopping_at("customer_summary/_versions/00000002"):
        publishing.publish_warehouse(*input_dfs, str(tmp_path / "warehouse"), "resumed")
    totals_df = publishing.publish_warehouse(
        *input_dfs, str(tmp_path / "warehouse"), "resumed"
    )
    assert_matches_sql(totals_df, data_dir, PUBLISHED_WAREHOUSE_SQL)
