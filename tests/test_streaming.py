"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnotnull

from ledgerhound import schemas
from ledgerhound.operators import views
from ledgerhound.plans import loading, updates
from ledgerhound.queries import streams
from ledgerhound.sources import files
from ledgerhound.sources.inputs import INPUT_SCHEMAS
from ledgerhound.streaming import case_edits, payments
from ledgerhound.streaming.runner import append_batch_idempotently, read_parquet_stream
from ledgerhound.warehouse import DerivedWarehouse, StoredWarehouse
from tests.builders import (
    draining_transfer,
    make_fact_df,
    make_df,
    make_edge_case_tables,
    payment,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_same_rows

OLD_TIMESTAMP = 1_000_000_000


@pytest.fixture
def warehouse(spark, tmp_path):
    return StoredWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["before the table is written", "after the table is written"])
def run_with_a_crash(request, spark, tmp_path):
    """Stream shuffled input rows as three files, injecting a failure on the second and backdating the third."""

    def run(input_name, target_table, start_query):
        rows = make_edge_case_tables()[input_name]
        schema = INPUT_SCHEMAS[input_name]
        source_dir = tmp_path / "arriving"
        random.Random(2).shuffle(rows)
        original_create_text = files.create_text

        def failing_create_text(session, path, text):
            is_target = path.startswith(target_table.path)
            if not is_target or request.param.startswith("after"):
                original_create_text(session, path, text)
            if is_target:
                raise OSError("the job was stopped")

        def process_available_files():
            start_query(
                read_parquet_stream(spark, str(source_dir), schema, files_per_batch=1)
            ).awaitTermination()

        write_table(source_dir / "0.parquet", schema, rows[0::3])
        process_available_files()
        write_table(source_dir / "1.parquet", schema, rows[1::3])
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="was stopped"
        ):
            patch.setattr(files, "create_text", failing_create_text)
            process_available_files()
        os.utime(
            write_table(source_dir / "2.parquet", schema, rows[2::3]),
            (OLD_TIMESTAMP, OLD_TIMESTAMP),
        )
        process_available_files()
        return target_table.read()

    return run


def test_each_payment_is_ingested_or_quarantined_once(
    run_with_a_crash, warehouse, odd_dir
):
    fact_df = run_with_a_crash(
        "payment_feed",
        warehouse.fact_table,
        lambda feed_df: payments.ingest(feed_df, warehouse),
    )
    assert_matches_sql(fact_df, odd_dir, streams.INGESTED_PAYMENTS_SQL)
    input_txn_nos = {row["txn_no"] for row in make_edge_case_tables()["payment_feed"]}
    assert fact_df.count() + warehouse.rejected_payments.read().count() == len(
        input_txn_nos
    )


def test_each_alert_is_raised_once(spark, run_with_a_crash, warehouse, odd_dir):
    table = warehouse.live_alerts
    customers_df = DerivedWarehouse(spark, odd_dir).customers
    alerts_df = run_with_a_crash(
        "payment_feed",
        table,
        lambda feed_df: payments.raise_alerts(feed_df, customers_df, table),
    )
    assert_matches_sql(alerts_df, odd_dir, streams.ALERTS_SQL)


def test_daily_summary_counts_each_payment_once(run_with_a_crash, warehouse, odd_dir):
    table = warehouse.live_daily
    daily_df = run_with_a_crash(
        "payment_feed",
        table,
        lambda feed_df: payments.maintain_daily_summary(feed_df, table),
    )
    assert_matches_sql(daily_df, odd_dir, streams.LIVE_DAILY_SUMMARY_SQL)


def test_watch_list_counts_each_sender_once(
    run_with_a_crash, warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(payments, "CONDENSE_ABOVE_BATCHES", 2)
    table = warehouse.live_mule_accounts
    mule_accounts_df = run_with_a_crash(
        "payment_feed",
        table,
        lambda feed_df: payments.watch_mule_accounts(feed_df, table),
    )
    assert_matches_sql(
        views.get_latest_watch_list_entries(mule_accounts_df),
        odd_dir,
        streams.MULE_WATCH_LIST_SQL,
    )


def test_watch_list_updates_when_total_decreases(spark, tmp_path, warehouse):
    source_dir = tmp_path / "arriving"
    table = warehouse.live_mule_accounts
    batches = [
        [
            draining_transfer(1, nameorig="TXN00000001"),
            draining_transfer(2, nameorig="B"),
        ],
        [draining_transfer(3, nameorig="B", amount=-15)],
    ]
    for batch_id, rows in enumerate(batches):
        write_table(source_dir / f"{batch_id}.parquet", schemas.PAYMENT_FEED, rows)
        payments.watch_mule_accounts(
            read_parquet_stream(spark, str(source_dir), schemas.PAYMENT_FEED), table
        ).awaitTermination()
    assert_same_rows(
        views.get_latest_watch_list_entries(table.read()), [("C2", 2, 5, 3)]
    )


def test_older_edit_does_not_overwrite_newer_edit(
    spark, run_with_a_crash, warehouse, odd_dir
):
    loading.store_cases(warehouse, DerivedWarehouse(spark, odd_dir).fact)
    table = warehouse.case_table
    cases_df = run_with_a_crash(
        "case_updates",
        table,
        lambda edits_df: case_edits.apply_case_edits(edits_df, warehouse),
    )
    edited_df = cases_df.filter(isnotnull("update_seq")).select(
        schemas.CASE_EDITS.names
    )
    assert_matches_sql(edited_df, odd_dir, streams.LIVE_CASE_EDITS_SQL)


def test_running_stream_ingests_payments_as_they_arrive(spark, tmp_path, warehouse):
    source_dir = tmp_path / "arriving"
    source_dir.mkdir()
    query = payments.ingest(
        read_parquet_stream(spark, str(source_dir), schemas.PAYMENT_FEED),
        warehouse,
        every="0 seconds",
    )
    try:
        for txn_no in (1, 2):
            staging_path = tmp_path / f"{txn_no}.parquet"
            write_table(
                staging_path,
                schemas.PAYMENT_FEED,
                [draining_transfer(1), draining_transfer(txn_no)],
            )
            staging_path.rename(source_dir / staging_path.name)
            query.processAllAvailable()
            assert warehouse.fact.count() == txn_no
        assert (
            "rocksdbCommitFileSyncLatencyMs"
            in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()


def test_late_duplicate_is_not_double_counted(spark, tmp_path, warehouse):
    source_dir = tmp_path / "arriving"
    weeks_later = datetime(2020, 1, 1, tzinfo=timezone.utc)
    for batch_id, row in enumerate(
        [payment(1), payment(2, sent_at=weeks_later), payment(3), payment(1)]
    ):
        write_table(source_dir / f"{batch_id}.parquet", schemas.PAYMENT_FEED, [row])
        feed_df = read_parquet_stream(spark, str(source_dir), schemas.PAYMENT_FEED)
        payments.maintain_daily_summary(
            feed_df, warehouse.live_daily
        ).awaitTermination()
    assert warehouse.live_daily.read().first().total_transactions == 3


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path, warehouse):
    skewed_rows = [payment(i if i % 3 else 0) for i in range(30_000)]
    path = write_table(tmp_path / "flood.parquet", schemas.PAYMENT_FEED, skewed_rows)
    query = payments.ingest(
        read_parquet_stream(spark, path, schemas.PAYMENT_FEED), warehouse
    )
    query.awaitTermination()
    assert warehouse.fact.count() == 20_001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    append_batch_idempotently(
        warehouse.fact_table, make_fact_df(spark, [payment(1)]), batch_id=5
    )
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        append_batch_idempotently(
            warehouse.fact_table, make_fact_df(spark, [payment(2)]), batch_id=0
        )


def test_ingest_rejects_batch_loaded_fact_table(spark, tmp_path, warehouse):
    warehouse.fact_table.replace(make_fact_df(spark, [payment()]))
    with pytest.raises(ValueError, match="merge the feed"):
        payments.ingest(
            read_parquet_stream(spark, str(tmp_path), schemas.PAYMENT_FEED), warehouse
        )


def test_merged_payment_is_not_reingested(spark, tmp_path, warehouse):
    source_dir = tmp_path / "arriving"
    write_table(source_dir / "1.parquet", schemas.PAYMENT_FEED, [payment(1)])
    feed_df = read_parquet_stream(spark, str(source_dir), schemas.PAYMENT_FEED)
    query = payments.ingest(feed_df, warehouse, every="0 seconds")
    try:
        query.processAllAvailable()
        updates.merge_feed(
            warehouse, make_df(spark, schemas.PAYMENT_FEED, [payment(2)])
        )
        os.link(
            write_table(tmp_path / "2.parquet", schemas.PAYMENT_FEED, [payment(2)]),
            source_dir / "2.parquet",
        )
        with pytest.raises(StreamingQueryException, match="merge the feed"):
            query.awaitTermination(120)
    finally:
        query.stop()
    with pytest.raises(ValueError, match="merge the feed"):
        payments.ingest(feed_df, warehouse)
    assert_same_rows(warehouse.fact, make_fact_df(spark, [payment(1), payment(2)]))
