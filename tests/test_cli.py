"""End-to-end CLI tests, from raw input to reports."""

import json

import pytest

from ledgerhound.cli import SERVICE_KEY_VARIABLE, main
from ledgerhound.narration.service import ServiceResponse
from ledgerhound.plans import narratives
from ledgerhound.queries import investigation, streams, tables
from ledgerhound.queries.plain_sql import FEED_WAREHOUSE_CTES
from ledgerhound.sources.database import configured_database
from ledgerhound.sources.inputs import input_path
from ledgerhound.sources.table import StoredTable
from ledgerhound.warehouse import StoredWarehouse
from tests.builders import HEADER, csv_line, draining_transfer, payment, write_inputs
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    scored_path = str(base_dir / "scored")
    warehouse_path = str(base_dir / "warehouse")
    main(["score", input_path(small_dir, "ledger"), scored_path])
    main(["load", scored_path, warehouse_path])
    main(["merge-edits", input_path(small_dir, "case_updates"), warehouse_path])
    return StoredWarehouse(spark, warehouse_path)


def test_list_prints_query_names(capsys):
    main(["list"])
    assert "investigation.queue" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("kind", "figure"),
    [
        ("columns", "decimal(15,2)"),
        ("statistics", "duplicate_rows"),
        ("business", "flag_count"),
        ("labels", "p75"),
    ],
)
def test_profiles_csv_ledger(spark, tmp_path, capsys, kind, figure):
    (tmp_path / "ledger.csv").write_text(
        "\n".join([HEADER, csv_line(payment()), csv_line(draining_transfer(isfraud=1))])
    )
    main(["profile", str(tmp_path / "ledger.csv"), kind])
    assert figure in capsys.readouterr().out


def test_query_writes_all_rows_to_output(spark, warehouse, small_dir, tmp_path):
    main(
        [
            "query",
            warehouse.location,
            "investigation.queue",
            "--output",
            str(tmp_path / "queue"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "queue")),
        run_sql(small_dir, investigation.QUEUE_SQL)[1],
    )


def test_parameterized_query_matches_sql(warehouse, capsys):
    main(
        [
            "query",
            warehouse.location,
            "questions.period_summary",
            "--set",
            "first_day=3",
            "--set",
            "last_day=3",
        ]
    )
    summary_line = capsys.readouterr().out.splitlines()[3]
    main(
        [
            "sql",
            warehouse.location,
            "SELECT count(*) FROM fact_transactions WHERE day = 3",
        ]
    )
    count_line = capsys.readouterr().out.splitlines()[3]
    assert int(summary_line.split("|")[1]) == int(count_line.split("|")[1]) > 0


@pytest.mark.parametrize(
    ("table", "relation", "sql"),
    [
        ("alerts", "live_alerts", streams.ALERTS_SQL),
        ("daily", "live_daily_fraud_summary", streams.LIVE_DAILY_SUMMARY_SQL),
        ("mules", "live_mule_accounts", streams.MULE_WATCH_LIST_SQL),
    ],
    ids=["alerts", "daily", "mules"],
)
def test_stream_output_is_queryable_with_sql(
    spark, warehouse, small_dir, tmp_path, table, relation, sql
):
    main(["stream", input_path(small_dir, "payment_feed"), warehouse.location, table])
    main(
        [
            "sql",
            warehouse.location,
            f"SELECT * FROM {relation}",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), small_dir, sql)


def test_streams_populate_warehouse_without_batch_load(
    spark, small_dir, tmp_path, capsys
):
    main(["stream", input_path(small_dir, "payment_feed"), str(tmp_path), "fact"])
    main(["stream", input_path(small_dir, "case_updates"), str(tmp_path), "cases"])
    main(["maintain", str(tmp_path)])
    assert capsys.readouterr().out.count("fact_transactions") == 0
    assert_matches_sql(
        StoredWarehouse(spark, str(tmp_path)).cases,
        small_dir,
        f"{FEED_WAREHOUSE_CTES} SELECT * FROM cases",
    )


def test_take_in_ingests_csv_ledger(spark, tmp_path, capsys):
    (tmp_path / "ledger.csv").write_text(
        "\n".join([HEADER, csv_line(payment()), csv_line(draining_transfer())])
    )
    main(["take-in", str(tmp_path / "ledger.csv"), str(tmp_path / "warehouse")])
    assert "TXN00000002" in capsys.readouterr().out


def test_copy_to_database(spark, warehouse):
    database = configured_database(spark)
    main(["copy-to-database", warehouse.location, database.url, "--views"])
    for name, df in warehouse.relations().items():
        assert_same_rows(database.read_table(spark, name, df.schema), df)


def make_fake_service():
    """Return a stub service. Nested functions are pickled by value, so executors need not import the tests."""
    body = json.dumps({"candidates": [{"content": {"parts": [{"text": "made up"}]}}]})
    return lambda request: ServiceResponse(200, body)


SERVICE = make_fake_service()


def test_narratives_and_case_cards(spark, warehouse, small_dir, tmp_path):
    service_args = ["--service", f"{__name__}:SERVICE"]
    main(
        [
            "narrate",
            input_path(small_dir, "brief_requests"),
            warehouse.location,
            str(tmp_path / "answers"),
            *service_args,
        ]
    )
    main(["case-cards", warehouse.location, str(tmp_path / "cards"), *service_args])
    for name, schema in (
        ("answers", narratives.NARRATIVES_SCHEMA),
        ("cards", narratives.CASE_CARDS_SCHEMA),
    ):
        stored_df = StoredTable(spark, str(tmp_path / name), schema).read()
        assert_same_rows(stored_df.select("narrative").distinct(), [("made up",)])


def test_hosted_model_requires_api_key(warehouse, tmp_path, monkeypatch):
    monkeypatch.delenv(SERVICE_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=SERVICE_KEY_VARIABLE):
        main(
            [
                "case-cards",
                warehouse.location,
                str(tmp_path),
                "--url",
                "https://example.invalid",
            ]
        )


def test_build_and_merge_feed(spark, small_dir, tmp_path):
    main(["build", input_path(small_dir, "ledger"), str(tmp_path)])
    main(["merge-feed", input_path(small_dir, "payment_feed"), str(tmp_path)])
    assert_matches_sql(
        StoredWarehouse(spark, str(tmp_path)).customers,
        small_dir,
        tables.REFRESHED_CUSTOMERS_SQL,
    )


def test_build_fails_on_empty_fact_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="empty"):
        main(
            [
                "build",
                input_path(write_inputs(tmp_path), "ledger"),
                str(tmp_path / "warehouse"),
            ]
        )


def test_merge_feed_fails_on_missing_warehouse(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(
            [
                "merge-feed",
                input_path(small_dir, "payment_feed"),
                str(tmp_path / "nowhere"),
            ]
        )
