"""Tests for briefs and narratives. All services, responses, URLs and API keys are fake."""

import io
import json
import threading
import time
import urllib.error
import urllib.request
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, struct

from ledgerhound import schemas
from ledgerhound.narration import briefs, dossiers, lookups
from ledgerhound.narration.service import (
    KEY_VARIABLE,
    ServiceRequest,
    ServiceResponse,
    GenerationSettings,
    call_service,
    create_http_service,
)
from ledgerhound.plans import narratives
from ledgerhound.queries import narration, views
from ledgerhound.session import temporary_settings
from ledgerhound.sources.inputs import read_input
from ledgerhound.sources.table import StoredTable
from ledgerhound.warehouse import DerivedWarehouse
from tests.builders import (
    draining_transfer,
    edit,
    make_df,
    payment,
    reply_body,
    brief_request,
    write_inputs,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

CALL = ServiceRequest("a brief", GenerationSettings(), {})
ROUTES = {
    "transaction_id": (
        narration.transaction_briefs,
        narration.TRANSACTION_LOOKUPS_SQL,
        [
            "Summary",
            "Risk Analysis",
            "Business Impact",
            "Recommendation",
            "Next Action",
        ],
    ),
    "day": (
        narration.day_briefs,
        narration.DAY_LOOKUPS_SQL,
        [
            "Executive Summary",
            "Key Observations",
            "Financial Exposure",
            "Recommended Actions",
        ],
    ),
    "customer_id": (
        narration.customer_briefs,
        narration.CUSTOMER_LOOKUPS_SQL,
        [
            "Behavior Summary",
            "Risk Assessment",
            "Suspicious Patterns",
            "Recommendation",
        ],
    ),
}


@pytest.mark.parametrize("key", ROUTES)
def test_brief_includes_lookup_values_and_headings(spark, odd_dir, key):
    query, sql, headings = ROUTES[key]
    columns, lookup_rows = run_sql(odd_dir, sql)
    expected_by_id = {row[0]: dict(zip(columns, row)) for row in lookup_rows}
    results = [row.asDict() for row in query(spark, odd_dir).collect()]
    assert sorted(result["request_id"] for result in results) == sorted(expected_by_id)
    assert {result["status"] for result in results} == {"ok", "not_found"}

    for result in results:
        brief, expected = result.pop("brief"), expected_by_id[result["request_id"]]
        if expected["status"] == "not_found":
            assert (brief, result) == (
                None,
                expected if key == "customer_id" else expected | {key: None},
            )
            continue
        assert result == expected
        for value in list(expected.values())[2:]:
            assert (
                f": {str(value).lower() if isinstance(value, bool) else value}\n"
                in brief
            )
        assert all(f"\n{heading}:" in brief for heading in headings)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", None])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (narration.period_briefs, narration.PERIOD_FIGURES_SQL),
        (narration.dossier_briefs, narration.DOSSIER_FACTS_SQL),
    ],
    ids=["periods", "dossiers"],
)
def test_period_and_dossier_facts_match_sql(
    spark, request, tmp_path, as_if_large, folder, query, sql
):
    data_dir = request.getfixturevalue(folder) if folder else write_inputs(tmp_path)
    assert_matches_sql(query(spark, data_dir).drop("brief"), data_dir, sql)


def test_period_ends_on_requested_day_even_without_payments(spark, tmp_path):
    ledger = [
        payment(1, step=24, amount=30, isfraud=1),
        payment(2, step=25),
        payment(3, step=48, amount=99),
    ]
    requests = [
        brief_request(day, "executive-summary", day_no=day) for day in (6, 8, 9)
    ]
    briefs_df = narration.period_briefs(
        spark, write_inputs(tmp_path, ledger=ledger, brief_requests=requests)
    )
    both_days, second_day_only, empty_period = briefs_df.orderBy("request_id").collect()
    assert list(map(str, both_days[1:-1])) == [
        "ok",
        "0",
        "6",
        "3",
        "1",
        "33.33",
        "30.00",
        "30.00",
    ]
    assert (second_day_only[1:-1], empty_period[1:]) == (
        ("ok", 2, 8, 2, 0, 0, 0, 0),
        ("not_found", *[None] * 8),
    )
    assert (
        all(f": {value}\n" in both_days.brief for value in both_days[2:-1])
        and "\nPriority Recommendations:" in both_days.brief
    )


def test_dossier_includes_case_and_prior_payments(spark, tmp_path):
    ledger = [
        payment(100_000_000, step=5, amount=1),
        payment(99_999_999, step=5, amount=2),
        payment(7, step=4),
    ]
    ledger += [draining_transfer(3, step=6, amount=40), payment(4, step=6, amount=300)]
    edits = [edit(3, 1, "Flagged", analyst_notes="rang the holder")]
    warehouse = DerivedWarehouse(
        spark, write_inputs(tmp_path, ledger=ledger, case_updates=edits)
    )
    requests = [
        brief_request(txn_no, "investigate", txn_no=txn_no) for txn_no in (3, 7)
    ]
    requests = make_df(
        spark,
        schemas.BRIEF_REQUESTS,
        [*requests, brief_request(8, "customer-summary", customer_id="C1")],
    )
    case, first_payment, sender = (
        dossiers.dossiers(requests, warehouse, recent=2).orderBy("request_id").collect()
    )
    assert case[1:-1] == (
        "ok",
        "C1",
        True,
        "Flagged",
        "rang the holder",
        None,
        "TXN100000000,TXN99999999",
        3,
    )
    assert first_payment[3:-1] == (False, None, None, None, "", 0)
    assert sender[3:-1] == (False, None, None, None, "TXN00000004,TXN00000003", 340)
    expected_parts = [": 40.00\n", ": Flagged\n", "rang the holder", "Next Action:"]
    expected_parts.append("TXN99999999 at step 5: PAYMENT of 2.00, score 0")
    assert all(part in case.brief for part in expected_parts)
    assert (
        "TXN00000003 at step 6: TRANSFER of 40.00, score 60" in sender.brief
        and "Behavior Summary:" in sender.brief
    )


def test_payloads_are_strictly_validated_and_included_verbatim(spark):
    deeply_nested = '{"a":' * 200 + "1" + "}" * 200
    valid = [
        '{"a": null}',
        ' {"é": ["確認", {"b": 1e400}]}\n',
        '{"a": 1, "a": 2}',
        '{"": ""}',
        '{"%s": "{}"}',
        deeply_nested,
    ]
    valid.append(json.dumps({"series": list(range(100_000))}))
    over_parser_limits = [
        '{"a":' * 5000 + '["]"]' + "}" * 5000,
        f'{{"a": {"9" * 9000}}}',
        f'{{"{"k" * 60_000}": 1}}',
    ]
    valid += over_parser_limits
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{",
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": 1}]',
        "{'a': 1}",
        "{a: 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1,]}',
        '{"a": "\t"}',
        "{} {}",
        "{ }",
        '{"a": 1} // note',
    ]
    invalid += [
        text[:-1] + suffix
        for text in over_parser_limits
        for suffix in ("", "]", ",}", "}}", "[]}")
    ]
    expected = dict.fromkeys(valid, "ok") | dict.fromkeys(invalid, "invalid")
    expected |= dict.fromkeys(["{}", " {\n\t} "], "empty_payload")

    requests = [
        brief_request(i, "dashboard-insights", kpi_payload=payload)
        for i, payload in enumerate(expected)
    ]
    results = (
        briefs.dashboard_briefs(make_df(spark, schemas.BRIEF_REQUESTS, requests))
        .orderBy("request_id")
        .collect()
    )
    assert {
        payload: result.status
        for payload, result in zip(expected, results, strict=True)
    } == expected
    headings = ["Emerging Patterns", "Top Risks", "Business Recommendations"]
    for payload, result in zip(expected, results):
        if result.status == "ok":
            assert all(part in result.brief for part in (payload, *headings))
        else:
            assert result.brief is None


def test_struct_payload_preserves_nulls(spark):
    payload = struct(lit(None).cast("int").alias("alerts")).alias("kpi_payload")
    validated_df = lookups.validate_payloads(
        spark.range(1).select(col("id").alias("request_id"), payload)
    )
    assert_same_rows(validated_df, [(0, "ok", '{"alerts":null}')])


def make_failing_stub(error):
    def fail(*_, **__):
        raise error

    return fail


@pytest.mark.parametrize(
    ("reply", "status"),
    [
        (ServiceResponse(200, reply_body("text"), 15_000), "ok"),
        (ServiceResponse(302, reply_body("").encode()), "ok"),
        (ServiceResponse(503, None, 15_001), "timeout"),
        (ServiceResponse(400, reply_body("text")), "unavailable"),
        (ServiceResponse(None, reply_body("text")), "unavailable"),
        (ServiceResponse(200, None), "bad_reply"),
        (ServiceResponse(200, reply_body("text") + "x"), "bad_reply"),
        (ServiceResponse(200, reply_body(["text"])), "bad_reply"),
        (ServiceResponse(200, reply_body("\ud83d")), "bad_reply"),
        (
            ServiceResponse(200, reply_body("text")[:-1] + ', "score": NaN}'),
            "bad_reply",
        ),
        (ServiceResponse(200, '{"candidates": "text"}'), "bad_reply"),
        (ServiceResponse(200, "[" * 100_000), "bad_reply"),
    ],
)
def test_service_response_maps_to_status(reply, status):
    result = call_service(lambda request: reply, CALL)
    assert result.status == status
    assert (result.narrative is not None, bool(result.error_text)) == (
        status == "ok",
        status != "ok",
    )


def test_hanging_call_times_out_at_deadline():
    release_event = threading.Event()
    start_time = time.monotonic()
    result = call_service(
        lambda request: release_event.wait(60),
        CALL._replace(settings=GenerationSettings(timeout_seconds=0.2)),
    )
    release_event.set()
    assert result.status == "timeout" and time.monotonic() - start_time < 5


def test_exception_message_is_not_stored():
    result = call_service(
        make_failing_stub(ConnectionError("https://example.invalid/?key=made-up")), CALL
    )
    assert result == ("unavailable", None, "The call failed with ConnectionError")


def test_http_service_sends_one_request_with_generation_settings(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(
            (
                json.loads(http_request.data),
                http_request.get_header("Authorization"),
                timeout,
            )
        )
        response = io.BytesIO(reply_body("a card").encode())
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        call_service(
            create_http_service(
                "https://example.invalid", {"Authorization": "made-up"}
            ),
            CALL,
        ).narrative
        == "a card"
    )
    options = {"temperature": 0.2, "maxOutputTokens": 1000}
    assert sent_requests == [
        (
            {
                "contents": [{"parts": [{"text": "a brief"}]}],
                "generationConfig": options,
            },
            "made-up",
            15,
        )
    ]


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (TimeoutError(), "timeout"),
        (urllib.error.URLError(TimeoutError()), "timeout"),
        (urllib.error.URLError("no route"), "unavailable"),
        (
            urllib.error.HTTPError(
                "https://example.invalid", 429, "slow down", None, None
            ),
            "unavailable",
        ),
    ],
)
def test_http_failures(monkeypatch, error, status):
    monkeypatch.setattr(urllib.request, "urlopen", make_failing_stub(error))
    assert (
        call_service(create_http_service("https://example.invalid"), CALL).status
        == status
    )


def test_missing_configuration_fails_fast():
    with pytest.raises(ValueError):
        narratives.Narrator(None)
    with pytest.raises(ValueError):
        create_http_service("")


def make_counting_service(calls_dir: Path):
    """Return a stub that echoes the brief and writes a marker file per call. Request IDs divisible by 7 time out."""
    calls_dir.mkdir()

    def service(request):
        request_id = request.row.get("request_id", 1)
        (calls_dir / f"{request_id}.{uuid.uuid4().hex}").touch()
        if request_id % 7 == 0:
            raise TimeoutError
        return ServiceResponse(
            200,
            json.dumps(
                {"candidates": [{"content": {"parts": [{"text": request.brief}]}}]}
            ),
        )

    return service


def test_each_valid_request_is_sent_once_across_restart(spark, odd_dir, tmp_path):
    requests_df = read_input(spark, odd_dir, "brief_requests")
    warehouse = DerivedWarehouse(spark, odd_dir)
    valid_briefs = briefs.build_valid_briefs(requests_df, warehouse).collect()
    narrator = narratives.Narrator(
        make_counting_service(tmp_path / "calls"),
        tasks=2,
        calls_per_wave=len(valid_briefs) // 2,
    )
    table = StoredTable(spark, str(tmp_path / "store"), narratives.NARRATIVES_SCHEMA)

    def get_sent_request_ids():
        return sorted(int(path.stem) for path in (tmp_path / "calls").iterdir())

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            narratives.log,
            "info",
            make_failing_stub(InterruptedError("stopped after the first wave")),
        )
        narratives.generate_narratives(requests_df, warehouse, narrator, table.path)
    assert 0 < table.read().count() < len(valid_briefs)

    stored_df = narratives.generate_narratives(
        requests_df, warehouse, narrator, table.path
    )
    expected = [
        (
            (request_id, route, "ok", brief)
            if request_id % 7
            else (request_id, route, "timeout", None)
        )
        for request_id, route, brief in valid_briefs
    ]
    assert_same_rows(stored_df.drop("error_text"), expected)
    valid_ids = sorted(row.request_id for row in valid_briefs)
    assert get_sent_request_ids() == valid_ids

    narratives.delete_failed_calls(table)
    assert narratives.generate_narratives(
        requests_df, warehouse, narrator, table.path
    ).count() == len(valid_briefs)
    assert get_sent_request_ids() == sorted(
        valid_ids + [request_id for request_id in valid_ids if request_id % 7 == 0]
    )


def test_each_pending_priority_case_gets_one_card(spark, odd_dir, tmp_path):
    narrator = narratives.Narrator(make_counting_service(tmp_path / "calls"), tasks=2)
    warehouse = DerivedWarehouse(spark, odd_dir)
    for _ in range(2):
        cards = narratives.write_case_cards(
            warehouse, narrator, str(tmp_path / "cards")
        ).collect()
    pending_cases = {
        row[0]: row for row in run_sql(odd_dir, views.PRIORITY_CASES_SQL)[1]
    }
    assert sorted(card.transaction_id for card in cards) == sorted(pending_cases)
    assert len(list((tmp_path / "calls").iterdir())) == len(pending_cases)
    for card in cards:
        transaction_id, _, amount, priority, _, fraud_rate, _ = pending_cases[
            card.transaction_id
        ]
        assert all(
            f": {value}\n" in card.narrative
            for value in (transaction_id, amount, priority, fraud_rate)
        )


def test_cards_are_regenerated_for_corrected_cases_and_omitted_for_resolved_cases(
    spark, tmp_path
):
    narrator = narratives.Narrator(
        make_counting_service(tmp_path / "calls"), tasks=1, name="echo"
    )

    def generate_cards(subdir, **inputs):
        warehouse = DerivedWarehouse(spark, write_inputs(tmp_path / subdir, **inputs))
        return sorted(
            narratives.write_case_cards(
                warehouse, narrator, str(tmp_path / "cards")
            ).collect()
        )

    _, _, unchanged_card = generate_cards(
        "before",
        ledger=[draining_transfer(1), draining_transfer(2), draining_transfer(3)],
    )
    corrected_ledger = [
        draining_transfer(1, amount=2_000_000),
        draining_transfer(2),
        draining_transfer(3),
    ]
    updated_cards = generate_cards(
        "after", ledger=corrected_ledger, case_updates=[edit(2, 1, "Approved")]
    )
    assert (
        updated_cards[1:] == [unchanged_card]
        and len(list((tmp_path / "calls").iterdir())) == 4
    )
    assert (updated_cards[0].priority, updated_cards[0].written_by) == (
        "Critical",
        "echo",
    ) and ": 2000000.00\n" in updated_cards[0].narrative


def test_configured_narrator_name_omits_url_credentials(spark, monkeypatch):
    assert narratives.get_configured_narrator(spark) is None
    monkeypatch.setenv(KEY_VARIABLE, "made-up")
    url = "https://me:made-up@example.invalid/model?key=made-up"
    with temporary_settings(spark, {narratives.TEXT_SERVICE_CONFIG_KEY: url}):
        assert narratives.get_configured_narrator(spark).name == "example.invalid/model"
