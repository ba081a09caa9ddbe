"""Tests for the physical plan properties that determine how queries scale to a large ledger."""

import contextlib
import io
import re

import pytest

from ledgerhound.operators.parsing import parse_ledger_lines
from ledgerhound.plans.loading import build_warehouse
from ledgerhound.queries import (
    executive,
    features,
    investigation,
    narration,
    profiles,
    questions,
    scoring,
)
from ledgerhound.queries.catalog import all_queries
from ledgerhound.reports import calibration
from ledgerhound.session import temporary_settings
from ledgerhound.sources.inputs import input_path, read_input
from tests.builders import make_fact_df, payment

QUERIES = all_queries()
ANALYSIS_QUERIES = [
    name for name in QUERIES if not name.startswith(("features", "streams", "tables"))
]
USES_PYTHON = {
    "narration.replayed_narratives",
    "networks.mule_rings",
    "networks.trace_stolen_funds",
}
REREADS_REJECTED_JSON = {"narration.dashboard_briefs", "narration.replayed_narratives"}
JVM_HUGE_METHOD_LIMIT = 8000


def get_query_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def extract_operators(plan: str) -> list[str]:
    return re.findall(
        r"^[ :|]*[+:]- (?:\*\(\d+\) )?(\w+(?: SinglePartition)?)", plan, re.MULTILINE
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every write made during a test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_observe = dataframe_cls.observe

    def record_write(df, *args):
        plans.append(get_query_plan(df))
        return original_observe(df, *args)

    monkeypatch.setattr(dataframe_cls, "observe", record_write)
    return plans


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plans_avoid_cross_joins_and_unaggregated_single_partition_shuffles(
    spark, small_dir, as_if_large, plans, name
):
    plans.append(get_query_plan(QUERIES[name].run(spark, small_dir)))

    operators = [
        op
        for plan in plans
        for op in extract_operators(plan)
        if op not in ("Project", "Filter", "Coalesce")
    ]
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )
    assert name in REREADS_REJECTED_JSON or "ArrowEvalPython" not in operators
    assert name in USES_PYTHON or "MapInArrow" not in operators
    for op, child in zip(operators, operators[1:]):
        assert op != "Exchange SinglePartition" or child.endswith("Aggregate")


def test_scoring_never_shuffles(spark, small_dir):
    assert "Exchange" not in get_query_plan(scoring.scored_rows(spark, small_dir))


def test_unused_columns_are_pruned(spark, small_dir):
    size_plan = get_query_plan(features.size_band(spark, small_dir), "formatted")
    assert "ReadSchema: struct<txn_no:bigint,amount:decimal(15,2)>" in size_plan
    assert "analyst_notes" not in get_query_plan(
        investigation.queue(spark, small_dir), "formatted"
    )


def test_queue_reuses_sender_aggregation_exchange(spark, small_dir, as_if_large):
    queue_df = investigation.queue(spark, small_dir)
    queue_df.collect()
    assert "ReusedExchange" in get_query_plan(queue_df)


@pytest.mark.parametrize(
    ("query", "first", "last"),
    [(questions.day_breakdown, 313, 336), (questions.period_summary, 1, 168)],
)
def test_day_range_filter_is_pushed_down_to_ledger_scan(
    spark, small_dir, query, first, last
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_query_plan(query(spark, small_dir), "formatted")
    assert (
        f"GreaterThanOrEqual(step,{first})" in plan
        and f"LessThanOrEqual(step,{last})" in plan
    )


def test_top_case_sender_filter_is_pushed_down(spark, small_dir, as_if_large):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert re.search(
            r"PushedFilters: .*In\(nameorig,",
            get_query_plan(questions.top_critical(spark, small_dir)),
        )


@pytest.mark.parametrize(
    "query", [narration.transaction_briefs, narration.customer_briefs]
)
def test_only_requested_senders_are_aggregated(spark, small_dir, query):
    plan = get_query_plan(query(spark, small_dir))
    sources = re.findall(
        r"HashAggregate\(keys=\[sender_account.*partial_.*\n(?:.*- (?:Project|Filter) .*\n)*(.*)",
        plan,
    )
    assert sources and all(
        re.search("BroadcastHashJoin.*LeftSemi", source) for source in sources
    )


def test_receiver_blocks_avoid_full_ledger_aggregation_and_large_broadcasts(
    spark, plans, monkeypatch
):
    monkeypatch.setattr("ledgerhound.sources.scratch.BROADCAST_MAX_ROWS", 0)
    fact_df = make_fact_df(
        spark, [payment(step, step=step, isfraud=int(step == 2)) for step in (1, 2, 3)]
    )
    assert [
        row.stopped_honest
        for row in calibration.backtest_receiver_blocks(fact_df).collect()
    ] == [1]
    ledger_plans = [
        plan for plan in plans if re.search("LocalTableScan|ExistingRDD", plan)
    ]
    assert ledger_plans and not any(
        re.search(r"Aggregate\(keys?=\[[^\]]*(step|sender)", plan)
        for plan in ledger_plans
    )
    assert not any("BroadcastHashJoin [receiver_account" in plan for plan in plans)


def test_explore_ledger_scans_ledger_at_most_four_times(spark, sample_dir, plans):
    plans.append(get_query_plan(profiles.explore_ledger(spark, sample_dir)))
    assert sum(
        len(re.findall(r"FileScan parquet \[step#", plan)) for plan in plans
    ) in (3, 4)


def test_stored_warehouse_avoids_full_fact_table_scans(spark, small_dir, tmp_path):
    build_warehouse(spark, input_path(small_dir, "ledger"), str(tmp_path))
    assert all(
        "daily_fraud_summary" in path
        for path in executive.exposure(spark, str(tmp_path)).inputFiles()
    )
    day_plan = get_query_plan(
        questions.day_breakdown(spark, str(tmp_path), day=9), "formatted"
    )
    assert re.search(r"PartitionFilters: .*\(day#\d+ = 9\)", day_plan)
    assert "EqualTo(is_fraud,true)" in day_plan


def test_line_parser_codegen_stays_below_jvm_huge_method_limit(spark, small_dir):
    lines_df = read_input(spark, small_dir, "ledger_lines").withColumnRenamed(
        "byte_offset", "position"
    )
    parsed_df = parse_ledger_lines(lines_df)
    parsed_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(parsed_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JVM_HUGE_METHOD_LIMIT
