"""Verify that each query with reference SQL returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerhound.queries.catalog import all_queries
from tests.builders import draining_transfer, payment, write_inputs
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}
FRAUD_METRIC_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if name.startswith(("executive", "dashboard", "risk", "calibration"))
]


def run_sql_comparisons(request, spark, data_dir):
    """Return a future, keyed by query name, for each selected test that uses the calling fixture.

    Comparisons run concurrently because small queries leave most cores idle.
    """

    def compare_query(name):
        assert_matches_sql(
            QUERIES_WITH_SQL[name].run(spark, data_dir),
            data_dir,
            QUERIES_WITH_SQL[name].sql,
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return run_sql_comparisons(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir, large_table_paths):
    with large_table_paths():
        return run_sql_comparisons(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_sql_comparisons(
        request, spark, write_inputs(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="module")
def without_fraud(request, spark, tmp_path_factory):
    ledger = [payment(1), draining_transfer(2, step=30), draining_transfer(3, step=100)]
    return run_sql_comparisons(
        request, spark, write_inputs(tmp_path_factory.mktemp("honest"), ledger=ledger)
    )


@pytest.fixture(scope="module")
def with_cancelling_frauds(request, spark, tmp_path_factory):
    ledger = [
        draining_transfer(1, amount=-5, isfraud=1),
        draining_transfer(2, step=30, amount=5, isfraud=1, type="CASH_OUT"),
    ]
    return run_sql_comparisons(
        request,
        spark,
        write_inputs(tmp_path_factory.mktemp("cancelling"), ledger=ledger),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", FRAUD_METRIC_QUERIES)
def test_matches_sql_without_fraud(without_fraud, name):
    without_fraud[name].result()


@pytest.mark.parametrize("name", FRAUD_METRIC_QUERIES)
def test_matches_sql_when_fraud_amounts_sum_to_zero(with_cancelling_frauds, name):
    with_cancelling_frauds[name].result()
