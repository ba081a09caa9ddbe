"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerhound.operators import sketches
from ledgerhound.queries import customers, investigation, profiles
from ledgerhound.queries.plain_sql import WAREHOUSE_CTES
from tests.builders import draining_transfer, write_inputs
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "one sender", "empty"])
def data_dir(request, tmp_path):
    if request.param.endswith("_dir"):
        return request.getfixturevalue(request.param)
    ledger = [draining_transfer(number, nameorig="") for number in range(6)] + [
        draining_transfer(9, isfraud=1, amount=None)
    ]
    return write_inputs(tmp_path, ledger=[] if request.param == "empty" else ledger)


def test_approximate_quartiles_within_error_bounds(spark, data_dir):
    estimates = profiles.approximate_money_by_label(spark, data_dir).collect()
    _, exact = run_sql(data_dir, profiles.MONEY_BY_LABEL_SQL)
    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in exact])
    for label, column, count, *quantiles in estimates:
        sql = f"SELECT {column} FROM ledger WHERE isfraud = {label} AND {column} IS NOT NULL ORDER BY 1"
        values = [value for (value,) in run_sql(data_dir, sql)[1]]
        if not values:
            assert quantiles == [None] * 5
            continue
        assert quantiles == [values[0], *sorted(quantiles[1:4]), values[-1]]
        for fraction, estimate in zip((0.25, 0.5, 0.75), quantiles[1:4]):
            assert bisect_left(values, estimate) <= (fraction + 0.001) * count + 1
            assert bisect_right(values, estimate) >= (fraction - 0.001) * count - 1


def test_approximate_senders_per_receiver_within_error_bounds(spark, data_dir):
    sql = "SELECT receiver_account, count(*), sum(amount), count(DISTINCT sender_account) FROM fact GROUP BY 1"
    exact = sorted(run_sql(data_dir, WAREHOUSE_CTES + sql)[1])
    estimates = sorted(investigation.receiver_fan_in(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimate, (*_, sender_count) in zip(estimates, exact):
        assert 1 <= estimate.approx_senders <= estimate.incoming_count
        assert abs(estimate.approx_senders - sender_count) <= max(
            0.05 * sender_count, 2
        )


def test_approximate_spend_percentiles_within_error_bounds(spark, data_dir):
    exact = sorted(run_sql(data_dir, customers.SPEND_PERCENTILE_SQL)[1])
    estimates = sorted(
        customers.approximate_spend_percentile(spark, data_dir).collect()
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, (*_, percentile) in zip(estimates, exact):
        assert 0 <= estimate.approx_percentile <= 100
        assert abs(estimate.approx_percentile - float(percentile)) <= 1 + 200 / len(
            exact
        )
    sorted_by_average = sorted({row[1:] for row in estimates})
    assert len(sorted_by_average) == len({average for average, _ in sorted_by_average})
    assert [estimate for _, estimate in sorted_by_average] == sorted(
        estimate for _, estimate in sorted_by_average
    )


def test_approximate_percentiles_on_large_input_with_ties(spark):
    num_rows = 300_000
    tie_start = 100_000
    tie_end = 200_000
    value = when(col("id").between(tie_start, tie_end), tie_start).otherwise(col("id"))
    estimates_df = sketches.with_approximate_percentile(
        spark.range(num_rows).select(value.alias("value")), "value"
    )
    error = F.abs(col("approx_percentile") - col("value") * 100 / (num_rows - 1))
    assert estimates_df.agg(F.max(error)).first()[0] <= 0.5
