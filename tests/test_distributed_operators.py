"""Test operators that avoid single-task bottlenecks against their naive equivalents."""

import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, ntile, rank, spark_partition_id, when

from ledgerhound.operators import joins, profiling, ranking
from ledgerhound.operators.quantiles import exact_quantiles, interpolate_quantile
from ledgerhound.session import temporary_settings
from tests.comparing import assert_same_rows

rng = random.Random(7)
SERIES = {
    "single": [3.5],
    "pair": [-1.0, 2.0],
    "constant": [7.0] * 50,
    "spread": [
        round(rng.lognormvariate(8, 3) * rng.choice([-1, 1, 1]), 2) for _ in range(1001)
    ],
    "crowded": [1e12 + rng.randrange(3000) / 100 for _ in range(1000)],
    "one third equal": [1e7] * 400 + [1e7 + rng.uniform(-1, 1) for _ in range(798)],
    "extreme": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)],
}


@pytest.mark.parametrize("split_into", [16, 2**22])
def test_quantiles_are_exact(spark, split_into):
    fractions = [0, 0.25, 0.5, 0.75, 0.99, 1]
    series = {
        name: values
        for name, values in SERIES.items()
        if split_into > 16 or name != "extreme"
    }
    rows = [
        {"series": name, "value": value}
        for name, values in series.items()
        for value in [*values, None]
    ]
    quantiles_df = exact_quantiles(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        ["series"],
        fractions,
        split_into,
    )
    assert quantiles_df.count() == len(series) * len(fractions)
    for row in quantiles_df.withColumn("quantile", interpolate_quantile()).collect():
        values = series[row.series]
        assert row.lower == np.quantile(values, row.fraction, method="lower")
        assert row.upper == np.quantile(values, row.fraction, method="higher")
        assert row.quantile == pytest.approx(
            np.quantile(values, row.fraction), rel=1e-12
        )


def test_describe_interpolates_and_keeps_undefined_statistics(spark):
    columns = {
        "some": [1.0, 2.0, 3.0, 10.0, float("nan")],
        "none": pa.nulls(5, pa.int32()),
        "name": list("abcde"),
    }
    stats_df = profiling.describe(spark.createDataFrame(pa.table(columns)))
    stddev = float(np.std([1, 2, 3, 10], ddof=1))
    assert_same_rows(
        stats_df,
        [
            ("some", 4, 4.0, stddev, 1.0, 1.75, 2.5, 4.75, 10.0),
            ("none", 0, *[None] * 7),
        ],
    )


def test_transaction_numbers_are_consecutive_across_files_and_blocks(spark):
    file_numbers = [-5, 0, 1, 1, 1, 2, 10**17, 10**17 + 1]
    positions = sorted(
        {(rng.choice(file_numbers), rng.randrange(5000)) for _ in range(2000)}
    )
    shuffled_rows = [
        {"file_no": file_no, "position": offset}
        for file_no, offset in rng.sample(positions, len(positions))
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(shuffled_rows)).repartition(7)
    numbered_df = ranking.assign_transaction_numbers(df, block_bits=5)
    assert_same_rows(
        numbered_df,
        [(number, *position) for number, position in enumerate(positions, 1)],
    )


def test_rank_counts_match_global_window_rank(spark):
    value = when(col("id") % 3 == 0, 500).otherwise(F.hash("id") % 2000) * Decimal(
        "0.01"
    )
    df = spark.range(3000).withColumn("value", value)
    expected_df = df.select(
        "value", "id", rank().over(Window.orderBy("value")) - 1, lit(3000)
    )
    assert_same_rows(ranking.with_rank_counts(df, "value", row_id="id"), expected_df)


@pytest.mark.parametrize("row_total", [1, 37, 100, 101, 199, 9973])
def test_ntile_from_position_matches_window_ntile(spark, row_total):
    actual_tile = ranking.ntile_from_position(col("id"), lit(row_total), 100)
    expected_df = spark.range(row_total).withColumn(
        "tile", ntile(100).over(Window.orderBy("id"))
    )
    assert expected_df.filter(actual_tile != col("tile")).isEmpty()


@pytest.mark.parametrize("strategy", ["salted", "weighted"])
def test_skew_joins_match_left_join_and_distribute_hot_key(
    spark, as_if_large, strategy
):
    join_key = when(col("id") % 2 == 0, 1).when(col("id") % 101 != 0, col("id") % 700)
    df = spark.range(8000).select(join_key.alias("key"), "id")
    lookup_df = (
        df.filter("key < 600")
        .groupBy("key")
        .agg(count("*").alias("weight"), F.max("id").alias("last"))
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        if strategy == "salted":
            joined_df = joins.salted_join(
                df, lookup_df.drop("weight"), ["key"], spread_by=["id"]
            )
        else:
            joined_df = joins.skew_aware_join(
                df, lookup_df, "key", weight="weight", row_id="id"
            )
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in actual], df.join(lookup_df.drop("weight"), "key", "left")
    )
    assert np.bincount([row.task for row in actual]).max() < 0.2 * len(actual)


def test_skew_aware_join_handles_row_ids_colliding_with_join_keys(spark, as_if_large):
    df = spark.range(20).select(lit(100).cast("long").alias("key"), "id")
    lookup_df = spark.range(101).selectExpr(
        "id AS key", "if(id = 100, 20, 1) AS weight", "id AS found"
    )
    joined_df = joins.skew_aware_join(
        df, lookup_df, "key", weight="weight", row_id="id"
    )
    assert [row.found for row in joined_df.collect()] == [100] * 20


def test_skew_aware_join_preserves_columns_with_dots_and_backticks(spark):
    df = spark.range(2).select(
        col("id").alias("key"), "id", lit(7).alias("a.b"), lit(8).alias("c`d")
    )
    lookup_df = spark.range(1).selectExpr("id AS key", "1 AS weight", "9 AS found")
    joined_df = joins.skew_aware_join(
        df, lookup_df, "key", weight="weight", row_id="id"
    )
    assert joined_df.columns == [*df.columns, "found"]
    assert sorted(joined_df.collect()) == [(0, 0, 7, 8, 9), (1, 1, 7, 8, None)]
