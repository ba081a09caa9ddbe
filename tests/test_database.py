"""Test JDBC reads and writes using the embedded Derby database that ships with Spark."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgerhound import schemas
from ledgerhound.sources.database import URL_SETTING, configured_database
from tests.builders import EDGE_CASE_TEXTS, make_fact_df, payment
from tests.comparing import assert_same_rows


def test_replace_table_overwrites_existing_rows_and_preserves_values(spark):
    database = configured_database(spark)
    database.replace_table("replaced", make_fact_df(spark, [payment(77)]))
    names = [*EDGE_CASE_TEXTS, "y" * 40_000]
    fact_df = make_fact_df(
        spark,
        [
            payment(i, nameorig=name, amount="9999999999999.99")
            for i, name in enumerate(names)
        ],
    )
    fact_df = fact_df.replace("TXN00000001", "no-digit")
    assert database.replace_table("replaced", fact_df) == len(names)
    assert_same_rows(database.read_table(spark, "replaced", schemas.FACT), fact_df)


def test_task_retry_leaves_no_duplicate_rows(spark, monkeypatch):
    database = configured_database(spark)
    fact_df = make_fact_df(spark, [payment(1), payment(2)])
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.replace_table("doubled", fact_df)
    assert_same_rows(database.read_table(spark, "doubled", schemas.FACT), fact_df)


def test_writes_in_batches_and_reads_balanced_partitions_by_indexed_key(spark):
    database = replace(configured_database(spark), connections=2, transaction_rows=70)
    fact_df = make_fact_df(spark, [payment(number * 10) for number in range(400)])
    assert database.replace_table("ranged", fact_df) == 400
    actual_df = database.read_table(spark, "ranged", schemas.FACT, slices=4)
    assert [
        size for _, size in actual_df.groupBy(spark_partition_id()).count().collect()
    ] == [100] * 4
    assert_same_rows(actual_df, fact_df)
    assert "RANGED_BY_KEY" in database._column(
        spark, "SELECT conglomeratename FROM sys.sysconglomerates"
    )


def test_cluster_requires_explicit_jdbc_url():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(RuntimeError, match=URL_SETTING):
        configured_database(cluster_session)
    # Placeholder URL for this test.
    cluster_session.conf[URL_SETTING] = "jdbc:mysql://example.invalid/fraud"
    assert (
        configured_database(cluster_session).url == "jdbc:mysql://example.invalid/fraud"
    )
