"""Graph analyses of transfers between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerhound import schemas
from ledgerhound.functions.risk import is_suspect
from ledgerhound.functions.totals import sum_money
from ledgerhound.operators import graph
from ledgerhound.operators.joins import salted_join
from ledgerhound.sources.scratch import materialize


def _get_transfer_edges(fact: DataFrame) -> DataFrame:
    column_mapping = {"sender_account": "source", "receiver_account": "target"}
    return fact.filter(col("type") == "TRANSFER").withColumnsRenamed(column_mapping)


def mule_rings(fact: DataFrame) -> DataFrame:
    """Assign each account in the suspect transfer graph to a ring (connected component).

    The ring ID is its smallest account ID in byte order. The ring amount counts each transfer once.
    """
    edges = materialize(
        _get_transfer_edges(fact)
        .filter(is_suspect())
        .select("source", "target", "amount"),
        "links",
    ).rows
    sent_totals = edges.groupBy(col("source").alias("node")).agg(
        F.sum("amount").alias("amount")
    )
    members = materialize(
        graph.connected_components(edges).join(sent_totals, "node", "left"),
        "ring-members",
    ).rows
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_size"),
        sum_money().alias("ring_amount"),
    )
    return salted_join(members, rings, ["component"], spread_by=["node"]).select(
        col("node").alias("account"), "ring_id", "ring_size", "ring_amount"
    )


def trace_stolen_funds(fact: DataFrame) -> DataFrame:
    """Return every account reachable from a fraudulent transfer, with the earliest arrival hour.

    Funds propagate through any transfer in the same hour or later. `cashed_out` is the account's
    total withdrawals from its earliest arrival hour onward.
    """
    edges = _get_transfer_edges(fact).select(
        "source", "target", "step", col("is_fraud").alias("is_start")
    )
    reachable = graph.earliest_arrivals(edges).toDF(
        "account", "first_step", "received_fraud"
    )
    # Pre-aggregate to limit join skew: each account has at most one row per hour.
    withdrawals = (
        fact.filter(col("type") == "CASH_OUT")
        .groupBy("sender_account", "step")
        .agg(F.sum("amount").alias("amount"))
    )
    join_condition = (col("sender_account") == col("account")) & (
        col("step") >= col("first_step")
    )
    return (
        reachable.join(withdrawals, join_condition, "left")
        .groupBy(*reachable.columns)
        .agg(
            coalesce(F.sum("amount"), lit(0))
            .cast(schemas.MONEY_TOTAL)
            .alias("cashed_out")
        )
    )
