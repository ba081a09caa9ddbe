"""Iterative algorithms on the account graph, run to convergence regardless of path length.

Every iteration is materialized to scratch space, so losing an executor recomputes only part of one.
"""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    stack,
    xxhash64,
)

from ledgerhound.operators import graph_blocks
from ledgerhound.operators.joins import size_aware_join, salted_join
from ledgerhound.operators.ranking import sort_without_recompute
from ledgerhound.sources.scratch import (
    Materialized,
    Store,
    materialize,
    read_union,
    workspace,
)

# Edges read per iteration of `earliest_arrivals`, sized to keep a large cluster busy.
SLICE_EDGES = 500_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected `source`-`target` graph with its `component`'s representative.

    Each iteration assigns nodes a pseudorandom priority by hashing, and every edge block contracts
    its local components to a leader, the node with the lowest hash. Leaders that share a node form
    the next, smaller graph, so the number of iterations is logarithmic in the number of nodes.
    A high-degree node has at most one row per block. This is the vertex pruning of Lulli et al., "Fast
    Connected Components Computation in Large Graphs by Vertex Pruning" (2017), applied per block.
    """
    levels = []
    for iteration in count():
        leaders = materialize(
            _elect_leaders(edges, iteration),
            "components",
            rivals=count_if(col("leader") != col("chief")),
        )
        levels.append(
            leaders.rows.select("node", col("chief").alias("component")).distinct()
        )
        if not leaders.figures["rivals"]:
            break
        conflicts_df = leaders.rows.filter(col("leader") != col("chief"))
        edges = conflicts_df.select(
            col("leader").alias("source"), col("chief").alias("target")
        ).distinct()

    labels_df = levels.pop()
    for level_df in reversed(levels):
        merged_df = salted_join(
            level_df,
            labels_df.toDF("component", "merged_into"),
            ["component"],
            spread_by=["node"],
        )
        labels_df = merged_df.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels_df


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `leader` per block, with its lowest-hash leader across blocks as `chief`."""
    symmetric_df = edges.select(
        stack(lit(2), "source", "target", "target", "source").alias("source", "target")
    )
    adjacency_df = symmetric_df.hint("rebalance", "source").sortWithinPartitions(
        "source", "target"
    )
    hashed_df = adjacency_df.withColumns(
        {
            f"{endpoint}_lot": xxhash64(lit(seed), endpoint)
            for endpoint in ("source", "target")
        }
    )
    leaders_df = hashed_df.mapInArrow(
        graph_blocks.elect_leaders, "node string, leader string"
    )
    leader_window = Window.partitionBy("node").orderBy(
        xxhash64(lit(seed), "leader"), "leader"
    )
    return leaders_df.withColumn("chief", first("leader").over(leader_window))


def earliest_arrivals(edges: DataFrame, slice_edges: int = SLICE_EDGES) -> DataFrame:
    """Compute the earliest `step` at which each `node` is reachable along a time-respecting path.

    `edges` has `source`, `target`, `step` and `is_start`. Paths begin with a start edge and their steps
    never decrease. In the result, `is_start` marks nodes that are the direct target of a start edge.

    The edges are materialized once in time-ordered blocks and processed in slices of about `slice_edges`.
    Arrivals in a completed slice are final, so it is never rescanned. Each iteration traverses full
    paths within every block of its slice and writes only the nodes whose arrival time improved.
    """
    with workspace(edges.sparkSession) as store:
        partitioned_df = sort_without_recompute(
            edges, "step", "source", "target"
        ).withColumn("block", spark_partition_id())
        stored_df = store(partitioned_df, "edges").rows
        arrivals, remaining_df = [], stored_df
        for last_step in _compute_slice_ends(stored_df, slice_edges):
            arrivals += _sweep(
                remaining_df.filter(col("step") <= last_step), arrivals, store
            )
            remaining_df = stored_df.filter(col("step") > last_step)
        candidates_df = stored_df.filter("is_start").select(
            col("target").alias("node"), "step", "is_start"
        )
        if arrivals:
            candidates_df = candidates_df.unionByName(
                read_union(arrivals), allowMissingColumns=True
            )
        earliest_df = candidates_df.groupBy("node").agg(
            F.min("step").alias("step"), (count_if("is_start") > 0).alias("is_start")
        )
        return materialize(earliest_df, "arrivals").rows


def _compute_slice_ends(stored_df: DataFrame, slice_edges: int) -> list[int]:
    """Return the last step of each slice. Edges with the same step always share a slice."""
    block_stats = stored_df.groupBy("block").agg(F.count("*"), F.max("step")).collect()
    slice_ends, edge_offset = {}, 0
    for _, edge_count, last_step in sorted(block_stats):
        slice_ends[edge_offset // slice_edges] = last_step
        edge_offset += edge_count
    return sorted(set(slice_ends.values()))


def _sweep(
    edges: DataFrame, earlier: list[Materialized], store: Store
) -> list[Materialized]:
    """Return the arrivals that one slice adds to the `earlier` ones, with one result per iteration."""
    if earlier:
        reached_df = read_union(earlier).groupBy("node").agg(F.min("step"))
        for endpoint, other_endpoint in (("target", "source"), ("source", "target")):
            edges = salted_join(
                edges,
                reached_df.toDF(endpoint, f"{endpoint}_since"),
                [endpoint],
                spread_by=[other_endpoint, "step"],
            )
        edges_to_unreached_df = edges.filter(isnull("target_since"))
        is_start = col("is_start") | isnotnull("source_since")
        edges = store(
            edges_to_unreached_df.select(
                "block", "source", "target", "step", is_start.alias("is_start")
            ),
            "slice",
        ).rows
    arrivals = []
    marked_df = edges.withColumn("taken", col("is_start"))
    while True:
        blocks_df = marked_df.select(
            "block", "source", "target", "step", "taken"
        ).repartition("block")
        block_arrivals_df = blocks_df.sortWithinPartitions("block").mapInArrow(
            graph_blocks.follow_in_time, "node string, step int"
        )
        candidates_df = block_arrivals_df.groupBy("node").agg(
            F.min("step").alias("step")
        )
        if arrivals:
            already_reached = expr("node = known AND since <= step")
            candidates_df = candidates_df.join(
                read_union(arrivals).toDF("known", "since"),
                already_reached,
                "left_anti",
            )
        improved = store(candidates_df, "improved", earliest=F.min("step"))
        if not improved.count:
            return arrivals
        arrivals.append(improved)
        remaining_df = edges.filter(
            ~col("is_start") & (col("step") >= improved.figures["earliest"])
        )
        frontier = replace(improved, rows=improved.rows.toDF("source", "since"))
        joined_df = size_aware_join(
            remaining_df, frontier, ["source"], spread_by=["target", "step"]
        )
        marked_df = joined_df.withColumn(
            "taken", coalesce(col("since") <= col("step"), lit(False))
        )
