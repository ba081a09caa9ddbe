"""Test distributed graph algorithms against pure Python reference implementations."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from ledgerhound.operators import graph, graph_blocks
from ledgerhound.session import temporary_settings
from tests.comparing import assert_same_rows

rng = random.Random(3)
GRAPH_TOPOLOGIES = {
    "sorted chain": [(i, i + 1) for i in range(600)],
    "hub": [(0, i) for i in range(400)] + [(i, i + 1000) for i in range(0, 400, 7)],
    "sparse": [(rng.randrange(900), rng.randrange(900)) for _ in range(600)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, 4), (4, 5)],
}


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    """Limit each task to a few edges to simulate a cluster where the graph is much larger than a block."""
    monkeypatch.setattr(graph_blocks, "BLOCK_BYTES", 1)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        yield


@pytest.fixture
def passes(monkeypatch):
    labels = []
    original_materialize = graph.materialize

    def materialize_spy(df, label, **metrics):
        labels.append(label)
        assert len(labels) <= 50, "the search doesn't converge"
        return original_materialize(df, label, **metrics)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return labels


def make_edges_df(spark, edges):
    columns = ["source", "target", "step", "is_start"]
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, edge)) for edge in edges])
    )


def reference_connected_components(edges):
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def reference_earliest_arrivals(edges):
    arrivals, changed = {}, True
    while changed:
        changed = False
        for source, target, step, is_start in edges:
            if (
                is_start or arrivals.get(source, step + 1) <= step
            ) and step < arrivals.get(target, step + 1):
                arrivals[target], changed = step, True
    start_nodes = {target for _, target, _, is_start in edges if is_start}
    return [(node, step, node in start_nodes) for node, step in arrivals.items()]


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_connected_components_converge_within_pass_limit(
    spark, tiny_blocks, passes, shape
):
    edges = [
        (f"n{source:04}", f"n{target:04}") for source, target in GRAPH_TOPOLOGIES[shape]
    ]
    nodes_by_component = defaultdict(list)
    for node, component in graph.connected_components(
        make_edges_df(spark, edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert len(passes) <= 12


def make_random_transfers():
    transfer_rng = random.Random(5)
    return [
        (
            f"n{transfer_rng.randrange(150)}",
            f"n{transfer_rng.randrange(150)}",
            transfer_rng.randrange(-2, 12),
            transfer_rng.random() < 0.02,
        )
        for _ in range(500)
    ]


def test_earliest_arrivals_match_reference_across_blocks(spark, tiny_blocks):
    edges = make_random_transfers()
    assert_same_rows(
        graph.earliest_arrivals(make_edges_df(spark, edges)),
        reference_earliest_arrivals(edges),
    )


@pytest.fixture
def edges_per_pass(monkeypatch):
    """Record the number of edges scanned in each pass of `earliest_arrivals`."""
    edge_counts, original_sweep = [], graph._sweep

    def sweep_spy(edges, prior_arrivals, store):
        improvements = original_sweep(edges, prior_arrivals, store)
        edge_counts.extend([edges.count()] * (len(improvements) + 1))
        return improvements

    monkeypatch.setattr(graph, "_sweep", sweep_spy)
    return edge_counts


def test_each_pass_scans_only_its_time_slice(spark, as_if_large, edges_per_pass):
    edges = make_random_transfers()
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        arrivals_df = graph.earliest_arrivals(
            make_edges_df(spark, edges), slice_edges=150
        )
    assert_same_rows(arrivals_df, reference_earliest_arrivals(edges))
    assert max(edges_per_pass) < len(edges) / 2


def test_earlier_arrival_via_longer_path_reaches_more_nodes(spark, as_if_large):
    edges = [
        ("victim", "mule", 9, True),
        ("victim", "a", 1, True),
        ("a", "b", 1, False),
        ("b", "mule", 2, False),
        ("mule", "onward", 3, False),
        ("mule", "too early", 1, False),
    ]
    expected = [
        ("a", 1, True),
        ("b", 1, False),
        ("mule", 2, True),
        ("onward", 3, False),
    ]
    assert_same_rows(graph.earliest_arrivals(make_edges_df(spark, edges)), expected)


def test_long_chain_is_fully_traversed_within_pass_limit(
    spark, as_if_large, edges_per_pass
):
    edges = [(f"n{i}", f"n{i + 1}", i // 3, i == 0) for i in range(2000)]
    assert graph.earliest_arrivals(make_edges_df(spark, edges[::-1])).count() == 2000
    assert len(edges_per_pass) <= 10
