"""Partition-local graph algorithms that reduce the number of distributed iterations in `graph`."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BLOCK_BYTES = 64 * 1024 * 1024

# Serialize this module with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition as tables of bounded size, regardless of the partition's size."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _index_nodes(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a block into its distinct nodes and each edge's source and target indices."""
    endpoints = pa.concat_arrays(
        block["source"].chunks + block["target"].chunks
    ).dictionary_encode()
    return endpoints.dictionary, *np.split(endpoints.indices.to_numpy(), 2)


def elect_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each node with its leader: the lowest-hash node of its connected component within the block."""
    for block in _iter_blocks(batches):
        nodes, source, target = _index_nodes(block)
        hashes = np.empty(len(nodes), np.int64)
        hashes[source], hashes[target] = (
            block["source_lot"].to_numpy(),
            block["target_lot"].to_numpy(),
        )
        hash_order = np.argsort(hashes, kind="stable")
        rank = np.argsort(hash_order)
        left = rank[source]
        right = rank[target]
        parent = np.arange(len(nodes))
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            left, right = parent[left], parent[right]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(hash_order[parent[rank]])}
        )


def follow_in_time(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the earliest arrival step of each node reachable from the block's `taken` edges."""
    unreachable = np.iinfo(np.int64).max
    for block in _iter_blocks(batches):
        is_traversable = block["taken"].to_numpy()
        if not is_traversable.any():
            continue
        nodes, source, target = _index_nodes(block)
        step = block["step"].to_numpy()
        arrival = np.full(len(nodes), unreachable)
        while is_traversable.any():
            np.minimum.at(arrival, target[is_traversable], step[is_traversable])
            source = source[~is_traversable]
            target = target[~is_traversable]
            step = step[~is_traversable]
            is_traversable = arrival[source] <= step
        reached = np.flatnonzero(arrival < unreachable)
        yield pa.record_batch(
            {"node": nodes.take(reached), "step": arrival[reached].astype(np.int32)}
        )
