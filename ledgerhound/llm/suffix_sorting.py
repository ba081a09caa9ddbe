"""Deep-shallow suffix sorting of one block of buckets.

Multikey quicksort (Bentley and Sedgewick, 1997) orders the suffixes by their first bytes. Groups that
are still tied share long prefixes, on which quicksort is slow, so they are sorted with blind tries
(Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm", 2004). Each
step is vectorized with NumPy across all groups in the block.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerhound.llm import texts

SHALLOW_DEPTH = 16
COMPARISONS_PER_BATCH = 4096
LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    content: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Compute the inverse suffix array: for each start, the number of suffixes that sort strictly before it.

    Suffixes are ordered by bucket number and then by their first `depth` bytes, which must all lie
    within `content`. Suffixes that tie on both get the same rank.
    """
    bucket_sizes = np.bincount(buckets)
    ranks = (np.cumsum(bucket_sizes) - bucket_sizes)[buckets]
    _multikey_quicksort(content, starts, ranks, min(shallow_depth, depth))
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and shallow_depth < depth:
        tail_windows = sliding_window_view(content, depth - shallow_depth)
        ranks[tied] += BlindTries(
            tail_windows, starts[tied] + shallow_depth, ranks[tied]
        ).ranks()
    return ranks


def _multikey_quicksort(
    content: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Refine `ranks` in place until suffixes with the same rank share their first `depth` bytes.

    Each group is partitioned three ways, using a random member's next eight bytes as the pivot. The
    lower and upper partitions are split again at the same depth; the equal partition advances eight bytes.
    """
    windows = texts.uint64_windows(content)
    active = np.random.default_rng(0).permutation(len(starts))
    matched_bytes = np.zeros(len(starts), np.int64)
    pivots = np.zeros(len(starts), np.uint64)
    while len(active):
        group = ranks[active]
        excess_bits = (8 * np.maximum(matched_bytes + 8 - depth, 0)).astype(np.uint64)
        keys = windows[starts[active] + matched_bytes].byteswap() >> excess_bits
        pivots[group] = keys
        pivot = pivots[group]
        partition = (keys >= pivot).astype(np.int64) + (keys > pivot)
        sizes = np.bincount(3 * group + partition, minlength=3 * len(starts))
        ranks[active] = (
            group
            + (partition > 0) * sizes[3 * group]
            + (partition > 1) * sizes[3 * group + 1]
        )
        matched_bytes += 8 * (partition == 1)
        is_unresolved = (sizes[3 * group + partition] > 1) & (matched_bytes < depth)
        active = active[is_unresolved]
        matched_bytes = matched_bytes[is_unresolved]


class BlindTries:
    """One binary trie per group of strings, where each node stores only the bit position it branches on.

    Insertion follows a string's bits without checking skipped positions, compares it with the leaf
    it reaches, and adds a node at the first differing bit. With `n` strings, leaf `i` is string `i`,
    and node `n + i` is the internal node created by inserting string `i`. `slots[2 * i + bit]`
    holds that node's children, and the slots from `2 * n` onward hold the roots.
    """

    def __init__(self, windows: np.ndarray, starts: np.ndarray, groups: np.ndarray):
        self.windows = windows
        self.starts = starts
        self.n = len(starts)
        self.end = 8 * windows.shape[1]
        _, initial_leaves, trie_ids = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self.root_slot = 2 * self.n + trie_ids
        self.slots = np.concatenate([np.zeros(2 * self.n, np.int64), initial_leaves])
        self.branch_bit = np.full(2 * self.n, self.end)
        self.leaf = np.full(self.n, -1)
        self.leaf[initial_leaves] = initial_leaves
        pending = np.random.default_rng(0).permutation(self.n)
        while len(pending := pending[self.leaf[pending] < 0]):
            self._insert(pending)

    def _bits(self, strings: np.ndarray, bit_pos: np.ndarray) -> np.ndarray:
        return (
            self.windows[self.starts[strings], bit_pos >> 3] >> (7 - (bit_pos & 7)) & 1
        )

    def _descend(self, strings: np.ndarray, until_bit: np.ndarray) -> np.ndarray:
        """Return the first slot on each string's path holding a leaf or a node that branches at or after `until_bit`."""
        slot = self.root_slot[strings]
        active = np.arange(len(strings))
        while len(
            active := active[
                self.branch_bit[self.slots[slot[active]]] < until_bit[active]
            ]
        ):
            nodes = self.slots[slot[active]]
            slot[active] = 2 * (nodes - self.n) + self._bits(
                strings[active], self.branch_bit[nodes]
            )
        return slot

    def _first_difference(self, strings: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the position of the first differing bit for each pair, or `end` if they are equal."""
        bit_pos = np.empty(len(strings), np.int64)
        for batch_start in range(0, len(strings), COMPARISONS_PER_BATCH):
            batch = slice(batch_start, batch_start + COMPARISONS_PER_BATCH)
            diffs = (
                self.windows[self.starts[strings[batch]]]
                ^ self.windows[self.starts[others[batch]]]
            )
            byte_pos = (diffs != 0).argmax(axis=1)
            first_diff = diffs[np.arange(len(byte_pos)), byte_pos]
            bit_pos[batch] = np.where(
                first_diff, 8 * byte_pos + LEADING_ZEROS[first_diff], self.end
            )
        return bit_pos

    def _insert(self, strings: np.ndarray) -> None:
        """Run one insertion round: assign duplicates to existing leaves and insert at most one new string per slot."""
        leaves = self.slots[self._descend(strings, np.full(len(strings), self.end))]
        bit_pos = self._first_difference(strings, leaves)
        is_new = bit_pos < self.end
        self.leaf[strings[~is_new]] = leaves[~is_new]
        slot, first_per_slot = np.unique(
            self._descend(strings[is_new], bit_pos[is_new]), return_index=True
        )
        strings = strings[is_new][first_per_slot]
        bit_pos = bit_pos[is_new][first_per_slot]
        side = self._bits(strings, bit_pos)
        self.slots[2 * strings + side], self.slots[2 * strings + 1 - side] = (
            strings,
            self.slots[slot],
        )
        self.slots[slot], self.branch_bit[self.n + strings], self.leaf[strings] = (
            self.n + strings,
            bit_pos,
            strings,
        )

    def ranks(self) -> np.ndarray:
        """Return each string's rank within its group: the number of strings in leaves to the left of its own."""
        levels, nodes = [], self.slots[2 * self.n :]
        while len(nodes := nodes[nodes >= self.n]):
            left = self.slots[2 * (nodes - self.n)]
            right = self.slots[2 * (nodes - self.n) + 1]
            levels.append((nodes, left, right))
            nodes = np.concatenate([left, right])
        subtree_sizes = np.bincount(self.leaf, minlength=2 * self.n)
        node_ranks = np.zeros(2 * self.n, np.int64)
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        for nodes, left, right in levels:
            node_ranks[left], node_ranks[right] = (
                node_ranks[nodes],
                node_ranks[nodes] + subtree_sizes[left],
            )
        return node_ranks[self.leaf]
