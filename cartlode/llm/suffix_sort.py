"""Deep-shallow suffix sorting of one block, vectorised across all of its buckets.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort sorts the suffixes to a shallow depth. Each group that still shares a
prefix is then sorted with a blind trie, which reads that prefix only once per suffix. Groups too
large for a trie are partitioned further until they fit.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartlode.kernels.blocks import lengths_to_offsets, concat_ranges, find_run_starts
from cartlode.llm.words import read_at_each_offset

KEY_BYTES = 8

_SHALLOW_DEPTH = 24
# A root-to-leaf path must fit in 32 bits.
_MAX_TRIE_LEAVES = 32
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `positions` by bucket, then by their first `depth` bytes.

    Returns the sort indices and a mask of the sorted suffixes that differ from their predecessor.
    Every suffix must be at least `depth` bytes long, and `depth` must be at least `KEY_BYTES`.
    """
    order = _stable_argsort(buckets)
    is_group_start = np.zeros(len(order), bool)
    starts = find_run_starts(buckets[order])
    sizes = np.diff(starts, append=len(order))
    depths = np.zeros_like(starts)
    keys = read_at_each_offset(data, ">u8")
    deep_groups = [np.empty((2, 0), np.int64)]
    while len(starts):
        is_group_start[starts[sizes > 0]] = True
        is_unsorted = (sizes > 1) & (depths < depth)
        is_deep = is_unsorted & (depths >= _SHALLOW_DEPTH) & (sizes <= _MAX_TRIE_LEAVES)
        deep_groups.append(np.stack([starts[is_deep], sizes[is_deep]]))
        shallow_idx = np.flatnonzero(is_unsorted & ~is_deep)
        starts = starts[shallow_idx]
        sizes = sizes[shallow_idx]
        depths = depths[shallow_idx]

        order_idx = concat_ranges(starts, sizes)
        suffixes = order[order_idx]
        key_offsets = np.repeat(np.minimum(depths, depth - KEY_BYTES), sizes)
        permutation, partition_sizes = _partition(
            keys[positions[suffixes] + key_offsets].astype(np.uint64), sizes
        )
        order[order_idx] = suffixes[permutation]
        n_less, n_equal, n_greater = partition_sizes
        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, n_greater])
        depths = np.concatenate([depths, depths + KEY_BYTES, depths])

    starts, sizes = np.concatenate(deep_groups, axis=1)
    if len(starts):
        order_idx = concat_ranges(starts, sizes)
        suffixes = order[order_idx]
        ranks = _BlindTries(data, positions[suffixes], sizes, depth).ranks()
        permutation = np.argsort(ranks, kind="stable")
        order[order_idx] = suffixes[permutation]
        is_group_start[order_idx[find_run_starts(ranks[permutation])]] = True
    return order, is_group_start


def _partition(keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three-way partition each group around its middle key. Return the permutation and sizes."""
    pivots = np.repeat(keys[lengths_to_offsets(sizes)[:-1] + sizes // 2], sizes)
    partition_ids = (
        np.repeat(3 * np.arange(len(sizes)), sizes) + (keys >= pivots) + (keys > pivots)
    )
    return (
        _stable_argsort(partition_ids),
        np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3).T,
    )


def _stable_argsort(labels: np.ndarray) -> np.ndarray:
    return np.sort(labels << 32 | np.arange(len(labels))) & 0xFFFFFFFF


class _BlindTries:
    """One binary Patricia trie per group of suffixes. A node stores only the bit index it tests.

    Inserting suffix i creates node i. `_links` holds the two children of every node, followed by
    the root of every trie. A leaf is encoded as the bitwise complement of its suffix index.
    """

    def __init__(
        self, data: np.ndarray, positions: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data, self._positions = data, positions
        self._prefixes = sliding_window_view(data, depth)
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._tested = np.zeros(len(positions), np.int64)
        self._links = np.concatenate(
            [np.zeros(2 * len(positions), np.int64), ~group_starts]
        )
        self._roots = 2 * len(positions) + np.arange(len(sizes))
        self._leaf_of = np.arange(len(positions))
        active_tries = np.arange(len(sizes))
        for i in range(1, sizes.max()):
            active_tries = active_tries[sizes[active_tries] > i]
            self._insert(group_starts[active_tries] + i, self._roots[active_tries])

    def ranks(self) -> np.ndarray:
        """Return a sort key for each suffix that packs its trie index and root-to-leaf path."""
        ranks = np.zeros(len(self._positions), np.int64)
        nodes = self._links[self._roots]
        paths = np.arange(len(self._roots)) << 32
        branch_bit = 1 << 31
        while len(nodes):
            is_leaf = nodes < 0
            ranks[~nodes[is_leaf]] = paths[is_leaf]
            nodes, paths = nodes[~is_leaf], paths[~is_leaf]
            nodes = self._links[np.concatenate([2 * nodes, 2 * nodes + 1])]
            paths = np.concatenate([paths, paths | branch_bit])
            branch_bit = branch_bit >> 1
        return ranks[self._leaf_of]

    def _insert(self, suffixes: np.ndarray, roots: np.ndarray) -> None:
        """Insert each suffix: descend to a leaf, compare, and branch at the first differing bit."""
        bit_limits = np.full(len(suffixes), 8 * self._prefixes.shape[1])
        leaves = ~self._links[self._descend(suffixes, roots, bit_limits)]
        prefix_xor = self._prefixes[self._positions[suffixes]]
        prefix_xor ^= self._prefixes[self._positions[leaves]]
        mismatch_idx = (prefix_xor != 0).argmax(axis=1)
        diff_bits = prefix_xor[np.arange(len(mismatch_idx)), mismatch_idx]
        is_new = diff_bits > 0
        self._leaf_of[suffixes[~is_new]] = leaves[~is_new]

        suffixes = suffixes[is_new]
        bit_idx = 8 * mismatch_idx[is_new] + _LEADING_ZEROS[diff_bits[is_new]]
        parent_links = self._descend(suffixes, roots[is_new], bit_idx)
        side = self._bit(suffixes, bit_idx)
        self._tested[suffixes] = bit_idx
        self._links[2 * suffixes + side] = ~suffixes
        self._links[2 * suffixes + 1 - side] = self._links[parent_links]
        self._links[parent_links] = suffixes

    def _descend(
        self, suffixes: np.ndarray, roots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Return the link where each suffix reaches a leaf or a node testing a bit >= its limit."""
        link_idx = roots.copy()
        active_idx = np.arange(len(roots))
        while len(active_idx):
            nodes = self._links[link_idx[active_idx]]
            can_descend = (nodes >= 0) & (self._tested[nodes] < bit_limits[active_idx])
            active_idx = active_idx[can_descend]
            nodes = nodes[can_descend]
            link_idx[active_idx] = 2 * nodes + self._bit(
                suffixes[active_idx], self._tested[nodes]
            )
        return link_idx

    def _bit(self, suffixes: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return (
            self._data[self._positions[suffixes] + (bit_idx >> 3)]
            >> (7 - (bit_idx & 7))
            & 1
        )
