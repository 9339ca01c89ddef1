"""Frequent itemset mining within a bounded block of many small groups or of pilot samples.

An itemset is an "edge" (on the search frontier) if it was not extended, either because it was
infrequent or because the search budget ran out. Spark resumes the search from the relevant edges.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartlode.kernels.bitmaps import WORD_BITS, counts, pack_bits
from cartlode.kernels.blocks import (
    encode,
    to_list_array,
    encode_occurrences,
    enumerate_within_groups,
    concat_ranges,
)

# A sample's threshold is this many standard deviations below the expected count.
_MARGIN_SIGMAS = 4
# Below this count, sample estimates are too noisy to be worth computing.
_MIN_SAMPLE_COUNT = 16
# A sample may misclassify whether an itemset is frequent or has the same count as a subset. Allow
# about this many extra candidates per level to guard against that.
_SPARE_CANDIDATES = 50_000


class _Level(NamedTuple):
    """Itemsets of one size and their counts, with one itemset per row of `members`."""

    members: np.ndarray
    freq: np.ndarray
    is_frequent: np.ndarray
    is_cut_off: bool


class _Block:
    """Baskets of one or more groups (`_group`), with one matrix row per (group, item) pair."""

    def __init__(self, table: pa.Table) -> None:
        self.keys, group_ids = encode(table["_group"])
        self.sizes = np.bincount(group_ids)
        # `n_baskets` is the population size for a pilot sample, and null for unsampled groups.
        population_sizes = np.zeros_like(self.sizes)
        population_sizes[group_ids] = table["n_baskets"].fill_null(0).to_numpy()
        self.is_pilot = population_sizes > 0
        self.n_baskets = np.maximum(population_sizes, self.sizes)

        self.names, codes, baskets = encode_occurrences(table["items"])
        packed_keys, self._rows = encode(
            pa.array(codes * len(self.keys) + group_ids[baskets])
        )
        self.item, self.group = np.divmod(packed_keys.to_numpy(), len(self.keys))
        self.freq = np.bincount(self._rows)
        self._columns = enumerate_within_groups(group_ids)[baskets]

    def with_margin(self, expected: np.ndarray) -> np.ndarray:
        """Return a lower confidence bound on an itemset's count, given its `expected` count."""
        stddev = np.sqrt(expected * (1 - self.sizes / self.n_baskets))
        lower_bound = np.maximum(
            np.ceil(expected - _MARGIN_SIGMAS * stddev), _MIN_SAMPLE_COUNT
        )
        return np.where(self.sizes < self.n_baskets, lower_bound, expected)

    def levels(
        self,
        thresholds: np.ndarray,
        max_size: int | None,
        max_candidates: int,
        max_itemsets: float = np.inf,
        free_only: bool = False,
        margins: np.ndarray | float = 0,
    ) -> Iterator[_Level]:
        """Count itemsets level by level, joining frequent ones that differ only in their last item.

        The search stops before a level with more than `max_candidates` candidates, or once it has
        found more than `max_itemsets` frequent itemsets. With `free_only`, an itemset with the same
        count as either parent is treated as infrequent. Itemsets within `margins` of their
        threshold are also treated as infrequent if they would generate nearly all the candidates.
        """
        min_counts = thresholds[self.group]
        confident_counts = (thresholds + margins)[self.group]
        # Include near misses for pilot samples, so any omitted item is far below the threshold.
        candidate_items = np.flatnonzero(
            self.freq >= min_counts / np.where(self.is_pilot[self.group], 4, 1)
        )
        candidate_items = candidate_items[
            np.lexsort((self.freq[candidate_items], self.group[candidate_items]))
        ]
        item_to_row = np.full(len(self.freq), len(candidate_items))
        item_to_row[candidate_items] = np.arange(len(candidate_items))
        bits = None

        # Itemsets with the same prefix ID are contiguous and share a group and all but the last item.
        members = candidate_items[:, None]
        freq = self.freq[candidate_items]
        prefix_ids = self.group[candidate_items]
        min_parent_freq = self.sizes[prefix_ids]
        spare_candidates = _SPARE_CANDIDATES * (self.sizes < self.n_baskets).any()
        while len(members):
            is_frequent = freq >= min_counts[members[:, 0]]
            if (
                free_only
                and _count_join_candidates(prefix_ids[is_frequent]) > spare_candidates
            ):
                is_frequent &= freq < min_parent_freq
            is_confident = is_frequent & (freq >= confident_counts[members[:, 0]])
            if _count_join_candidates(
                prefix_ids[is_frequent]
            ) > _SPARE_CANDIDATES + 10 * _count_join_candidates(
                prefix_ids[is_confident]
            ):
                is_frequent = is_confident
            parents = members[is_frequent]
            prefix_ids = prefix_ids[is_frequent]
            next_indices = np.arange(1, len(parents) + 1)
            n_siblings = (
                np.searchsorted(prefix_ids, prefix_ids, side="right") - next_indices
            )
            max_itemsets -= len(parents)
            is_last = members.shape[1] == max_size
            is_cut_off = not is_last and (
                n_siblings.sum() > max_candidates or max_itemsets < 0
            )
            yield _Level(members, freq, is_frequent, is_cut_off)
            if is_last or is_cut_off or not n_siblings.any():
                return

            if bits is None:
                shape = len(candidate_items) + 1, self.sizes.max()
                bits = pack_bits(item_to_row[self._rows], self._columns, *shape)
            # Each frequent itemset becomes a prefix, extended by the last item of each later sibling.
            prefix_ids = np.repeat(next_indices - 1, n_siblings)
            siblings = concat_ranges(next_indices, n_siblings)
            members = np.column_stack([parents[prefix_ids], parents[siblings, -1]])
            min_parent_freq = np.minimum(
                freq[is_frequent][prefix_ids], freq[is_frequent][siblings]
            )
            offsets = np.arange(0, members.size + 1, members.shape[1])
            freq = np.zeros(len(members), np.int64)
            word_offsets = np.array([0, bits.shape[1]])
            for itemset_indices, chunk_freq in counts(
                bits, word_offsets, item_to_row[members.ravel()], offsets
            ):
                freq[itemset_indices] = chunk_freq[:, 0]

    def table(self, level: _Level) -> pa.Table:
        """Convert a level to a table of itemsets.

        Unsampled groups have exact counts, so their infrequent itemsets are dropped.
        """
        keep_mask = level.is_frequent | self.is_pilot[self.group[level.members[:, 0]]]
        members = level.members[keep_mask]
        group_ids = self.group[members[:, 0]]
        names = self.names.take(self.item[members.ravel()])
        return pa.table(
            {
                "_group": self.keys.take(group_ids),
                "n_baskets": self.n_baskets[group_ids],
                "items": to_list_array(names, np.full(*members.shape)),
                "freq": level.freq[keep_mask],
                "is_edge": ~level.is_frequent[keep_mask] | level.is_cut_off,
            }
        )


def _count_join_candidates(prefix_ids: np.ndarray) -> int:
    """Count the candidates generated by joining itemsets that share a prefix."""
    sizes = np.bincount(prefix_ids)
    return (sizes * (sizes - 1)).sum() // 2


def explore(
    table: pa.Table,
    min_count: Callable[[int], int],
    max_size: int | None,
    max_candidates: int,
    free_only: bool = False,
) -> Iterator[pa.Table]:
    """Mine each group's itemsets that reach `min_count(n_baskets)`, or may do so for a sample."""
    group_ids = encode(table["_group"])[1]
    # Groups of similar size share a matrix, to avoid padding small groups to the largest size.
    size_buckets = np.ceil(np.log2(-(-np.bincount(group_ids) // WORD_BITS)))[group_ids]
    for bucket in np.unique(size_buckets):
        block = _Block(table.filter(size_buckets == bucket))
        sizes, size_indices = np.unique(block.n_baskets, return_inverse=True)
        min_counts = np.array([min_count(int(size)) for size in sizes])[size_indices]
        expected = min_counts * (block.sizes / block.n_baskets)
        thresholds = block.with_margin(expected)
        options = {"free_only": free_only, "margins": 2 * (expected - thresholds)}
        yield from map(
            block.table, block.levels(thresholds, max_size, max_candidates, **options)
        )


def explore_top(
    table: pa.Table, k: int, min_size: int, max_candidates: int
) -> Iterator[pa.Table]:
    """Mine one pilot sample for candidate top-`k` itemsets with at least `min_size` items."""
    block = _Block(table)

    def reaches_k_or_cutoff(threshold: np.ndarray) -> bool:
        n_frequent = 0
        for level in block.levels(threshold, None, max_candidates):
            n_frequent += level.is_frequent.sum() * (level.members.shape[1] >= min_size)
            if n_frequent >= k or level.is_cut_off:
                return True
        return False

    # Search downward from the highest count, since very low thresholds are expensive to evaluate.
    threshold = np.array([block.freq.max(initial=1)])
    while threshold > 1 and not reaches_k_or_cutoff(threshold):
        threshold = np.floor(threshold * 0.75)
    while reaches_k_or_cutoff(next_threshold := np.ceil(threshold * 1.1)):
        threshold = next_threshold
    threshold = block.with_margin(threshold)
    max_itemsets = 4 * k + np.count_nonzero(block.freq >= threshold)
    yield from map(
        block.table, block.levels(threshold, None, max_candidates, max_itemsets)
    )
