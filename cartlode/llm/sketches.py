"""Similarity sketches, LSH banding and exact Jaccard comparison for a block of shingle sets."""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from cartlode.kernels.blocks import find_run_starts
from cartlode.llm.words import Lists, mix_bits

_EMPTY_BIN = np.iinfo(np.uint64).max
_MATRIX_CELLS = 1 << 22


class Banding(NamedTuple):
    """LSH banding: two sets are candidates if their sketches match in all bins of any one band."""

    n_bands: int
    width: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose bands with a false negative rate of at most `miss_rate` at the threshold.

        The width is set so that a pair exactly at the threshold matches about a third of the bands.
        """
        width = min(16, max(1, round(math.log(1 / 3) / math.log(min(threshold, 0.99)))))
        band_match_prob = min(threshold, 0.99) ** width
        return cls(math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob)), width)

    def keys(self, sets: Lists) -> np.ndarray:
        """Return the band hashes, with one row per set and one column per band."""
        bins = compute_similarity_sketches(sets, self.n_bands * self.width)
        bins = mix_bits(bins ^ mix_bits(np.arange(bins.shape[1])))
        return bins.reshape(-1, self.n_bands, self.width).sum(axis=2).view(np.int64)


def compute_similarity_sketches(sets: Lists, n_bins: int) -> np.ndarray:
    """Return `n_bins` bins per set. Two sets' bins match with probability equal to their Jaccard index.

    Based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). In pass i, each
    element is hashed to a bin with a value from i to i + 1, and each bin keeps its minimum. From
    pass `n_bins` on, all elements go to bin i - `n_bins`, so every bin of a non-empty set is
    filled. A sketch is complete once all its bins are filled, after an expected
    O(size + n_bins log n_bins) steps, and obeys the same Chernoff bounds as independent MinHashes.
    """
    sketches = np.full((len(sets.counts), n_bins), _EMPTY_BIN, np.uint64)
    elements = sets.values
    set_ids = sets.owners()
    next_pass = 0
    while len(elements):
        # Later passes never change a filled bin, so passes can be batched when few elements remain.
        n_passes = max(
            1, min(next_pass, (1 << 16) // len(elements), 2 * n_bins - next_pass)
        )
        passes = np.arange(next_pass, next_pass + n_passes, dtype=np.uint64)[:, None]
        hashes = mix_bits(elements ^ mix_bits(passes))
        bins = np.where(passes < n_bins, (hashes >> 40) * n_bins >> 24, passes % n_bins)
        values = passes << 40 | hashes & (1 << 40) - 1
        flat_idx = set_ids * n_bins + bins.view(np.int64)
        np.minimum.at(sketches.ravel(), flat_idx.ravel(), values.ravel())
        is_active = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        next_pass = next_pass + n_passes
    return sketches


def find_similar_pairs(sets: Lists, threshold: Fraction) -> np.ndarray:
    """Return index pairs with an exact Jaccard index >= `threshold`. Sets must be non-empty."""
    order = np.argsort(sets.values, kind="stable")
    values = sets.values[order]
    set_ids = sets.owners()[order]
    is_duplicate = np.append(False, values[1:] == values[:-1])
    # Skip elements that occur in only one set, since they contribute to no intersection.
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    columns = (~is_duplicate[is_shared]).cumsum() - 1
    set_ids = set_ids[is_shared]

    n_sets = len(sets.counts)
    chunk_width = max(1, _MATRIX_CELLS // n_sets)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    starts = find_run_starts(columns // chunk_width)
    for start, stop in zip(starts, [*starts[1:], len(columns)]):
        membership = np.zeros((n_sets, columns[stop - 1] % chunk_width + 1), np.float32)
        membership[set_ids[start:stop], columns[start:stop] % chunk_width] = 1
        intersections += (membership @ membership.T).astype(np.int32)
    intersections *= threshold.numerator + threshold.denominator
    scaled_sizes = threshold.numerator * sets.counts
    return np.stack(
        np.nonzero(np.triu(intersections >= scaled_sizes + scaled_sizes[:, None], 1))
    )
