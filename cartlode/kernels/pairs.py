"""Partitioning of baskets into tiles, and co-occurrence counting for the items each tile owns.

A basket is an ascending list of `codes`. A code's top bits hold the item's frequency band (log2 of
its count), so the least frequent items come first. An item's partners are the items after it.
The next bits encode how many tiles the item is salted across and whether it defers long baskets.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlode.kernels.blocks import (
    Batches,
    flatten,
    group_indices_by_label,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_slices,
)

BAND_SHIFT, N_BANDS = 57, 64
SALT_SHIFT, MAX_SALT_BITS = 52, 31
DEFERS = 1 << 51

# Process this many partners at a time to bound memory use on very long baskets.
_CHUNK_PARTNERS = 1 << 17
# Large prime multiplier that spreads consecutive codes across tiles.
_STRIDE = 2_654_435_761


class Tiling(NamedTuple):
    """Partitioning scheme that assigns each basket item to a tile and selects its partners.

    Attributes:
        n_tiles: the number of tiles.
        common_band: items in this band or higher are partitioned by basket hash alone, so all
            high-frequency items of a basket go to the same tile.
        reach: the maximum number of bands a partner may be above the item.
    """

    n_tiles: int
    common_band: int
    reach: int

    def tiles_of(self, codes: np.ndarray, basket_hashes: np.ndarray) -> np.ndarray:
        salted_keys = codes * _STRIDE + basket_hashes % _get_salt_counts(codes)
        is_common = codes >> BAND_SHIFT >= self.common_band
        return np.where(is_common, basket_hashes, salted_keys) % self.n_tiles

    def sees_all(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the items whose baskets all go to a single tile."""
        is_unsplit = (_get_salt_counts(codes) == 1) & (codes & DEFERS == 0)
        return is_unsplit & (codes >> BAND_SHIFT < self.common_band)

    def n_partners(
        self, codes: np.ndarray, baskets: np.ndarray, is_long: np.ndarray
    ) -> np.ndarray:
        """Return how many subsequent items in its basket each item is paired with."""
        band_keys = baskets * (2 * N_BANDS) + (codes >> BAND_SHIFT)
        ends = np.searchsorted(band_keys, band_keys + self.reach, "right")
        is_deferred = is_long[baskets] & (codes & DEFERS != 0)
        return np.where(is_deferred, 0, ends - np.arange(1, len(codes) + 1))


def _get_salt_counts(codes: np.ndarray) -> np.ndarray:
    return 1 << (codes >> SALT_SHIFT & MAX_SALT_BITS)


def deal(batches: Batches, tiling: Tiling) -> Iterator[pa.RecordBatch]:
    """Yield one slice per basket and `tile`, spanning the tile's own items and their partners."""
    for block in iter_slices(batches, "codes"):
        codes, baskets = flatten(block["codes"])
        hashes = block["basket_hash"].to_numpy()[baskets]
        positions = np.arange(len(codes))
        tiles = tiling.tiles_of(codes.to_numpy(), hashes)
        is_long = block["is_long"].to_numpy()
        n_partners = tiling.n_partners(codes.to_numpy(), baskets, is_long)
        item_spans = {
            "basket": baskets,
            "tile": tiles,
            "first": positions,
            "last": positions + n_partners,
        }
        tile_spans = (
            pa.table(item_spans)
            .filter(n_partners > 0)
            .group_by(["basket", "tile"], use_threads=False)
            .aggregate([("first", "min"), ("last", "max")])
        )
        starts = tile_spans["first_min"].to_numpy()
        lengths = tile_spans["last_max"].to_numpy() + 1 - starts
        for _, chunk in group_indices_by_label(np.cumsum(lengths) // _CHUNK_PARTNERS):
            chunk_starts = starts[chunk]
            chunk_lengths = lengths[chunk]
            code_slices = to_list_array(
                codes.take(concat_ranges(chunk_starts, chunk_lengths)), chunk_lengths
            )
            basket_columns = {
                "basket_hash": hashes[chunk_starts],
                "is_long": is_long[baskets[chunk_starts]],
                "codes": code_slices,
            }
            yield pa.record_batch({"tile": tiles[chunk_starts]} | basket_columns)


def count_cooccurrences(
    tile: pa.Table, tiling: Tiling, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences of each item the tile owns (`code_a`) with its partners (`code_b`).

    If the tile has all of an item's baskets, counts below `min_count` are filtered out in the task.
    """
    encoded = pc.list_flatten(tile["codes"]).dictionary_encode().combine_chunks()
    distinct_codes = encoded.dictionary.to_numpy()
    local_codes = encoded.indices.to_numpy()
    owned_positions, n_partners = map(
        np.concatenate, zip(*_iter_owned_items(tile, tiling))
    )
    items = local_codes[owned_positions]
    min_counts = np.where(tiling.sees_all(distinct_codes), min_count, 1)

    def get_partners(chunk: np.ndarray) -> np.ndarray:
        return local_codes[concat_ranges(owned_positions[chunk] + 1, n_partners[chunk])]

    # Aggregate each skewed item that exceeds a chunk separately, in subchunks. Others share chunks.
    pairs_per_item = np.bincount(items, n_partners)
    is_skewed = pairs_per_item > _CHUNK_PARTNERS
    shared_chunk_ids = (
        len(pairs_per_item)
        + lengths_to_offsets(pairs_per_item * ~is_skewed)[:-1] // _CHUNK_PARTNERS
    )
    for _, chunk in group_indices_by_label(
        np.where(is_skewed[items], items, shared_chunk_ids[items])
    ):
        if is_skewed[items[chunk[0]]]:
            totals = np.zeros(len(distinct_codes), np.int64)
            for _, subchunk in group_indices_by_label(
                np.cumsum(n_partners[chunk]) // _CHUNK_PARTNERS
            ):
                totals += np.bincount(
                    get_partners(chunk[subchunk]), minlength=len(distinct_codes)
                )
            partner = np.flatnonzero(totals)
            item = np.full(len(partner), items[chunk[0]])
            freq = totals[partner]
        else:
            repeated_items = np.repeat(items[chunk].astype(np.int64), n_partners[chunk])
            pair_keys = np.sort(repeated_items << 32 | get_partners(chunk))
            run_starts = find_run_starts(pair_keys)
            item, partner = np.divmod(pair_keys[run_starts], 1 << 32)
            freq = np.diff(run_starts, append=len(pair_keys))
        pair_counts = {
            "code_a": distinct_codes[item],
            "code_b": distinct_codes[partner],
            "freq": freq,
        }
        yield pa.record_batch(pair_counts).filter(freq >= min_counts[item])


def _iter_owned_items(
    tile: pa.Table, tiling: Tiling
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield owned items' positions in the tile's flattened codes and partner counts, per slice."""
    offset = 0
    for block in iter_slices(tile.to_batches(), "codes"):
        codes, baskets = flatten(block["codes"])
        tiles = tiling.tiles_of(
            codes.to_numpy(), block["basket_hash"].to_numpy()[baskets]
        )
        owned_positions = np.flatnonzero(tiles == tile["tile"][0].as_py())
        n_partners = tiling.n_partners(
            codes.to_numpy(), baskets, block["is_long"].to_numpy()
        )
        yield offset + owned_positions, n_partners[owned_positions]
        offset += len(codes)
