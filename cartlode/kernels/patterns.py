"""Bitmap index for matching baskets against a table of patterns and their required `items`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlode.kernels.bitmaps import WORD_BITS, intersect_bitmaps, pack_bits
from cartlode.kernels.blocks import (
    Batches,
    blocks,
    flatten,
    lengths_to_offsets,
    lookup_indices,
)

_MATRIX_WORDS = 1 << 23


class PatternIndex:
    """Patterns represented as sets of rows in a bit matrix (see `bitmaps`).

    The matrix has one row per referenced item, one per group in the `within` column, and a final
    row with a bit set for every basket. Group membership is therefore tested as an additional
    item, and empty patterns map to the final row.

    Args:
        other_items: a column of single items, such as consequents, that also need matrix rows.
    """

    def __init__(
        self, table: pa.Table, within: str | None = None, other_items: str | None = None
    ) -> None:
        self.table, self.within = table, within
        items, pattern_indices = flatten(table["items"])
        other_chunks = table[other_items].chunks if other_items else []
        self.vocabulary = pc.unique(pa.chunked_array([items, *other_chunks]))
        self.groups = pc.unique(table[within]) if within else []
        self.n_rows = len(self.vocabulary) + len(self.groups) + 1
        self.max_words = max(1, _MATRIX_WORDS // self.n_rows)

        sizes = np.bincount(pattern_indices, minlength=table.num_rows)
        has_extra_row = (sizes == 0) | bool(within)
        extra_rows = len(self.vocabulary) + self.groups_of(table)[has_extra_row]
        self.members = np.insert(
            self.rows_of(items),
            lengths_to_offsets(sizes)[:-1][has_extra_row],
            extra_rows,
        )
        self.offsets = lengths_to_offsets(sizes + has_extra_row)

    def rows_of(self, items: pa.Array) -> np.ndarray:
        """Return each item's matrix row, or -1 if it is not in the vocabulary."""
        return lookup_indices(self.vocabulary, items)

    def groups_of(self, table: pa.Table) -> np.ndarray:
        """Return each row's index in `groups`, or `len(groups)` if it has no matching group."""
        if not self.within:
            return np.zeros(table.num_rows, np.int64)
        return lookup_indices(self.groups, table[self.within]) % (len(self.groups) + 1)

    def blocks(self, batches: Batches) -> Iterator[pa.Table]:
        """Split baskets into blocks that keep the matrix small regardless of vocabulary size."""
        return blocks(batches, self.max_words * WORD_BITS)

    def matrices(self, batches: Batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield each block of baskets with its bit matrix."""
        for block in self.blocks(batches):
            items, baskets = flatten(block["items"])
            yield block, self.matrix(
                block, self.rows_of(items), baskets, np.arange(len(block))
            )

    def matrix(
        self,
        block: pa.Table,
        item_rows: np.ndarray,
        baskets: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Build a block's bit matrix from each item's row and basket, and each basket's column."""
        n_columns = columns.max() + 1
        # Out-of-vocabulary items map to row -1 (the last row), which is overwritten below.
        bits = pack_bits(item_rows, columns[baskets], self.n_rows, n_columns)
        group_bits = pack_bits(
            self.groups_of(block), columns, len(self.groups) + 1, n_columns
        )
        bits[len(self.vocabulary) :] = group_bits
        bits[-1] = np.bitwise_or.reduce(group_bits)
        return bits

    def matches(
        self, bits: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of pattern indices in `[start, stop)` with bitmaps of matching baskets."""
        for chunk, match_bits in intersect_bitmaps(
            bits, self.members, self.offsets[start : stop + 1]
        ):
            yield np.arange(start + chunk.start, start + chunk.stop), match_bits

    def matches_any(self, bits: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return a bitmap of the baskets that contain any pattern in `[start, stop)`."""
        matched = np.zeros_like(bits[0])
        for _, match_bits in self.matches(bits, start, stop):
            matched |= np.bitwise_or.reduce(match_bits)
        return matched
