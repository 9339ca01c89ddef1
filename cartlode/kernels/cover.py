"""Blocks of baskets serialized as bit matrices, for reuse in multi-pass algorithms."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cartlode.kernels.bitmaps import count_set_bits
from cartlode.kernels.blocks import Batches
from cartlode.kernels.patterns import PatternIndex


def pack_blocks(table: pa.Table, batches: Batches) -> Iterator[pa.Table]:
    """Yield one row per block of baskets, with its pattern-matching matrix serialized in `bits`."""
    for _, bits in PatternIndex(table).matrices(batches):
        yield pa.table({"bits": [bits.tobytes()]})


def count_uncovered(
    table: pa.Table, packed: Batches, picked: list[int]
) -> Iterator[pa.Table]:
    """Compute the `freq` of each `_pattern` among baskets not covered by any `picked` pattern."""
    patterns = PatternIndex(table)
    marginal_gain = np.zeros(table.num_rows, np.int64)
    for block in (block for batch in packed for block in batch["bits"]):
        bits = np.frombuffer(block.as_buffer(), np.uint64).reshape(patterns.n_rows, -1)
        uncovered = bits[-1].copy()
        for picked_index in picked:
            uncovered &= ~patterns.matches_any(bits, picked_index, picked_index + 1)
        for pattern_indices, match_bits in patterns.matches(
            bits & uncovered, 0, table.num_rows
        ):
            marginal_gain[pattern_indices] += count_set_bits(match_bits)
    yield pa.table({"_pattern": table["_pattern"], "freq": marginal_gain})
