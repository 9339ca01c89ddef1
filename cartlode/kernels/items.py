"""Per-task counting and dictionary encoding of individual basket items."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from cartlode.kernels.blocks import (
    Batches,
    blocks,
    to_list_array,
    encode_occurrences,
    iter_slices,
)


def common_items(batches: Batches, max_error: float) -> Iterator[pa.RecordBatch]:
    """Yield per-block counts of the items whose support in the block exceeds `max_error`.

    An extra row with a null item holds the block's basket count.
    """
    for block in blocks(batches):
        items, codes, _ = encode_occurrences(block["items"])
        freq = np.bincount(codes)
        frequent_codes = np.flatnonzero(freq > max_error * block.num_rows)
        yield pa.record_batch(
            {
                "item": pa.concat_arrays(
                    [items.take(frequent_codes), pa.nulls(1, items.type)]
                ),
                "freq": np.append(freq[frequent_codes], block.num_rows),
            }
        )


def look_up_codes(dictionary: pa.Table, batches: Batches) -> Iterator[pa.Table]:
    """Yield each `basket_id` with its items' dictionary `codes` in ascending order.

    Items missing from the dictionary are dropped, as are baskets left empty.
    """
    dictionary = dictionary.sort_by("code")
    # A pandas Index hashes the dictionary once per task; Arrow would rehash it for every slice.
    item_index = _byte_index(dictionary["item"])
    codes = dictionary["code"].combine_chunks()
    for block in iter_slices(batches, "items"):
        names, local_codes, baskets = encode_occurrences(block["items"])
        dictionary_rows = item_index.get_indexer(_byte_index(names))[local_codes]
        packed_keys = np.sort((baskets << 32 | dictionary_rows)[dictionary_rows >= 0])
        sizes = np.bincount(packed_keys >> 32, minlength=block.num_rows)
        encoded = to_list_array(codes.take(packed_keys & 0xFFFFFFFF), sizes)
        yield pa.table({"basket_id": block["basket_id"], "codes": encoded}).filter(
            sizes > 0
        )


def _byte_index(names: pa.Array | pa.ChunkedArray) -> pd.Index:
    """Build an index of the names as bytes, since input lines may not be valid UTF-8."""
    return pd.Index(np.asarray(names.cast(pa.large_binary())), dtype=object)
