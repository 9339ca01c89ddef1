"""Property-based tests comparing the executor-side kernels with brute-force implementations."""

import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlode.kernels import (
    bitmaps,
    counting,
    graphs,
    lattice,
    matching,
    pairs,
    patterns,
)
from cartlode.kernels.blocks import flatten, to_list_array, iter_slices
from cartlode.kernels.items import look_up_codes
from tests import brute_force

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)

ITEM_LISTS = st.lists(st.sampled_from("abcdef"), unique=True)
BASKETS = st.lists(ITEM_LISTS, min_size=1, max_size=30)
# Repeat the baskets so that their bitmaps can span multiple words.
REPEATED_BASKETS = st.builds(
    lambda baskets, n_copies: baskets * n_copies, BASKETS, st.integers(1, 9)
)
PATTERNS = st.lists(ITEM_LISTS, max_size=12)


def make_items_table(item_lists, **columns):
    return pa.table({"items": pa.array(item_lists, pa.list_(pa.string())), **columns})


def make_patterns_table(item_lists, **columns):
    return make_items_table(item_lists, _pattern=np.arange(len(item_lists)), **columns)


def collect_rows(tables, *columns):
    return [
        tuple(row[name] for name in columns)
        for table in tables
        for row in table.to_pylist()
    ]


def sum_by_key(tables, *key_columns):
    totals = Counter()
    for *key_values, freq in collect_rows(tables, *key_columns, "freq"):
        totals[tuple(key_values)] += freq
    return totals


@hypothesis_settings
@given(st.lists(st.none() | st.text(" \t\r\x00\x1fab\u00a0\U0001f34e"), min_size=1))
def test_tokenization_matches_spark(lines):
    items, row_indices = flatten(pa.chunked_array([lines], pa.string()))
    tokenized_lines = [brute_force.tokens(line or "") for line in lines]
    expected = [
        (item, row_index)
        for row_index, tokens in enumerate(tokenized_lines)
        for item in tokens
    ]
    assert list(zip(items.to_pylist(), row_indices)) == expected


@hypothesis_settings
@given(
    st.sets(st.tuples(st.integers(0, 3), st.integers(0, 130)), min_size=1, max_size=100)
)
def test_bit_packing_round_trips(cells):
    bits = bitmaps.pack_bits(*np.array(list(cells)).T.copy(), 4, 131)
    assert set(zip(*bitmaps.unpack_bits(bits))) == cells


@hypothesis_settings
@given(
    REPEATED_BASKETS,
    PATTERNS,
    st.sampled_from([-np.inf, np.inf]),
    st.sampled_from([16, 1 << 20]),
)
def test_counts_do_not_depend_on_narrowing_or_block_size(
    baskets, itemsets, narrowing_cost, n_words
):
    days = [i % 5 or None for i in range(len(baskets))]
    batches = make_items_table(baskets, day=pa.array(days, pa.int32())).to_batches(7)
    with (
        patch.object(bitmaps, "_NARROWING_COST", narrowing_cost),
        patch.object(patterns, "_MATRIX_WORDS", n_words),
    ):
        total_counts = sum_by_key(
            counting.count(make_patterns_table(itemsets), batches, None), "_pattern"
        )
        daily_counts = sum_by_key(
            counting.count_per(make_patterns_table(itemsets), batches, "day"),
            "_pattern",
            "day",
        )
    matches = [
        (pattern_id, day)
        for pattern_id, items in enumerate(itemsets)
        for basket, day in zip(baskets, days)
        if set(items) <= set(basket)
    ]
    assert daily_counts == Counter(matches)
    assert total_counts == Counter((pattern_id,) for pattern_id, _ in matches)


@hypothesis_settings
@given(BASKETS, BASKETS, ITEM_LISTS, ITEM_LISTS)
def test_wildcard_counts_most_frequent_item_not_in_group_patterns(
    baskets_1, baskets_2, itemset_1, itemset_2
):
    patterns_table = make_patterns_table([None, itemset_1, itemset_2], group=[1, 1, 2])
    batches = make_items_table(
        baskets_1 + baskets_2, group=[1] * len(baskets_1) + [2] * len(baskets_2)
    ).to_batches()
    counts = sum_by_key(counting.count(patterns_table, batches, "group"), "_pattern")
    other_item_counts = Counter(
        item for basket in baskets_1 for item in basket if item not in itemset_1
    )
    assert counts[(0,)] == max(other_item_counts.values(), default=0)
    assert counts[(1,)] == brute_force.count(baskets_1, itemset_1)
    assert counts[(2,)] == brute_force.count(baskets_2, itemset_2)


@hypothesis_settings
@given(REPEATED_BASKETS, PATTERNS)
def test_returns_first_matching_pattern_per_basket(baskets, itemsets):
    options = matching.MatchOptions(
        ["_pattern"], ["_pattern"], None, None, None, None, with_count=True
    )
    batches = make_items_table(baskets, basket_id=range(len(baskets))).to_batches()
    with patch.object(bitmaps, "_CHUNK_WORDS", 1):
        actual = list(
            matching.first_matches(make_patterns_table(itemsets), batches, options)
        )
    matches = [
        [i for i, items in enumerate(itemsets) if set(items) <= set(basket)]
        for basket in baskets
    ]
    expected = [
        (min(pattern_ids, default=None), len(pattern_ids)) for pattern_ids in matches
    ]
    assert collect_rows(actual, "_pattern", "n_matched") == expected


@hypothesis_settings
@given(st.lists(REPEATED_BASKETS, min_size=1, max_size=4))
def test_mining_complete_groups_matches_brute_force(groups):
    group_ids = [group_id for group_id, baskets in enumerate(groups) for _ in baskets]
    block = make_items_table(
        sum(groups, []),
        _group=group_ids,
        n_baskets=pa.nulls(len(group_ids), pa.int64()),
    )
    actual = lattice.explore(
        block, lambda size: 1 + size // 4, None, max_candidates=10_000
    )
    actual = collect_rows(actual, "_group", "items", "freq")
    assert sorted(
        (group_id, tuple(sorted(items)), freq) for group_id, items, freq in actual
    ) == [
        (group_id, *entry)
        for group_id, baskets in enumerate(groups)
        for entry in sorted(
            brute_force.itemsets(baskets, 1 + len(baskets) // 4).items()
        )
    ]


@hypothesis_settings
@given(
    st.lists(st.sets(st.integers(0, 11)), min_size=1),
    st.builds(pairs.Tiling, st.integers(1, 5), *[st.integers(0, 4)] * 2),
)
def test_each_pair_within_band_distance_is_counted_in_exactly_one_tile(baskets, tiling):
    def encode_item(item):
        metadata_bits = item % 3 << pairs.SALT_SHIFT | pairs.DEFERS * (item % 4 == 0)
        return item // 3 << pairs.BAND_SHIFT | metadata_bits | item

    encoded_baskets = [sorted(map(encode_item, items)) for items in baskets]
    columns = {
        "basket_hash": np.arange(len(encoded_baskets)) - 3,
        "is_long": [len(c) > 6 for c in encoded_baskets],
    }
    block = pa.table(
        {"codes": pa.array(encoded_baskets, pa.list_(pa.int64())), **columns}
    )
    rows_by_tile = defaultdict(list)
    pair_counts = Counter()
    with patch.object(pairs, "_CHUNK_PARTNERS", 8):
        for batch in pairs.deal(block.to_batches(), tiling):
            for row in batch.to_pylist():
                rows_by_tile[row["tile"]].append(row)
        for tile in map(pa.Table.from_pylist, rows_by_tile.values()):
            pair_counts += sum_by_key(
                pairs.count_cooccurrences(tile, tiling, 1), "code_a", "code_b"
            )
    assert pair_counts == Counter(
        (a, b)
        for codes in encoded_baskets
        for a, b in combinations(codes, 2)
        if (b >> pairs.BAND_SHIFT) - (a >> pairs.BAND_SHIFT) <= tiling.reach
        and not (a & pairs.DEFERS and len(codes) > 6)
    )


def sum_with_peak_memory(values):
    """Consume a lazy iterable and return its sum and the peak bytes allocated by NumPy and Python."""
    tracemalloc.start()
    try:
        return sum(values), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_identical_baskets(n_baskets, n_codes):
    codes = to_list_array(
        pa.array(np.tile(np.arange(n_codes), n_baskets)), np.full(n_baskets, n_codes)
    )
    columns = {
        "basket_hash": np.arange(n_baskets),
        "is_long": np.zeros(n_baskets, bool),
    }
    return pa.table({"codes": codes, **columns})


@hypothesis_settings
@given(
    st.lists(st.none() | ITEM_LISTS),
    st.integers(1, 9),
    st.integers(1, 200),
    st.booleans(),
)
def test_slices_preserve_all_rows_and_split_at_byte_limit(
    baskets, batch_rows, max_bytes, as_text
):
    block, bytes_per_element = make_items_table(baskets), 8
    if as_text:
        lines = [None if items is None else " ".join(items) for items in baskets]
        block, bytes_per_element = pa.table({"items": pa.array(lines, pa.string())}), 1
    slices = iter_slices(block.to_batches(batch_rows), "items", max_bytes)
    chunks = [chunk["items"].to_pylist() for chunk in slices]
    assert sum(chunks, []) == block["items"].to_pylist() and all(chunks)
    assert all(
        bytes_per_element * sum(len(row or "") for row in chunk[:-1]) < max_bytes
        for chunk in chunks
    )


def test_item_encoding_matches_on_exact_bytes():
    # Synthetic malformed item names: invalid UTF-8 and embedded NUL bytes.
    names = pa.array([b"\xff", b"\xfe", b"a\0b", b"a\0c"]).view(pa.string())
    baskets = pa.table(
        {"items": to_list_array(names, np.array([2, 2])), "basket_id": [1, 2]}
    )
    encoded_batches = look_up_codes(
        pa.table({"item": names[1:3], "code": [7, 8]}), baskets.to_batches()
    )
    assert collect_rows(encoded_batches, "basket_id", "codes") == [(1, [7]), (2, [8])]


def test_encoding_large_batch_uses_bounded_memory():
    names = [f"i{i}" for i in range(100)]
    dictionary = pa.table({"item": names, "code": np.arange(100)})
    baskets = make_items_table([names] * 10_000, basket_id=np.arange(10_000))
    encoded_batches = look_up_codes(dictionary, baskets.to_batches())
    n_codes, peak_bytes = sum_with_peak_memory(
        len(flatten(batch["codes"])[0]) for batch in encoded_batches
    )
    assert n_codes == 1_000_000 and peak_bytes < 16 << 20


def test_partitioning_large_batch_into_tiles_uses_bounded_memory():
    tiled_batches = pairs.deal(
        make_identical_baskets(10_000, 100).to_batches(), pairs.Tiling(1, 1, 0)
    )
    n_codes, peak_bytes = sum_with_peak_memory(
        len(batch["codes"].flatten()) for batch in tiled_batches
    )
    assert n_codes == 1_000_000 and peak_bytes < 16 << 20


def test_tile_counting_peak_memory_is_under_twice_the_codes_size():
    tiling = pairs.Tiling(50, 1, 0)
    tile = make_identical_baskets(2000, 1000)
    tile = tile.append_column("tile", pa.repeat(0, 2000))
    tile = pa.Table.from_batches(tile.to_batches(300))
    n_pairs, peak_bytes = sum_with_peak_memory(
        map(len, pairs.count_cooccurrences(tile, tiling, 1))
    )
    expected = {(a, b): 2000 for a in range(0, 1000, 50) for b in range(a + 1, 1000)}
    assert (
        sum_by_key(pairs.count_cooccurrences(tile, tiling, 1), "code_a", "code_b")
        == expected
    )
    assert n_pairs == len(expected) and peak_bytes < 2 * tile["codes"].nbytes


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from("abcdefghij")] * 2), min_size=1))
def test_edges_contract_to_smallest_node_in_connected_component(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    block = pa.table(list(map(list, zip(*edges))), ["node", "parent"])
    actual = collect_rows(graphs.contract(block.to_batches()), "node", "parent")
    assert dict(actual) == {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
