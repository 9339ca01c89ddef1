"""Tests for item pair counting, connected components, and basket pruning."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from cartlode import MinSupport, baskets_from_lists
from cartlode.operators.affinity import find_item_components
from cartlode.operators.pairs import PairSearch, frequent_pairs, overlapping_pairs
from cartlode.operators.pruning import conditional_patterns, prune_baskets
from tests import brute_force
from tests.helpers import collect_as_dict, physical_plan, table


@pytest.mark.parametrize("min_share", [0, 0.1])
def test_pair_counts_are_exact_for_common_and_rare_items(spark, either_plan, min_share):
    baskets = brute_force.random_baskets(3400, items="abcdefghijklmnopqrstuvwxyz")
    baskets += [["rare", "twin", "a"]] * 2
    counts = brute_force.itemsets(baskets, 2)
    pairs = {
        items: (freq, counts[items[:1]], counts[items[1:]])
        for items, freq in counts.items()
        if len(items) == 2
    }
    pairs_df = frequent_pairs(baskets_from_lists(spark, baskets), 2, min_share)
    assert collect_as_dict(pairs_df, "item_a item_b", "freq freq_a freq_b") == {
        items: freqs
        for items, freqs in pairs.items()
        if freqs[0] / max(freqs[1:]) >= min_share
    }


def count_codes_by_tile(baskets, min_count):
    tiled_df = PairSearch(baskets, min_count, 0, None).dealt()
    return [
        n for _, n in tiled_df.groupBy("tile").agg(F.sum(F.size("codes"))).collect()
    ]


def test_very_long_baskets_are_counted_exactly_with_bounded_shuffle(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 25_000)
    items = [f"i{i:04}" for i in range(9980)]
    short_baskets = [items[start : start + 3] for start in range(0, 9978, 2)]
    long_baskets = [set(items[:5000]), set(items[4980:])]
    baskets = baskets_from_lists(spark, short_baskets + long_baskets)

    expected = Counter(
        pair for basket in short_baskets for pair in combinations(basket, 2)
    )
    for pair in {*expected, *combinations(items[4980:5000], 2)}:
        expected[pair] += sum(set(pair) <= basket for basket in long_baskets)
    assert (
        collect_as_dict(frequent_pairs(baskets, 2), "item_a item_b", "freq") == expected
    )

    freq = Counter(item for basket in short_baskets + long_baskets for item in basket)
    overlaps = {(a, b): n / (freq[a] + freq[b] - n) for (a, b), n in expected.items()}
    actual = collect_as_dict(
        overlapping_pairs(baskets, 2, 0.5), "item_a item_b", "overlap"
    )
    assert actual == {
        pair: overlap for pair, overlap in overlaps.items() if overlap >= 0.5
    }
    assert sum(count_codes_by_tile(baskets, 2)) < 200_000


def test_long_basket_pairs_are_counted_without_arrow_udfs(
    spark, either_plan, set_limits
):
    set_limits(few_items=3)
    rng, items = random.Random(1), "abcdefgh"
    # No item reaches the minimum count in long baskets alone, and those span several bitmap words.
    baskets = [sorted(rng.sample(items, size)) for size in [3] * 900 + [5] * 140]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = {pair: freq for pair, freq in counts.items() if freq >= 141}
    pairs_df = frequent_pairs(baskets_from_lists(spark, baskets).coalesce(1), 141)
    assert "InArrow" not in physical_plan(pairs_df)
    assert collect_as_dict(pairs_df, "item_a item_b", "freq") == expected and 0 < len(
        expected
    ) < len(counts)


def test_tile_size_is_bounded_by_code_count_not_item_count(spark, set_limits):
    set_limits(task_baskets=500)
    rng = random.Random(1)
    items = [f"i{i}" for i in range(3000)]
    baskets = [rng.sample(items, 400) for _ in range(30)] + [["bag"]] * 4000
    tile_sizes = count_codes_by_tile(baskets_from_lists(spark, baskets), 2)
    assert sum(tile_sizes) > 100 * 16 * 500 and max(tile_sizes) < 2 * 16 * 500


def test_finds_chain_and_star_components_across_partitions(
    spark, many_partitions, set_limits
):
    set_limits(task_baskets=10)
    chain = random.Random(1).sample([f"c{i:03}" for i in range(40)], 40)
    leaves = [f"s{i:03}" for i in range(30)]
    edges = [*map(sorted, zip(chain, chain[1:])), *((leaf, "z") for leaf in leaves)]
    components_df = find_item_components(
        table(spark, "item_a string, item_b string", edges)
    )
    assert collect_as_dict(components_df, "item", "group_item group_size n_links") == {
        **{
            item: ("c000", 40, 1 if item in (chain[0], chain[-1]) else 2)
            for item in chain
        },
        **dict.fromkeys(leaves, ("s000", 31, 1)),
        "z": ("s000", 31, 30),
    }


def test_pruning_keeps_frequent_items_in_descending_frequency_order(spark, either_plan):
    baskets = [*brute_force.random_baskets(60, items="gfedcba"), [], ["stray"]]
    counts = brute_force.itemsets(baskets, 15, max_size=1)
    order = [
        item for (item,) in sorted(counts, key=lambda items: (-counts[items], items))
    ]
    pruned_df = prune_baskets(
        baskets_from_lists(spark, baskets), MinSupport.baskets(15)
    )
    assert collect_as_dict(pruned_df, "basket_id", "items n_dropped") == {
        basket_id: (
            tuple(item for item in order if item in basket),
            len(set(basket) - set(order)),
        )
        for basket_id, basket in enumerate(baskets, 1)
    }


def test_conditional_patterns_have_a_prefix_for_all_but_the_first_item(spark):
    patterns_df = conditional_patterns(
        baskets_from_lists(spark, ["fcamp", "fc", "f", ""])
    )
    assert collect_as_dict(patterns_df, "item", "prefix weight") == {
        "c": (tuple("f"), 2),
        "a": (tuple("fc"), 1),
        "m": (tuple("fca"), 1),
        "p": (tuple("fcam"), 1),
    }
