"""Tests for minimal, closed and maximal itemset mining."""

import pytest

from cartlode import MinSupport, baskets_from_lists
from cartlode.operators.condensed import (
    closed_itemsets,
    maximal_itemsets,
    minimal_itemsets,
)
from tests import brute_force
from tests.helpers import collect_as_dict

MINERS = minimal_itemsets, closed_itemsets, maximal_itemsets


def run_all_miners(spark, baskets, min_count):
    baskets_df = baskets_from_lists(spark, baskets)
    min_support = MinSupport.baskets(min_count)
    return [
        collect_as_dict(miner(baskets_df, min_support), "items", "freq")
        for miner in MINERS
    ]


def test_all_miners_match_brute_force(spark, either_plan):
    # "bag" is in every basket, "b" implies "lid", and {"a", "c"} implies "set" in all but one basket.
    baskets = [
        [
            "bag",
            *basket,
            *["lid"] * ("b" in basket),
            *["set"] * ({"a", "c"} <= set(basket)),
        ]
        for basket in brute_force.random_baskets(199, items="abcde")
    ] + [["bag", "a", "c", "d"]]
    counts = brute_force.itemsets(baskets, 12)
    subset_pairs = [(a, b) for a in [(), *counts] for b in counts if set(a) < set(b)]
    equal_support_pairs = [
        (a, b) for a, b in subset_pairs if counts.get(a, len(baskets)) == counts[b]
    ]
    exclusions = (
        {b for _, b in equal_support_pairs},
        {a for a, _ in equal_support_pairs},
        {a for a, _ in subset_pairs},
    )
    expected = [
        {items: n for items, n in counts.items() if items not in excluded}
        for excluded in exclusions
    ]
    assert run_all_miners(spark, baskets, 12) == expected


@pytest.mark.parametrize(
    "copies", [1, 30], ids=["searched whole", "guessed from a pilot"]
)
def test_mines_forty_item_bundle_without_enumerating_subsets(spark, copies):
    bundle = tuple(f"part{index:02}" for index in range(40))
    baskets = ([["bag", *bundle]] * 100 + [["bag"]] * 800 + [["tea"]] * 100) * copies
    maximal = {("bag", *bundle): 100 * copies, ("tea",): 100 * copies}
    minimal = {(item,): 100 * copies for item in (*bundle, "tea")} | {
        ("bag",): 900 * copies
    }
    closed = maximal | {("bag",): 900 * copies}
    assert run_all_miners(spark, baskets, 50 * copies) == [minimal, closed, maximal]


def test_empty_input_returns_no_itemsets(spark):
    assert run_all_miners(spark, [], 1) == [{}, {}, {}]
