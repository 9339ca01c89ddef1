"""Tests that counts and recommendations are identical under the broadcast and shuffle plans."""

import pytest
from pyspark.sql import functions as F

from cartlode import (
    baskets_from_lists,
    count_containing,
    recommend,
    recommend_new_items,
)
from cartlode.operators.chaining import forward_chain_rules
from cartlode.operators.containment import count_containing_any, count_containing_per
from cartlode.operators.cover import greedy_cover
from cartlode.operators.evaluation import find_rule_deviations
from cartlode.operators.itemsets import tag_baskets
from cartlode.operators.mining import frequent_itemsets
from cartlode.operators.recommend import recommend_with_fallback
from cartlode.operators.rules import reachable_rules
from cartlode.sources.dataset import Dataset
from tests import brute_force
from tests.helpers import collect_as_dict, physical_plan, rows, rule_table, table

BASKETS = brute_force.random_baskets(90)
RULES = brute_force.rules(brute_force.itemsets(BASKETS, 9))
CANDIDATE_ITEMSETS = [*brute_force.subsets("bcde"), ("a", "unknown"), ()]
SHOP_BASKET_SCHEMA = "basket_id bigint, items array<string>, shop int"


@pytest.fixture
def baskets(spark):
    return baskets_from_lists(spark, BASKETS)


@pytest.fixture
def listed(spark):
    return table(
        spark, "line_id bigint, items array<string>", enumerate(CANDIDATE_ITEMSETS)
    )


def test_counts_include_zero_frequency_itemsets(baskets, listed, either_plan):
    expected = {
        items: brute_force.count(BASKETS, items) for items in CANDIDATE_ITEMSETS
    }
    assert (
        collect_as_dict(count_containing(baskets, listed), "items", "freq") == expected
    )


def test_grouped_counts_include_null_group(baskets, listed, either_plan):
    labelled_df = baskets.withColumn(
        "is_odd", F.when(F.col("basket_id") % 2 == 1, True)
    )
    assert collect_as_dict(
        count_containing_per(labelled_df, listed, "is_odd"), "items is_odd", "freq"
    ) == {
        (items, is_odd): freq
        for items in CANDIDATE_ITEMSETS
        for is_odd, group_baskets in ((True, BASKETS[::2]), (None, BASKETS[1::2]))
        if (freq := brute_force.count(group_baskets, items))
    }


def test_basket_matching_multiple_itemsets_is_counted_once(
    baskets, listed, either_plan
):
    counts_df = count_containing_any(
        baskets, listed.withColumn("size", F.size("items")), ["size"]
    )
    overlap_sizes = [len(set(basket) & set("bcde")) for basket in BASKETS]
    expected = {
        size: sum(n >= size for n in overlap_sizes)
        for size in range(max(overlap_sizes) + 1)
    }
    assert collect_as_dict(counts_df, "size", "freq") == expected


def test_baskets_are_tagged_with_their_largest_itemset(baskets, listed, either_plan):
    matches = [
        [items for items in CANDIDATE_ITEMSETS if set(items) <= set(basket)]
        for basket in BASKETS
    ]
    expected = {
        basket_id: (len(itemsets), max(itemsets, key=len))
        for basket_id, itemsets in enumerate(matches, 1)
    }
    assert (
        collect_as_dict(tag_baskets(baskets, listed), "basket_id", "n_matched largest")
        == expected
    )


@pytest.mark.parametrize(
    "measure, rules", [("score", RULES), ("confidence", RULES), ("score", [])]
)
def test_recommend_uses_best_matching_rule(spark, baskets, either_plan, measure, rules):
    recommendations_df = recommend(baskets, rule_table(spark, rules), measure)
    expected = [
        brute_force.recommendation(basket, rules, measure) for basket in BASKETS
    ]
    assert collect_as_dict(recommendations_df, "basket_id", f"item {measure}") == dict(
        enumerate(expected, 1)
    )


def test_new_items_are_ranked_by_their_best_rule(spark, baskets, either_plan):
    expected = {}
    for basket_id, basket in enumerate(BASKETS, 1):
        candidates = sorted(
            (-r.confidence, r.consequent) for r in brute_force.matching(basket, RULES)
        )
        new_items = list(
            dict.fromkeys(item for _, item in candidates if item not in basket)
        )
        expected |= {
            (basket_id, rank): item for rank, item in enumerate(new_items[:2], 1)
        }
    recommendations_df = recommend_new_items(baskets, rule_table(spark, RULES), k=2)
    assert (
        collect_as_dict(recommendations_df, "basket_id item_rank", "item") == expected
    )


def test_falls_back_to_global_rules_when_no_shop_rule_matches(spark, either_plan):
    user_baskets = [
        (1, ["a"], 1),
        (2, ["b"], 1),
        (3, ["a"], 2),
        (4, ["a"], None),
        (5, ["z"], 1),
    ]
    recommendations_df = recommend_with_fallback(
        table(spark, SHOP_BASKET_SCHEMA, user_baskets),
        rule_table(spark, [(["a"], "own", 0.1, 0)]).withColumn("shop", F.lit(1)),
        rule_table(spark, [(["a"], "overall", 0.9, 0), (["b"], "overall", 0.9, 0)]),
        within="shop",
    )
    expected = ["own", "overall", "overall", "overall", "0"]
    assert collect_as_dict(recommendations_df, "basket_id", "item") == dict(
        enumerate(expected, 1)
    )


def test_pruning_unreachable_rules_preserves_recommendations(spark, either_plan):
    reachable_df = reachable_rules(rule_table(spark, RULES))
    retained_rules = [
        brute_force.Rule(*rule)
        for rule in rows(reachable_df, *brute_force.Rule._fields)
    ]
    assert len(retained_rules) < len(RULES)
    for basket in brute_force.subsets("abcdefg"):
        assert brute_force.recommendation(
            basket, retained_rules
        ) == brute_force.recommendation(basket, RULES)


def test_forward_chaining_iterates_and_terminates_on_cycles(spark, either_plan):
    rule_specs = [
        "a>b",
        "b>c",
        "c>a",
        "bc>d",
        "a>a",
        *(f"{item}>z" for item in "uvwxy"),
    ]
    rules_df = rule_table(
        spark, [(list(spec[:-2]), spec[-1], 1, 1) for spec in rule_specs]
    )
    closure_df = forward_chain_rules(
        baskets_from_lists(spark, [["a"], ["b", "c"], ["d"], []]), rules_df
    )
    assert collect_as_dict(closure_df, "basket_id", "gained n_steps") == {
        1: (("b", "c", "d"), 3),
        2: (("a", "d"), 1),
        3: ((), 0),
        4: ((), 0),
    }


def test_greedy_cover_skips_itemsets_that_add_no_coverage(spark, either_plan):
    baskets_df = baskets_from_lists(
        spark, [list("abc")] * 3 + [list("de")] * 2 + [list("bc"), ["a"]]
    )
    pairs = [(items,) for items in brute_force.subsets("abcde") if len(items) == 2]
    cover_df = greedy_cover(
        baskets_df, table(spark, "items array<string>", pairs), n_picks=5
    )
    assert rows(cover_df) == [(1, ("b", "c"), 4, 4), (2, ("d", "e"), 2, 6)]


def test_recommend_prunes_columns_and_avoids_shuffle(spark, data_root):
    users_df = Dataset(spark, str(data_root / "sf0.001")).baskets("user_lines")
    plan = physical_plan(recommend(users_df, rule_table(spark, RULES)))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<line_id:bigint,line_text:string>" in plan


def test_rule_deviations_flag_shop_with_zero_hits(spark, either_plan):
    typical_baskets = [["a", "b"]] * 24 + [["a"]] * 6
    baskets_by_shop = {
        1: typical_baskets,
        2: typical_baskets,
        3: typical_baskets,
        4: [["a"]] * 25,
        5: [["a"]] * 5,
    }
    sales = [
        (basket, shop)
        for shop, shop_baskets in baskets_by_shop.items()
        for basket in shop_baskets
    ]
    baskets_df = table(
        spark,
        SHOP_BASKET_SCHEMA,
        [(basket_id, *sale) for basket_id, sale in enumerate(sales)],
    )
    deviations_df = find_rule_deviations(
        baskets_df, frequent_itemsets(baskets_df, 0.5), "shop", 2.5, min_matches=20
    )
    assert rows(
        deviations_df,
        "shop",
        "consequent",
        "confidence",
        "n_matched",
        "n_hits",
        "z_score",
    ) == [(4, "b", 0.6, 25, 0, pytest.approx(-15 / 6**0.5))]
