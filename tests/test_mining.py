"""Tests comparing the miners with brute force and Spark MLlib, on happy and fallback paths."""

import pytest
from pyspark import TaskContext
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from cartlode import (
    MinSupport,
    association_rules,
    baskets_from_lists,
    frequent_itemsets,
    frequent_itemsets_by,
    top_itemsets,
    with_item_lists,
)
from cartlode.operators import mining
from cartlode.operators.lattice import generate_next_candidates
from cartlode.queries.mining import support_for_itemset_budget
from cartlode.sources.dataset import Dataset
from tests import brute_force
from tests.helpers import collect_as_dict, rows, table
from tests.odd_tables import DIRTY_LINES, write_tables

BASKETS = brute_force.random_baskets(150)
GROUPED_BASKET_SCHEMA = "basket_id bigint, items array<string>, shop int"


@pytest.fixture(params=["sound", "tiny", "cut off"])
def any_pilot(request, set_limits):
    """Run a test with a representative pilot sample, an undersized one, and a pilot run that stops early."""
    limits = {
        "tiny": {"task_baskets": 16, "few_items": 3},
        "cut off": {"task_candidates": 1},
    }
    set_limits(**limits.get(request.param, {}))


def test_frequent_itemsets_are_exact_for_any_pilot_sample(spark, any_pilot):
    itemsets_df = frequent_itemsets(baskets_from_lists(spark, BASKETS), 0.1)
    assert collect_as_dict(itemsets_df, "items", "freq") == brute_force.itemsets(
        BASKETS, 15
    )


def test_itemsets_are_exact_when_candidates_exceed_broadcast_limit(spark, set_limits):
    set_limits(broadcast_bytes=2000)
    itemsets_df = frequent_itemsets(baskets_from_lists(spark, BASKETS), 0.1, max_size=2)
    assert collect_as_dict(itemsets_df, "items", "freq") == brute_force.itemsets(
        BASKETS, 15, max_size=2
    )


def test_biased_pilot_sample_does_not_drop_itemsets(spark, monkeypatch):
    baskets = [["a"], ["b"], ["c", "d"]] * 30 + [["a", "b", "unseen"]] * 60
    baskets_df = baskets_from_lists(spark, baskets)
    monkeypatch.setattr(
        type(baskets_df), "sample", lambda df, *_: df.filter("basket_id < 90")
    )
    itemsets_df = frequent_itemsets(baskets_df, 0.3)
    assert collect_as_dict(itemsets_df, "items", "freq") == brute_force.itemsets(
        baskets, 45
    )


@pytest.mark.parametrize(
    "baskets, support, expected",
    [
        ([], 0.5, {}),
        ([[], []], 0.5, {}),
        ([["a"], ["a"]], 1.5, {}),
        ([["a", "b", "b"], []], 0, {("a",): 1, ("b",): 1, ("a", "b"): 1}),
        ([["a", "b"], ["a"], [], []], 0.5, {("a",): 2}),
    ],
)
def test_frequent_itemsets_edge_cases(spark, baskets, support, expected):
    itemsets_df = frequent_itemsets(baskets_from_lists(spark, baskets), support)
    assert collect_as_dict(itemsets_df, "items", "freq") == expected


@pytest.mark.parametrize(
    "columns", ["items array<string>", "basket_id int, items array<int>"]
)
def test_rejects_invalid_basket_schema(spark, columns):
    with pytest.raises(ValueError, match="baskets need"):
        frequent_itemsets(table(spark, columns, []), 0.5)


def test_task_retry_does_not_double_count(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    baskets_df = baskets_from_lists(spark, BASKETS)
    itemsets_df = frequent_itemsets(
        baskets_df.mapInArrow(fail_first_attempt, baskets_df.schema), 0.1
    )
    assert collect_as_dict(itemsets_df, "items", "freq") == brute_force.itemsets(
        BASKETS, 15
    )


@pytest.mark.parametrize("was_cached", [False, True])
def test_cache_option_preserves_input_storage_level(spark, was_cached):
    baskets_df = baskets_from_lists(spark, [["a"]])
    if was_cached:
        baskets_df.persist()
    assert frequent_itemsets(baskets_df, 1, cache=True).count() == 1
    assert baskets_df.storageLevel.useMemory == was_cached
    baskets_df.unpersist()


def test_skewed_groups_are_mined_independently(spark, any_pilot):
    baskets_by_shop = {
        7: BASKETS,
        1: BASKETS[:3],
        2: [["x", "y"]] * 30,
        3: [[]],
        None: [["a"]] * 9,
    }
    labelled_baskets = [
        (basket, shop)
        for shop, shop_baskets in baskets_by_shop.items()
        for basket in shop_baskets
    ]
    baskets_df = table(
        spark,
        GROUPED_BASKET_SCHEMA,
        [(i, *row) for i, row in enumerate(labelled_baskets)],
    )
    support = MinSupport(0.2)
    assert collect_as_dict(
        frequent_itemsets_by(baskets_df, "shop", support), "shop items", "freq"
    ) == {
        (shop, items): freq
        for shop, shop_baskets in baskets_by_shop.items()
        for items, freq in brute_force.itemsets(
            shop_baskets, support.count(len(shop_baskets))
        ).items()
        if shop is not None
    }


def test_overlapping_periods_match_brute_force(spark, any_pilot):
    weekly_baskets = [
        BASKETS[:60],
        [[*basket, "new"] for basket in BASKETS[60:90]],
        BASKETS[90:],
    ]
    labelled_baskets = [
        (basket, week)
        for week, baskets in enumerate(weekly_baskets)
        for basket in baskets
    ]
    baskets_df = table(
        spark,
        GROUPED_BASKET_SCHEMA,
        [(i, *row) for i, row in enumerate(labelled_baskets)],
    )
    support = MinSupport(0.25)
    itemsets_df = mining.itemsets_by_period(
        baskets_df.withColumnRenamed("shop", "week"),
        "week",
        lambda weeks_df: weeks_df.withColumn(
            "period", F.explode(F.sequence("week", F.lit(2)))
        ),
        support,
    )
    cumulative_baskets = [sum(weekly_baskets[: period + 1], []) for period in range(3)]
    assert collect_as_dict(
        itemsets_df.filter("is_frequent"), "period items", "freq"
    ) == {
        (period, items): freq
        for period, period_baskets in enumerate(cumulative_baskets)
        for items, freq in brute_force.itemsets(
            period_baskets, support.count(len(period_baskets))
        ).items()
    }


def test_top_itemsets_break_ties_by_size_then_lexicographically(spark, any_pilot):
    counts = {
        items: freq
        for items, freq in brute_force.itemsets(BASKETS, 1).items()
        if len(items) > 1
    }
    expected_itemsets = sorted(
        counts, key=lambda items: (-counts[items], len(items), items)
    )[:12]
    itemsets_df = top_itemsets(baskets_from_lists(spark, BASKETS), 12, min_size=2)
    assert collect_as_dict(itemsets_df, "items", "freq") == {
        items: counts[items] for items in expected_itemsets
    }


def test_top_itemsets_do_not_enumerate_all_subsets_of_large_basket(spark):
    items = [f"{i:02}" for i in range(60)]
    itemsets_df = top_itemsets(baskets_from_lists(spark, [items] * 3), 5, min_size=2)
    assert collect_as_dict(itemsets_df, "items", "freq") == {
        ("00", item): 3 for item in items[1:6]
    }


@pytest.mark.parametrize("item", ["c", "once0-3", "unknown"])
def test_itemsets_containing_item_match_brute_force(spark, item):
    itemsets_df = mining.itemsets_containing(
        baskets_from_lists(spark, BASKETS), item, 0.04
    )
    expected = {
        items: freq
        for items, freq in brute_force.itemsets(BASKETS, 6).items()
        if item in items
    }
    assert collect_as_dict(itemsets_df, "items", "freq") == expected


@pytest.mark.parametrize(
    "lines", [[*map(" ".join, BASKETS), *DIRTY_LINES], ["a b c d e f g"], []]
)
def test_finds_lowest_support_threshold_within_itemset_budget(spark, tmp_path, lines):
    baskets = [brute_force.tokens(line or "") for line in lines]
    expected = {}
    for budget in (100, 2_000, 20_000):
        min_count = 1
        while len(itemsets := brute_force.itemsets(baskets, min_count)) > budget:
            min_count += 1
        expected[budget] = (
            min_count,
            len(itemsets),
            max(map(len, itemsets), default=0),
        )
    write_tables(tmp_path, {"term_lines": enumerate(lines)})
    thresholds_df = support_for_itemset_budget(spark, str(tmp_path))
    assert (
        collect_as_dict(thresholds_df, "budget", "min_count n_itemsets max_items")
        == expected
    )


def test_candidates_with_infrequent_subsets_are_pruned(spark):
    pairs_df = table(
        spark, "items array<string>", zip(map(list, ["ab", "ac", "bc", "ad"]))
    )
    assert rows(generate_next_candidates(pairs_df)) == [(("a", "b", "c"),)]


def test_itemsets_and_rules_match_mllib(spark, data_root):
    baskets_df = Dataset(spark, str(data_root / "sf0.01")).baskets()
    model = FPGrowth(minSupport=0.15, minConfidence=0.6).fit(
        with_item_lists(baskets_df)
    )
    mllib_itemsets_df = model.freqItemsets.withColumn("items", F.sort_array("items"))
    itemsets_df = frequent_itemsets(baskets_df, MinSupport(0.15, "ceil"))
    assert collect_as_dict(itemsets_df, "items", "freq") == collect_as_dict(
        mllib_itemsets_df, "items", "freq"
    )

    mllib_rules_df = model.associationRules.withColumns(
        {"antecedent": F.sort_array("antecedent"), "consequent": F.get("consequent", 0)}
    )
    lifts = collect_as_dict(
        association_rules(itemsets_df, 0.6), "antecedent consequent confidence", "lift"
    )
    assert lifts == pytest.approx(
        collect_as_dict(mllib_rules_df, "antecedent consequent confidence", "lift")
    )
