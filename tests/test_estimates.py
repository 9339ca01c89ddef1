"""Check that each estimate is within its stated error bound of the exact value."""

import math

import pytest
from pyspark.sql import functions as F

from cartlode import baskets_from_lists
from cartlode.operators import estimates
from cartlode.queries import estimates as queries
from cartlode.queries import estimates_sql
from tests import brute_force
from tests.helpers import collect_as_dict, run_sql, table


@pytest.fixture(params=["sf0.01", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    return str(
        {"odd": odd_dir, "empty": empty_dir}.get(
            request.param, data_root / request.param
        )
    )


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_sampling_finds_itemsets_well_above_min_support(spark, data_dir):
    actual = collect_as_dict(
        queries.sampled_itemsets(spark, data_dir), "itemset", "support_estimate"
    )
    exact_supports = dict(
        query_exact_rows(data_dir, estimates_sql.SUPPORTS_FROM_FOUR_PERCENT)
    )
    assert {
        itemset for itemset, support in exact_supports.items() if support >= 0.06
    } <= set(actual)
    assert all(
        abs(estimate - exact_supports[itemset]) <= 0.01
        for itemset, estimate in actual.items()
    )


def test_finds_all_heavy_hitters(spark, data_dir):
    actual = collect_as_dict(
        queries.heavy_items_approx(spark, data_dir), "item", "freq_estimate"
    )
    for item, freq, n_baskets in query_exact_rows(data_dir, estimates_sql.TERM_COUNTS):
        if item in actual:
            assert (
                freq >= 0.008 * n_baskets
                and 0 <= freq - actual.pop(item) <= 0.001 * n_baskets
            )
        else:
            assert freq < 0.01 * n_baskets
    assert not actual


def test_summary_estimates_support_for_every_listed_itemset(spark, data_dir):
    actual = collect_as_dict(
        queries.itemset_support_estimates(spark, data_dir), "itemset", "freq_estimate"
    )
    for itemset, freq, n_baskets in query_exact_rows(
        data_dir, estimates_sql.LISTED_ITEMSET_COUNTS
    ):
        assert abs(actual.pop(itemset) - freq) <= 0.05 * freq + 0.002 * n_baskets
    assert not actual


def test_reach_approximates_distinct_shopper_count(spark, data_dir):
    actual = collect_as_dict(
        queries.item_reach_approx(spark, data_dir), "item", "shoppers_estimate"
    )
    shopper_counts = dict(query_exact_rows(data_dir, estimates_sql.SHOPPERS_PER_ITEM))
    assert actual == pytest.approx(shopper_counts, rel=0.05)


def test_basket_size_percentiles_match_nearest_rank(spark, data_dir):
    result_df = queries.basket_length_quantiles_approx(spark, data_dir)
    assert collect_as_dict(result_df, "store_id", "n_baskets p50 p90 p99") == {
        store: (
            len(sizes),
            *(sizes[math.ceil(len(sizes) * p / 100) - 1] for p in (50, 90, 99)),
        )
        for store, sizes in query_exact_rows(
            data_dir, estimates_sql.BASKET_SIZES_PER_STORE
        )
    }


def test_samples_stay_small_and_within_error_bounds_on_sorted_input(spark):
    item_lists = sorted(brute_force.random_baskets(30_000))
    baskets_df = baskets_from_lists(spark, item_lists)
    counts = brute_force.itemsets(item_lists, 2)

    sampled_supports = collect_as_dict(
        estimates.mine_sampled_itemsets(baskets_df, 0.2, 0.05),
        "items",
        "support_estimate",
    )
    assert {items for items, freq in counts.items() if freq >= 0.25 * 30_000} <= set(
        sampled_supports
    )
    assert all(
        abs(support - counts[items] / 30_000) <= 0.05
        for items, support in sampled_supports.items()
    )

    summary_df = estimates.build_support_summary(
        baskets_df, relative_error=0.1, absolute_error=0.02
    )
    assert summary_df.count() < 5000
    estimates_df = estimates.estimate_supports(
        summary_df, table(spark, "items array<string>", zip(counts))
    )
    for items, estimate in collect_as_dict(
        estimates_df, "items", "freq_estimate"
    ).items():
        assert abs(estimate - counts[items]) <= 0.1 * counts[items] + 0.02 * 30_000


def test_finds_heavy_hitter_concentrated_in_one_partition(spark):
    burst = F.when((F.col("id") < 400) | (F.col("id") % 200 == 0), "burst")
    baskets_df = spark.range(4000, numPartitions=4).withColumn(
        "items", F.concat_ws(" ", "id", burst)
    )
    actual = collect_as_dict(
        estimates.find_heavy_hitters(baskets_df, 0.1, 0.01), "item", "freq_estimate"
    )
    assert list(actual) == ["burst"] and 418 - 40 <= actual["burst"] <= 418
