"""Check queries against hand-computed or pure-Python results, covering ties and threshold boundaries."""

from itertools import combinations, product

import pytest

from cartlode.queries.catalog import QUERIES
from tests import brute_force
from tests.brute_force import count, matching, recommendation
from tests.helpers import rows
from tests.odd_tables import write_tables
from tests.small_shop import (
    BASKETS,
    HELD_OUT,
    SAVED_RULES,
    SAVED_ITEMSETS,
    MONDAY,
    SUNDAY_NIGHT,
    USERS,
    expected_frequent_itemsets,
    get_week_start,
    build_shop_rows,
    baskets_sold_at,
    threshold,
)

N_BASKETS = len(BASKETS)
TIMESTAMPS = SUNDAY_NIGHT, MONDAY, HELD_OUT
USER_BASKETS = [set(line.split()) for line, _ in USERS]
MAIN_RULES = brute_force.rules(expected_frequent_itemsets(BASKETS, 92))
text = " ".join


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), build_shop_rows())


@pytest.fixture
def check(spark, shop):
    """Return a helper asserting that a query's result is non-empty and equals the expected rows."""

    def normalise(records):
        rounded = (
            [round(v, 9) + 0 if type(v) is float else v for v in row] for row in records
        )
        return sorted(rounded, key=repr)

    def assert_query_result(name, expected, data_dir=shop):
        assert (
            normalise(rows(QUERIES[name](spark, str(data_dir))))
            == normalise(expected)
            != []
        )

    return assert_query_result


def test_shop_dataset_has_counts_at_and_just_below_thresholds():
    assert (N_BASKETS, threshold(BASKETS, 92), threshold(BASKETS, 50)) == (200, 18, 10)
    assert [count(BASKETS, s.split()) for s in ("7 b7", "1945", "jam", "pen")] == [
        18,
        17,
        10,
        9,
    ]


def test_audit_distinguishes_null_blank_duplicate_item_and_late_lines(check, tmp_path):
    lines = build_shop_rows()["basket_lines"][-2:]
    lines += [(1, "# a a", 1, None, HELD_OUT), (2, " # a b", 1, SUNDAY_NIGHT, MONDAY)]
    expected = [(None, 2, 1, 1, 0, 0, 0, 1, 0), (1, 2, 0, 0, 2, 1, 1, 0, 3)]
    check(
        "basket_file_audit", expected, write_tables(tmp_path, {"basket_lines": lines})
    )


def test_emerging_itemsets_include_growth_rate_of_exactly_two(check):
    first_period = baskets_sold_at(SUNDAY_NIGHT)
    second_period = baskets_sold_at(MONDAY, HELD_OUT)
    expected = []
    for items in expected_frequent_itemsets(
        first_period, 50
    ) | expected_frequent_itemsets(second_period, 50):
        freq_before = count(first_period, items)
        freq_after = count(second_period, items)
        low, high = sorted(
            (freq_before * len(second_period), freq_after * len(first_period))
        )
        if high >= 2 * low:
            growth = ratio(
                freq_after * len(first_period), freq_before * len(second_period)
            )
            expected.append((text(items), freq_before, freq_after, growth))
    assert 2.0 in [row[-1] for row in expected]
    check("emerging_itemsets", expected)


def test_weekly_trend_previous_support_is_null_after_empty_week(check):
    expected = []
    for items in expected_frequent_itemsets(BASKETS, 92):
        supports = [
            count(baskets_sold_at(timestamp), items) / len(baskets_sold_at(timestamp))
            for timestamp in TIMESTAMPS
        ]
        for timestamp, support, previous_support in zip(
            TIMESTAMPS, supports, (None, supports[0], None)
        ):
            freq = count(baskets_sold_at(timestamp), items)
            expected.append(
                (
                    text(items),
                    get_week_start(timestamp),
                    freq,
                    support,
                    previous_support,
                )
            )
    check("itemset_weekly_trend", expected)


def test_extension_counts_include_zeros_and_counts_at_threshold(check):
    counts = expected_frequent_itemsets(BASKETS, 92)
    frequent_items = [items[0] for items in counts if len(items) == 1]
    extensions = [
        (items, item)
        for items, item in product(counts, frequent_items)
        if item not in items
    ]
    freqs = [count(BASKETS, [*items, item]) for items, item in extensions]
    expected = [
        (text(items), item, counts[items], n, n >= 18)
        for (items, item), n in zip(extensions, freqs)
    ]
    check("itemset_extension_counts", expected)


def test_threshold_sweep_applies_half_up_and_ceil_rounding(check):
    expected = []
    for permille in (20, 50, 92, 200, 250, 300, 400):
        min_counts = {
            "half_up": threshold(BASKETS, permille),
            "ceil": -(-permille * N_BASKETS // 1000),
        }
        for rounding, min_count in min_counts.items():
            sizes = list(map(len, brute_force.itemsets(BASKETS, min_count)))
            metrics = (
                len(sizes),
                max(sizes, default=0),
                sum(size for size in sizes if size > 1),
            )
            expected.append((permille, rounding, N_BASKETS, min_count, *metrics))
    check("support_threshold_sweep", expected)


def test_substitutes_include_pairs_that_never_cooccur(check):
    singletons = sorted(
        items for items in expected_frequent_itemsets(BASKETS, 50) if len(items) == 1
    )
    expected = []
    for a, b in combinations(singletons, 2):
        freq_a, freq_b, freq = (count(BASKETS, items) for items in (a, b, a + b))
        if 2 * N_BASKETS * freq < freq_a * freq_b:
            expected.append(
                (*a, *b, freq_a, freq_b, freq, N_BASKETS * freq / (freq_a * freq_b))
            )
    check("substitute_pairs", expected)


def test_productive_rules_have_higher_confidence_than_all_generalisations(check):
    expected = []
    for antecedent, consequent, _, confidence in brute_force.rules(
        expected_frequent_itemsets(BASKETS, 50)
    ):
        proper_subsets = [(), *brute_force.subsets(antecedent)[:-1]]
        best_subset_confidence = max(
            count(BASKETS, [*subset, consequent]) / count(BASKETS, subset)
            for subset in proper_subsets
        )
        if confidence > best_subset_confidence:
            expected.append(
                (
                    text(antecedent),
                    consequent,
                    count(BASKETS, [*antecedent, consequent]),
                    confidence,
                    best_subset_confidence,
                )
            )
    check("productive_rules", expected)


def test_interest_measures_have_null_conviction_when_confidence_is_one(check):
    expected = []
    for antecedent, consequent, *_ in brute_force.rules(
        expected_frequent_itemsets(BASKETS, 50)
    ):
        f, a, c = (
            count(BASKETS, items)
            for items in ([*antecedent, consequent], antecedent, [consequent])
        )
        chi_square = ratio(
            N_BASKETS * (N_BASKETS * f - a * c) ** 2,
            a * c * (N_BASKETS - a) * (N_BASKETS - c),
        )
        measures = (
            N_BASKETS * f / (a * c),
            (N_BASKETS * f - a * c) / N_BASKETS**2,
            ratio(a * (N_BASKETS - c), N_BASKETS * (a - f)),
        )
        expected.append((text(antecedent), consequent, f, *measures, chi_square))
    assert None in [row[5] for row in expected]
    check("rule_interest_measures", expected)


def test_held_out_period_starts_at_midnight(check):
    held_out_baskets = baskets_sold_at(HELD_OUT)
    expected = []
    for antecedent, consequent, _, confidence in brute_force.rules(
        expected_frequent_itemsets(baskets_sold_at(SUNDAY_NIGHT, MONDAY), 50)
    ):
        matches = count(held_out_baskets, antecedent)
        hits = count(held_out_baskets, [*antecedent, consequent])
        expected.append(
            (
                text(antecedent),
                consequent,
                confidence,
                matches,
                hits,
                ratio(hits, matches),
            )
        )
    check("rule_holdout_check", expected)


def test_tuning_counts_each_prediction_once(check):
    expected = []
    for permille, percent in product((30, 50, 92), (50, 70, 90)):
        mined_rules = brute_force.rules(
            expected_frequent_itemsets(baskets_sold_at(SUNDAY_NIGHT, MONDAY), permille)
        )
        strong_rules = [
            rule for rule in mined_rules if rule.confidence >= percent / 100
        ]
        predictions = [
            ({r.consequent for r in matching(b, strong_rules)}, b)
            for b in baskets_sold_at(HELD_OUT)
        ]
        metrics = sum(len(items) for items, _ in predictions), sum(
            len(items & b) for items, b in predictions
        )
        expected.append((permille, percent, len(strong_rules), *metrics))
    check("tune_rule_thresholds", expected)


def test_only_first_matching_rule_line_is_applied(check):
    expected = [(0, 9, 9, 3), (1, 15, 6, 3), (2, 15, 0, 0), (3, 15, 0, 0), (4, 3, 3, 0)]
    check("rule_usage_counts", expected)


def test_saved_rules_are_recounted_even_without_matches(check):
    expected = []
    for line_number, (antecedent, consequent, score) in enumerate(SAVED_RULES):
        f, a, c = (
            count(BASKETS, items)
            for items in ([*antecedent, consequent], antecedent, [consequent])
        )
        expected.append(
            (
                line_number,
                text(antecedent),
                consequent,
                score,
                f,
                ratio(f, c),
                ratio(f, a),
            )
        )
    check("kept_rule_recount", expected)


def test_lookup_assigns_same_rank_to_tied_rules(check):
    matched_rules = matching(["7", "145", "1945", "b7"], MAIN_RULES)
    sort_keys = [(rule.score, len(rule.antecedent)) for rule in matched_rules]
    ranks = [1 + sum(other > key for other in sort_keys) for key in sort_keys]
    assert len(set(ranks)) < len(ranks)
    check(
        "rule_lookup_for_basket",
        [(text(r[0]), *r[1:3], rank) for r, rank in zip(matched_rules, ranks)],
    )


def test_hit_rate_holds_out_last_item_and_its_duplicates(check):
    cases = [
        (set(tokens) - {tokens[-1]}, tokens[-1])
        for tokens in (u[0].split() for u in USERS)
    ]
    cases, expected = [case for case in cases if case[0]], []
    for measure in ("score", "confidence"):
        predictions = [
            recommendation(
                basket, [r for r in MAIN_RULES if r.consequent not in basket], measure
            )[0]
            for basket, _ in cases
        ]
        hits = sum(
            prediction == held_out_item
            for prediction, (_, held_out_item) in zip(predictions, cases)
        )
        expected.append(
            (measure, len(cases), len(cases) - predictions.count("0"), hits)
        )
    check("rule_recommender_hit_rate", expected)


def test_coverage_aggregates_recommendations_from_matching_rules(check):
    recommendations = [
        (*recommendation(basket, MAIN_RULES), basket) for basket in USER_BASKETS
    ]
    expected = []
    for item in {item for item, *_ in recommendations} - {"0"}:
        scores, in_basket = zip(
            *(
                (s, item in b)
                for recommended, s, b in recommendations
                if recommended == item
            )
        )
        expected.append((item, len(scores), sum(in_basket), min(scores), max(scores)))
    check("recommendation_coverage", expected)


def test_targets_shopper_at_exactly_80_percent_confidence(check, tmp_path):
    lines = ["jam tea"] * 4 + ["jam"] + ["pen ink"] * 3 + ["pen"] + ["b7 145 tea"] * 2
    tables = build_shop_rows() | {
        "basket_lines": [(*row, 7, None, MONDAY) for row in enumerate(lines)]
    }
    expected = [("tea", 1, 4, 1.0), ("tea", 2, 1, 1.0), ("b7", 2, 1, 1.0)]
    check("item_target_shoppers", expected, write_tables(tmp_path, tables))


def test_classifier_breaks_ties_by_label(check, tmp_path):
    labelled_lines = [
        ("a", "sound"),
        ("a", "faulty"),
        ("b c", "sound"),
        ("b", "faulty"),
        ("", "sound"),
    ]
    lines = labelled_lines + [(line, None) for line in ("a", "a c", "new", " ")]
    data_dir = write_tables(
        tmp_path, {"trait_lines": [(n, *row) for n, row in enumerate(lines)]}
    )
    check(
        "rule_classifier",
        [(5, "faulty", 0.5), (6, "sound", 1.0), (7, "faulty", None)],
        data_dir,
    )


def test_streaming_recommendations_use_top_ranked_rule(check):
    expected = [
        (n, *recommendation(basket, MAIN_RULES))
        for n, basket in enumerate(USER_BASKETS)
    ]
    check("stream_recommend", expected)


def test_weekly_rules_use_only_sales_before_week_start(check):
    expected = []
    for line_number, (line, timestamp) in enumerate(USERS):
        weekly_rules = brute_force.rules(
            expected_frequent_itemsets(
                baskets_sold_at(*TIMESTAMPS[: TIMESTAMPS.index(timestamp)]),
                92,
                at_least=20,
            )
        )
        expected.append(
            (
                line_number,
                get_week_start(timestamp),
                *recommendation(line.split(), weekly_rules),
            )
        )
    check("stream_recommend_weekly_rules", expected)


def test_open_baskets_ignore_invalid_and_duplicate_scans(check):
    unmatched = [(basket_id, 1, "0", 0.0) for basket_id in (1, 4, *range(6, 19))]
    check(
        "stream_open_basket_recommend",
        [(2, 2, "0", 0.0), (3, 2, "b7", 0.3), *unmatched],
    )


def test_streaming_item_support_counts_distinct_baskets(check):
    counts = {"jam": 2, "145": 2, "b7": 1, "7": 1, "tea": 13}
    check(
        "stream_item_support", [(item, n, n / 17, n >= 2) for item, n in counts.items()]
    )


def test_daily_support_windows_split_at_midnight(check):
    counts = [
        (timestamp, items, count(baskets_sold_at(timestamp), items))
        for timestamp, items in product(TIMESTAMPS, SAVED_ITEMSETS)
    ]
    expected = [
        (t.date(), text(items), n, n / len(baskets_sold_at(t)))
        for t, items, n in counts
        if n
    ]
    check("stream_daily_itemset_support", expected)


def test_cart_support_uses_latest_revision_and_excludes_deleted_carts(check):
    check(
        "stream_cart_itemset_support",
        [("7", 2), ("145 7", 1), ("ink pen", 0), ("unknown", 0)],
    )


def test_monitor_flags_confidence_below_10_percent_with_at_least_20_matches(check):
    expected = []
    for (line_number, (antecedent, consequent, _)), timestamp in product(
        enumerate(SAVED_RULES), TIMESTAMPS
    ):
        if matches := count(baskets_sold_at(timestamp), antecedent):
            hits = count(baskets_sold_at(timestamp), [*antecedent, consequent])
            is_weak = matches >= 20 and 10 * hits < matches
            expected.append(
                (
                    line_number,
                    get_week_start(timestamp),
                    matches,
                    hits,
                    hits / matches,
                    is_weak,
                )
            )
    assert {row[-1] for row in expected} == {True, False}
    check("stream_rule_monitor", expected)
