"""DuckDB reference SQL for the recommendation queries."""

from cartlode.queries.sql_parts import (
    ITEM_AND_SCORE,
    SAVED_RULES,
    ORDER_BRANDS,
    USERS,
    baskets,
    best_rule,
    containment_join,
    first_saved_rule,
    half_up,
    itemsets,
    mined_rules,
    rules,
    statement,
    text,
    tokens,
)

_TRAIN_AND_TEST = f"""{baskets(where="sold_at < '2025-03-10'")},
    {baskets("test", where="sold_at >= '2025-03-10'")}"""

MINE_RULES_RECOMMEND_JOB = statement(
    mined_rules(0.092),
    USERS,
    best_rule("best"),
    f"""SELECT line_id, {ITEM_AND_SCORE}, coalesce(antecedent_size, 0)::INT AS antecedent_size
    FROM users LEFT JOIN best USING (id)""",
)

RECOMMEND_FROM_RULE_FILE_JOB = statement(
    SAVED_RULES,
    USERS,
    first_saved_rule("users"),
    f"""SELECT line_id, row_number() OVER (ORDER BY line_id) AS output_line, {ITEM_AND_SCORE},
        rule_line_id
    FROM users LEFT JOIN winners USING (id)""",
)

RECOMMEND_BY_CONFIDENCE = statement(
    mined_rules(0.02),
    USERS,
    best_rule("best", measure="confidence"),
    """SELECT line_id, coalesce(consequent, '0') AS item, coalesce(confidence, 0) AS confidence,
        coalesce(antecedent_size, 0)::INT AS antecedent_size
    FROM users LEFT JOIN best USING (id)""",
)

RECOMMEND_TOP_NEW_ITEMS = statement(
    mined_rules(0.05),
    USERS,
    f"""candidates AS (
        SELECT line_id, consequent AS item, max(confidence) AS confidence
        FROM {containment_join("users", "rules", "antecedent")}
        WHERE NOT list_contains(b.items, consequent) GROUP BY ALL)""",
    """SELECT line_id,
        row_number() OVER (PARTITION BY line_id ORDER BY confidence DESC, item)::INT AS item_rank,
        item, confidence
    FROM candidates QUALIFY item_rank <= 3""",
)

RECOMMEND_PER_STORE = statement(
    baskets(),
    USERS,
    itemsets(half_up(0.092, at_least=20)),
    itemsets(half_up(0.092, at_least=20), "store_itemsets", group="store_id"),
    rules(),
    rules("store_rules", "store_itemsets"),
    best_rule("overall"),
    best_rule("own", "store_rules", on="p.grp = b.store_id"),
    """SELECT line_id,
        CASE WHEN own.score NOTNULL THEN 'store' WHEN overall.score NOTNULL THEN 'all'
            ELSE 'none' END AS rule_source,
        coalesce(own.consequent, overall.consequent, '0') AS item,
        coalesce(own.score, overall.score, 0) AS score
    FROM users LEFT JOIN own USING (id) LEFT JOIN overall USING (id)""",
)

ORDER_BRAND_RECOMMENDATIONS = statement(
    ORDER_BRANDS,
    itemsets(half_up(0.005)),
    rules(),
    "users AS (SELECT * FROM baskets)",
    best_rule("best"),
    f"SELECT id AS l_orderkey, {ITEM_AND_SCORE} FROM users LEFT JOIN best USING (id)",
)

RECOMMENDATION_COVERAGE = statement(
    mined_rules(0.092),
    USERS,
    best_rule("best"),
    """SELECT consequent AS item, count(*) AS n_baskets,
        count(*) FILTER (list_contains(items, consequent)) AS n_owned,
        min(score) AS lowest_score, max(score) AS highest_score
    FROM users JOIN best USING (id) GROUP BY consequent""",
)

ITEM_TARGET_SHOPPERS = statement(
    mined_rules(0.05),
    """histories AS (
        SELECT shopper_id, list(DISTINCT item) AS items
        FROM basket_scans WHERE shopper_id NOTNULL AND item NOTNULL GROUP BY ALL)""",
    f"""SELECT consequent AS item, shopper_id, count(*) AS n_rules, max(confidence) AS confidence
    FROM {containment_join("histories", "rules", "antecedent")}
    WHERE freq >= 0.8 * antecedent_freq AND NOT list_contains(b.items, consequent)
    GROUP BY consequent, shopper_id""",
)

RULE_CHAIN_CLOSURE = statement(
    SAVED_RULES,
    USERS,
    f"""growth(id, items, n_rounds) AS (
        SELECT id, items, 0 FROM users
        UNION ALL
        SELECT b.id, b.items || list(DISTINCT consequent), n_rounds + 1
        FROM {containment_join("growth", "kept", "antecedent")}
        WHERE score >= 0.6 AND NOT list_contains(b.items, consequent)
        GROUP BY b.id, b.items, n_rounds)""",
    """closed AS (
        SELECT line_id, list_sort(growth.items[len(users.items) + 1:]) AS added, n_rounds
        FROM growth JOIN users USING (id)
        QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY id))""",
    f"""SELECT line_id, {text("added")} AS added_items, len(added)::INT AS n_added, n_rounds
    FROM closed""",
)

RULE_USAGE_COUNTS = statement(
    SAVED_RULES,
    USERS,
    first_saved_rule("users"),
    f"matches AS (SELECT rule_line_id FROM {containment_join('users', 'kept', 'antecedent')})",
    """SELECT rule_line_id,
        (SELECT count(*) FROM matches WHERE rule_line_id = kept.rule_line_id) AS n_matched,
        (SELECT count(*) FROM winners WHERE rule_line_id = kept.rule_line_id) AS n_won,
        (SELECT count(*) FROM winners WHERE rule_line_id = kept.rule_line_id AND is_owned)
            AS n_won_owned
    FROM kept""",
)

RULE_HOLDOUT_CHECK = statement(
    _TRAIN_AND_TEST,
    itemsets(half_up(0.05)),
    rules(),
    f"met AS (SELECT p.items, count(*) AS n FROM {containment_join('test', 'itemsets')} GROUP BY ALL)",
    f"""SELECT {text("antecedent")} AS antecedent, consequent, confidence,
        coalesce(a.n, 0) AS test_matches, coalesce(w.n, 0) AS test_hits,
        test_hits / a.n AS test_confidence
    FROM rules
    LEFT JOIN met AS a ON a.items = rules.antecedent LEFT JOIN met AS w ON w.items = whole_items""",
)

RULE_RECOMMENDER_HIT_RATE = statement(
    mined_rules(0.092),
    USERS,
    f"""cases AS (
        SELECT id, hidden, list_filter(items, lambda item: item <> hidden) AS items
        FROM (SELECT id, items, {tokens()}[-1] AS hidden FROM users WHERE len(items) > 1))""",
    """valued AS (
        SELECT *, unnest(['score', 'confidence']) AS ranking, unnest([score, confidence]) AS worth
        FROM rules)""",
    f"""answers AS (
        SELECT ranking, consequent = hidden AS is_hit
        FROM {containment_join("cases", "valued", "antecedent")}
        WHERE NOT list_contains(b.items, consequent)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY ranking, b.id ORDER BY worth DESC, len(antecedent) DESC, consequent))""",
    """SELECT ranking, (SELECT count(*) FROM cases) AS n_cases, count(is_hit) AS n_answered,
        count(*) FILTER (is_hit) AS n_hits
    FROM (VALUES ('score'), ('confidence')) AS rankings(ranking) LEFT JOIN answers USING (ranking)
    GROUP BY ranking""",
)

TUNE_RULE_THRESHOLDS = statement(
    _TRAIN_AND_TEST,
    itemsets(half_up(0.03)),
    rules(),
    """settings AS (
        SELECT *, unnest([50, 70, 90]) AS confidence_percent
        FROM (VALUES (30), (50), (92)) AS supports(support_permille))""",
    """chosen AS (
        SELECT * FROM settings JOIN rules
        ON freq >= (support_permille * n + 500) // 1000
            AND 100 * freq >= confidence_percent * antecedent_freq)""",
    """sizes AS (
        SELECT support_permille, confidence_percent, count(*) AS n FROM chosen GROUP BY ALL)""",
    f"""predictions AS (
        SELECT DISTINCT support_permille, confidence_percent, b.id, consequent,
            list_contains(b.items, consequent) AS is_correct
        FROM {containment_join("test", "chosen", "antecedent")})""",
    """SELECT support_permille, confidence_percent, coalesce(n, 0) AS n_rules,
        count(id) AS n_predicted, count(*) FILTER (is_correct) AS n_correct
    FROM settings NATURAL LEFT JOIN sizes NATURAL LEFT JOIN predictions GROUP BY ALL""",
)
