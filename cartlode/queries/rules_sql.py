"""DuckDB reference SQL for the rule queries."""

from cartlode.queries.sql_parts import (
    ITEM_COUNTS,
    SAVED_RULES,
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    ORDER_BRANDS,
    SCAN_BASKETS,
    baskets,
    comma_baskets,
    containment_join,
    half_up,
    itemsets,
    mined_rules,
    rules,
    statement,
    text,
    tokens,
)

_RULE = f"{text('antecedent')} AS antecedent, consequent"
_RANK = "rank() OVER (ORDER BY score DESC, len(rules.antecedent) DESC)"
_LIFT = "confidence * n / consequent_freq AS lift"
_RULE_TEXT = f"""printf('{{%s}} -> {{%s}}', {text("antecedent", ", ")}, consequent) AS rule_text"""

RANKED_RULES_JOB = statement(
    mined_rules(0.092), f"SELECT {_RULE}, freq, score, {_RANK} AS rule_rank FROM rules"
)

RULES_FROM_SAVED_ITEMSETS_JOB = statement(
    baskets(),
    ITEM_COUNTS,
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    """rules AS (
        SELECT *, list_filter(items, lambda item: item <> consequent) AS antecedent
        FROM (SELECT *, unnest(items) AS consequent FROM listed_counts WHERE len(items) > 1))""",
    f"""SELECT {_RULE}, rules.freq, rules.freq / item_counts.freq AS score
    FROM rules JOIN item_counts ON item = consequent""",
)

CONFIDENCE_RULES_JOB = statement(
    f"""baskets AS (
        SELECT line_id AS id, list_distinct({tokens()}) AS items
        FROM term_lines WHERE line_text IS NOT NULL)""",
    itemsets("greatest(1, ceil(0.092 * n))"),
    rules(),
    f"SELECT {_RULE}, freq, confidence FROM rules",
)

RULES_MIN_CONFIDENCE = statement(
    mined_rules(0.05),
    f"""SELECT {_RULE}, freq, confidence, {_LIFT}, {_RULE_TEXT}
    FROM rules WHERE freq >= 0.8 * antecedent_freq""",
)

RULE_INTEREST_MEASURES = statement(
    mined_rules(0.05),
    """counts AS (
        SELECT antecedent, consequent, freq, n::HUGEINT AS n, freq::HUGEINT AS f,
            antecedent_freq::HUGEINT AS a, consequent_freq::HUGEINT AS c
        FROM rules)""",
    f"""SELECT {_RULE}, freq, n * f / (a * c) AS lift, (n * f - a * c) / (n * n) AS leverage,
        a * (n - c) / nullif(n * (a - f), 0) AS conviction,
        n * (n * f - a * c) ** 2 / nullif(a * c * (n - a) * (n - c), 0) AS chi_square
    FROM counts""",
)

PRODUCTIVE_RULES = statement(
    mined_rules(0.05),
    """compared AS (
        SELECT r.antecedent, r.consequent, r.freq, r.confidence,
            greatest(max(s.confidence), max(r.consequent_freq / r.n)) AS simpler_confidence
        FROM rules AS r
        LEFT JOIN rules AS s ON s.consequent = r.consequent
            AND len(s.antecedent) < len(r.antecedent) AND list_has_all(r.antecedent, s.antecedent)
        GROUP BY ALL)""",
    f"""SELECT {_RULE}, freq, confidence, simpler_confidence
    FROM compared WHERE confidence > simpler_confidence""",
)

PRUNE_UNREACHABLE_RULES = statement(
    mined_rules(0.02),
    "strongest AS (SELECT antecedent AS items, max(score) AS best FROM rules GROUP BY ALL)",
    # Most antecedents are dominated by a single-item subset, so drop those before the self-join.
    f"""contenders AS MATERIALIZED (
        SELECT b.items, b.best
        FROM {containment_join("strongest", "(FROM strongest WHERE len(items) = 1)")}
        GROUP BY ALL HAVING b.best >= max(p.best))""",
    f"""bars AS (
        SELECT b.items, max(p.best) AS bar
        FROM {containment_join("contenders", "contenders")} GROUP BY ALL)""",
    f"SELECT {_RULE}, score FROM rules JOIN bars ON items = rules.antecedent WHERE score >= bar",
)

RULE_LOOKUP_FOR_BASKET = statement(
    mined_rules(0.092),
    f"""matching AS (
        SELECT {_RULE}, score, {_RANK} AS match_rank FROM rules
        WHERE list_has_all(['7', '145', '1945', '6418', 'b7', 'unknown'], rules.antecedent))""",
    "SELECT * FROM matching UNION ALL SELECT '', '0', 0, 1 WHERE NOT EXISTS (FROM matching)",
)

RULE_TABLE_MERGE = statement(
    mined_rules(0.092),
    SAVED_RULES,
    """stored AS (
        SELECT antecedent, consequent, arg_min(score, rule_line_id) AS old_score
        FROM kept GROUP BY ALL)""",
    f"""SELECT {_RULE}, old_score, coalesce(rules.score, old_score) AS score,
        CASE WHEN old_score IS NULL THEN 'inserted'
            WHEN rules.score IS NULL THEN 'kept' ELSE 'updated' END AS status
    FROM stored FULL JOIN rules USING (antecedent, consequent)""",
)

ORDER_BRAND_RULES = statement(
    ORDER_BRANDS,
    itemsets(half_up(0.005)),
    rules(),
    f"""SELECT {text("antecedent", ",")} AS antecedent, consequent, freq, score, confidence, {_LIFT}
    FROM rules""",
)

NAMED_ITEM_RULES = statement(
    comma_baskets(),
    itemsets(half_up(0.05)),
    rules(),
    f"""SELECT {_RULE_TEXT}, freq, freq / n AS support, confidence, {_LIFT}
    FROM rules WHERE 2 * freq >= antecedent_freq""",
)

SCAN_FILE_RULES_JOB = statement(
    SCAN_BASKETS,
    f"exported AS (SELECT id AS line_id, {text()} AS line_text FROM baskets)",
    baskets("read_back", "exported"),
    itemsets(half_up(0.02), source="read_back"),
    rules(),
    f"""SELECT row_number() OVER (ORDER BY score DESC, len(rules.antecedent) DESC,
            {text("rules.antecedent")}, consequent) AS rule_line_id,
        {_RULE}, score
    FROM rules""",
)

KEPT_RULE_RECOUNT = statement(
    baskets(),
    ITEM_COUNTS,
    SAVED_RULES,
    f"""met AS (
        SELECT rule_line_id, count(*) AS n_matched,
            count(*) FILTER (list_contains(b.items, consequent)) AS n_hits
        FROM {containment_join("baskets", "kept", "antecedent")} GROUP BY rule_line_id)""",
    f"""SELECT rule_line_id, {_RULE}, score, coalesce(n_hits, 0) AS freq,
        coalesce(n_hits, 0) / item_counts.freq AS measured_score, n_hits / n_matched AS confidence
    FROM kept LEFT JOIN met USING (rule_line_id) LEFT JOIN item_counts ON item = consequent""",
)

STORE_RULE_DEVIATIONS = statement(
    mined_rules(0.092),
    f"""SELECT store_id, {_RULE}, confidence, count(*) AS n_matched,
        count(*) FILTER (list_contains(b.items, consequent)) AS n_hits,
        (n_hits - n_matched * confidence)
            / nullif(sqrt(n_matched * confidence * (1 - confidence)), 0) AS z_score
    FROM {containment_join("baskets", "rules", "antecedent")} WHERE store_id IS NOT NULL
    GROUP BY store_id, p.antecedent, consequent, confidence
    HAVING n_matched >= 20 AND abs(z_score) >= 4""",
)
