"""DuckDB reference SQL for the rule classifier, the only model expressible in SQL."""

from cartlode.queries.sql_parts import (
    baskets,
    containment_join,
    half_up,
    itemsets,
    statement,
)

RULE_CLASSIFIER = statement(
    baskets(table="trait_lines", where="class_label IS NOT NULL"),
    baskets("unjudged", "trait_lines", where="class_label IS NULL"),
    itemsets(half_up(0.02), max_size=3),
    f"""rules AS (
        SELECT p.items, class_label AS predicted, count(*) / freq AS confidence
        FROM {containment_join("baskets", "itemsets")}
        GROUP BY p.items, class_label, freq, min_count HAVING count(*) >= min_count)""",
    f"""best AS (
        SELECT b.id, predicted, confidence FROM {containment_join("unjudged", "rules")}
        QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY confidence DESC, predicted) = 1)""",
    """commonest AS (
        SELECT class_label FROM baskets GROUP BY class_label
        ORDER BY count(*) DESC, class_label LIMIT 1)""",
    """SELECT line_id, coalesce(predicted, (FROM commonest)) AS predicted_label, confidence
    FROM unjudged LEFT JOIN best USING (id)""",
)
