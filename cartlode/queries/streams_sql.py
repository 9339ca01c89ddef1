"""DuckDB SQL equivalents of the streaming queries after all input has been processed."""

from cartlode.queries.sql_parts import (
    ITEM_AND_SCORE,
    ITEM_COUNTS,
    SAVED_RULES,
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    LIVE_CARTS,
    SCAN_BASKETS,
    USERS,
    baskets,
    best_rule,
    containment_join,
    first_saved_rule,
    half_up,
    itemsets,
    mined_rules,
    week_start_sql,
    rules,
    statement,
    text,
)

_DATED = baskets(where="sold_at IS NOT NULL")

STREAM_RECOMMEND = statement(
    mined_rules(0.092),
    USERS,
    best_rule("best"),
    f"SELECT line_id, {ITEM_AND_SCORE} FROM users LEFT JOIN best USING (id)",
)

STREAM_RECOMMEND_WEEKLY_RULES = statement(
    baskets(),
    baskets("arrivals", "user_lines"),
    f"users AS (SELECT *, {week_start_sql('received_at')} AS rules_as_of FROM arrivals)",
    """known AS (
        SELECT * FROM baskets
        JOIN (SELECT DISTINCT rules_as_of FROM users) ON received_at < rules_as_of)""",
    itemsets(half_up(0.092, at_least=20), source="known", group="rules_as_of"),
    rules(),
    best_rule("best", on="p.grp = b.rules_as_of"),
    f"SELECT line_id, rules_as_of, {ITEM_AND_SCORE} FROM users LEFT JOIN best USING (id)",
)

STREAM_OPEN_BASKET_RECOMMEND = statement(
    SCAN_BASKETS,
    SAVED_RULES,
    first_saved_rule("baskets"),
    f"""SELECT id AS basket_id, len(items)::INT AS n_items, {ITEM_AND_SCORE}
    FROM baskets LEFT JOIN winners USING (id)""",
)

STREAM_ITEM_SUPPORT = statement(
    SCAN_BASKETS,
    ITEM_COUNTS,
    f"""SELECT item, freq, freq / n AS support, freq >= {half_up(0.092)} AS is_frequent
    FROM item_counts""",
)

STREAM_DAILY_ITEMSET_SUPPORT = statement(
    _DATED,
    SAVED_ITEMSETS,
    """days AS (
        SELECT items, sold_at::DATE AS sale_date, count(*) OVER (PARTITION BY sale_date) AS total
        FROM baskets)""",
    f"""SELECT sale_date, {text("p.items")} AS itemset, count(*) AS freq, freq / total AS support
    FROM {containment_join("days", "listed")} GROUP BY sale_date, p.items, total""",
)

STREAM_CART_ITEMSET_SUPPORT = statement(
    LIVE_CARTS,
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    f"SELECT {text()} AS itemset, freq FROM listed_counts",
)

STREAM_RULE_MONITOR = statement(
    _DATED,
    SAVED_RULES,
    f"""SELECT rule_line_id, {week_start_sql("sold_at")} AS week_start, count(*) AS n_matched,
        count(*) FILTER (list_contains(b.items, consequent)) AS n_hits,
        n_hits / n_matched AS confidence, n_matched >= 20 AND 10 * n_hits < n_matched AS is_weak
    FROM {containment_join("baskets", "kept", "antecedent")} GROUP BY rule_line_id, week_start""",
)

STREAM_SLIDING_ITEMSETS = statement(
    _DATED,
    f"""windowed AS (
        SELECT id, items, {week_start_sql("sold_at")} - unnest([0, 7, 14, 21]) AS window_start
        FROM baskets)""",
    itemsets(half_up(0.092, at_least=20), source="windowed", group="window_start"),
    f"SELECT grp AS window_start, {text()} AS itemset, freq, n AS n_baskets FROM itemsets",
)

STREAM_SESSION_BASKETS = statement(
    """scans AS (
        SELECT DISTINCT scan_id, shopper_id, item, scanned_at FROM basket_scans
        WHERE shopper_id NOTNULL AND scanned_at NOTNULL AND item <> '')""",
    """pauses AS (
        SELECT *, scanned_at - lag(scanned_at) OVER (PARTITION BY shopper_id ORDER BY scanned_at)
            AS pause
        FROM scans)""",
    """visits AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY shopper_id ORDER BY scanned_at) AS visit
        FROM pauses)""",
    """SELECT shopper_id, min(scanned_at) AS started_at, max(scanned_at) AS ended_at,
        count(*) AS n_scans, string_agg(DISTINCT item, ' ' ORDER BY item) AS itemset
    FROM visits GROUP BY shopper_id, visit""",
)
