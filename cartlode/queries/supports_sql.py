"""DuckDB SQL equivalents of the support queries."""

from cartlode.queries.sql_parts import (
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    baskets,
    containment_join,
    half_up,
    itemsets,
    week_start_sql,
    statement,
    text,
)

SAVED_ITEMSET_SUPPORT_JOB = statement(
    baskets(),
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    f"""SELECT line_id, {text()} AS itemset, freq, itemset || ' : ' || freq AS support_line
    FROM listed_lines JOIN listed_counts USING (items)""",
)

BASKET_ITEMSET_MATCHES = statement(
    baskets(),
    SAVED_ITEMSETS,
    f"""matches AS (
        SELECT b.id, count(*) AS n_matched,
            first({text("p.items")} ORDER BY len(p.items) DESC, p.id) AS largest_itemset
        FROM {containment_join("baskets", "listed")} GROUP BY b.id)""",
    """SELECT line_id, coalesce(n_matched, 0) AS n_matched, largest_itemset
    FROM baskets LEFT JOIN matches USING (id)""",
)

ITEMSET_EXTENSION_COUNTS = statement(
    baskets(),
    itemsets(half_up(0.092)),
    f"""met AS (
        SELECT items, added_item, count(*) AS together
        FROM (SELECT p.items, unnest(b.items) AS added_item
              FROM {containment_join("baskets", "itemsets")})
        GROUP BY ALL)""",
    """extensions AS (
        SELECT *, unnest((SELECT list(items[1]) FROM itemsets WHERE len(items) = 1)) AS added_item
        FROM itemsets)""",
    f"""SELECT {text()} AS itemset, added_item, freq AS base_freq,
        coalesce(together, 0) AS extended_freq, extended_freq >= min_count AS is_frequent
    FROM extensions LEFT JOIN met USING (items, added_item)
    WHERE NOT list_contains(items, added_item)""",
)

ITEMSET_WEEKLY_TREND = statement(
    baskets(),
    itemsets(half_up(0.092)),
    f"dated AS (SELECT *, {week_start_sql('sold_at')} AS week_start FROM baskets WHERE sold_at NOTNULL)",
    "weeks AS (SELECT week_start, count(*) AS total FROM dated GROUP BY ALL)",
    f"""met AS (
        SELECT p.items, week_start, count(*) AS hits
        FROM {containment_join("dated", "itemsets")} GROUP BY ALL)""",
    """cells AS (
        SELECT items, week_start, coalesce(hits, 0) AS freq, freq / total AS support
        FROM (SELECT items, unnest((SELECT list(week_start) FROM weeks)) AS week_start
              FROM itemsets)
        JOIN weeks USING (week_start) LEFT JOIN met USING (items, week_start))""",
    f"""SELECT {text("c.items")} AS itemset, c.week_start, c.freq, c.support,
        p.support AS previous_support
    FROM cells AS c
    LEFT JOIN cells AS p ON p.items = c.items AND p.week_start = c.week_start - 7""",
)

EMERGING_ITEMSETS = statement(
    baskets("dated", where="sold_at IS NOT NULL"),
    "baskets AS (SELECT *, sold_at >= '2025-02-17' AS is_after FROM dated)",
    itemsets(half_up(0.05), group="is_after"),
    f"""counts AS (
        SELECT p.items, count(*) FILTER (NOT is_after) AS freq_before,
            count(*) FILTER (is_after) AS freq_after,
            (SELECT count(*) FROM baskets WHERE NOT is_after) AS n_before,
            (SELECT count(*) FROM baskets WHERE is_after) AS n_after
        FROM {containment_join("baskets", "(SELECT DISTINCT items FROM itemsets)")} GROUP BY p.items)""",
    f"""SELECT {text()} AS itemset, freq_before, freq_after,
        (freq_after * n_before) / nullif(freq_before * n_after, 0) AS growth
    FROM counts
    WHERE n_before > 0 AND n_after > 0 AND (freq_after * n_before >= 2 * freq_before * n_after
        OR freq_before * n_after >= 2 * freq_after * n_before)""",
)

INCREMENTAL_ITEMSET_REFRESH = statement(
    baskets(),
    baskets("earlier", where="received_at < '2025-03-10'"),
    itemsets(half_up(0.05), "was", "earlier"),
    itemsets(half_up(0.05)),
    """either AS (
        SELECT items, CASE WHEN was.freq IS NULL THEN 'added'
            WHEN itemsets.freq IS NULL THEN 'dropped' ELSE 'kept' END AS status
        FROM was FULL JOIN itemsets USING (items))""",
    f"""SELECT {text("p.items")} AS itemset,
        count(*) FILTER (received_at < '2025-03-10') AS old_freq, count(*) AS new_freq, status
    FROM {containment_join("baskets", "either")} GROUP BY p.items, status""",
)
