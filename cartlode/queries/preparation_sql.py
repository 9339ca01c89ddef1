"""DuckDB reference SQL for the preparation queries."""

from cartlode.queries.sql_parts import (
    ITEM_COUNTS,
    LIVE_CARTS,
    SCAN_BASKETS,
    baskets,
    comma_baskets,
    half_up,
    statement,
    text,
    tokens,
)

_PRUNED = f"""{baskets()}, {ITEM_COUNTS},
    pruned AS (
        SELECT id, count(*) AS n_items,
            coalesce(list(item ORDER BY freq DESC, item) FILTER (freq >= {half_up(0.092)}), [])
                AS items
        FROM (SELECT id, unnest(items) AS item FROM baskets) JOIN item_counts USING (item)
        GROUP BY id)"""

BASKET_FILE_AUDIT = statement(
    f"lines AS (SELECT *, {tokens()} AS words FROM basket_lines)",
    """SELECT store_id, count(*) AS n_lines,
        count(*) FILTER (line_text IS NULL) AS n_null,
        count(*) FILTER (len(words) = 0) AS n_blank,
        count(*) FILTER (len(words) > 0) AS n_baskets,
        count(*) FILTER (len(words) > list_unique(words)) AS n_with_repeats,
        count(*) FILTER (starts_with(line_text, '#')) AS n_hash,
        count(*) FILTER (received_at > sold_at + INTERVAL 24 HOURS) AS n_late,
        coalesce(max(list_unique(words)), 0)::INT AS max_items
    FROM lines GROUP BY store_id""",
)

INGEST_BASKET_LINES = statement(
    baskets(),
    f"""SELECT line_id, store_id, sold_at::DATE AS sale_date, {text()} AS itemset,
        len(items)::INT AS n_items
    FROM baskets""",
)

BASKETS_FROM_SCANS = statement(
    SCAN_BASKETS,
    f"""SELECT basket_id, {text()} AS itemset, len(items)::INT AS n_items,
        count(DISTINCT scan_id) AS n_scans, min(scanned_at) AS started_at
    FROM baskets JOIN basket_scans ON basket_id = id GROUP BY basket_id, items""",
)

ENCODE_NAMED_BASKETS = statement(
    comma_baskets(),
    ITEM_COUNTS,
    "codes AS (SELECT item, row_number() OVER (ORDER BY freq DESC, item) AS code FROM item_counts)",
    """SELECT line_id, string_agg(code, ' ' ORDER BY code) AS coded_line, count(*)::INT AS n_items
    FROM (SELECT line_id, unnest(items) AS item FROM baskets) JOIN codes USING (item)
    GROUP BY line_id""",
)

CART_TABLE_UPSERT = statement(
    LIVE_CARTS,
    f"SELECT id AS cart_id, revision, {text()} AS itemset, len(items)::INT AS n_items FROM baskets",
)

ITEM_SUPPORT_RANKED = statement(
    baskets(),
    ITEM_COUNTS,
    f"""SELECT item, freq, freq / n AS support, freq >= {half_up(0.092)} AS is_frequent,
        rank() OVER (ORDER BY freq DESC) AS item_rank
    FROM item_counts""",
)

PRUNE_BASKETS_BY_FREQUENCY = statement(
    _PRUNED,
    f"""SELECT id AS line_id, {text()} AS kept_items, len(items)::INT AS n_kept,
        (n_items - len(items))::INT AS n_dropped
    FROM pruned""",
)

MERGE_EQUAL_PRUNED_BASKETS = statement(
    _PRUNED,
    f"""SELECT {text("list_sort(items)")} AS itemset, len(items)::INT AS n_items, count(*) AS weight
    FROM pruned WHERE len(items) > 0 GROUP BY items""",
)

CONDITIONAL_PATTERN_BASES = statement(
    _PRUNED,
    f"""SELECT items[place] AS item, {text("items[:place - 1]")} AS prefix_items, count(*) AS weight
    FROM (SELECT items, unnest(generate_series(2, len(items))) AS place FROM pruned)
    GROUP BY ALL""",
)
