"""DuckDB reference SQL for the mining queries."""

from cartlode.queries.sql_parts import (
    LIVE_CARTS,
    ORDER_BRANDS,
    SCAN_BASKETS,
    baskets,
    comma_baskets,
    half_up,
    itemsets,
    rules,
    statement,
    text,
)

_SIZED = f"{text()} AS itemset, len(items)::INT AS n_items, freq"

FREQUENT_ITEMSETS_JOB = statement(
    baskets(),
    itemsets(half_up(0.092)),
    f"SELECT {_SIZED}, freq / n AS support FROM itemsets",
)

LONG_LINE_ITEMSETS = statement(
    baskets(table="term_lines"),
    itemsets(half_up(0.092)),
    f"SELECT {_SIZED} FROM itemsets",
)

DENSE_TRAIT_ITEMSETS = statement(
    baskets(table="trait_lines"),
    itemsets(half_up(0.092)),
    f"SELECT {_SIZED} FROM itemsets",
)

COMMA_FILE_REPORT_JOB = statement(
    comma_baskets(),
    itemsets(half_up(0.092)),
    f"""shown AS (
        SELECT len(items)::INT AS n_items, '{{' || {text(separator=", ")} || '}}' AS braced
        FROM itemsets)""",
    """SELECT n_items, count(*) AS n_itemsets,
        '[' || n_items || '] ' || string_agg(braced, ', ' ORDER BY braced) AS report_line
    FROM shown GROUP BY n_items""",
)

PASTED_TEXT_ITEMSETS_JOB = statement(
    """lines AS MATERIALIZED (
        SELECT *, row_number() OVER () AS line_id
        FROM (SELECT text_id, unnest(string_split(body_text, chr(10))) AS line_text
              FROM pasted_texts))""",
    comma_baskets("lines"),
    itemsets(half_up(0.4), group="text_id"),
    f"SELECT grp AS text_id, {text(separator=',')} AS itemset, freq, n AS n_baskets FROM itemsets",
)

ITEMSETS_PER_STORE = statement(
    baskets(where="store_id IS NOT NULL"),
    itemsets(half_up(0.092, at_least=20), group="store_id"),
    f"SELECT grp AS store_id, {text()} AS itemset, freq, n AS n_baskets FROM itemsets",
)

CART_LIST_ITEMSETS_JOB = statement(
    LIVE_CARTS,
    itemsets(half_up(0.092)),
    f"SELECT {text()} AS itemset, freq, freq / n AS support FROM itemsets",
)

EVENT_DAY_ITEMSETS = statement(
    """baskets AS (
        SELECT user_id || '/' || ts::DATE AS id, list(DISTINCT event_type) AS items
        FROM events WHERE id IS NOT NULL AND event_type IS NOT NULL GROUP BY id)""",
    itemsets(half_up(0.01)),
    f"SELECT {text(separator=',')} AS itemset, freq, freq / n AS support FROM itemsets",
)

ORDER_BRAND_ITEMSETS = statement(
    ORDER_BRANDS,
    itemsets(half_up(0.005)),
    f"SELECT {text(separator=',')} AS itemset, freq, freq / n AS support FROM itemsets",
)

REPLICATED_INPUT_ITEMSETS = statement(
    baskets("once"),
    "baskets AS (SELECT id || unnest(['a', 'b', 'c']) AS id, items FROM once)",
    itemsets(half_up(0.092)),
    f"SELECT {text()} AS itemset, freq AS replicated_freq, freq // 3 AS freq FROM itemsets",
)

ITEMSETS_CONTAINING_ITEM = statement(
    baskets("every_basket"),
    "baskets AS (SELECT * FROM every_basket WHERE list_contains(items, '4208'))",
    itemsets(f"(SELECT {half_up(0.01)} FROM (SELECT count(*) AS n FROM every_basket))"),
    f"SELECT {_SIZED}, freq / n AS item_share FROM itemsets WHERE list_contains(items, '4208')",
)

LEVELWISE_ITEMSETS = statement(
    baskets(), itemsets(half_up(0.005), max_size=4), f"SELECT {_SIZED} FROM itemsets"
)

CLOSED_ITEMSETS = statement(
    baskets(table="trait_lines"),
    itemsets(half_up(0.05)),
    rules(),
    f"""SELECT {_SIZED} FROM itemsets
    ANTI JOIN (SELECT antecedent FROM rules WHERE freq = antecedent_freq) ON antecedent = items""",
)

MINIMAL_ITEMSETS = statement(
    baskets(table="trait_lines"),
    itemsets(half_up(0.05)),
    rules(),
    f"""SELECT {_SIZED} FROM itemsets
    ANTI JOIN (SELECT whole_items FROM rules WHERE freq = antecedent_freq) ON whole_items = items
    WHERE freq < n""",
)

MAXIMAL_ITEMSETS = statement(
    baskets(),
    itemsets(half_up(0.02)),
    rules(),
    f"SELECT {_SIZED} FROM itemsets ANTI JOIN rules ON antecedent = items",
)

TOP_K_ITEMSETS = statement(
    SCAN_BASKETS,
    itemsets("1", "short_sets", max_size=2),
    """last_pair AS (
        SELECT freq FROM short_sets WHERE len(items) = 2 ORDER BY freq DESC LIMIT 1 OFFSET 199)""",
    itemsets("coalesce((SELECT freq FROM last_pair), 1)"),
    f"""SELECT row_number() OVER (ORDER BY freq DESC, len(items), {text()})::INT AS itemset_rank,
        {_SIZED}
    FROM itemsets WHERE len(items) > 1 QUALIFY itemset_rank <= 200""",
)

SUPPORT_THRESHOLD_SWEEP = statement(
    baskets(),
    itemsets(half_up(0.02)),
    """settings AS (
        SELECT *, unnest(['half_up', 'ceil']) AS rounding,
            greatest(1, (support_permille * n_baskets + unnest([500, 999])) // 1000) AS min_count
        FROM (SELECT unnest([20, 50, 92, 200, 250, 300, 400]) AS support_permille,
                  (SELECT count(*) FROM baskets) AS n_baskets))""",
    """SELECT support_permille, rounding, n_baskets, s.min_count, count(items) AS n_itemsets,
        coalesce(max(len(items)), 0)::INT AS max_items,
        coalesce(sum(len(items)) FILTER (len(items) > 1), 0)::BIGINT AS n_rules
    FROM settings AS s LEFT JOIN itemsets ON freq >= s.min_count GROUP BY ALL""",
)
