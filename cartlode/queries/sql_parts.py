"""Shared common table expressions (CTEs) and fragments for the DuckDB reference SQL.

The SQL follows the definitions as directly as possible and shares no logic with the Spark code,
so the two implementations can be validated against each other.
"""


def statement(*parts: str) -> str:
    """Build a SQL statement from CTEs, with the last argument as the final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def tokens(separator: str = " ") -> str:
    """Build an expression that splits `line_text` into trimmed, non-empty tokens."""
    trim_expr = r"regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    tokens_expr = f"list_transform(string_split(line_text, '{separator}'), lambda piece: {trim_expr})"
    return f"list_filter({tokens_expr}, lambda piece: piece <> '')"


def text(items: str = "items", separator: str = " ") -> str:
    return f"array_to_string({items}, '{separator}')"


def week_start_sql(timestamp: str) -> str:
    return f"date_trunc('week', {timestamp})::DATE"


def half_up(min_support: float | str, at_least: int = 1) -> str:
    """Build an expression for the minimum support count of `n` baskets, rounded half up."""
    return f"greatest({at_least}, floor({min_support} * n + 0.5))"


def baskets(
    name: str = "baskets", table: str = "basket_lines", where: str = "true"
) -> str:
    """Build a CTE with `id`, sorted `items` and all source columns for each line with items."""
    return f"""{name} AS (
        SELECT line_id AS id, list_sort(list_distinct({tokens()})) AS items, *
        FROM {table} WHERE len(items) > 0 AND {where})"""


def comma_baskets(table: str = "comma_lines") -> str:
    """Build the `baskets` CTE from comma-separated lines, skipping blank lines and comments."""
    return rf"""baskets AS (
        SELECT line_id AS id, list_sort(list_distinct({tokens(",")})) AS items, *
        FROM {table}
        WHERE regexp_matches(line_text, '[^\x00-\x20]') AND NOT starts_with(line_text, '#'))"""


def itemsets(
    min_count: str,
    name: str = "itemsets",
    source: str = "baskets",
    group: str = "0",
    max_size: int | None = None,
) -> str:
    """Build CTEs that mine frequent itemsets, with `grp`, `items`, `freq`, `n` and `min_count`.

    Each frequent itemset is extended recursively using only the baskets that contain it.
    """
    size_predicate = f"len(items) < {max_size}" if max_size else "true"
    return f"""{name}_sizes AS (
        SELECT *, {min_count} AS min_count
        FROM (SELECT {group} AS grp, count(*) AS n FROM {source} GROUP BY grp)),
    {name}_held AS (
        SELECT * FROM (SELECT {group} AS grp, id, unnest(items) AS item FROM {source})
        JOIN {name}_sizes USING (grp)
        QUALIFY count(*) OVER (PARTITION BY grp, item) >= min_count),
    {name}_grown(grp, items, ids) AS (
        SELECT grp, [item], list(id) FROM {name}_held GROUP BY grp, item
        UNION ALL (
        WITH parents AS MATERIALIZED (
            SELECT *, row_number() OVER () AS parent FROM {name}_grown WHERE {size_predicate}),
        children AS (
            SELECT parent, item, list(id) AS ids
            FROM (SELECT parent, grp, items[-1] AS last_item, unnest(ids) AS id FROM parents)
            JOIN {name}_held USING (grp, id)
            WHERE item > last_item GROUP BY parent, item HAVING count(*) >= min(min_count))
        SELECT grp, list_append(items, item), children.ids
        FROM children JOIN parents USING (parent))),
    {name} AS (
        SELECT grp, items, len(ids) AS freq, n, min_count
        FROM {name}_grown JOIN {name}_sizes USING (grp))"""


def rules(name: str = "rules", source: str = "itemsets") -> str:
    """Build a CTE of all single-consequent rules with their counts, `score` and `confidence`."""
    # Both joins always match. Outer joins prevent the optimizer from reordering them into a
    # Cartesian product within each `grp`.
    return f"""{name} AS (
        SELECT whole.grp, a.items AS antecedent, consequent, whole.items AS whole_items,
            whole.freq, whole.n, a.freq AS antecedent_freq, c.freq AS consequent_freq,
            whole.freq / c.freq AS score, whole.freq / a.freq AS confidence
        FROM (
            SELECT *, list_filter(items, lambda item: item <> consequent) AS rest
            FROM (SELECT *, unnest(items) AS consequent FROM {source} WHERE len(items) > 1)
        ) AS whole
        LEFT JOIN {source} AS a ON a.grp = whole.grp AND a.items = rest
        LEFT JOIN {source} AS c ON c.grp = whole.grp AND c.items = [consequent])"""


def mined_rules(min_support: float) -> str:
    """Build the `baskets`, `itemsets` and `rules` CTEs from `basket_lines`."""
    return f"{baskets()}, {itemsets(half_up(min_support))}, {rules()}"


def containment_join(
    source: str, patterns: str, column: str = "items", on: str = "true"
) -> str:
    """Build a FROM clause joining each basket `b` to every non-empty pattern `p` it contains."""
    return f"""(SELECT *, unnest(items) AS held FROM {source}) AS b
        JOIN {patterns} AS p
        ON p.{column}[1] = b.held AND {on} AND list_has_all(b.items, p.{column})"""


def best_rule(
    name: str, source: str = "rules", measure: str = "score", on: str = "true"
) -> str:
    """Build a CTE with the top-ranked matching rule, if any, for each `id` in `users`."""
    return f"""{name} AS (
        SELECT b.id, consequent, {measure}, len(antecedent) AS antecedent_size
        FROM {containment_join("users", source, "antecedent", on)}
        QUALIFY 1 = row_number() OVER (PARTITION BY b.id
            ORDER BY {measure} DESC, len(antecedent) DESC, {text("antecedent")}, consequent))"""


def first_saved_rule(source: str) -> str:
    """Build the `winners` CTE with each basket's first matching rule in `kept`, if any."""
    return f"""winners AS (
        SELECT b.id, rule_line_id, consequent, score, list_contains(b.items, consequent) AS is_owned
        FROM {containment_join(source, "kept", "antecedent")}
        QUALIFY rule_line_id = min(rule_line_id) OVER (PARTITION BY b.id))"""


USERS = baskets("users", "user_lines")

ITEM_COUNTS = """item_counts AS (
    SELECT item, count(*) AS freq, (SELECT count(*) FROM baskets) AS n
    FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item)"""

SAVED_ITEMSETS = f"""{baskets("listed_lines", "itemset_lines")},
    listed AS (SELECT items, min(id) AS id FROM listed_lines GROUP BY items)"""

SAVED_ITEMSET_COUNTS = f"""listed_counts AS (
    SELECT items, coalesce(freq, 0) AS freq FROM listed
    LEFT JOIN (SELECT p.id, count(*) AS freq FROM {containment_join("baskets", "listed")} GROUP BY p.id)
    USING (id))"""

SAVED_RULES = rf"""kept AS (
    SELECT line_id AS rule_line_id, list_sort(list_distinct(words[:-5])) AS antecedent,
        words[-3] AS consequent, try_cast(words[-1] AS DOUBLE) AS score
    FROM (SELECT line_id, {tokens()} AS words FROM rule_lines)
    WHERE len(words) >= 5 AND words[-4] = '--->' AND words[-2] = 'conf:'
        AND regexp_full_match(words[-1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))"""

SCAN_BASKETS = """baskets AS (
    SELECT basket_id AS id, list_sort(list(DISTINCT item)) AS items
    FROM basket_scans WHERE item <> '' GROUP BY basket_id)"""

LIVE_CARTS = """baskets AS (
    SELECT cart_id AS id, revision,
        list_sort(list_distinct(list_filter(coalesce(item_list, []), lambda i: i <> ''))) AS items
    FROM cart_versions
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY revision DESC) = 1
        AND NOT is_deleted)"""

ITEM_AND_SCORE = "coalesce(consequent, '0') AS item, coalesce(score, 0) AS score"

ORDER_BRANDS = """baskets AS (
    SELECT l_orderkey AS id, list(DISTINCT p_brand) AS items
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL GROUP BY id)"""
