"""DuckDB reference SQL for the pair queries."""

from cartlode.queries.sql_parts import (
    ITEM_COUNTS,
    baskets,
    half_up,
    itemsets,
    statement,
    text,
)

_PAIRS = f"""{baskets()}, {ITEM_COUNTS},
    held AS (
        SELECT * FROM (SELECT id, unnest(items) AS item FROM baskets)
        JOIN item_counts USING (item)),
    pairs AS (
        SELECT a.item AS item_a, b.item AS item_b, a.freq AS freq_a, count(*) AS freq,
            count(*) / (a.freq + b.freq - count(*)) AS overlap
        FROM held AS a JOIN held AS b ON a.id = b.id AND a.item <> b.item
        GROUP BY a.item, b.item, a.freq, b.freq)"""

BOUGHT_TOGETHER_PARTNERS = statement(
    _PAIRS,
    """SELECT item_a AS item,
        row_number() OVER (PARTITION BY item_a ORDER BY freq DESC, item_b)::INT AS partner_rank,
        item_b AS partner, freq, freq / freq_a AS confidence
    FROM pairs WHERE freq >= 2 QUALIFY partner_rank <= 5""",
)

SUBSTITUTE_PAIRS = statement(
    _PAIRS,
    f"common AS (SELECT * FROM item_counts WHERE freq >= {half_up(0.05)})",
    """SELECT a.item AS item_a, b.item AS item_b, a.freq AS freq_a, b.freq AS freq_b,
        coalesce(p.freq, 0) AS freq, a.n * coalesce(p.freq, 0) / (a.freq * b.freq) AS lift
    FROM common AS a JOIN common AS b ON a.item < b.item
    LEFT JOIN pairs AS p ON p.item_a = a.item AND p.item_b = b.item
    WHERE lift < 0.5""",
)

RARE_ITEM_PAIRS = statement(
    _PAIRS,
    """SELECT item_a, item_b, freq, overlap
    FROM pairs WHERE item_a < item_b AND freq >= 5 AND overlap >= 0.5""",
)

ITEM_AFFINITY_GROUPS = statement(
    _PAIRS,
    "links AS MATERIALIZED (SELECT * FROM pairs WHERE freq >= 3 AND overlap >= 0.25)",
    """reach(item, other) AS (
        SELECT DISTINCT item_a, item_a FROM links
        UNION SELECT item, item_b FROM reach JOIN links ON item_a = other)""",
    """SELECT item, min(other) AS group_item, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE item_a = item) AS n_links
    FROM reach GROUP BY item""",
)

GREEDY_PAIR_COVER = statement(
    baskets(),
    itemsets(half_up(0.05), max_size=2),
    f"""holders AS MATERIALIZED (
        SELECT {text()} AS pair, unnest(ids) AS id FROM itemsets_grown WHERE len(items) = 2)""",
    """picks(pick_number, itemset, newly_covered, covered) AS (
        SELECT 0, '', 0::BIGINT, []::BIGINT[]
        UNION ALL (
        WITH best AS (
            SELECT pair, list(id) AS ids
            FROM holders ANTI JOIN (SELECT unnest(covered) AS id FROM picks) USING (id)
            GROUP BY pair ORDER BY count(*) DESC, pair LIMIT 1)
        SELECT pick_number + 1, pair, len(ids), covered || ids
        FROM picks JOIN best ON pick_number < 12))""",
    """SELECT pick_number, itemset, newly_covered, len(covered) AS total_covered
    FROM picks WHERE pick_number > 0""",
)
