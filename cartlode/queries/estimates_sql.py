"""DuckDB reference SQL that computes exact values for the approximate queries."""

from cartlode.queries.sql_parts import (
    ITEM_COUNTS,
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    baskets,
    itemsets,
    statement,
    text,
)

SUPPORTS_FROM_FOUR_PERCENT = statement(
    baskets(),
    itemsets("greatest(1, ceil(0.04 * n))"),
    f"SELECT {text()} AS itemset, freq / n AS support FROM itemsets",
)

TERM_COUNTS = statement(
    baskets(table="term_lines"), ITEM_COUNTS, "SELECT item, freq, n FROM item_counts"
)

LISTED_ITEMSET_COUNTS = statement(
    baskets(),
    SAVED_ITEMSETS,
    SAVED_ITEMSET_COUNTS,
    f"SELECT {text()} AS itemset, freq, (SELECT count(*) FROM baskets) AS n FROM listed_counts",
)

SHOPPERS_PER_ITEM = """SELECT item, count(DISTINCT shopper_id) AS n_shoppers
    FROM basket_scans WHERE shopper_id IS NOT NULL AND item <> '' GROUP BY item"""

BASKET_SIZES_PER_STORE = statement(
    baskets(),
    "SELECT store_id, list_sort(list(len(items))) AS sizes FROM baskets GROUP BY ALL",
)
