"""A synthetic dataset of 200 sales, with tied counts and counts exactly at the query thresholds."""

from datetime import datetime, timedelta
from fractions import Fraction

from tests import brute_force
from tests.odd_tables import generate_edge_case_rows

# The last timestamp of one period, the first of the next, and the start of the held-out weeks.
SUNDAY_NIGHT = datetime(2025, 2, 16, 23, 59, 59, 999_999)
MONDAY = datetime(2025, 2, 17)
HELD_OUT = datetime(2025, 3, 10)

# Number of sales per distinct basket line at those three timestamps and with a null timestamp.
_SALE_COUNTS = {
    "7 145": (16, 12, 8, 4),
    "7 145 b7": (8, 4, 4, 2),
    "7": (20, 18, 10, 4),
    "b7 1945": (4, 5, 5, 3),
    "tea": (12, 9, 7, 2),
    "tea 7": (4, 4, 2, 0),
    "jam tea": (2, 3, 1, 2),
    "jam": (1, 0, 1, 0),
    "pen ink": (8, 1, 0, 0),
    "145": (5, 4, 2, 3),
}
SALES = [
    (set(line.split()), sold_at)
    for line, counts in _SALE_COUNTS.items()
    for sold_at, n in zip((SUNDAY_NIGHT, MONDAY, HELD_OUT, None), counts)
    for _ in range(n)
]
BASKETS = [items for items, _ in SALES]
USERS = [
    (line, timestamp)
    for line in ("7 145", "145 7 145", "b7 7", "7 145 b7", "tea 7", "145", "nail ink")
    for timestamp in (SUNDAY_NIGHT, MONDAY, HELD_OUT)
]
SAVED_RULES = [
    (("145", "7"), "b7", 0.3),
    (("7",), "tea", 0.9),
    (("7",), "145", 0.9),
    (("7",), "tea", 0.1),
    (("nail",), "unknown", 0.5),
]
SAVED_ITEMSETS = [("7",), ("145", "7"), ("ink", "pen"), ("unknown",)]
# (basket ID, shopper ID, item)
SCANS = [
    (1, 1, "jam"),
    (1, 1, "jam"),
    (2, 1, "145"),
    (2, 1, "b7"),
    (3, 2, "7"),
    (3, 2, "145"),
]
SCANS += [
    (4, None, "jam"),
    (5, 3, None),
    (5, 3, ""),
    *((n, 4, "tea") for n in range(6, 19)),
]
# (cart ID, revision, deleted flag, items)
CARTS = [
    (1, 2, False, ["7", "145"]),
    (1, 1, False, ["pen", "ink"]),
    (2, 1, False, ["7"]),
]
CARTS += [(2, 2, True, ["7"]), (3, 1, True, None), (3, 2, False, ["7", "7", None, ""])]


def build_shop_rows():
    """Build the rows for each table, keyed by table name."""
    sales = [
        (" ".join(items), 7, sold_at, sold_at or HELD_OUT) for items, sold_at in SALES
    ]
    empty_sales = [
        (None, None, MONDAY, MONDAY + timedelta(days=1)),
        (" \t", None, MONDAY, HELD_OUT),
    ]
    rule_lines = [
        f"{' '.join(antecedent)} ---> {consequent} conf: {score}"
        for antecedent, consequent, score in SAVED_RULES
    ]
    return generate_edge_case_rows() | {
        "basket_lines": [(n, *row) for n, row in enumerate(sales + empty_sales)],
        "user_lines": [
            (n, line, 7, timestamp) for n, (line, timestamp) in enumerate(USERS)
        ],
        "rule_lines": list(enumerate([*rule_lines, "7 ---> tea"])),
        "itemset_lines": list(enumerate([*map(" ".join, SAVED_ITEMSETS), "7 145 7"])),
        "basket_scans": [
            (n, basket_id, 7, *rest, MONDAY, MONDAY)
            for n, (basket_id, *rest) in enumerate(SCANS)
        ],
        "cart_versions": [(*state, MONDAY, items) for *state, items in CARTS],
    }


def threshold(baskets, permille, at_least=1):
    return max(at_least, int(Fraction(permille * len(baskets), 1000) + Fraction(1, 2)))


def expected_frequent_itemsets(baskets, permille, at_least=1):
    return brute_force.itemsets(baskets, threshold(baskets, permille, at_least))


def baskets_sold_at(*timestamps):
    return [items for items, sold_at in SALES if sold_at in timestamps]


def get_week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())
