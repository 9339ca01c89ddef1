"""A small synthetic dataset of edge-case rows, many of them deliberately malformed."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from cartlode.sources.dataset import TABLE_COLUMNS
from tests.helpers import arrow_table

# Near-duplicates, and two characters that sort differently in UTF-16 and code point order.
ITEM_CODES = [
    "7",
    "4208",
    "07",
    "b7",
    "\U0001f34e",
    "\uff21",
    "a\tb",
    "0",
    "e\u0301",
    "\u00e9",
]
ITEM_NAMES = ["rye bread", "Tea", "tea", '"jam', "no #1", "お茶"]

DIRTY_LINES = [
    None,
    "",
    "   ",
    "\t\r",
    " 7  b7 ",
    "\t7 \x0107\r",
    "7 7 7",
    "# 7 b7",
    "\u00a0",
]
DIRTY_COMMA_LINES = [
    None,
    "",
    " \t",
    ",,,",
    "# Tea,tea",
    " #Tea, tea ,",
    "Tea,,Tea,\trye bread\r",
]

ITEMSET_LINES = [
    "7",
    "4208 7",
    "7 4208 7",
    "07 b7 7",
    "unknown",
    "7 unknown",
    "0",
    None,
    " ",
]
RULE_LINES = [
    "07 b7 ---> 0 conf: 0.9",
    "7 7 4208 ---> 07 conf: 7.1E-1",
    "07 ---> b7 conf: 1.0",
    "b7 ---> 7 conf: .6",
    "4208 7 ---> 07 conf: 0.2",
    "7 ---> 7 conf: 0.5\r",
    "7 ---> unknown conf: 0.3",
    "unknown ---> 7 conf: 0.99",
    "7 --> b7 conf: 0.5",
    "---> 7 conf: 0.5",
    "7 ---> 07 b7 conf: 0.5",
    "7 ---> 07 conf: NaN",
    None,
]

# Boundaries of a week, of the periods that queries compare, and of a DST transition.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 2, 1),
    datetime(2025, 2, 16, 23, 59, 59, 999_999),
    datetime(2025, 2, 17),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 10),
]
STORES = [7, 7, 7, 1, 1, 2, None]


def generate_edge_case_rows(seed=5):
    """Generate edge-case rows for each table, keyed by table name."""
    rng = random.Random(seed)

    def sample_items(choices):
        return [
            item
            for index, item in enumerate(choices)
            if rng.random() < 0.7 * 0.75**index
        ]

    def generate_lines(
        count, choices=ITEM_CODES, separator=" ", dirty_lines=DIRTY_LINES
    ):
        lines = [
            separator.join(sample_items(choices)) for _ in range(count)
        ] + dirty_lines
        rng.shuffle(lines)
        return [(3 * index - 10, line) for index, line in enumerate(lines)]

    def generate_timestamp():
        timestamp = datetime(2025, 1, 27) + timedelta(
            minutes=rng.randrange(56 * 24 * 60)
        )
        return rng.choice([timestamp, timestamp, rng.choice(BOUNDARY_TIMESTAMPS)])

    def generate_sale():
        sold_at = generate_timestamp()
        delay = timedelta(hours=rng.choice([0, 24, 90]), microseconds=rng.randrange(2))
        return rng.choice(STORES), rng.choice([sold_at] * 9 + [None]), sold_at + delay

    def generate_pasted_text():
        lines = generate_lines(
            rng.randrange(12), ITEM_NAMES, ",", sample_items(DIRTY_COMMA_LINES[1:])
        )
        return "\n".join(line for _, line in lines)

    texts = [
        None,
        "",
        "# only a comment",
        ",",
        "Tea,tea\n",
        *(generate_pasted_text() for _ in range(8)),
    ]
    labels = ["sound", "faulty", None]
    return {
        "basket_lines": [(*line, *generate_sale()) for line in generate_lines(300)],
        "user_lines": [
            (*line, rng.choice([*STORES, 99]), generate_timestamp())
            for line in generate_lines(40)
        ],
        "term_lines": generate_lines(60),
        "trait_lines": [(*line, rng.choice(labels)) for line in generate_lines(90)],
        "comma_lines": generate_lines(50, ITEM_NAMES, ",", DIRTY_COMMA_LINES),
        "itemset_lines": list(enumerate(ITEMSET_LINES)),
        "rule_lines": list(enumerate(RULE_LINES)),
        "pasted_texts": list(enumerate(texts)),
        "basket_scans": _generate_scans(
            rng,
            [
                (generate_timestamp(), sample_items([*ITEM_CODES, None, ""]))
                for _ in range(70)
            ],
        ),
        "cart_versions": _generate_cart_versions(
            rng,
            lambda: (generate_timestamp(), sample_items([*ITEM_CODES[:4], None, ""])),
        ),
        "events": [
            (rng.choice(STORES), rng.choice([*BOUNDARY_TIMESTAMPS, None]), event_type)
            for _ in range(30)
            for event_type in sample_items(["view", " view", "", None, "buy"])
        ],
        "lineitem": [
            (order, part)
            for order in range(40)
            for part in sample_items([1, 2, 3, 4, 9, None])
        ],
        "part": [(1, "Brand#1"), (2, "Brand#1 "), (3, None), (4, "")],
    }


def write_tables(data_dir, rows_by_table, part="part-0"):
    """Write one Parquet part file to each table's directory."""
    for name, rows in rows_by_table.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(TABLE_COLUMNS[name], rows), path / f"{part}.parquet")
    return data_dir


def _generate_scans(rng, purchases):
    """Generate out-of-order scans with duplicates and gaps of 0, 30 or just over 30 minutes."""
    gaps = [timedelta(0), timedelta(minutes=30), timedelta(minutes=30, microseconds=1)]
    scans = []
    for basket_id, (timestamp, items) in enumerate(
        [*purchases, (BOUNDARY_TIMESTAMPS[0], [None, ""])]
    ):
        shopper_id = rng.choice([1, 1, 1, None, rng.randrange(2, 30)])
        for item in items + items[:1]:
            timestamp += rng.choice(gaps)
            scanned_at = rng.choice([timestamp] * 9 + [None])
            scans.append(
                (len(scans), basket_id, 7, shopper_id, item, scanned_at, timestamp)
            )
    return _duplicate_and_shuffle(rng, scans)


def _generate_cart_versions(rng, generate_state):
    versions = []
    for cart_id in range(40):
        for revision in range(rng.randrange(1, 5)):
            received_at, items = generate_state()
            item_list = rng.choice([items, items, items * 2, None])
            versions.append(
                (cart_id, revision, rng.random() < 0.25, received_at, item_list)
            )
    return _duplicate_and_shuffle(rng, versions)


def _duplicate_and_shuffle(rng, rows):
    with_duplicates = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))
