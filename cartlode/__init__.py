"""Market-basket analytics on Spark: frequent itemsets, association rules, recommendations."""

import sys

from pyspark import cloudpickle

from cartlode.functions.thresholds import MinSupport
from cartlode.jobs.recommendation import mine_and_recommend
from cartlode.operators.containment import count_containing
from cartlode.operators.mining import (
    frequent_itemsets,
    frequent_itemsets_by,
    top_itemsets,
)
from cartlode.operators.recommend import recommend, recommend_new_items
from cartlode.operators.rules import association_rules, rank_rules
from cartlode.session import build_session
from cartlode.sources.baskets import (
    baskets_from_lists,
    baskets_from_rows,
    baskets_from_text,
    read_baskets,
    with_item_lists,
)

__version__ = "0.1.0"

__all__ = [
    "MinSupport",
    "association_rules",
    "baskets_from_lists",
    "baskets_from_rows",
    "baskets_from_text",
    "build_session",
    "count_containing",
    "frequent_itemsets",
    "frequent_itemsets_by",
    "mine_and_recommend",
    "rank_rules",
    "read_baskets",
    "recommend",
    "recommend_new_items",
    "top_itemsets",
    "with_item_lists",
]

# Serialize task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
