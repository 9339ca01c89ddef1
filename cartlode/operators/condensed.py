"""Mine minimal, closed and maximal itemsets without enumerating all frequent itemsets.

Only the minimal itemsets (generators) are mined directly. Each closed itemset is the closure of a
minimal one (Pasquier et al., "Discovering Frequent Closed Itemsets for Association Rules", 1999),
and each maximal one is closed. All three results have the columns `items` and `freq`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.functions.thresholds import Support
from cartlode.operators.containment import compute_closures, count_containing
from cartlode.operators.mining import free_itemsets
from cartlode.plans.staging import stage


def minimal_itemsets(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Return the frequent itemsets that have no proper subset with the same support count."""
    free = free_itemsets(baskets, min_support)
    return free.filter(F.col("freq") < F.col("n_baskets")).select("items", "freq")


def closed_itemsets(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Return the frequent itemsets that have no proper superset with the same support count."""
    return compute_closures(baskets, free_itemsets(baskets, min_support)).distinct()


def maximal_itemsets(baskets: DataFrame, min_support: Support) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset.

    These are the closed itemsets that are not contained in any other closed itemset.
    """
    closed = stage(
        closed_itemsets(baskets, min_support).withColumnRenamed("freq", "support")
    )
    superset_counts = count_containing(
        closed.withColumn("basket_id", F.xxhash64("items")), closed
    )
    return superset_counts.filter(F.col("freq") == 1).select(
        "items", F.col("support").alias("freq")
    )
