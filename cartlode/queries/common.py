"""Output columns and settings shared across queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlode.functions.formats import format_itemset
from cartlode.functions.thresholds import DEFAULT_SUPPORT, MinSupport

# Output directory for a query's files and tables; None means a new staging directory.
Output = str | None

# For potentially small groups, such as one store or week, where itemsets can be frequent by chance.
SMALL_GROUP_SUPPORT = MinSupport(DEFAULT_SUPPORT, at_least=20)

# Each order contains only a few of the many brands, so brand itemsets need a low minimum support.
BRAND_SUPPORT = 0.005

# Train/test split date: earlier data is used for training and later data is held out.
HOLDOUT_START = "2025-03-10"


def line_id() -> Column:
    return F.col("basket_id").alias("line_id")


def itemset(separator: str = " ") -> Column:
    return format_itemset("items", separator).alias("itemset")


def antecedent(separator: str = " ") -> Column:
    return format_itemset("antecedent", separator).alias("antecedent")


def n_items() -> Column:
    return F.size("items").alias("n_items")


def support() -> Column:
    return (F.col("freq") / F.col("n_baskets")).alias("support")
