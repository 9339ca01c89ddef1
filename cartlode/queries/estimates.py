"""Approximate queries with error bounds. Their reference SQL gives exact values for comparison."""

from pyspark.sql import DataFrame, SparkSession

from cartlode.jobs.learning import estimate_from_summary
from cartlode.operators import estimates
from cartlode.plans.staging import new_staging_path
from cartlode.queries.common import Output, itemset
from cartlode.sources.dataset import Dataset


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a sample at 5% support, estimating each support to within one percentage point."""
    itemsets = estimates.mine_sampled_itemsets(
        Dataset(spark, data_dir).baskets(), 0.05, max_error=0.01
    )
    return itemsets.select(itemset(), "support_estimate")


def heavy_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that occur in at least 1% of documents, in a single pass with bounded memory."""
    baskets = Dataset(spark, data_dir).baskets("term_lines")
    return estimates.find_heavy_hitters(baskets, min_share=0.01, max_error=0.001)


def itemset_support_estimates(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Estimate the counts of the saved itemsets from a compact, stored summary of the baskets."""
    output = output or new_staging_path(spark, "summary")
    dataset = Dataset(spark, data_dir)
    estimated_counts = estimate_from_summary(
        dataset.baskets(), dataset.listed_itemsets(), output
    )
    return estimated_counts.select(itemset(), "freq_estimate")


def item_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per item, to distinguish broad appeal from a few heavy buyers."""
    return estimates.estimate_item_reach(Dataset(spark, data_dir).table("basket_scans"))


def basket_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's basket-size percentiles, which determine its mining cost."""
    baskets = Dataset(spark, data_dir).baskets("basket_lines", "store_id")
    return estimates.compute_size_percentiles(baskets, "store_id", [50, 90, 99])
