"""Queries that generate, evaluate and prune association rules."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartlode.functions.formats import format_readable_rule
from cartlode.functions.thresholds import DEFAULT_SUPPORT
from cartlode.jobs.preparation import BASKET_FILE, export_scan_baskets
from cartlode.jobs.rule_table import RuleTable
from cartlode.jobs.rules import (
    RULE_FILE,
    mine_confidence_rules,
    mine_rules,
    rules_from_saved_itemsets,
)
from cartlode.operators import rules as derive
from cartlode.operators.evaluation import recount_rules, find_rule_deviations
from cartlode.operators.mining import frequent_itemsets
from cartlode.operators.recommend import explain_basket
from cartlode.plans.staging import new_staging_path
from cartlode.queries.common import BRAND_SUPPORT, Output, antecedent, support
from cartlode.sources.baskets import parse_baskets
from cartlode.sources.dataset import Dataset
from cartlode.sources.pattern_files import read_rules
from cartlode.sources.results import ResultFolder

EXAMPLE_BASKET = ("7", "145", "1945", "6418", "b7", "unknown")


def ranked_rules_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Mine, score and rank all rules from the basket file, writing the support and rule files."""
    output = output or new_staging_path(spark, "rules")
    lines = Dataset(spark, data_dir).table("basket_lines")
    ranked = derive.rank_rules(mine_rules(spark, lines, output))
    return ranked.select(antecedent(), "consequent", "freq", "score", "rule_rank")


def rules_from_saved_itemsets_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Generate scored rules from the saved itemset file to resume after the mining stage."""
    output = output or new_staging_path(spark, "rules")
    dataset = Dataset(spark, data_dir)
    rules = rules_from_saved_itemsets(
        spark, dataset.table("itemset_lines"), dataset.table("basket_lines"), output
    )
    return rules.select(antecedent(), "consequent", "freq", "score")


def confidence_rules_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Mine rules and their confidence from documents, rounding the minimum support count up."""
    output = output or new_staging_path(spark, "confidence-rules")
    lines = Dataset(spark, data_dir).table("term_lines")
    rules = mine_confidence_rules(spark, lines, output)
    return rules.select(antecedent(), "consequent", "freq", "confidence")


def rules_min_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable rules at 5% support with at least 80% confidence."""
    rules = derive.association_rules(
        _itemsets(spark, data_dir, 0.05), min_confidence=0.8
    )
    return rules.select(
        antecedent(),
        "consequent",
        "freq",
        "confidence",
        "lift",
        format_readable_rule().alias("rule_text"),
    )


def rule_interest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, leverage, conviction and chi-square for every rule at 5% support.

    These measures distinguish real associations from co-occurrence due to item popularity.
    """
    rules = derive.association_rules(_itemsets(spark, data_dir, 0.05))
    return derive.with_interest_measures(rules).select(
        antecedent(),
        "consequent",
        "freq",
        "lift",
        "leverage",
        "conviction",
        "chi_square",
    )


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules at 5% support with higher confidence than all of their generalizations."""
    rules = derive.productive_rules(_itemsets(spark, data_dir, 0.05))
    return rules.select(
        antecedent(), "consequent", "freq", "confidence", "simpler_confidence"
    )


def prune_unreachable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules at 2% support and prune dominated ones, leaving recommendations unchanged."""
    rules = derive.reachable_rules(
        derive.scored_rules(_itemsets(spark, data_dir, 0.02))
    )
    return rules.select(antecedent(), "consequent", "score")


def rule_lookup_for_basket(
    spark: SparkSession, data_dir: str, basket: Iterable[str] = EXAMPLE_BASKET
) -> DataFrame:
    """Rank the mined rules that match a basket, best first, to explain its recommendation."""
    rules = derive.scored_rules(_itemsets(spark, data_dir, DEFAULT_SUPPORT))
    return explain_basket(rules, basket).select(
        antecedent(), "consequent", "score", "match_rank"
    )


def rule_table_merge(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Upsert newly mined rules into the curated rules and report the old and new scores."""
    output = output or new_staging_path(spark, "rule-table")
    table = RuleTable(spark, output)
    table.load(Dataset(spark, data_dir).table("rule_lines"))
    report = table.merge(
        derive.scored_rules(_itemsets(spark, data_dir, DEFAULT_SUPPORT))
    )
    return report.select(antecedent(), "consequent", "old_score", "score", "status")


def order_brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand association rules from warehouse orders at 0.5% support."""
    orders = Dataset(spark, data_dir).order_brands()
    rules = derive.association_rules(frequent_itemsets(orders, BRAND_SUPPORT))
    return rules.select(
        antecedent(","), "consequent", "freq", "score", "confidence", "lift"
    )


def named_item_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine readable rules from comma-separated item names at 5% support and 50% confidence."""
    lines = Dataset(spark, data_dir).table("comma_lines")
    itemsets = frequent_itemsets(parse_baskets(lines, ",", skip_comments=True), 0.05)
    return derive.association_rules(itemsets, min_confidence=0.5).select(
        format_readable_rule().alias("rule_text"),
        "freq",
        support(),
        "confidence",
        "lift",
    )


def scan_file_rules_job(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Export scans to a basket text file, mine it at 2% support and read back the rule file."""
    folder = ResultFolder(output or new_staging_path(spark, "scan-rules"))
    export_scan_baskets(Dataset(spark, data_dir).table("basket_scans"), folder.root)
    mine_rules(spark, folder.path(BASKET_FILE), folder.root, 0.02)
    saved_rules = read_rules(spark, folder.path(RULE_FILE)).rules
    return saved_rules.select("rule_line_id", antecedent(), "consequent", "score")


def kept_rule_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curated rule's estimated score with its observed score and confidence."""
    dataset = Dataset(spark, data_dir)
    return recount_rules(dataset.baskets(), dataset.kept_rules()).withColumn(
        "antecedent", antecedent()
    )


def store_rule_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores where a rule's confidence deviates significantly from its global confidence."""
    baskets = Dataset(spark, data_dir).baskets("basket_lines", "store_id")
    itemsets = frequent_itemsets(baskets, DEFAULT_SUPPORT)
    return find_rule_deviations(
        baskets, itemsets, "store_id", min_sigmas=4, min_matches=20
    ).select(
        "store_id",
        antecedent(),
        "consequent",
        "confidence",
        "n_matched",
        "n_hits",
        "z_score",
    )


def _itemsets(spark: SparkSession, data_dir: str, min_support: float) -> DataFrame:
    return frequent_itemsets(Dataset(spark, data_dir).baskets(), min_support)
