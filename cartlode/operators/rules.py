"""Generate, score and rank single-consequent association rules.

Score and confidence are easily confused. For the rule `A -> c` derived from itemset `I`:

    score      = freq(I) / freq({c})    fraction of baskets with c that also contain A
    confidence = freq(I) / freq(A)      fraction of baskets with A that also contain c

Rule files and recommendations use the score by default.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlode.functions.formats import format_itemset
from cartlode.operators.containment import find_best_matches
from cartlode.plans.lookup import join_lookup
from cartlode.plans.ranking import with_rank
from cartlode.plans.staging import stage


def itemsets_to_rules(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more items into one (`antecedent`, `consequent`) row per item."""
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    antecedent = F.array_remove("items", F.col("consequent"))
    return exploded.withColumn("antecedent", antecedent).drop("items")


def all_items() -> Column:
    """Return a rule's antecedent with its consequent appended."""
    return F.array_append("antecedent", F.col("consequent"))


def scored_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate rules with `consequent_freq` and `score` from itemset counts, per `by` group.

    Rules whose consequent is missing from the itemsets or has zero frequency are dropped.
    """
    return _with_score(itemsets_to_rules(itemsets), itemsets, by)


def confidence_rules(
    itemsets: DataFrame, min_confidence: float = 0.0, by: Sequence[str] = ()
) -> DataFrame:
    """Generate rules that meet `min_confidence`, with `confidence` and `antecedent_freq`."""
    antecedents = itemsets.select(
        *by, F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")
    )
    rules = itemsets_to_rules(itemsets).join(antecedents, [*by, "antecedent"])
    rules = rules.withColumn("confidence", F.try_divide("freq", "antecedent_freq"))
    return rules.filter(F.col("confidence") >= min_confidence)


def association_rules(
    itemsets: DataFrame, min_confidence: float = 0.0, by: Sequence[str] = ()
) -> DataFrame:
    """Generate rules with `score`, `confidence` and `lift` from mined itemsets."""
    rules = _with_score(confidence_rules(itemsets, min_confidence, by), itemsets, by)
    lift = F.col("confidence") * F.col("n_baskets") / F.col("consequent_freq")
    return rules.withColumn("lift", lift)


def with_interest_measures(rules: DataFrame) -> DataFrame:
    """Add `leverage`, `conviction` and `chi_square` to `association_rules`; null if undefined."""
    count_cols = ("n_baskets", "freq", "antecedent_freq", "consequent_freq")
    n, f, a, c = (F.col(name).cast("decimal(18,0)") for name in count_cols)
    # Subtract as decimals: longs can overflow and doubles suffer catastrophic cancellation.
    excess = (n * f - a * c).cast("double")
    n, f, a, c = (F.col(name).cast("double") for name in count_cols)
    return rules.withColumns(
        {
            "leverage": excess / (n * n),
            "conviction": F.try_divide(a * (n - c), n * (a - f)),
            "chi_square": F.try_divide(n * excess * excess, a * c * (n - a) * (n - c)),
        }
    )


def rule_order(
    measure: str = "score", antecedent_col: str = "antecedent"
) -> list[Column]:
    """Return ascending sort keys that rank by highest measure, longest antecedent, then name."""
    return [
        -F.col(measure),
        -F.size(antecedent_col),
        format_itemset(antecedent_col),
        F.col("consequent"),
    ]


def rank_rules(
    rules: DataFrame, rank_col: str = "rule_rank", measure: str = "score"
) -> DataFrame:
    """Rank rules by measure, then antecedent size, both descending, with SQL `RANK` semantics."""
    with_size = rules.withColumn("_size", F.size("antecedent"))
    return with_rank(with_size, [measure, "_size"], rank_col).drop("_size")


def productive_rules(itemsets: DataFrame) -> DataFrame:
    """Return rules whose confidence exceeds `simpler_confidence`.

    `simpler_confidence` is the highest confidence for the same consequent over all proper subsets
    of the antecedent, including the empty set. Each is contained in the antecedent minus one item,
    so a containment join on those finds the best rule without enumerating all 2^n subsets.
    """
    rules = stage(association_rules(itemsets))
    patterns = rules.select(
        F.col("antecedent").alias("items"),
        "consequent",
        F.col("confidence").alias("best"),
        F.size("antecedent").alias("best_size"),
    )
    antecedents = rules.withColumns(
        dict.fromkeys(["basket_id", "items"], F.col("antecedent"))
    )
    sort_keys = [-F.col("best"), F.col("best_size")]
    matches = stage(
        find_best_matches(antecedents, patterns, sort_keys, within="consequent")
    )
    best_subrules = matches.select(
        F.col("antecedent").alias("items"), "consequent", "best"
    )

    candidates = matches.filter(F.col("best_size") == F.size("antecedent")).drop("best")
    subsets = candidates.withColumn("left_out", F.explode("antecedent")).withColumn(
        "items", F.array_remove("antecedent", F.col("left_out"))
    )
    base_rate = F.col("consequent_freq") / F.col("n_baskets")
    return (
        subsets.join(best_subrules, ["items", "consequent"], "left")
        .groupBy("antecedent", "consequent", "freq", "confidence")
        .agg(F.max(F.greatest("best", base_rate)).alias("simpler_confidence"))
        .filter(F.col("confidence") > F.col("simpler_confidence"))
    )


def reachable_rules(rules: DataFrame, measure: str = "score") -> DataFrame:
    """Keep rules that can be a best match: no subset of their antecedent has a better rule."""
    rules = stage(rules)
    max_measures = stage(
        rules.groupBy(F.col("antecedent").alias("items")).agg(
            F.max(measure).alias("_best")
        )
    )
    antecedents = max_measures.select(F.col("items").alias("basket_id"), "items")
    best_subrules = find_best_matches(antecedents, max_measures, [-F.col("_best")])
    joined = rules.join(
        best_subrules.withColumnRenamed("basket_id", "antecedent"), "antecedent"
    )
    return joined.filter(F.col(measure) >= F.col("_best")).drop("_best")


def _with_score(rules: DataFrame, itemsets: DataFrame, by: Sequence[str]) -> DataFrame:
    consequents = itemsets.filter((F.size("items") == 1) & (F.col("freq") > 0)).select(
        *by,
        F.get("items", 0).alias("consequent"),
        F.col("freq").alias("consequent_freq")
    )
    joined = join_lookup(rules, consequents, [*by, "consequent"])
    return joined.withColumn("score", F.col("freq") / F.col("consequent_freq"))
