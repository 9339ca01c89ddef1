"""Forward chaining: apply association rules to baskets until a fixed point is reached."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlode.kernels.matching import apply_rules
from cartlode.operators.recommend import rules_to_patterns
from cartlode.plans.pattern_join import BroadcastPatterns, distribute_patterns
from cartlode.plans.staging import stage
from cartlode.sources.baskets import with_item_lists


def forward_chain_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `basket_id` with its sorted inferred items (`gained`) and `n_steps`.

    A step adds the consequents of all matching rules at once; `n_steps` counts the steps that
    added an item. If the rules can be broadcast, this takes a single pass. Otherwise each step is
    a pass over the baskets that have not converged.
    """
    patterns = distribute_patterns(rules_to_patterns(rules))
    is_broadcast = isinstance(patterns, BroadcastPatterns)
    result_fields = StructType.fromDDL("gained array<string>, n_steps int")
    schema = StructType([baskets.schema["basket_id"], *result_fields]).toNullable()
    kernel = partial(apply_rules, single_step=not is_broadcast)

    def infer_items(active: DataFrame) -> DataFrame:
        return patterns.meet(active.select("basket_id", "items"), kernel, schema).rows

    inferred = infer_items(baskets)
    if is_broadcast:
        return inferred.withColumn("gained", F.sort_array("gained"))

    gained = F.sort_array(F.array_distinct(F.flatten(F.collect_list("gained")))).alias(
        "gained"
    )
    history, active = inferred.limit(0), with_item_lists(baskets)
    while True:
        step = stage(
            inferred.groupBy("basket_id").agg(gained, F.max("n_steps").alias("n_steps"))
        )
        history = history.union(step)
        changed = step.filter(F.col("n_steps") > 0)
        if changed.isEmpty():
            n_steps = F.sum("n_steps").cast("int").alias("n_steps")
            return history.groupBy("basket_id").agg(gained, n_steps)
        updated_items = F.concat("items", "gained").alias("items")
        active = stage(
            active.join(changed, "basket_id").select("basket_id", updated_items)
        )
        inferred = infer_items(active)
