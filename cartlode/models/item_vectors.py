"""Item embeddings for nearest-neighbour recommendations, even for items too rare for any rule.

The vectors are learned by random indexing: an item's vector is the sum of the vectors of the
baskets containing it, and a basket's is the sum of its items' random index vectors. Items that
co-occur with the same items get similar vectors. This takes one pass and generates no item pairs.
"""

from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.kernels import vectors as kernels
from cartlode.operators.items import number_items, compute_item_counts
from cartlode.operators.pruning import encode_baskets
from cartlode.plans.limits import Limits, small_batches
from cartlode.plans.lookup import join_lookup
from cartlode.plans.sampling import sample_by_key
from cartlode.plans.staging import stage

# An item that occurs in this fraction of the baskets has a context weight of 1/sqrt(2).
_COMMON_ITEM_FRACTION = 1 / 2000
_MAX_CENTRES = 4096
_BLOCKS_PER_QUERY_GROUP = 4
_BLOCK_SCHEMA = (
    "block int, cell long, items array<string>, packed binary, floors array<double>,"
    " cells array<long>"
)
_MATCH_SCHEMA = "item string, neighbour string, similarity double"


def learn_item_vectors(baskets: DataFrame) -> DataFrame:
    """Compute a unit `vector` for every `item`, down-weighting frequent context items."""
    item_counts, n_baskets = compute_item_counts(baskets)
    weight = F.pow(1 + F.col("freq") / (1 + n_baskets * _COMMON_ITEM_FRACTION), -0.5)
    quantized_weight = F.ceil(weight * ((1 << kernels.WEIGHT_BITS) - 1))
    item_codes = number_items(item_counts, "number").withColumn(
        "code", F.shiftleft("number", kernels.WEIGHT_BITS) + quantized_weight
    )
    partial_sums = encode_baskets(baskets, item_codes).mapInArrow(
        kernels.context_sums, "code long, vector array<float>"
    )
    vector_sum = F.expr(
        f"array({', '.join(f'sum(vector[{dim}])' for dim in range(kernels.DIMENSIONS))})"
    )
    norm = F.sqrt(F.aggregate("total", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.zip_with(
        "total", F.array_repeat(norm, kernels.DIMENSIONS), F.try_divide
    )
    totals = partial_sums.groupBy("code").agg(vector_sum.alias("total"))
    item_totals = join_lookup(totals, item_codes.select("code", "item"), ["code"])
    return item_totals.select("item", unit_vector.cast("array<float>").alias("vector"))


def find_nearest_items(vectors: DataFrame, k: int, block_size: int = 4096) -> DataFrame:
    """Find the `k` nearest items per `item`: `neighbour_rank`, `neighbour`, cosine `similarity`.

    The search is exact at any scale. Items are assigned to cells around sampled centres, and large
    cells are split into blocks of about `block_size`. An item's own block gives a lower bound on
    its k-th best similarity. It is then compared with all blocks of cells that could exceed it.

    Each vector is shuffled once, into its block. Blocks are joined without a further shuffle, and
    a task emits only the top `k` matches per item. If the vectors do not cluster, computation and
    block reads are quadratic in the number of items.
    """
    spark = vectors.sparkSession
    n_items = vectors.count()
    n_centres = min(n_items // block_size + 1, _MAX_CENTRES)
    centres = kernels.matrix(
        sample_by_key(vectors, n_centres, "item").toArrow()["vector"]
    )
    schema = "item string, packed binary, cell long, cosine float"
    assignments = stage(
        vectors.mapInArrow(partial(kernels.nearest_centres, centres=centres), schema)
    )

    n_blocks = [1] * len(centres)
    min_cosines = np.ones(len(centres))
    for cell, size, min_cosine in (
        assignments.groupBy("cell").agg(F.count("*"), F.min("cosine")).collect()
    ):
        n_blocks[cell], min_cosines[cell] = -(-size // block_size), min_cosine
    cells = kernels.Cells(centres, min_cosines)
    *block_offsets, total_blocks = accumulate(n_blocks, initial=0)
    block_id = _lookup_by_cell(block_offsets) + F.pmod(
        F.xxhash64("item", "cell"), _lookup_by_cell(n_blocks)
    )

    # Each partition is a group of query blocks. A task scans one candidate shard for one group.
    n_query_groups = max(
        4 * spark.sparkContext.defaultParallelism,
        -(-total_blocks // _BLOCKS_PER_QUERY_GROUP),
    )
    blocks = stage(
        assignments.select(
            "item", "packed", "cell", block_id.cast("int").alias("block")
        )
        .repartitionById(min(n_query_groups, total_blocks) or 1, "block")
        .groupBy("block")
        .applyInArrow(
            lambda members: kernels.pack_block(members, cells, k), _BLOCK_SCHEMA
        )
    )
    shards = blocks.coalesce(n_items // Limits.of(spark).task_candidates + 1)
    candidate_blocks = shards.select(
        F.struct("block", "cell", "items", "packed").alias("hosts")
    )
    query_blocks = blocks.select(F.struct("*").alias("visitors")).hint(
        "shuffle_replicate_nl"
    )
    block_pairs = candidate_blocks.join(
        query_blocks, F.array_contains("visitors.cells", F.col("hosts.cell"))
    )
    with small_batches(spark):
        matches = stage(
            block_pairs.mapInArrow(
                partial(kernels.nearest, cells=cells, k=k), _MATCH_SCHEMA
            )
        )
    rank_window = Window.partitionBy("item").orderBy(F.desc("similarity"), "neighbour")
    return (
        matches.withColumn("neighbour_rank", F.row_number().over(rank_window))
        .filter(F.col("neighbour_rank") <= k)
        .select("item", "neighbour_rank", "neighbour", "similarity")
    )


def _lookup_by_cell(values: list[int]) -> Column:
    return F.get(F.lit(values).cast("array<long>"), F.col("cell").cast("int"))
