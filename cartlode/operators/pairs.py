"""Item co-occurrence counts over the full vocabulary, including the long tail.

Items are partitioned into tiles. Each basket is shuffled to its items' tiles, and each tile counts
co-occurrences for its own items. The number of tiles scales with the number of shuffled item codes,
and hot items are salted across several tiles to avoid skew.

With many tiles, a basket of n rare items would still shuffle n^2/2 codes. Prefix filtering avoids
this for long baskets: if an item occurs in too few long baskets for a pair to qualify on those
alone, each of its qualifying pairs must also occur in a short basket. Its long baskets are deferred
to a second pass that counts only those candidates. No basket is truncated and all counts are exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlode.kernels import pairs as kernels
from cartlode.operators.items import explode_items
from cartlode.operators.pruning import encode_baskets
from cartlode.plans.limits import Limits
from cartlode.plans.lookup import join_lookup
from cartlode.plans.staging import stage
from cartlode.sources.baskets import has_more_items_than, with_item_lists

# Tile capacity in item codes, as a multiple of the per-task basket limit.
_CODES_PER_BASKET = 16
# Approximate cutoffs for salting an item (fraction of a tile) and for common items (of baskets).
_TILE_FRACTION = 1 / 10
_COMMON_ITEM_FRACTION = 1 / 200


class PairSearch:
    """Find pairs that co-occur in at least `min_count` baskets and `min_share` of each item's.

    If `among`, a DataFrame of distinct `item` values, is given, only those items are paired.
    """

    def __init__(
        self,
        baskets: DataFrame,
        min_count: int,
        min_share: float,
        among: DataFrame | None,
    ) -> None:
        spark = baskets.sparkSession
        limits = Limits.of(baskets.sparkSession)
        self._baskets = baskets
        self._min_count = min_count
        self._min_share = min_share
        self._is_long = has_more_items_than(baskets, limits.few_items)
        stats = _compute_item_stats(baskets, limits.few_items)
        n_baskets, n_codes = stats.filter(F.isnull("item")).select(
            "freq", "load"
        ).first() or (0, 0)
        items = stats.dropna().filter(F.col("freq") >= min_count)
        items = items if among is None else stage(items.join(among, "item", "semi"))

        tile_capacity = _CODES_PER_BASKET * limits.task_baskets
        n_long = F.col("n_long")
        is_deferred = (n_long > 0) & (
            (n_long < min_count) | (n_long / F.col("freq") < min_share)
        )
        salt_bits = F.ceil(
            F.log2(F.ceil(F.col("load") / (tile_capacity * _TILE_FRACTION)))
        )
        code = (
            F.shiftleft((F.length(F.bin("freq")) - 1).cast("long"), kernels.BAND_SHIFT)
            + F.shiftleft(
                F.least(salt_bits, F.lit(kernels.MAX_SALT_BITS)), kernels.SALT_SHIFT
            )
            + is_deferred.cast("long") * kernels.DEFERS
            + F.col("number")
        )
        self._vocabulary = items.select(
            "item",
            "freq",
            code.alias("code"),
            (n_long * is_deferred.cast("long")).alias("deferred"),
        )
        common_band = int(n_baskets * _COMMON_ITEM_FRACTION).bit_length()
        shuffle_load = F.when(is_deferred, F.col("short_load")).otherwise(F.col("load"))
        rare_load = F.zeroifnull(
            F.sum(F.when(F.col("freq") < 2**common_band, shuffle_load))
        )
        n_shuffled, self._n_deferring = items.agg(
            rare_load, F.count_if(is_deferred)
        ).first()
        n_tiles = max(
            4 * spark.sparkContext.defaultParallelism,
            (n_codes + n_shuffled) // tile_capacity,
        )
        max_band_gap = math.ceil(-math.log2(max(min_share, 2.0**-kernels.N_BANDS)))
        self._tiling = kernels.Tiling(n_tiles, common_band, max_band_gap)

    def dealt(self) -> DataFrame:
        """Return the shuffle input: slices of each basket's `codes` with their target `tile`."""
        basket_key = F.struct(
            F.col("basket_id").alias("id"), self._is_long.alias("is_long")
        )
        encoded = encode_baskets(
            self._baskets.withColumn("basket_id", basket_key), self._vocabulary
        )
        basket_hash = F.xxhash64("basket_id.id").alias("basket_hash")
        return encoded.select("codes", basket_hash, "basket_id.is_long").mapInArrow(
            partial(kernels.deal, tiling=self._tiling),
            "tile long, basket_hash long, is_long boolean, codes array<long>",
        )

    def pairs(self) -> DataFrame:
        """Return one row per unordered pair: `item_a`, `item_b`, `freq_a`, `freq_b` and `freq`."""
        tiling, min_count = self._tiling, self._min_count

        def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return kernels.count_cooccurrences(
                pa.Table.from_batches(batches), tiling, min_count
            )

        pairs = (
            self.dealt()
            .groupBy("tile")
            .applyInArrow(count_tile, "code_a long, code_b long, freq long")
            .groupBy("code_a", "code_b")
            .agg(F.sum("freq").alias("freq"))
            .filter(
                (F.col("freq") >= min_count)
                | (F.col("code_a").bitwiseAND(kernels.DEFERS) > 0)
            )
        )
        for side in "ab":
            lookup = self._vocabulary.toDF(
                *(f"{name}_{side}" for name in self._vocabulary.columns)
            )
            counts = lookup.withColumnRenamed(f"freq_{side}", "freq")
            pairs = join_lookup(pairs, lookup, [f"code_{side}"], key_counts=counts)
        if self._n_deferring:
            pairs = stage(self._qualifying(pairs, "freq + deferred_a"))
            pairs = pairs.filter("deferred_a = 0").unionByName(self._completed(pairs))
        return self._qualifying(pairs, "freq")

    def _completed(self, pairs: DataFrame) -> DataFrame:
        """Return pairs whose first item was deferred, with long-basket counts added to `freq`.

        A single basket with most of the catalogue defers nearly all pairs, so pairs are never
        collected. Each is joined to its items' long-basket bitmaps to count their intersection.
        """
        bitmaps = _build_basket_bitmaps(
            self._baskets.filter(self._is_long), self._vocabulary
        )
        deferred = pairs.filter("deferred_a > 0")
        for side, join_keys in ("a", ["item_a"]), ("b", ["item_b", "word"]):
            deferred = join_lookup(
                deferred,
                bitmaps.toDF(f"item_{side}", "word", f"bits_{side}"),
                join_keys,
                "left",
            )
        long_basket_freq = F.zeroifnull(F.sum(F.expr("bit_count(bits_a & bits_b)")))
        counted = deferred.groupBy(pairs.columns).agg(long_basket_freq.alias("in_long"))
        return counted.withColumn("freq", F.expr("freq + in_long")).select(
            pairs.columns
        )

    def _qualifying(self, pairs: DataFrame, count_expr: str) -> DataFrame:
        share = F.expr(count_expr) / F.greatest("freq_a", "freq_b")
        return pairs.filter(
            (F.expr(count_expr) >= self._min_count) & (share >= self._min_share)
        )


def _compute_item_stats(baskets: DataFrame, max_short_size: int) -> DataFrame:
    """Count baskets and sum their sizes per `item`. The null item holds the overall totals."""
    with_sentinel = with_item_lists(baskets).select(
        F.concat("items", F.array(F.lit(None))).alias("items")
    )
    rows = with_sentinel.select((F.size("items") - 1).alias("size"), "items")
    rows = rows.withColumn("item", F.explode_outer("items"))
    is_long = F.col("size") > max_short_size
    counts = rows.groupBy("item").agg(
        F.count("*").alias("freq"),
        F.sum("size").alias("load"),
        F.count_if(is_long).alias("n_long"),
        F.sum(F.when(is_long, 0).otherwise(F.col("size"))).alias("short_load"),
    )
    return stage(counts.withColumn("number", F.monotonically_increasing_id()))


def _build_basket_bitmaps(baskets: DataFrame, among: DataFrame) -> DataFrame:
    """Build a basket membership bitmap (`bits`) per `item` in `among` and 64-basket `word`."""
    indexed = stage(
        baskets.select("items", F.monotonically_increasing_id().alias("number"))
    )
    grouped = explode_items(indexed, "number").groupBy(
        "item", F.expr("number DIV 64").alias("word")
    )
    bitmaps = grouped.agg(
        F.bit_or(F.expr("shiftleft(1L, int(number % 64))")).alias("bits")
    )
    return stage(bitmaps.join(among, "item", "semi"))


def frequent_pairs(
    baskets: DataFrame,
    min_count: int,
    min_share: float = 0,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs found by `PairSearch`, normalized so that `item_a` < `item_b`.

    `freq` counts baskets containing both items; `freq_a` and `freq_b` are the per-item counts.
    """
    pairs = PairSearch(baskets, min_count, min_share, among).pairs()
    item_structs = [
        F.expr(f"struct(item_{side} AS item, freq_{side} AS freq)") for side in "ab"
    ]
    first = F.least(*item_structs)
    second = F.greatest(*item_structs)
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        first["freq"].alias("freq_a"),
        second["freq"].alias("freq_b"),
        "freq",
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions: `item`, `partner`, `item_freq`, `partner_freq`, `freq`."""
    directions = [
        F.struct(
            F.col(f"item_{side}").alias("item"),
            F.col(f"item_{other_side}").alias("partner"),
            F.col(f"freq_{side}").alias("item_freq"),
            F.col(f"freq_{other_side}").alias("partner_freq"),
        )
        for side, other_side in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array(*directions)), "freq")


def top_partners(baskets: DataFrame, k: int, min_count: int) -> DataFrame:
    """Return each item's top `k` partners by count: `symmetrize_pairs` rows with `partner_rank`."""
    # Spark limits each partition to k rows per item before the window shuffle.
    rank_window = Window.partitionBy("item").orderBy(F.desc("freq"), "partner")
    partners = symmetrize_pairs(frequent_pairs(baskets, min_count))
    ranked = partners.withColumn("partner_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("partner_rank") <= k)


def overlapping_pairs(
    baskets: DataFrame, min_count: int, min_overlap: float
) -> DataFrame:
    """Return frequent pairs whose Jaccard similarity (`overlap`) is at least `min_overlap`."""
    union_freq = F.col("freq_a") + F.col("freq_b") - F.col("freq")
    # Safe to prefilter: Jaccard similarity is at most the pair's share of either item's baskets.
    pairs = frequent_pairs(baskets, min_count, min_share=min_overlap)
    scored = pairs.select(
        "item_a", "item_b", "freq", (F.col("freq") / union_freq).alias("overlap")
    )
    return scored.filter(F.col("overlap") >= min_overlap)
