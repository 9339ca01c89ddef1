"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Link exact duplicates by digest and pass only one representative to the later steps.
2. Bucket documents that share a sketch band (see `sketches`). A bucket's smallest id is its pivot.
   Buckets with the same pivot merge into a neighbourhood, so each text is shuffled once per pivot
   rather than once per band.
3. Compare the full shingle sets within each bounded-size tile and emit only a spanning forest of
   its links. Most neighbourhoods fit in one tile.
4. Partition larger neighbourhoods into several tiles and replicate the pivot to each, which
   connects most of a large near-duplicate cluster in linear time. Cross-tile pairs are not lost:
   for those still in different components, an exact prefix filter selects candidates, which are
   compared in a second set of tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlode.kernels.blocks import Batches, to_list_array
from cartlode.kernels.graphs import label_connected_components
from cartlode.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    add_document_key,
    map_texts,
    deduplicate_by_key,
    stage_and_release,
    unpack_row,
)
from cartlode.llm.sketches import Banding, find_similar_pairs
from cartlode.llm.words import Lists, build_shingle_sets
from cartlode.plans.components import connected_components
from cartlode.plans.lookup import join_lookup

# Fixed per-document cost on top of its shingle count. This caps the number of documents per tile.
_DOCUMENT_OVERHEAD = 512
_MEMBER_COLUMNS = [*DOC_KEY, "n_shingles"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for linking near-duplicate documents.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z lower-cased. A
    text's shingle set holds its distinct n-grams of `shingle_words` words as 64-bit hashes; a
    shorter text forms a single shingle. Null texts and texts without words are never linked.

    Attributes:
        threshold: the minimum Jaccard similarity for linking two shingle sets.
        miss_rate: the probability that banding misses a pair exactly at the threshold.
        tile_shingles: roughly how many shingles a task compares at once. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the smallest id in the connected component, and that document is kept. Rows
    with the same id share its links. A row with a null id is never linked, has a null
    `component_id` and is kept.
    """
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    is_kept = F.isnull("component").alias("kept")
    return _assign_components(documents, config).select(
        "doc_id", "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`.

    Rows with the same id and text are deduplicated to one arbitrary row.
    """
    duplicate_keys = (
        _assign_components(documents, config)
        .filter(F.isnotnull("component"))
        .select(DOC_KEY)
        .distinct()
    )
    unique_docs = deduplicate_by_key(add_document_key(documents).drop("text"))
    return unpack_row(
        unique_docs.join(duplicate_keys.hint("merge"), DOC_KEY, "left_anti"), {}
    )


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one narrow row per input row with its `component` (null for a group's smallest id)."""
    sketches = _compute_sketches(documents, config)
    components = _find_duplicate_components(documents, sketches, config)
    return join_lookup(sketches.drop("bands", "digest"), components, ["doc"], "left")


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = Banding.for_threshold(config.threshold, config.miss_rate)

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        bands = to_list_array(
            pa.array(banding.keys(shingle_sets).ravel()),
            np.full(len(texts), banding.n_bands),
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.counts, bands], ["n_shingles", "bands"]
        )

    sketches = add_document_key(documents).select(
        *DOC_KEY,
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        map_texts(sketch_texts, "struct<n_shingles: long, bands: array<long>>").alias(
            "sketch"
        ),
    )
    return stage_and_release(sketches.select(*DOC_KEY, "doc_id", "digest", "sketch.*"))


def _find_duplicate_components(
    documents: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each `doc` connected to a smaller id, with the smallest such id as its `component`."""
    texts = add_document_key(documents).select(*DOC_KEY, "text")
    sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    canonical_ids = sketches.groupBy("digest").agg(
        F.min("doc").alias("first"), F.count("*").alias("freq")
    )
    canonical_ids = stage_and_release(canonical_ids.filter(F.col("freq") > 1))
    sketches = join_lookup(
        sketches, canonical_ids, ["digest"], "left", key_counts=canonical_ids
    )
    is_exact_duplicate = F.col("doc") != F.coalesce("first", "doc")

    bands = sketches.filter(~is_exact_duplicate).select(
        *_MEMBER_COLUMNS, F.explode("bands").alias("bucket")
    )
    members = _build_neighbourhoods(bands)
    pivot_variant = F.min(
        F.when(F.col("doc") == F.col("pivot"), F.col("variant"))
    ).alias("pivot_text")
    oversized = members.groupBy("pivot").agg(
        _count_tile_parts(config).alias("n_parts"), pivot_variant
    )
    oversized = stage_and_release(oversized.filter(F.col("n_parts") > 1))
    members = join_lookup(members, oversized, ["pivot"], "left")
    links = _find_links_within_tiles(
        _collect_tile_texts(_assign_pivot_tiles(members), texts), config
    )
    components = _links_to_components(
        links.union(sketches.filter(is_exact_duplicate).select("doc", "first"))
    )
    if oversized.isEmpty():
        return components

    split_tiles = _collect_tile_texts(
        _assign_pivot_tiles(members.filter(F.col("n_parts") > 1)), texts
    )
    candidates = _compare_to_pivot(split_tiles, config).join(components, "doc", "left")
    candidates = stage_and_release(
        candidates.withColumn("component", F.coalesce("component", "doc"))
    )
    tiles = _assign_cross_component_tiles(
        _build_neighbourhoods(_assign_prefix_buckets(candidates, config)), config
    )
    return _links_to_components(
        _find_links_within_tiles(_collect_tile_texts(tiles, texts), config).union(
            components
        )
    )


def _links_to_components(links: DataFrame) -> DataFrame:
    return connected_components(stage_and_release(links)).toDF("doc", "component")


def _build_neighbourhoods(bucketed_docs: DataFrame) -> DataFrame:
    """Merge buckets with at least two ids by `pivot`, returning one row per member and pivot."""
    pivots = bucketed_docs.groupBy("bucket").agg(
        F.min("doc").alias("pivot"),
        F.max("doc").alias("last"),
        F.count("*").alias("freq"),
    )
    pivots = stage_and_release(
        pivots.filter(F.col("pivot") < F.col("last")).drop("last")
    )
    members = join_lookup(
        bucketed_docs, pivots.drop("freq"), ["bucket"], key_counts=pivots
    )
    return stage_and_release(members.drop("bucket").distinct())


def _count_tile_parts(
    config: SimilarityConfig, condition: Column | None = None
) -> Column:
    """Count the tile-sized partitions needed for a group, optionally filtered by `condition`."""
    cost = F.col("n_shingles") + _DOCUMENT_OVERHEAD
    cost = cost if condition is None else cost * condition.cast("int")
    return F.ceil(F.sum(cost) / config.tile_shingles)


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one `tile` of its neighbourhood and replicate the pivot to every tile."""
    n_parts = F.coalesce("n_parts", F.lit(1))
    all_parts = F.sequence(F.lit(0), n_parts - 1)
    assigned_part = F.pmod(F.xxhash64(*DOC_KEY), n_parts)
    is_pivot = (F.col("doc") == F.col("pivot")) & (
        F.col("variant") == F.col("pivot_text")
    )
    parts = F.when(is_pivot, all_parts).otherwise(F.array(assigned_part))
    return members.select(*DOC_KEY, "pivot", F.explode(parts).alias("tile"))


def _assign_prefix_buckets(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Bucket members so similar cross-component pairs collide on their rarest shared shingle.

    A shingle qualifies only if it occurs in two or more components and, together with the member's
    more frequent cross-component shingles, gives enough overlap to link with the smallest set that
    contains it. All shingles a member shares with its pivot collapse into one weighted shingle, so
    a near duplicate produces few rows.
    """
    exploded = F.posexplode(F.array_prepend("novel", F.xxhash64("pivot"))).alias(
        "place", "shingle"
    )
    weight = F.when(
        F.col("place") == 0, F.col("n_shingles") - F.size("novel")
    ).otherwise(1)
    shingles = members.select("*", exploded).withColumn("weight", weight).drop("novel")
    join_keys = ["pivot", "shingle"]
    shared_shingles = shingles.groupBy(join_keys).agg(
        F.count("*").alias("freq"),
        F.min("n_shingles").alias("smallest"),
        (F.min("component") < F.max("component")).alias("is_bridge"),
    )
    shared_shingles = stage_and_release(shared_shingles.filter("is_bridge"))
    candidates = join_lookup(
        shingles, shared_shingles, join_keys, key_counts=shared_shingles
    )

    by_freq_desc = Window.partitionBy("pivot", *DOC_KEY).orderBy(
        F.desc("freq"), "shingle"
    )
    candidates = candidates.withColumn("overlap", F.sum("weight").over(by_freq_desc))
    union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("overlap"), F.lit(0)
    )
    can_link = (
        F.col("overlap") * config.ratio.denominator
        >= union_size * config.ratio.numerator
    )
    bucket = F.xxhash64(*join_keys).alias("bucket")
    return stage_and_release(
        candidates.filter(can_link).select(*_MEMBER_COLUMNS, "component", bucket)
    )


def _assign_cross_component_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign tiles covering all pairs in a neighbourhood except those within its largest component.

    Members of the other (minor) components are hashed to the first partitions, and the largest
    component to the rest. Each tile pairs two partitions, at least one of which is minor.
    """
    component_sizes = members.groupBy("pivot", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    largest_components = stage_and_release(
        component_sizes.groupBy("pivot").agg(largest)
    )
    members = join_lookup(members, largest_components, ["pivot"])
    is_minor = F.col("component") != F.col("largest")
    part_counts = members.groupBy("pivot").agg(
        _count_tile_parts(config, is_minor).alias("n_stray"),
        _count_tile_parts(config, ~is_minor).alias("n_core"),
    )
    n_minor_parts = F.col("n_stray")
    n_largest_parts = F.col("n_core")
    members = join_lookup(
        members, stage_and_release(part_counts.filter(n_minor_parts > 0)), ["pivot"]
    )

    key_hash = F.xxhash64(*DOC_KEY)
    assigned_part = F.when(is_minor, F.pmod(key_hash, n_minor_parts)).otherwise(
        n_minor_parts + F.pmod(key_hash, n_largest_parts)
    )
    paired_parts = F.sequence(
        F.lit(0), n_minor_parts + n_largest_parts * is_minor.cast("int") - 1
    )
    part_pairs = members.select(
        *DOC_KEY,
        "pivot",
        assigned_part.alias("own"),
        F.explode(paired_parts).alias("other"),
    )
    return part_pairs.select(
        *DOC_KEY, "pivot", F.sort_array(F.array("own", "other")).alias("tile")
    )


def _collect_tile_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per tile with its `members` and their texts, sorted by ascending id."""
    members = F.sort_array(F.collect_set(F.struct(*DOC_KEY, "text"))).alias("members")
    tile_texts = join_lookup(texts, stage_and_release(tiles), DOC_KEY)
    return tile_texts.groupBy("pivot", "tile").agg(members).select("members")


def _iter_tile_shingles(
    batches: Batches, config: SimilarityConfig
) -> Iterator[tuple[pa.Array, pa.Array, Lists]]:
    """Yield the ids, variants and shingle sets of each tile's members."""
    for batch in batches:
        for tile in batch["members"]:
            doc_ids, variants, texts = tile.values.flatten()
            yield doc_ids, variants, build_shingle_sets(texts, config.shingle_words)


def _find_links_within_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return id pairs forming a spanning forest of the verified links in each collected tile."""

    def verify_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, shingle_sets in _iter_tile_shingles(batches, config):
            roots = label_connected_components(
                find_similar_pairs(shingle_sets, config.ratio), len(doc_ids)
            )
            links = pa.record_batch({"doc": doc_ids, "other": doc_ids.take(roots)})
            yield links.filter(roots != np.arange(len(doc_ids)))

    return tiles.mapInArrow(verify_pairs, "doc long, other long")


def _compare_to_pivot(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each member of the collected tiles with the `novel` shingles its `pivot` lacks."""

    def subtract_pivot_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, variants, shingle_sets in _iter_tile_shingles(batches, config):
            is_novel = ~np.isin(
                shingle_sets.values, shingle_sets.values[: shingle_sets.counts[0]]
            )
            n_novel = np.bincount(
                shingle_sets.owners()[is_novel], minlength=len(doc_ids)
            )
            novel = to_list_array(
                pa.array(shingle_sets.values[is_novel].view(np.int64)), n_novel
            )
            columns = [
                doc_ids,
                variants,
                shingle_sets.counts,
                pa.repeat(doc_ids[0], len(doc_ids)),
                novel,
            ]
            yield pa.record_batch(columns, [*_MEMBER_COLUMNS, "pivot", "novel"])

    schema = f"{DOC_KEY_SCHEMA}, n_shingles long, pivot long, novel array<long>"
    return tiles.mapInArrow(subtract_pivot_shingles, schema).distinct()
