"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each unit vector is split into
two subvectors that are quantised separately, and the pair of centroids identifies its cell. A query
uses a heap to probe cells in ascending order of summed distance until it has enough candidates,
which are then reranked by exact similarity.

Entries are partitioned by cell order into evenly sized shards, so a large cell spans several
shards. Each task gets one shard and a bounded block of the queries that probe it, so a shard is
replicated only as much as its query load requires.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlode.kernels.blocks import (
    Batches,
    blocks,
    group_indices_by_label,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from cartlode.llm.words import mix_bits
from cartlode.plans.lookup import join_lookup
from cartlode.plans.sampling import sample_by_key
from cartlode.plans.staging import empty_df, stage

# Caps the cell size table sent to tasks at about a million elements.
_MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 16
_KMEANS_ITERATIONS = 12
_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell long"


class Codebooks(NamedTuple):
    """Centroids for each subvector. Centroid pair (i, j) maps to cell `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> "Codebooks":
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in _split_subvectors(vectors)
            )
        )

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared vector-to-centroid distance matrix for each subspace."""
        return [
            _squared_distances(subvectors, codebook)
            for subvectors, codebook in zip(_split_subvectors(vectors), self)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = (
            dists.argmin(axis=1) for dists in self.distances(vectors)
        )
        return first_codes * len(self.second) + second_codes


def iter_cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells in ascending order of summed distance (the multi-sequence algorithm)."""
    rows, columns = (
        np.argsort(dists, kind="stable").tolist()
        for dists in (first_dists, second_dists)
    )
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))
        if j + 1 < len(columns):
            heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over a DataFrame with `vec_id` and `embedding` columns.

    Entries and queries are dropped if the id is null, or if the vector is null, is all zeros,
    contains a null or non-finite value, or does not have the most common dimension. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.

    Attributes:
        entries: the indexed rows, with `vec_id`, `embedding` and `cell`.
        candidates: the minimum number of entries to scan per query.
        block_rows: the number of entries, and of queries, that a task holds at once.
    """

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame
    candidates: int
    block_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_size: int = 20_000, block_rows: int = 2048
    ) -> "MultiIndex":
        """Index all valid rows, fitting the centroids on at most `sample_size` of them.

        Searches are exhaustive by default; use `tuned` to scan fewer candidates.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
        valid_df = stage(_deduplicate_by_id(valid_df, dim))
        sample = sample_by_key(valid_df, sample_size, "vec_id").toArrow()
        n_centroids = min(_MAX_CENTROIDS, math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1)
        codebooks = Codebooks.fit(
            _to_scaled_matrix(sample) if n_rows else np.ones((1, 1)), n_centroids
        )

        def assign_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, block_rows):
                cells = pa.array(codebooks.cells(_to_scaled_matrix(block)))
                yield from block.append_column("cell", cells).to_batches()

        entries = stage(
            valid_df.mapInArrow(assign_cells, f"{valid_df.schema.toDDL()}, cell long")
        )
        cells, sizes = entries.groupBy("cell").count().toArrow().columns
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[cells.to_numpy()] = sizes.to_numpy()
        return cls(codebooks, cell_sizes, entries, int(cell_sizes.sum()), block_rows)

    def tuned(self, k: int, recall: float = 0.97, n_queries: int = 256) -> "MultiIndex":
        """Return an index with the fewest `candidates` needed to reach the target `recall`.

        Recall is measured on `n_queries` sampled entries, whose true `k` nearest neighbours come
        from one brute-force scan. The search depth therefore adapts to how well the data clusters.
        """
        if self.cell_sizes.sum() <= k + 1:
            return self
        queries = sample_by_key(
            self.entries, n_queries, "vec_id", F.lit("probe")
        ).toArrow()
        block_rows = self.block_rows

        def brute_force_search(batches: Batches) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, block_rows):
                approx_scores = (
                    _l2_normalize(_to_scaled_matrix(queries))
                    @ _l2_normalize(_to_scaled_matrix(block)).T
                )
                yield from _rerank(queries, block, approx_scores, k).to_batches()

        ground_truth = _best(
            self.entries.mapInArrow(brute_force_search, _MATCH_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        scan_depths = []
        subspace_dists = self.codebooks.distances(_to_scaled_matrix(queries))
        for query_id, first_dists, second_dists in zip(
            queries["vec_id"].to_numpy(), *subspace_dists
        ):
            distances = (first_dists[:, None] + second_dists).ravel()
            for cell in cells[query_ids == query_id]:
                n_scanned = self.cell_sizes[distances <= distances[cell]].sum()
                scan_depths.append(n_scanned - self.cell_sizes[cell])
        return replace(
            self, candidates=int(np.quantile(scan_depths, recall, method="higher")) + 1
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        `score` is the double-precision cosine similarity of the original vectors, with ties broken
        by ascending `vec_id`. The entry with the query's own id is excluded. If fewer than `k`
        other entries exist, all are returned. The result is empty if the index or `queries` is.
        """
        if not self.cell_sizes.any():
            return _best(empty_df(queries.sparkSession, _MATCH_SCHEMA), k).drop("cell")
        dim = sum(codebook.shape[1] for codebook in self.codebooks)
        queries = _deduplicate_by_id(_filter_valid_vectors(queries), dim)
        layout = _ShardLayout(self.codebooks, self.cell_sizes, self.block_rows)
        min_candidates = max(self.candidates, k + 1)

        def search_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            return _rerank(probes, shard, _score_probed_cells(probes, shard), k)

        probe_schema = f"{queries.schema.toDDL()}, shard long, cells array<long>"
        probes = queries.mapInArrow(
            lambda batches: layout.visits(batches, min_candidates), probe_schema
        )
        probes = stage(probes)
        probe_counts = stage(probes.groupBy("shard").agg(F.count("*").alias("freq")))
        shards = self.entries.mapInArrow(
            layout.deal, f"{self.entries.schema.toDDL()}, shard long"
        )
        probes, shards = (
            join_lookup(df, probe_counts, ["shard"], key_counts=probe_counts)
            for df in (probes, shards)
        )
        n_blocks = F.ceil(F.col("freq") / self.block_rows)
        probes = probes.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
        ).drop("freq")
        all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))
        shards = shards.withColumn("block", all_blocks).drop("freq")
        cogrouped = probes.groupBy("shard", "block").cogroup(
            shards.groupBy("shard", "block")
        )
        return _best(cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA), k).drop(
            "cell"
        )


class _ShardLayout(NamedTuple):
    """Maps cells to shards. Each cell gets a contiguous range of slots, one per entry."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int

    def deal(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        cell_offsets = lengths_to_offsets(self.cell_sizes)
        for batch in batches:
            cells = batch["cell"].to_numpy()
            hashes = mix_bits(batch["vec_id"].to_numpy()).view(np.int64)
            slots = cell_offsets[cells] + hashes % self.cell_sizes[cells]
            yield batch.append_column("shard", pa.array(slots // self.shard_rows))

    def visits(self, batches: Batches, min_candidates: int) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and probed `shard`, with the `cells` to scan in that shard."""
        cell_offsets = lengths_to_offsets(self.cell_sizes)
        sizes = self.cell_sizes.tolist()
        for block in blocks(batches, self.shard_rows):
            for row, subspace_dists in enumerate(
                zip(*self.codebooks.distances(_to_scaled_matrix(block)))
            ):
                probed_cells, n_candidates = [], 0
                for cell in filter(
                    sizes.__getitem__, iter_cells_by_distance(*subspace_dists)
                ):
                    probed_cells.append(cell)
                    if (n_candidates := n_candidates + sizes[cell]) >= min_candidates:
                        break
                cells = np.sort(probed_cells)
                first_shards = cell_offsets[cells] // self.shard_rows
                n_shards = (
                    (cell_offsets[cells + 1] - 1) // self.shard_rows - first_shards + 1
                )
                shards, n_cells = np.unique_counts(
                    concat_ranges(first_shards, n_shards)
                )
                rows = block.take(np.full(len(shards), row)).append_column(
                    "shard", [shards]
                )
                cells_by_shard = to_list_array(
                    pa.array(np.repeat(cells, n_shards)), n_cells
                )
                yield from rows.append_column("cells", cells_by_shard).to_batches()


def _score_probed_cells(probes: pa.Table, shard: pa.Table) -> np.ndarray:
    """Return query-to-entry cosine similarities, with -inf outside each query's `cells`."""
    scores = np.full((len(probes), len(shard)), -np.inf)
    if scores.size:
        queries = _l2_normalize(_to_scaled_matrix(probes))
        entries = _l2_normalize(_to_scaled_matrix(shard))
        cells = probes["cells"].combine_chunks()
        query_indices = cells.value_parent_indices().to_numpy()
        entries_by_cell = dict(group_indices_by_label(shard["cell"].to_numpy()))
        for cell, positions in group_indices_by_label(cells.flatten().to_numpy()):
            if cell in entries_by_cell:
                rows = query_indices[positions]
                columns = entries_by_cell[cell]
                scores[np.ix_(rows, columns)] = queries[rows] @ entries[columns].T
    return scores


def _rerank(
    queries: pa.Table, entries: pa.Table, approx_scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top `k` entries for each query by exact cosine similarity.

    Rounding in a matrix product depends on position, so `approx_scores` only selects a shortlist.
    """
    rows = [np.empty(0, np.int64)]
    columns = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if approx_scores.size:
        ids = entries["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(entries)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        approx_scores[queries["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        n_top = min(k, len(ids))
        for row, (query, row_scores) in enumerate(
            zip(_to_scaled_matrix(queries), approx_scores)
        ):
            shortlist = np.flatnonzero(
                row_scores > np.partition(row_scores, -n_top)[-n_top] - 1e-9
            )
            norm_products = norms[shortlist] * np.sqrt((query * query).sum())
            exact_scores = (vectors[shortlist] * query).sum(axis=1) / norm_products
            top_k = np.lexsort((ids[shortlist], -exact_scores))[:k]
            rows.append(np.full(len(top_k), row))
            columns.append(shortlist[top_k])
            scores.append(exact_scores[top_k])
    matches = entries.select(["vec_id", "cell"]).take(np.concatenate(columns))
    query_ids = queries["vec_id"].take(np.concatenate(rows))
    values = [query_ids, matches["vec_id"], np.concatenate(scores), matches["cell"]]
    return pa.table(values, ["query_id", "vec_id", "score", "cell"])


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(math.inf))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(valid_df: DataFrame, dim: int) -> DataFrame:
    by_id = valid_df.filter(F.size("embedding") == dim).groupBy("vec_id")
    return by_id.agg(F.min("embedding").alias("embedding"))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as float64, each scaled by a power of two so squares can't overflow."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(_l2_normalize(vectors), 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points * points).sum(axis=1, keepdims=True)
    return (
        squared_norms - 2 * points @ centroids.T + (centroids * centroids).sum(axis=1)
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on distinct points, so duplicates do not attract extra centroids."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    chunks = np.array_split(points, len(points) // 2048 + 1)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = [
            _squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks
        ]
        for cluster, members in group_indices_by_label(np.concatenate(assignments)):
            centroids[cluster] = points[members].mean(axis=0)
    return centroids
