"""Vector kernels for item embeddings and k-nearest-neighbour search within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cartlode.kernels.blocks import (
    Batches,
    blocks,
    encode,
    flatten,
    group_indices_by_label,
    to_list_array,
    lengths_to_offsets,
    enumerate_within_groups,
)

DIMENSIONS = 128
# An item code packs the item id into the high bits and its weight into this many low bits.
WEIGHT_BITS = 16

_CHUNK_VECTORS = 1024
_CHUNK_QUERIES = 256
# Upper bound on the float32 rounding error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-5


def context_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For each block and item `code`, sum the unit vectors of the baskets containing the item.

    A basket's vector is the weighted sum of one fixed pseudo-random vector per item.
    """
    for block in blocks(batches):
        values, basket_indices = flatten(block["codes"])
        codes, item_indices = encode(values)
        item_ids, weights = np.divmod(codes.to_numpy(), 1 << WEIGHT_BITS)
        contexts = _sum_vectors_by_group(
            _random_sign_vectors(item_ids) * weights.astype(np.float32)[:, None],
            item_indices,
            basket_indices,
        )
        contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1e-12)
        sums = _sum_vectors_by_group(contexts, basket_indices, item_indices)
        vectors = to_list_array(pa.array(sums.ravel()), np.full(len(codes), DIMENSIONS))
        yield pa.record_batch({"code": codes, "vector": vectors})


def _sum_vectors_by_group(
    vectors: np.ndarray, indices: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Sum `vectors[indices]` by group, batching groups of equal size together."""
    sizes = np.bincount(groups)
    indices = np.sort(groups << 32 | indices) & 0xFFFFFFFF
    starts = lengths_to_offsets(sizes)
    sums = np.zeros((len(sizes), DIMENSIONS), np.float32)
    for size, group_ids in group_indices_by_label(sizes):
        for chunk in np.array_split(
            group_ids, 1 + len(group_ids) * size // _CHUNK_VECTORS
        ):
            sums[chunk] = vectors[
                indices[starts[chunk] + np.arange(size)[:, None]]
            ].sum(axis=0)
    return sums


def _random_sign_vectors(item_ids: np.ndarray) -> np.ndarray:
    """Return a pseudo-random vector of +1 and -1 per item, deterministic across tasks."""
    n_words = DIMENSIONS // 64
    hashes = pd.util.hash_array(
        (item_ids[:, None] * n_words + np.arange(n_words)).ravel()
    )
    return (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, DIMENSIONS).astype(np.float32)
        * 2
        - 1
    )


def nearest_centres(batches: Batches, centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield each `item` with its `packed` vector, nearest `cell` and `cosine` to that centroid."""
    for block in blocks(batches, _CHUNK_VECTORS):
        vectors = matrix(block["vector"])
        cosines = vectors @ centres.T
        columns = {
            "item": block["item"],
            "packed": [vector.tobytes() for vector in vectors],
        }
        columns |= {"cell": cosines.argmax(axis=1), "cosine": cosines.max(axis=1)}
        yield from pa.table(columns).to_batches()


class Cells(NamedTuple):
    """Each cell's centroid and the minimum cosine similarity of its vectors to that centroid."""

    centres: np.ndarray
    least_cosines: np.ndarray

    def in_reach(
        self, vectors: np.ndarray, floors: np.ndarray, cell_slice: slice
    ) -> np.ndarray:
        """Return a mask of the cells that may contain a neighbour of each vector.

        The triangle inequality prunes cells that cannot meet the minimum similarities in `floors`.
        """

        def to_angles(cosines: np.ndarray) -> np.ndarray:
            return np.arccos(np.clip(cosines, -1, 1), dtype=np.float64)

        centre_angles = to_angles(
            vectors @ self.centres[cell_slice].T + _ROUNDING_TOLERANCE
        )
        radii = to_angles(self.least_cosines[cell_slice] - _ROUNDING_TOLERANCE)
        return centre_angles - radii <= to_angles(floors - _ROUNDING_TOLERANCE)[:, None]


class _Block(NamedTuple):
    """A subset of one cell's items, in code-point order, with their vectors."""

    number: int
    cell: int
    items: pa.Array
    vectors: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Block":
        # Copy both fields, since a view would keep the row's whole batch in memory.
        items = pa.concat_arrays([row["items"].values])
        packed = row["packed"].as_py()
        return cls(
            row["block"].as_py(), row["cell"].as_py(), items, _unpack_vectors(packed)
        )


class _KnnSearch:
    """Tracks the `k` nearest neighbours found so far for each item in a query block."""

    def __init__(self, block: _Block, floors: np.ndarray, k: int) -> None:
        self.block = block
        self.floors = np.array(floors)
        self._k = k
        self._found: list[pa.Table] = []

    def meet(self, candidates: _Block, query_indices: np.ndarray) -> None:
        """Search `candidates` for neighbours of the items at `query_indices`."""
        queries = self.block.vectors
        pairs = [np.empty((2, 0), np.int64)]
        for start in range(0, len(query_indices), _CHUNK_QUERIES):
            rows = query_indices[start : start + _CHUNK_QUERIES]
            cosines = queries[rows] @ candidates.vectors.T
            if candidates.number == self.block.number:
                cosines[np.arange(len(rows)), rows] = -np.inf
            for _ in range(self._k):
                best = np.arange(len(rows)), cosines.argmax(axis=1)
                is_match = cosines[best] >= self.floors[rows] - _ROUNDING_TOLERANCE
                if not is_match.any():
                    break
                cosines[best] = -np.inf
                pairs.append(np.stack([rows, best[1]])[:, is_match])
                if not is_match.all():
                    rows, cosines = rows[is_match], cosines[is_match]
        query_rows, match_rows = np.concatenate(pairs, axis=1)
        similarity = np.einsum(
            "nd,nd->n",
            queries[query_rows],
            candidates.vectors[match_rows],
            dtype=np.float64,
        )
        matches = {"own": query_rows, "neighbour": candidates.items.take(match_rows)}
        self._found.append(pa.table(matches | {"similarity": similarity.round(6)}))
        if sum(map(len, self._found)) > (self._k + 1) * len(queries):
            self.settle()

    def settle(self) -> pa.Table:
        """Prune to the top `k` matches per `item` and return them.

        The k-th best similarity becomes the item's new lower bound in `floors`.
        """
        order = [
            ("own", "ascending"),
            ("similarity", "descending"),
            ("neighbour", "ascending"),
        ]
        matches = pa.concat_tables(self._found).combine_chunks().sort_by(order)
        query_rows = matches["own"].to_numpy()
        ranks = enumerate_within_groups(query_rows) + 1
        self.floors[query_rows[ranks == self._k]] = matches["similarity"].to_numpy()[
            ranks == self._k
        ]
        top_k = matches.filter(ranks <= self._k)
        self._found = [top_k]
        return top_k.set_column(0, "item", self.block.items.take(top_k["own"]))


def pack_block(members: pa.Table, cells: Cells, k: int) -> pa.Table:
    """Pack a `block` into one row with its `items` and the candidate `cells` to search.

    `floors` holds each item's similarity lower bound, from a k-NN search within the block.
    """
    members = members.sort_by("item")
    items = members["item"].combine_chunks()
    packed = b"".join(members["packed"].to_pylist())
    block_id = members["block"][0].as_py()
    cell = members["cell"][0].as_py()
    block = _Block(block_id, cell, items, _unpack_vectors(packed))
    search = _KnnSearch(block, np.full(len(items), -1.0), k)
    search.meet(block, np.arange(len(items)))
    search.settle()

    needs_search = np.zeros(len(cells.centres), bool)
    for start in range(0, len(items), _CHUNK_QUERIES):
        rows = slice(start, start + _CHUNK_QUERIES)
        needs_search |= cells.in_reach(
            block.vectors[rows], search.floors[rows], np.s_[:]
        ).any(axis=0)
    row = {"block": members["block"][:1], "cell": members["cell"][:1]}
    row |= {
        "items": to_list_array(items, [len(items)]),
        "packed": [packed],
        "floors": [search.floors],
    }
    return pa.table(row | {"cells": [np.flatnonzero(needs_search)]})


def nearest(batches: Batches, cells: Cells, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the `k` nearest neighbours of each query `item` across all its candidate blocks.

    Each input row pairs a query block (`visitors`) with a candidate block (`hosts`).
    """
    searches: dict[int, _KnnSearch] = {}
    for batch in batches:
        for queries, candidates in zip(
            batch["visitors"], map(_Block.of, batch["hosts"])
        ):
            block_id = queries["block"].as_py()
            if block_id not in searches:
                floors = queries["floors"].values.to_numpy()
                searches[block_id] = _KnnSearch(_Block.of(queries), floors, k)
            search = searches[block_id]
            cell_slice = slice(candidates.cell, candidates.cell + 1)
            needs_search = cells.in_reach(
                search.block.vectors, search.floors, cell_slice
            )
            search.meet(candidates, np.flatnonzero(needs_search))
    for search in searches.values():
        yield from search.settle().to_batches()


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, DIMENSIONS)


def _unpack_vectors(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.float32).reshape(-1, DIMENSIONS)
