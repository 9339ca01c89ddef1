"""Bin packing of document pieces into as few fixed-size training sequences as possible.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired by
greedy matching. Shorter pieces then fill the remaining space using best-fit decreasing.

Both steps treat pieces of equal length as interchangeable. The packing is therefore planned on the
length histogram, which has at most `capacity` entries, and matches a single-machine run over the
whole corpus. Each piece is joined to the plan by its length and its rank within that length.
"""

from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlode.llm.frames import unpack_row
from cartlode.plans.staging import stage

# Approximate number of buckets used to rank pieces, in addition to one per distinct length.
_N_BUCKETS = 1 << 17
_MIN_BUCKET_SIZE = 64


class Placement(NamedTuple):
    """Assigns `n_pieces` of one length, starting at `first_rank`, to consecutive sequences from
    `first_sequence`. Each sequence gets `per_sequence` pieces, starting at `offset`."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    offset: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by `length`, adding `sequence_id` (from 0) and `offset` (contiguous from 0).

    Every row gets its own position, including duplicates. The order of equal-length pieces depends
    on the input partitioning. Raises ValueError if a length is null or outside 1 to `capacity`.
    Other columns are shuffled once, so drop the token ids if only the layout is needed.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    pieces = stage(pieces.select("length", row_id, F.struct("*").alias("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, schema)
    )

    ranked_df = _rank_within_length(pieces, sum(histogram.values()))
    index = F.col("rank") - F.col("first_rank")
    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of the piece count.
    placed_df = ranked_df.join(F.broadcast(plan_df), "length").filter(
        index.between(0, F.col("n_pieces") - 1)
    )
    sequence_id = F.col("first_sequence") + F.floor(index / F.col("per_sequence"))
    offset = F.col("offset") + index % F.col("per_sequence") * F.col("length")
    return unpack_row(placed_df, {"sequence_id": sequence_id, "offset": offset})


def _rank_within_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Add a zero-based `rank` within each length, salting frequent lengths to avoid skew."""
    n_buckets = F.ceil(
        F.count("*") / max(n_pieces / _N_BUCKETS, _MIN_BUCKET_SIZE)
    ).alias("n_lots")
    salted_df = pieces.join(
        F.broadcast(stage(pieces.groupBy("length").agg(n_buckets))), "length"
    )
    salted_df = salted_df.withColumn("lot", F.pmod(F.xxhash64("number"), "n_lots"))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    buckets = (
        salted_df.groupBy("length", "lot").count().withColumn("before", bucket_offset)
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("number")) - 1
    )
    ranked_df = salted_df.withColumn("within", rank_in_bucket).join(
        F.broadcast(stage(buckets)), ["length", "lot"]
    )
    return ranked_df.withColumn("rank", F.col("before") + F.col("within"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, and list its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped_df.select(
        "sequence_id",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths."""
    plan = _PackingPlan(histogram, capacity)
    plan.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences that each have `gap` tokens of remaining capacity."""

    gap: int
    first: int
    count: int


class _PackingPlan:
    """Mutable packing state. Handles equal-length pieces and equally full sequences in bulk."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._histogram = histogram
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self._n_sequences = 0

    def match(self, lengths: list[int]) -> None:
        """Repeatedly pair the longest remaining piece with the longest one that fits with it.

        `lengths` must be sorted in ascending order.
        """
        while lengths:
            longest = lengths[-1]
            n_fitting = bisect_right(lengths, self._capacity - longest)
            if n_fitting == len(lengths) and self._left[longest] == 1:
                n_fitting -= 1
            selected = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            run = self._open(
                min(self._left[size] // selected.count(size) for size in selected)
            )
            for length in selected:
                run = self._fill(run, length, 1)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length in the smallest gap that fits it."""
        while n_remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(max(1, n_remaining // (self._capacity // length)))
            # The chosen sequence remains the best fit for this length until it runs out of space.
            per_sequence = min(run.gap // length, n_remaining)
            n_used = min(run.count, n_remaining // per_sequence)
            insort(
                self._runs, self._fill(run._replace(count=n_used), length, per_sequence)
            )
            if n_used < run.count:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + n_used, run.count - n_used),
                )

    def _open(self, count: int) -> _SequenceRun:
        self._n_sequences += count
        return _SequenceRun(self._capacity, self._n_sequences - count, count)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        n_pieces = run.count * per_sequence
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, rank, n_pieces, per_sequence, run.first, offset)
        )
        self._left[length] -= n_pieces
        return run._replace(gap=run.gap - per_sequence * length)
