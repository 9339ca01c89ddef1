"""Per-task matching of baskets against patterns and association rules."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartlode.kernels.bitmaps import unpack_bits
from cartlode.kernels.blocks import Batches, encode, to_list_array, lengths_to_offsets
from cartlode.kernels.patterns import PatternIndex


class MatchOptions(NamedTuple):
    """Options for `first_matches`; see `operators.containment.find_best_matches`."""

    priority: list[str]
    payload: list[str]
    within: str | None
    per: str | None
    top: int | None
    unless_owned: str | None
    with_count: bool


class _Ranking:
    """Patterns ranked by priority. A match is identified by its rank; `no_match` ranks last."""

    def __init__(self, table: pa.Table, search: MatchOptions) -> None:
        ranked = table.sort_by([(name, "ascending") for name in search.priority])
        self._search = search
        self._payload = ranked.select(search.payload)
        self.no_match = len(ranked)

        # Group patterns into one contiguous section per `per` value, preserving priority order.
        key_codes = (
            encode(ranked[search.per])[1]
            if search.per
            else np.zeros(len(ranked), np.int64)
        )
        self._sections = list(
            pairwise(lengths_to_offsets(np.bincount(key_codes, minlength=1)))
        )
        self._places = np.argsort(key_codes, kind="stable")
        grouped = ranked.take(self._places)
        exclusion_col = search.unless_owned
        self.patterns = PatternIndex(grouped, search.within, exclusion_col)
        self._banned = (
            self.patterns.rows_of(grouped[exclusion_col]) if exclusion_col else None
        )

    def winners(
        self, bits: np.ndarray, n_baskets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each section, yield every basket's best match rank and, if requested, match count."""
        for section in self._sections:
            best_ranks = np.full(n_baskets, self.no_match)
            n_matched = np.zeros(n_baskets, np.int64)
            unmatched = bits[-1].copy()
            for pattern_indices, match_bits in self.patterns.matches(bits, *section):
                if self._banned is not None:
                    match_bits &= ~bits[self._banned[pattern_indices]]
                if self._search.with_count:
                    np.add.at(n_matched, unpack_bits(match_bits)[1], 1)
                newly_matched = np.bitwise_or.reduce(match_bits) & unmatched
                if newly_matched.any():
                    match_rows, baskets = unpack_bits(match_bits & newly_matched)
                    np.minimum.at(
                        best_ranks, baskets, self._places[pattern_indices][match_rows]
                    )
                    unmatched ^= newly_matched
            yield best_ranks, n_matched

    def answers(
        self, block: pa.Table, best_ranks: np.ndarray, **metrics: np.ndarray
    ) -> pa.Table:
        """Join each basket to its match's payload. If `per` is set, drop unmatched baskets."""
        is_unmatched = best_ranks == self.no_match
        output_rows = (
            np.flatnonzero(~is_unmatched) if self._search.per else np.arange(len(block))
        )
        passthrough = block.drop_columns("items").take(output_rows)
        payload = self._payload.take(
            pa.array(best_ranks[output_rows], mask=is_unmatched[output_rows])
        )
        return pa.table(
            [
                *passthrough.columns,
                *payload.columns,
                *(values[output_rows] for values in metrics.values()),
            ],
            [*passthrough.column_names, *payload.column_names, *metrics],
        )


def first_matches(
    table: pa.Table, batches: Batches, search: MatchOptions
) -> Iterator[pa.Table]:
    """Yield each basket with the payload of its best match, overall or for each `per` value."""
    ranking = _Ranking(table, search)
    for block, bits in ranking.patterns.matrices(batches):
        section_matches = ranking.winners(bits, len(block))
        if search.top:
            top_ranks = _elementwise_k_smallest(
                (best_ranks for best_ranks, _ in section_matches), search.top
            )
            for match_rank, best_ranks in enumerate(top_ranks, 1):
                yield ranking.answers(
                    block, best_ranks, match_rank=np.full(len(block), match_rank)
                )
        else:
            for best_ranks, n_matched in section_matches:
                yield ranking.answers(block, best_ranks, n_matched=n_matched)


def apply_rules(
    table: pa.Table, batches: Batches, single_step: bool
) -> Iterator[pa.Table]:
    """Apply the rules to each basket until a fixed point, or only once if `single_step` is set.

    Yield each `basket_id` with the consequents it `gained` and `n_steps`, the number of iterations
    that added at least one item.
    """
    patterns = PatternIndex(table, other_items="consequent")
    consequents = patterns.rows_of(table["consequent"])
    for block, original_bits in patterns.matrices(batches):
        bits = original_bits.copy()
        n_steps = np.zeros(block.num_rows, np.int32)
        while True:
            inferred_bits = np.zeros_like(bits)
            for rule_indices, match_bits in patterns.matches(bits, 0, table.num_rows):
                for consequent, baskets in zip(consequents[rule_indices], match_bits):
                    inferred_bits[consequent] |= baskets
            _, updated_baskets = unpack_bits(
                np.bitwise_or.reduce(inferred_bits & ~bits)
            )
            n_steps[updated_baskets] += 1
            bits |= inferred_bits
            if single_step or not len(updated_baskets):
                break
        rows, baskets = unpack_bits(bits & ~original_bits)
        items = patterns.vocabulary.take(rows[np.argsort(baskets)])
        gained = to_list_array(items, np.bincount(baskets, minlength=block.num_rows))
        yield pa.table(
            {"basket_id": block["basket_id"], "gained": gained, "n_steps": n_steps}
        )


def _elementwise_k_smallest(arrays: Iterable[np.ndarray], k: int) -> list[np.ndarray]:
    """Return the `k` smallest values at each position in ascending order, using insertion sort."""
    smallest: list[np.ndarray] = []
    for values in arrays:
        for i, current in enumerate(smallest):
            smallest[i], values = np.minimum(current, values), np.maximum(
                current, values
            )
        smallest = [*smallest, values][:k]
    return smallest
