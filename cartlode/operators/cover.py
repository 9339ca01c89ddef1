"""Greedy maximum coverage: select a few itemsets that together cover many baskets."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlode.functions.formats import format_itemset
from cartlode.kernels.cover import count_uncovered, pack_blocks
from cartlode.operators.containment import count_containing
from cartlode.plans.limits import collect_if_small
from cartlode.plans.pattern_join import BroadcastPatterns
from cartlode.plans.staging import stage
from cartlode.sources.baskets import with_item_lists

_Pick = tuple[list[str], int]

_SCHEMA = "pick_number int, items array<string>, newly_covered long, total_covered long"


def greedy_cover(baskets: DataFrame, candidates: DataFrame, n_picks: int) -> DataFrame:
    """Pick up to `n_picks` candidates, each time the one contained in the most uncovered baskets.

    Ties are broken by the formatted itemset, ascending. Returns `pick_number`, `items`,
    `newly_covered` and `total_covered`. Each pick runs one distributed count and collects only
    the top row.
    """
    candidates = candidates.select("items", format_itemset().alias("text"))
    picks = list(islice(_iter_bitmap_picks(baskets, candidates), n_picks))
    items = [pick[0] for pick in picks]
    gains = [pick[1] for pick in picks]
    columns = [range(1, len(picks) + 1), items, gains, list(accumulate(gains))]
    schema = StructType.fromDDL(_SCHEMA)
    return baskets.sparkSession.createDataFrame(pa.table(columns, schema.names), schema)


def _iter_bitmap_picks(baskets: DataFrame, candidates: DataFrame) -> Iterator[_Pick]:
    """Yield picks from bitmaps built in one scan, with one bit per basket and candidate item."""
    collected = collect_if_small(candidates)
    if collected is None:
        yield from _iter_picks_by_recounting(baskets, candidates)
        return

    collected = collected.sort_by("text")
    patterns = BroadcastPatterns(candidates, collected)
    picked_ids = []
    bitmaps = patterns.meet(
        baskets.select("items"), pack_blocks, StructType().add("bits", "binary")
    )
    bitmaps = stage(bitmaps.rows)
    schema = StructType().add("_pattern", "long").add("freq", "long")
    while True:
        counts = patterns.meet(
            bitmaps, partial(count_uncovered, picked=picked_ids), schema
        ).rows
        gains = (
            counts.groupBy("_pattern")
            .agg(F.sum("freq").alias("freq"))
            .filter("freq > 0")
        )
        best = gains.orderBy(F.desc("freq"), "_pattern").first()
        if best is None:
            return
        picked_ids.append(best["_pattern"])
        yield collected["items"][picked_ids[-1]].as_py(), best["freq"]


def _iter_picks_by_recounting(
    baskets: DataFrame, candidates: DataFrame
) -> Iterator[_Pick]:
    uncovered = with_item_lists(baskets)
    while True:
        gains = count_containing(uncovered, candidates).filter("freq > 0")
        best = gains.orderBy(F.desc("freq"), "text").first()
        if best is None:
            return
        uncovered = uncovered.filter(
            F.size(F.array_except(F.lit(best["items"]), "items")) > 0
        )
        yield best["items"], best["freq"]
