"""Brute-force reference implementations in plain Python. Only suitable for a few small baskets."""

import math
import random
from collections import Counter
from itertools import combinations
from typing import NamedTuple

TRIM_CHARS = "".join(map(chr, range(0x21)))


class Rule(NamedTuple):
    antecedent: tuple[str, ...]
    consequent: str
    score: float
    confidence: float


def tokens(line, separator=" "):
    return [
        item for token in line.split(separator) if (item := token.strip(TRIM_CHARS))
    ]


def subsets(items):
    """Return all non-empty subsets as sorted tuples."""
    ordered = sorted(set(items))
    return [
        subset
        for size in range(len(ordered))
        for subset in combinations(ordered, size + 1)
    ]


def count(baskets, items):
    return sum(set(items) <= set(basket) for basket in baskets)


def itemsets(baskets, min_count, max_size=math.inf):
    counts = Counter(subset for basket in baskets for subset in subsets(basket))
    return {
        items: n
        for items, n in counts.items()
        if n >= min_count and len(items) <= max_size
    }


def rules(counts):
    return [
        Rule(
            antecedent,
            consequent,
            freq / counts[(consequent,)],
            freq / counts[antecedent],
        )
        for items, freq in counts.items()
        for consequent in items
        if (antecedent := tuple(item for item in items if item != consequent))
    ]


def rank_rules(all_rules, metric="score"):
    return sorted(
        all_rules, key=lambda rule: (-getattr(rule, metric), -len(rule[0]), rule[:2])
    )


def matching(basket, all_rules):
    return [rule for rule in all_rules if set(rule.antecedent) <= set(basket)]


def recommendation(basket, all_rules, metric="score"):
    for rule in rank_rules(matching(basket, all_rules), metric):
        return rule.consequent, getattr(rule, metric)
    return "0", 0.0


def random_baskets(n_baskets, seed=0, items="abcdefg"):
    """Generate baskets skewed toward the earlier `items`, with a few items that occur only once."""
    rng = random.Random(seed)
    return [
        [item for rank, item in enumerate(items) if rng.random() < 0.7 * 0.8**rank]
        + [f"once{seed}-{basket_index}"] * (rng.random() < 0.2)
        for basket_index in range(n_baskets)
    ]
