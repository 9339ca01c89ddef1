"""Allow or block pages by explicit rules, falling back to host reputation in the link graph.

Trust propagates along links from allowed hosts, as personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts, since
a host controls its own outgoing links (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank",
2006).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlode.llm.frames import unpack_row
from cartlode.plans.limits import Limits
from cartlode.plans.lookup import broadcast_if_small, join_lookup
from cartlode.plans.staging import stage

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_HOPS_PER_CHECKPOINT = 5


class Rule(NamedTuple):
    """A `verdict` for a lower-case `host` and its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings and blocking thresholds.

    Attributes:
        damping: the fraction of a host's score that is propagated to its neighbours.
        hops: the maximum number of links that a seed's score propagates across.
        link_subdomains: whether a host and its parent domain count as linking to each other.
        max_distrust_share: a host is blocked if distrust exceeds this fraction of trust plus
            distrust, and also reaches `min_distrust`.
        min_distrust: the minimum distrust needed to block. A fully blocked host starts at
            1 - damping.
    """

    damping: float = 0.85
    hops: int = 20
    link_subdomains: bool = True
    max_distrust_share: float = 0.6
    min_distrust: float = 1e-3


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` to rows of `url` and `html`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lower-cased, and the path from
    there to a `?` or `#`. The longest matching rule sets the verdict, with blocking rules winning
    ties. If none matches, `rule` is null and host reputation is used. A host's trust and distrust
    seed weights are the fractions of its pages that the rules allow and block, respectively.

    A null URL, or one without `://`, has an empty host and path and is allowed. Hosts unreachable
    from any seed are also allowed. Null HTML has no links. Duplicate rows count as separate pages,
    but links are deduplicated.
    """
    url = F.coalesce("url", F.lit(""))
    pages_with_rules = pages.select(
        _ascii_lower(F.regexp_extract(url, _URL, 1)).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"),
        F.struct("*").alias("row"),
    ).withColumn("fit", _match_longest_rule(rules))

    def verdict_fraction(verdict: str) -> Column:
        return F.count_if(F.col("fit.verdict") == verdict) / F.count("*")

    seed_weights = verdict_fraction(ALLOW).alias("trust"), verdict_fraction(
        BLOCK
    ).alias("distrust")
    seeds = stage(
        pages_with_rules.groupBy("host").agg(*seed_weights, F.count("*").alias("freq"))
    )
    edges = _links(pages_with_rules)
    if propagation.link_subdomains:
        edges = edges.union(_build_subdomain_edges(seeds))
    scores = compute_host_reputation(edges, seeds, propagation)

    scored_pages = join_lookup(
        pages_with_rules, scores, ["host"], "left", key_counts=seeds, salt_by=["path"]
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    exceeds_max_share = (
        F.round(distrust - propagation.max_distrust_share * (trust + distrust), 9) > 0
    )
    reputation_verdict = F.when(
        exceeds_max_share & (distrust >= propagation.min_distrust), BLOCK
    ).otherwise(ALLOW)
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit.rule"),
    }
    new_columns |= {
        "verdict": F.coalesce("fit.verdict", reputation_verdict),
        "trust": trust,
        "distrust": distrust,
    }
    return unpack_row(scored_pages, new_columns)


def compute_host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from a seed.

    `edges` has `source` and `target`; `seeds` has `host` and its weights `trust` and `distrust`.
    A score is (1 - damping) times the seed weight plus damping times the contributions of its
    neighbours, each of which splits its score evenly across its edges. Duplicate edges, self-loops
    and edges with a null or empty endpoint are ignored.
    """
    is_valid_edge = (F.col("source") != F.col("target")) & (
        F.least("source", "target") != ""
    )
    edges = stage(edges.select("source", "target").filter(is_valid_edge).distinct())
    directions = (
        F.lit("trust"),
        "source",
        "target",
        F.lit("distrust"),
        "target",
        "source",
    )
    transitions = edges.select(
        F.stack(F.lit(2), *directions).alias("signal", "host", "next")
    )
    node_key = ["signal", "host"]

    # Salt the edges of high-degree hosts to avoid skew, and replicate their scores to each bucket.
    n_parts = F.ceil(F.col("freq") / Limits.of(edges.sparkSession).task_baskets).alias(
        "n_parts"
    )
    degrees = stage(
        transitions.groupBy(node_key)
        .agg(F.count("*").alias("freq"))
        .select("*", n_parts)
    )
    transitions = join_lookup(transitions, degrees, node_key, key_counts=degrees)
    salt = F.pmod(F.xxhash64("next"), "n_parts").alias("part")
    transitions = broadcast_if_small(
        stage(transitions.select(*node_key, salt, "next", "freq"))
    )

    weights = seeds.unpivot("host", ["trust", "distrust"], "signal", "weight")
    restart_score = (F.col("weight") * (1 - propagation.damping)).alias("score")
    base_scores = weights.filter(F.col("weight") > 0).select(*node_key, restart_score)
    base_scores = base_scores.unionByName(
        degrees.drop("freq"), allowMissingColumns=True
    )
    aggregations = F.sum("score").alias("score"), F.max("n_parts").alias("n_parts")
    scores = base_scores = stage(base_scores.groupBy(node_key).agg(*aggregations))
    for hop in range(1, propagation.hops + 1):
        salts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
        salted_scores = scores.filter(F.col("score") > 0).select(
            *node_key, "score", salts
        )
        contribution = (propagation.damping * F.col("score") / F.col("freq")).alias(
            "score"
        )
        messages = salted_scores.join(transitions, [*node_key, "part"]).select(
            "signal", "next", contribution
        )
        messages = messages.toDF(*node_key, "score").unionByName(
            base_scores, allowMissingColumns=True
        )
        scores = messages.groupBy(node_key).agg(*aggregations)
        if hop % _HOPS_PER_CHECKPOINT == 0:
            scores = stage(scores)

    def sum_scores(signal: str) -> Column:
        # Round away floating-point differences caused by nondeterministic summation order.
        score = F.when(F.col("signal") == signal, F.col("score")).otherwise(0.0)
        return F.round(F.sum(score), 12).alias(signal)

    scores_by_host = scores.filter(F.col("score") > 0).groupBy("host")
    return stage(scores_by_host.agg(sum_scores("trust"), sum_scores("distrust")))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest `rule` matching a row's `host` and `path`, with its `verdict`, or null."""
    matches = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
            raise ValueError(f"a rule needs a host, and {ALLOW} or {BLOCK}: {rule}")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        outcome = F.struct(name.alias("rule"), verdict.alias("verdict"))
        matches.append(F.when(in_domain & F.col("path").startswith(rule.path), outcome))
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _links(pages: DataFrame) -> DataFrame:
    targets = F.array_distinct(F.regexp_extract_all("row.html", F.lit(_LINKED_HOST), 1))
    links = pages.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    return links.withColumn("target", _ascii_lower(F.col("target")))


def _build_subdomain_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges between each domain and its parent, down to two-label domains."""
    n_labels = F.size(F.split("host", r"\."))
    levels = hosts.filter(n_labels.between(3, 127)).select(
        "host", F.explode(F.sequence(F.lit(3), n_labels)).alias("level")
    )
    child, parent = (
        F.expr(f"substring_index(host, '.', {offset} - level)") for offset in (0, 1)
    )
    return levels.select(
        F.stack(F.lit(2), child, parent, parent, child).alias("source", "target")
    )
