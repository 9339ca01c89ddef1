"""Tests for URL rules and host reputation. The pages and their links are synthetic."""

import random

import pytest

from cartlode.llm.queries import URL_RULES
from cartlode.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    filter_urls,
    compute_host_reputation,
)
from tests.llm import brute_force
from tests.llm.samples import collect_and_check_passthrough, with_conflicting_columns


def run_url_filter(spark, rows, rules, propagation):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, html string")
    )
    result = collect_and_check_passthrough(
        filter_urls(pages_df.withColumn("host", pages_df.url), rules, propagation)
    )
    assert len(result) == len(rows)
    return {row.url: row for row in result}


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.ORG/es/x?q=/a#b": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://shop.com/de/#/fr/": ("shop.com", "/de/", "com/de/", BLOCK),
        "x://É.org?u=http://b.com/de/": ("É.org", "", None, ALLOW),
        "http://a.org:80/\nb": ("a.org:80", "/\nb", None, ALLOW),
        "http://tie.net/a": ("tie.net", "/a", "tie.net/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = [*URL_RULES, Rule(ALLOW, "tie.net", "/"), Rule(BLOCK, "tie.net", "/")]
    rows = [(url, None) for url in expected] * 2
    actual = run_url_filter(spark, rows, rules, PropagationConfig(hops=0))
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in actual.items()
    } == expected


def test_distrust_propagates_to_linking_hosts_but_not_link_targets(spark):
    def make_page(host, *targets):
        links = "".join(
            f"<A class=x HREF='//{target.upper()}/'>a</A>" for target in targets
        )
        return f"http://{host}/", f'<a href="/home">{"filler " * 20_000}{links}'

    rows = [
        make_page("good", "vouched"),
        make_page("spam", "victim"),
        make_page("feeder", "spam"),
    ]
    rows += [
        make_page("far", "feeder"),
        make_page("vouched", "spam"),
        make_page("victim"),
        make_page("alone"),
    ]
    rules = [Rule(ALLOW, "good"), Rule(BLOCK, "spam")]
    actual = run_url_filter(spark, rows, rules, PropagationConfig(hops=3)).values()
    assert {row.host for row in actual if row.verdict == BLOCK} == {
        "spam",
        "feeder",
        "far",
    }


def test_distrust_propagates_to_sibling_subdomains(spark, set_limits):
    set_limits(broadcast_bytes=100)
    rows = [
        (f"http://{host}/", "")
        for host in ("a.site.net", "x.b.site.net", "a.other.net")
    ]
    actual = run_url_filter(
        spark, rows, [Rule(BLOCK, "a.site.net")], PropagationConfig(hops=3)
    )
    assert [actual[url].verdict for url, _ in rows] == [BLOCK, BLOCK, ALLOW]


def test_scores_match_reference_power_iteration_on_graph_with_hub(spark, either_plan):
    rng = random.Random(1)
    hosts = [f"h{n}" for n in range(120)]
    edges = [tuple(rng.sample(hosts, 2)) for _ in range(200)]
    edges += [pair for host in hosts[1:] for pair in (("h0", host), (host, "h0"))]
    dirty_edges = [("h1", "h1"), (None, "h1"), ("h1", None), ("h1", ""), *edges[:20]]
    seeds = [("h1", 1.0, 0.0), ("h2", 0.5, 0.25), ("h3", None, 1.0)]
    scores = compute_host_reputation(
        spark.createDataFrame(edges + dirty_edges, "source string, target string"),
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
        PropagationConfig(hops=6),
    ).collect()
    trust = brute_force.personalised_rank(edges, {"h1": 1, "h2": 0.5}, 0.85, 6)
    reversed_edges = [(target, source) for source, target in edges]
    distrust = brute_force.personalised_rank(
        reversed_edges, {"h2": 0.25, "h3": 1}, 0.85, 6
    )
    assert {row.host: row.trust for row in scores} == pytest.approx(trust)
    assert {row.host: row.distrust for row in scores} == pytest.approx(distrust)


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert run_url_filter(spark, [], [], PropagationConfig(hops=1)) == {}
    with pytest.raises(ValueError, match="a rule needs"):
        run_url_filter(spark, [], [Rule("maybe", "org")], PropagationConfig())
