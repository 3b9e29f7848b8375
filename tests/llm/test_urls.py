"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cellwatch.llm import urls
from cellwatch.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from cellwatch.llm.urls import (
    filter_urls,
    extract_host_links,
    classify_urls,
    propagate_reputation,
)
from cellwatch.operators.joins import BROADCAST_LIMIT_SETTING
from cellwatch.runtime import create_local_df, session_setting
from tests.llm.samples import with_conflicting_columns
from tests.support import get_physical_plan

PAGES_SCHEMA = "url string, html string"
REPUTATION_SCHEMA = (
    "host string, trust double, distrust double, is_trusted_seed boolean"
)

# Each case is a URL followed by its expected host, path, rule and verdict.
URL_VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    (
        "http://WWW.Example.ORG/es/A?x=/#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("x://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://bad.com/fr/a", "bad.com", "/fr/a", "com/fr/", "allow"),
    ("http://bad.com/DE/", "bad.com", "/DE/", None, "block"),
    ("http://bad.com/DE/", "bad.com", "/DE/", None, "block"),
    ("a://É.Net:80/b://c\nd", "É.net:80", "/b://c\nd", None, "allow"),
    ("http://a.net/" + "x" * 10**6, "a.net", "/" + "x" * 10**6, None, "allow"),
]


def make_page(host, *targets):
    return f"http://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in targets
    )


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "salted"])
def test_applies_longest_matching_rule_or_falls_back_to_host_reputation(spark, limit):
    pages = create_local_df(
        spark, [(row[0], None) for row in URL_VERDICT_CASES], PAGES_SCHEMA
    )
    reputation = create_local_df(
        spark, [("bad.com", 0.0, 0.2, None)], REPUTATION_SCHEMA
    )
    with session_setting(spark, BROADCAST_LIMIT_SETTING, limit):
        classified = classify_urls(
            with_conflicting_columns(pages, "host", "Verdict", "trust"),
            URL_RULES,
            reputation,
        )
    actual = classified.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(URL_VERDICT_CASES, key=repr)
    assert classified.first()["key"] == ["mine"]


def test_extracts_only_valid_links_to_external_hosts(spark):
    html = (
        "<A class=x HREF = 'HTTP://One.net/a'><a href=//two.net>t</a><a href=\"https://one.net?q\">"
        '<a href="/local"><a href="http://own.net/"><a data-href="//no.net"><img src="//no.net">'
        '<!-- <a href="http://no.net"> --><a href="mailto:a@no.net">' + "<a " * 10**5
    )
    pages = create_local_df(
        spark,
        [("http://own.net", html)] * 2 + [(None, html), ("x://y", None)],
        PAGES_SCHEMA,
    )
    assert sorted(extract_host_links(pages).collect()) == [
        ("own.net", "one.net"),
        ("own.net", "two.net"),
    ]


def test_reputation_matches_dense_matrix_powers_on_graph_with_hub(spark):
    rng, n, steps = random.Random(0), 40, 4
    links = [(rng.randrange(n), rng.randrange(n)) for _ in range(70)] + [
        (a, 0) for a in range(n)
    ]
    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)

    def compute_personalized_pagerank(matrix, seeds):
        transitions = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return 0.15 * sum(
            np.linalg.matrix_power(transitions, k)[seeds].sum(0)
            for k in range(steps + 1)
        )

    edge_rows = [(str(a), str(b)) for a, b in links] + [(None, "1"), ("1", None)]
    seeds = [
        ("1", True),
        ("2", True),
        ("2", True),
        ("0", False),
        ("0", True),
        (None, True),
    ]
    edges = create_local_df(spark, edge_rows, "host string, target string")
    actual = np.zeros((2, n))
    for row in propagate_reputation(
        edges,
        create_local_df(spark, seeds, "host string, trusted boolean"),
        steps=steps,
    ).collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    expected = [
        compute_personalized_pagerank(adjacency, [1, 2]),
        compute_personalized_pagerank(adjacency.T, [0]),
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    hub_edges = urls._build_salted_edges(edges)[0].where("NOT trusted AND host = '0'")
    assert hub_edges.select("slice").distinct().count() > 1


def test_blocks_hosts_linking_to_blocked_host_unless_trust_outweighs_distrust(spark):
    pages = [
        make_page("good.org", "news.net"),
        make_page("news.net", "big-casino.net"),
        make_page("farm.net", "big-casino.net"),
        make_page("feeder.net", "farm.net"),
        make_page("big-casino.net", "victim.net"),
        make_page("victim.net"),
        make_page("occasinonal.net"),
    ]
    classified = filter_urls(
        with_conflicting_columns(create_local_df(spark, pages, PAGES_SCHEMA), "target"),
        URL_RULES,
    )
    blocked_hosts = {row.host for row in classified.collect() if row.verdict == "block"}
    assert blocked_hosts == {"big-casino.net", "farm.net", "feeder.net"}
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified))


def test_empty_input_returns_no_verdicts(spark):
    assert (
        filter_urls(create_local_df(spark, [], PAGES_SCHEMA), URL_RULES)
        .select("verdict")
        .collect()
        == []
    )


def test_url_verdicts_match_reference_implementation(spark, medium_dir):
    expected = []
    for page_id, url, _ in read_corpus_table(spark, medium_dir, "pages").collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        # No page links to another host, so distrust does not propagate beyond the seed hosts.
        host_words = set(re.split("[^a-z]+", host.lower()))
        host_verdict = "block" if host_words & urls.BLOCKED_WORDS else "allow"
        verdict = (rule.name, rule.verdict) if rule else (None, host_verdict)
        expected.append((page_id, host.lower(), path, *verdict))
    assert sorted(
        row[:5] for row in url_verdicts(spark, medium_dir).collect()
    ) == sorted(expected)
