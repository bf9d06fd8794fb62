from unittest.mock import patch

import numpy as np
import pytest

from chronomart.llm.queries import URL_RULES, read_table, url_verdicts
from chronomart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_host_scores,
    classify_urls,
)
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import IterationState
from tests.llm.corpus import nulls_first, collect_sorted_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

# All URLs in this file are fictitious. Each case is a URL followed by its expected host, path and rule.
URLS = [
    (
        "https://WWW.Example.NET/en/a?x=/de/#f",
        "www.example.net",
        "/en/a",
        "example.net/en/",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("http://net/", "net", "/", "net/"),
    ("http://example.net", "example.net", "", None),
    ("http://example.net?to=http://a.org/fr/", "example.net", "", None),
    ("http://example.net:80/x", "example.net:80", "/x", None),
    (
        "ftp://a.b.example.com/de/x\ny#z",
        "a.b.example.com",
        "/de/x\ny",
        "example.com/de/",
    ),
    ("http://example.com/de", "example.com", "/de", None),
    ("://É.ORG/fr/", "É.org", "/fr/", "org/fr/"),
    ("file:///fr/", "", "/fr/", None),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def exact_pagerank(
    edges: set[tuple[int, int]], seeds: np.ndarray, damping: float
) -> np.ndarray:
    transitions = np.zeros((len(seeds), len(seeds)))
    for source, target in edges:
        transitions[target, source] = source != target
    transitions[:, transitions.sum(axis=0) == 0] = seeds[:, None]
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * transitions / transitions.sum(axis=0),
        (1 - damping) * seeds,
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages = local_rows(spark, [(None, url, None) for url, *_ in URLS * 2], PAGE_SCHEMA)
    classified = collect_sorted_rows(
        classify_urls(with_conflicting_columns(pages), URL_RULES),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[:3] for row in classified] == sorted(
        (row[1:] for row in URLS * 2), key=nulls_first
    )
    assert {row[2:] for row in classified if row[2]} == {
        (rule.name, rule.verdict) for rule in URL_RULES
    }
    # A rule blocks a third of this host's pages, which raises its distrust score enough to block the rest.
    assert {row[0] for row in classified if row[2:] == (None, BLOCK)} == {"example.net"}


def test_scores_match_forward_and_reverse_personalised_pagerank(spark):
    edges = [
        (0, 1),
        (0, 1),
        (1, 2),
        (2, 0),
        (2, 3),
        (3, 3),
        (4, 3),
        (5, 4),
        (1, 4),
        (6, 7),
    ]
    trust = np.array([1, 0, 0, 0, 0, 0.5, 0, 0])
    distrust = np.array([0, 0, 0, 1.0, 0, 0, 0, 0])
    seeds = local_rows(
        spark,
        zip(range(8), trust, distrust, strict=True),
        "host int, trust double, distrust double",
    )
    scores = compute_host_scores(
        local_rows(spark, edges, "host int, target int"),
        seeds,
        damping=0.5,
        tolerance=0.005,
    )
    hosts, actual_trust, actual_distrust = np.array(collect_sorted_rows(scores, "*")).T
    assert hosts.tolist() == list(range(6))
    assert actual_trust == pytest.approx(
        exact_pagerank(set(edges), trust, 0.5)[:6], abs=0.005
    )
    assert actual_distrust == pytest.approx(
        exact_pagerank({edge[::-1] for edge in edges}, distrust, 0.5)[:6], abs=0.005
    )


def test_well_connected_graph_converges_in_few_iterations(spark):
    edges = {
        (source, target)
        for source, target in np.random.default_rng(0)
        .integers(60, size=(700, 2))
        .tolist()
    }
    edges = {edge for edge in edges if edge[0] < 57}
    trust, distrust = np.eye(60)[:2]
    seeds = local_rows(
        spark,
        zip(range(60), trust, distrust, strict=True),
        "host int, trust double, distrust double",
    )
    with patch.object(
        IterationState, "write", autospec=True, side_effect=IterationState.write
    ) as write_spy:
        scores = compute_host_scores(
            local_rows(spark, edges, "host int, target int"),
            seeds,
            damping=0.85,
            tolerance=1e-3,
        )
    _, actual_trust, actual_distrust = np.array(collect_sorted_rows(scores, "*")).T
    assert np.abs(actual_trust - exact_pagerank(edges, trust, 0.85)).sum() < 1e-3
    assert (
        np.abs(
            actual_distrust
            - exact_pagerank({edge[::-1] for edge in edges}, distrust, 0.85)
        ).sum()
        < 1e-3
    )
    assert write_spy.call_count <= 15


def test_host_linking_to_blocked_hosts_is_blocked_unless_trusted(spark):
    html_by_host = {
        "spam1.test": "<a href='http://victim.test/'>",
        "spam2.test": "",
        "farm.test": f"{'<a ' * 30_000}<A class=x HREF = \"//SPAM1.test/buy\"> <a href='/own'>",
        "news.test": "<a href=https://spam2.test>",
        "good.test": '<a href="https://news.test/today">',
        "victim.test": '<img src="http://spam1.test/x"> <a data-href="http://spam2.test/">',
    }
    pages = local_rows(
        spark,
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
        PAGE_SCHEMA,
    )
    rules = [
        UrlRule(BLOCK, "spam1.test"),
        UrlRule(BLOCK, "spam2.test"),
        UrlRule(ALLOW, "good.test"),
    ]
    blocked = classify_urls(pages, rules).filter(f"verdict = '{BLOCK}'")
    assert collect_sorted_rows(blocked, "host") == [
        ("farm.test",),
        ("spam1.test",),
        ("spam2.test",),
    ]


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(local_rows(spark, [], PAGE_SCHEMA), URL_RULES).collect() == []
    page = local_rows(
        spark, [(1, "http://a.test/", "<a href='//b.test'>")], PAGE_SCHEMA
    )
    assert collect_sorted_rows(
        classify_urls(page, []), "verdict", "trust", "distrust"
    ) == [(ALLOW, 0, 0)]


def test_every_sample_page_is_classified(spark, folder):
    verdicts = collect_sorted_rows(url_verdicts(spark, folder), "page_id", "verdict")
    assert [row[:1] for row in verdicts] == collect_sorted_rows(
        read_table(spark, folder, "pages"), "page_id"
    )
    assert {row[1] for row in verdicts} == {ALLOW, BLOCK}
