from __future__ import annotations

import numpy as np
import pytest

from rowtide.llm.queries import URL_RULES
from rowtide.llm.urls import PropagationConfig, filter_urls, create_rule_table
from tests.llm import plain
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import bag, physical_plan

PAGES_SCHEMA = "url STRING, html STRING"
SHORT_PROPAGATION = PropagationConfig(iterations=2)

# Synthetic link graph: good.test is allowed and bad.test is blocked.
LINKS = {
    "good.test": ["friend.test", "mixed.test"],
    "friend.test": ["far.test"],
    "mixed.test": ["bad.test"],
    "bad.test": ["victim.test"],
    "farm.test": ["bad.test"],
    "feeder.test": ["farm.test"],
    "far.test": [],
    "victim.test": [],
}


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "example.org",
        "A.Example.ORG",
        "badexample.org",
        "org",
        "x.com",
        "com:80",
        "É.net",
        "",
        "." * 300 + "org",
    ]
    suffixes = [
        "",
        "/",
        "/es/",
        "/es",
        "/en/12?x#y",
        "/EN/1",
        "?/fr/",
        "#/de/",
        "/fr/http://z.org/",
        "/de/" + "x" * 50_000,
    ]
    urls = [f"https://{host}{suffix}" for host in hosts for suffix in suffixes] + [
        None,
        None,
        "",
        "example.org/es/",
        "://",
    ]
    pages_df = with_conflicting_columns(
        documents(spark, [(url, None) for url in urls], PAGES_SCHEMA)
    )
    result_df = filter_urls(
        pages_df, create_rule_table(spark, URL_RULES), SHORT_PROPAGATION
    )
    rule_matches_df = result_df.selectExpr(
        "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert bag(rule_matches_df) == bag(
        plain.match_url_rule(url, URL_RULES) for url in urls
    )
    assert {row.verdict for row in result_df.where("host = ''").collect()} == {"allow"}
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )
    assert_other_columns_preserved(result_df)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_trust_propagates_forward_and_distrust_backward(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("rowtide.llm.urls.MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        (
            f"http://{host}/",
            "<a href='/home'>"
            + "".join(
                f'<A class=x HREF="https://{target.upper()}/p">' for target in outlinks
            ),
        )
        for host, outlinks in LINKS.items()
    ]
    rules = create_rule_table(
        spark, [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    )
    result_df = filter_urls(
        documents(spark, rows, PAGES_SCHEMA), rules, PropagationConfig(iterations=6)
    )
    rows_by_host = {row.host: row for row in result_df.collect()}
    assert {host for host, row in rows_by_host.items() if row.verdict == "block"} == {
        "bad.test",
        "farm.test",
        "feeder.test",
    }

    hosts = list(LINKS)
    adjacency = np.array(
        [[target in LINKS[source] for target in hosts] for source in hosts], float
    )
    for score_column, edges, seed_host in (
        ("trust", adjacency, "good.test"),
        ("distrust", adjacency.T, "bad.test"),
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(len(hosts)) - 0.85 * transition_matrix.T,
            0.15 * (np.array(hosts) == seed_host),
        )
        assert [rows_by_host[host][score_column] for host in hosts] == pytest.approx(
            expected, abs=1e-8
        )


def test_blocks_link_farms_regardless_of_size(spark):
    # Synthetic link graph with hundreds of hosts at both one and two hops from the blocked host.
    farm_links = {f"farm{i}.test": ["bad.test"] for i in range(300)}
    farm_links |= {f"feeder{i}.test": ["farm0.test"] for i in range(300)}
    link_graph = farm_links | {
        "bad.test": [],
        "index.test": ["bad.test", *(f"site{i}.test" for i in range(50))],
    }
    rows = [
        (f"http://{host}/", "".join(f'<a href="//{target}/">' for target in outlinks))
        for host, outlinks in link_graph.items()
    ]
    result_df = filter_urls(
        documents(spark, rows, PAGES_SCHEMA),
        create_rule_table(spark, [("block", "bad.test", "/")]),
        SHORT_PROPAGATION,
    )
    assert {row.host for row in result_df.where("verdict = 'block'").collect()} == {
        "bad.test",
        *farm_links,
    }


def test_subdomains_share_reputation_except_on_shared_domains(spark):
    hosts = ["spam.shop.test", "www.shop.test", "spam.pages.test", "www.pages.test"]
    pages_df = documents(
        spark, [(f"http://{host}/", "") for host in hosts], PAGES_SCHEMA
    )
    rules = create_rule_table(spark, [("block", host, "/") for host in hosts[::2]])
    result_df = filter_urls(
        pages_df, rules, PropagationConfig(iterations=2, shared_domains=("pages.test",))
    )
    assert [row.host for row in result_df.where("verdict = 'allow'").collect()] == [
        "www.pages.test"
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(
            documents(spark, [], PAGES_SCHEMA),
            create_rule_table(spark, []),
            SHORT_PROPAGATION,
        ).collect()
        == []
    )
