"""Filter pages by URL rules and by host reputation propagated from those rules over the host graph.

Trust propagates forwards along links from hosts with allowed pages, as personalised PageRank. Distrust propagates
backwards from hosts with blocked pages, since a host controls its outbound links but not its inbound ones. Distrust
is diluted across a host's inbound links, so it is also propagated as exposure: each host takes the mean over its
outbound links, regardless of the targets' in-degree. All logic is implemented as Spark SQL expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from rowtide.functions.frames import union_by_name
from rowtide.llm.documents import look_up, with_struct_fields
from rowtide.operators.skew import MAX_BROADCAST_ROWS, HotKeys, lookup_join
from rowtide.storage import ScratchDir

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_SCORES = ("trust", "distrust", "exposure")
_CHECKPOINT_INTERVAL = 5
_DNS_MAX_LABELS = 127


@dataclass(frozen=True)
class PropagationConfig:
    """Propagation settings and blocking thresholds. A fully allowed or fully blocked host has a seed score of 1.

    A host is blocked if its distrust or its exposure is at least ``min_distrust``, and its distrust is at least
    ``block_ratio`` times its trust. With ``link_subdomains``, a host and its parent domain are linked both ways,
    unless the parent is a top-level domain or one of the ``shared_domains`` under which unrelated parties register.
    """

    damping: float = 0.85
    iterations: int = 15
    min_distrust: float = 0.01
    block_ratio: float = 2.0
    link_subdomains: bool = True
    shared_domains: tuple[str, ...] = ()


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a small list of ``(verdict, host, path)`` tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's scores to pages with ``url`` and ``html``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins,
    and block rules win ties. Pages with no matching rule fall back to their host's reputation, and are allowed if
    it has none. A null URL, or one without ``://``, has an empty host and path; a null ``html`` has no links.
    Rules containing nulls are ignored. The scores are ``trust``, ``distrust`` and ``exposure``.
    """
    parsed_pages = pages.withColumns(
        {"host": _ascii_lower(_url_part(1)), "path": _url_part(2)}
    )
    with ScratchDir(pages.sparkSession, "urls") as scratch:
        pages_with_rules = _apply_rules(
            parsed_pages, scratch.keep(_rules_by_host(parsed_pages, rules))
        )
        seeds = scratch.store(_compute_seed_scores(pages_with_rules))
        edges = scratch.store(build_host_edges(parsed_pages, config))
        reputations = scratch.keep(propagate_scores(edges, seeds, config, scratch))
    joined, lookup_col = look_up(pages_with_rules, col("host"), reputations)
    scores = {name: coalesce(col(lookup_col)[name], lit(0.0)) for name in _SCORES}
    is_suspect = greatest(scores["distrust"], scores["exposure"]) >= config.min_distrust
    should_block = is_suspect & (
        scores["distrust"] >= config.block_ratio * scores["trust"]
    )
    verdict = coalesce("verdict", when(should_block, BLOCK).otherwise(ALLOW))
    return joined.withColumns({"verdict": verdict, **scores}).drop(lookup_col)


def build_host_edges(pages: DataFrame, config: PropagationConfig) -> DataFrame:
    """Return distinct ``(source, target)`` host edges from links and subdomain relations, excluding self-loops."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = pages.where("host <> ''").select(
        col("host").alias("source"), explode_outer(targets).alias("target")
    )
    edges = links.withColumn("target", _ascii_lower(col("target"))).distinct()
    if config.link_subdomains:
        link_edges = array(struct("source", "target"))
        domain_edges = [
            _subdomain_edges(coalesce(endpoint, lit("")), config)
            for endpoint in ("source", "target")
        ]
        edges = edges.select(inline(concat(link_edges, *domain_edges))).distinct()
    return edges.where("source <> target")


def propagate_scores(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig, scratch: ScratchDir
) -> DataFrame:
    """Propagate ``seeds`` (``kind``, ``host``, ``score``) over materialized ``edges`` and return scores per ``host``.

    All score kinds share the same iterations. A host splits its trust and distrust evenly among its neighbours,
    while exposure is normalized by the receiving host's out-degree. Scores of dangling nodes are not redistributed,
    so that a host's scores do not depend on parts of the graph that cannot reach it.
    """
    node_key = ["kind", "host"]
    degree_key = ["kind", "divider"]
    transitions = union_by_name(
        edges.selectExpr(
            "'trust' AS kind",
            "source AS host",
            "target AS neighbour",
            "source AS divider",
        ),
        edges.selectExpr(
            "'distrust' AS kind",
            "target AS host",
            "source AS neighbour",
            "target AS divider",
        ),
        edges.selectExpr(
            "'exposure' AS kind",
            "target AS host",
            "source AS neighbour",
            "source AS divider",
        ),
    )
    weights = transitions.groupBy(*degree_key).agg(
        (config.damping / count("*")).alias("share")
    )
    transitions = scratch.store(
        lookup_join(transitions, weights, degree_key).drop("divider")
    )
    hot_keys = HotKeys.find(transitions, node_key)
    can_broadcast = transitions.count() + seeds.count() <= MAX_BROADCAST_ROWS
    restart = seeds.withColumn("score", col("score") * (1 - config.damping))
    scores = restart
    for iteration in range(config.iterations):
        if iteration and (iteration % _CHECKPOINT_INTERVAL == 0 or hot_keys.hashes):
            scores = scratch.store(scores)
        joined = (
            transitions.join(broadcast(scores), node_key)
            if can_broadcast
            else hot_keys.join(transitions, scores, "inner")
        )
        contributions = joined.selectExpr(
            "kind", "neighbour AS host", "score * share AS score"
        )
        scores = (
            union_by_name(contributions, restart)
            .groupBy(*node_key)
            .agg(F.sum("score").alias("score"))
        )
    totals = [
        F.round(F.sum(when(col("kind") == name, col("score"))), 9).alias(name)
        for name in _SCORES
    ]
    return scores.groupBy("host").agg(*totals)


def _url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _domain_suffixes(host: Column, max_depth: int) -> Column:
    """Return the domain suffixes of ``host``, shortest first, with up to ``max_depth`` labels."""
    depths = sequence(lit(1), least(_count_host_labels(host), lit(max_depth)))
    return transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )


def _subdomain_edges(host: Column, config: PropagationConfig) -> Column:
    def get_parent(domain: Column) -> Column:
        return regexp_extract(domain, r"(?s)\.(.*)", 1)

    def has_linkable_parent(domain: Column) -> Column:
        is_ip_address = domain.rlike(r"\.[0-9:]+$")
        return (
            get_parent(domain).contains(".")
            & ~is_ip_address
            & ~get_parent(domain).isin(*config.shared_domains)
        )

    def build_bidirectional_edges(domain: Column) -> Column:
        pairs = [(domain, get_parent(domain)), (get_parent(domain), domain)]
        return array(
            *(
                struct(source.alias("source"), target.alias("target"))
                for source, target in pairs
            )
        )

    return flatten(
        transform(
            F.filter(_domain_suffixes(host, _DNS_MAX_LABELS), has_linkable_parent),
            build_bidirectional_edges,
        )
    )


def _rules_by_host(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host in ``pages`` and its parent domains, highest priority first."""
    max_depth = rules.agg(F.max(_count_host_labels(col("host")))).first()[0] or 1
    domains = (
        pages.select("host")
        .distinct()
        .withColumn("domain", explode(_domain_suffixes(col("host"), max_depth)))
    )
    rule_name = concat(_ascii_lower(col("host")), "path")
    rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    domain_rules = rules.dropna(subset=["verdict", "host", "path"])
    domain_rules = domain_rules.select(
        _ascii_lower(col("host")).alias("domain"), rule.alias("rule")
    )
    sorted_rules = sort_array(collect_set("rule"), asc=False)
    return (
        domains.join(domain_rules, "domain")
        .groupBy("host")
        .agg(sorted_rules.alias("rules"))
    )


def _apply_rules(pages: DataFrame, rules_by_host: DataFrame) -> DataFrame:
    joined, lookup_col = look_up(pages, col("host"), rules_by_host)
    best_match = get(
        F.filter(
            col(lookup_col)["rules"], lambda rule: col("path").startswith(rule["path"])
        ),
        0,
    )
    return with_struct_fields(
        joined,
        struct(
            best_match["name"].alias("rule"), best_match["verdict"].alias("verdict")
        ),
    ).drop(lookup_col)


def _compute_seed_scores(pages_with_rules: DataFrame) -> DataFrame:
    """Compute seed scores as the fractions of each host's pages that the rules allow and block."""
    fractions = [
        (count_if(col("verdict") == name) / count("*")).alias(name)
        for name in (ALLOW, BLOCK)
    ]
    per_host = pages_with_rules.groupBy("host").agg(*fractions)
    unpivot_expr = f"stack(3, 'trust', {ALLOW}, 'distrust', {BLOCK}, 'exposure', {BLOCK}) AS (kind, score)"
    return per_host.selectExpr("host", unpivot_expr).where("score > 0")
