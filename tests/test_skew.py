"""Verify that splitting hot keys redistributes work without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, last, lit

from rowtide.model import BIGINT, struct_of
from rowtide.operators import skew
from rowtide.operators.graph import connected_components, resolve_chains
from rowtide.operators.history import row_versions
from rowtide.operators.skew import HotKeys, KeyOrder
from rowtide.plans.dataset import CUSTOMERS, read_customer_changelog
from tests.support.brute_force import components
from tests.support.frames import bag, make_df, physical_plan, session_settings

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 7 and a sixth have a null key. Values contain long runs of nulls."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 997 END AS key",
        "id * id - 1000 AS place",
        "IF(id % 1500 < 1200, NULL, hash(id) % 100) AS value",
    )


def test_skew_aware_window_matches_standard_window(rows, tiny_slices):
    skew_window = KeyOrder.fit(rows, ["key"], ["place"])
    functions = (
        skew.previous,
        skew.following,
        skew.max_before,
        skew.sum_before,
        skew.key_total,
    )
    result_df = skew_window.scan(
        rows, **{function.__name__: function("value") for function in functions}
    )

    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = key_window.orderBy(desc("place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        last("value", True).over(preceding_window).alias("previous"),
        last("value", True).over(following_window).alias("following"),
        F.max("value").over(preceding_window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.sum("value").over(key_window),
    )
    assert bag(result_df.drop(skew.SLICE_COLUMN)) == bag(expected_df)


def test_hot_keys_are_split_into_small_slices(rows, tiny_slices):
    result_df = KeyOrder.fit(rows, ["key"], ["place"]).scan(
        rows, last=skew.previous("value")
    )
    assert (
        result_df.groupBy("key", skew.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < NUM_ROWS / 50
    )


@pytest.mark.parametrize(("places", "piled_up"), [(2, True), (400, False)])
def test_deduplicates_sort_key_ties_even_when_they_exceed_slice_size(
    rows, tiny_slices, places, piled_up
):
    duplicates_df = rows.withColumn("place", expr(f"pmod(hash(place), {places})"))
    skew_window = KeyOrder.fit(duplicates_df, ["key"], ["place"])
    assert skew_window.has_piles == piled_up
    deduplicated_df = skew_window.greatest_per_place(duplicates_df, ["value"]).select(
        duplicates_df.columns
    )
    assert bag(deduplicated_df) == bag(
        duplicates_df.groupBy("key", "place").max("value")
    )


def test_small_input_uses_standard_window(rows):
    result_df = KeyOrder.fit(rows, ["key"], ["place"]).scan(
        rows, last=skew.previous("value")
    )
    assert "Join" not in physical_plan(result_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, rows, tiny_slices, how):
    lookup_df = spark.range(1, 900, 2).selectExpr("id AS key", "-id AS found")
    hot_keys = HotKeys.find(rows, ["key"])
    assert len(hot_keys.hashes) == 2
    assert bag(hot_keys.join(rows, lookup_df, how)) == bag(
        rows.join(lookup_df, "key", how)
    )


def test_greatest_per_key_reduces_rows_before_shuffle(rows):
    plan = physical_plan(skew.greatest_per_key(rows, ["key"], ["place"]))
    assert plan.index("Exchange") < plan.index("Partial")


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_edges = [(node * 37 % 401, (node + 1) * 37 % 401) for node in range(400)]
    star_edges = [(2**62, leaf) for leaf in range(1000, 1300)]
    edges = [
        *path_edges,
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (5000, 5000),
    ]
    with session_settings(spark, {skew.SINGLE_TASK_ROWS_SETTING: "100"}):
        result_df = connected_components(
            make_df(spark, edges, struct_of(a=BIGINT, b=BIGINT))
        )
    expected = components({node for edge in edges for node in edge}, edges)
    assert bag(result_df) == bag(
        (node, min(members)) for node, members in expected.items()
    )


def test_chains_resolve_to_terminal_nodes(spark):
    chain = [(node, node + 1 if node < 299 else None, -node) for node in range(300)]
    extra_nodes = [(1000, 298, 0), (2000, 2001, 1), (2001, 9999, None)]
    resolved_df = resolve_chains(
        make_df(
            spark,
            chain + extra_nodes,
            struct_of(node=BIGINT, successor=BIGINT, label=BIGINT),
        )
    )
    expected = [(node, -299, 300 - node, False) for node in range(300)]
    expected += [(1000, -299, 3, False), (2000, None, 2, True), (2001, None, 1, True)]
    assert bag(resolved_df.select("node", "label", "hops", "dangling")) == bag(expected)


def test_non_skewed_keys_are_read_and_shuffled_once_when_hot_keys_exist(
    spark, sample_dir, tiny_slices
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = physical_plan(
            row_versions(read_customer_changelog(spark, sample_dir), CUSTOMERS)
        )
    assert skew.SLICE_COLUMN in plan and plan.count("customer_changelog.parquet") == 1
    assert len(re.findall(r"Sort \[id#\w+ ASC NULLS FIRST, __lsn#", plan)) == 1
