from __future__ import annotations

from random import Random

import pytest

from rowtide.llm.decontamination import MatchConfig, find_contamination
from rowtide.storage import ScratchDir, materialize
from tests.llm import plain
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import bag, physical_plan

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(max_filter_cells=32, max_broadcast_prefixes=10)],
)
def test_contamination_matches_reference(spark, matching):
    rng = Random(0)
    items = [(item_id, generate_text(rng, rng.randint(9, 30))) for item_id in range(25)]
    rows = edge_case_rows()
    for doc_id in range(80):
        words = rng.choice(items)[1].split()
        start = rng.randint(0, 5)
        excerpt = rng.choice([" ", "-_", ",\n"]).join(
            words[start : start + rng.choice([9, 10, 11, 30])]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(0, 9))} {rng.choice([excerpt, excerpt.upper()])}",
            )
        )
    items += [
        (100, items[3][1]),
        items[4],
        (101, "One!"),
        (102, "é İ"),
        (103, "..."),
        (104, None),
        (None, "a b"),
    ]
    result = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        documents(spark, items, ITEMS_SCHEMA),
        matching,
    )
    expected = [(*row, row[2] > 0) for row in plain.contamination(rows, items)]
    assert bag(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    ) == bag(expected)
    assert_other_columns_preserved(result, "n_words")


def test_lower_threshold_extends_prefix_and_tolerates_one_edit(spark):
    item = "a b c d e f g h i j"
    rows = [(pos, item.replace(word, "x")) for pos, word in enumerate(item.split())] + [
        (10, "a b c x e f x h i j")
    ]
    result = find_contamination(
        documents(spark, rows),
        documents(spark, [(1, item)], ITEMS_SCHEMA),
        MatchConfig(min_percent=60),
    )
    assert bag(result.select("doc_id", "n_hit")) == bag(
        (doc_id, 10 * (doc_id < 10)) for doc_id, _ in rows
    )


def test_benchmark_over_broadcast_limit_adds_no_corpus_scan(spark, monkeypatch):
    rng = Random(0)
    plans = []
    original_keep = ScratchDir.keep
    monkeypatch.setattr(
        ScratchDir,
        "keep",
        lambda scratch, df: plans.append(physical_plan(df))
        or original_keep(scratch, df),
    )
    items = [(item_id, generate_text(rng, 30)) for item_id in range(50)]
    corpus = materialize(documents(spark, items[:3]))
    result = find_contamination(
        corpus,
        documents(spark, items, ITEMS_SCHEMA),
        MatchConfig(max_broadcast_prefixes=10),
    )
    assert bag(result.select("doc_id", "n_hit")) == bag([(0, 30), (1, 30), (2, 30)])
    (search_plan,) = plans
    assert [
        search_plan.count(operator)
        for operator in ("posexplode", "BroadcastExchange", "SortMergeJoin")
    ] == [1, 1, 1]


def test_empty_tables(spark):
    no_items = documents(spark, [], ITEMS_SCHEMA)
    one_item = documents(spark, [(1, "two words")], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, [(1, "two words")]), no_items).first()[
        2:
    ] == (2, 0, [], False)
    assert find_contamination(documents(spark, []), one_item).collect() == []
