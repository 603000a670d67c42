from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.quality import (
    TextMetrics,
    Rule,
    rank_by_rejections_per_cost,
    evaluate_quality,
    order_rules,
)
from tests.llm import plain
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import bag

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "a a a a ", "é| ", "\n", "a\n", " ", "\r"]
)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=4)
)
@settings(deadline=None)
def test_metrics_match_reference(texts):
    metrics = TextMetrics(pa.array(texts))
    assert list(zip(*(metrics[name] for name in COUNT_COLUMNS))) == [
        plain.quality_counts(text) for text in texts
    ]


def test_rejects_each_type_of_low_quality_text_and_keeps_prose(spark):
    words = generate_text(Random(0), 80).split()
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repeated_words": " ".join(words + words[:30]),
        "stuttering": " ".join(word for word in words for _ in range(3)),
        "repeated_lines": "".join(
            f"{word}\nhome\nmenu\n" for word in dict.fromkeys(words)
        ),
        "symbols": "### ".join(words),
        "capitals": " ".join(words).upper(),
        "overlong_words": " ".join(word * 4 for word in words),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words)),
    }
    result = evaluate_quality(
        documents(spark, list(texts.items()), "expected STRING, text STRING")
    )
    assert bag(result.select("expected", "rejected_by", "kept")) == bag(
        (name, name, not name) for name in texts
    )


def test_edge_case_rows_and_empty_tables(spark):
    rows = edge_case_rows()
    result = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), report=COUNT_COLUMNS
    )
    assert bag(result.select("doc_id", *COUNT_COLUMNS)) == bag(
        (doc_id, *plain.quality_counts(text)) for doc_id, text in rows
    )
    assert result.where("kept AND n_words < 20").isEmpty()
    assert_other_columns_preserved(result, "n_words")
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_redundant_rule_is_ranked_last():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert rank_by_rejections_per_cost(outcomes, [2.0, 1.0, 1.0]) == [1, 2, 0]


def test_equally_selective_rules_are_ordered_by_measured_cost(spark):
    def slow_predicate(metrics):
        np.sort(np.random.default_rng(0).random(3_000_000))
        return metrics["n_words"] % 2 == 0

    noop_rule = Rule("never", lambda m: m["n_words"] < 0)
    quick_rule = Rule("quick", lambda m: m["n_words"] % 2 == 1)
    rules = [Rule("slow", slow_predicate), noop_rule, quick_rule]
    df = documents(spark, [(n_words, "word " * n_words) for n_words in range(60)])
    assert [rule.name for rule in order_rules(df, rules, ["n_words"], 100)] == [
        "quick",
        "slow",
        "never",
    ]
