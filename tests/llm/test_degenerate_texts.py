"""Test each report on synthetic texts that are extreme in one way: a long word, whitespace run, number or repetition."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.types import StructType

from rowtide.llm import queries
from rowtide.llm.tokens import encode, load_tokenizer
from tests.llm import plain
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text
from tests.support.frames import add_parquet_file, bag

DEGENERATE_TEXTS = {
    "gap": f"+1{' ' * 1_100_000}ved",
    "word": "a" * 1_100_000,
    "number": "1" * 200_000,
    "dotted": "1." * 100_000,
    "empty lines": "\n" * 100_000,
    "loop": "Tor " * 20_000,
    "longer loop": "Tor " * 20_001,
    "unspaced": "語言" * 100_000,
}
NORMAL_TEXTS = [generate_text(Random(seed), 60) for seed in range(20)]
ROWS = list(enumerate([*DEGENERATE_TEXTS.values(), *NORMAL_TEXTS]))
ITEMS = [(1, "tor " * 12), (2, "ved")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "documents": (
            [(*row, "north") for row in ROWS],
            f"{DOCUMENTS_SCHEMA}, lang STRING",
        ),
        "labels": (
            [(doc_id, doc_id % 2) for doc_id, _ in ROWS],
            "doc_id BIGINT, toxic INT",
        ),
        "benchmark": (ITEMS, "item_id BIGINT, text STRING"),
    }
    path = tmp_path_factory.mktemp("degenerate")
    for name, (rows, schema) in tables.items():
        add_parquet_file(path / f"{name}.parquet", rows, StructType.fromDDL(schema))
    return str(path)


def test_language_is_undetermined_only_for_texts_without_letters(spark, folder):
    expected = (
        (doc_id, "north" if any(map(str.isalpha, text)) else "und")
        for doc_id, text in ROWS
    )
    assert bag(
        queries.document_languages(spark, folder).select("doc_id", "lang_pred")
    ) == bag(expected)


def test_common_lines(spark, folder):
    expected = (
        (doc_id, *counts, plain.digest(text))
        for doc_id, text, *counts in plain.remove_common_lines(ROWS, 10)
    )
    assert bag(queries.common_line_removal(spark, folder)) == bag(expected)


def test_only_normal_texts_pass_quality_rules(spark, folder):
    expected = (
        (doc_id, *plain.quality_counts(text), text in NORMAL_TEXTS)
        for doc_id, text in ROWS
    )
    assert bag(queries.quality_verdicts(spark, folder).drop("base_failed")) == bag(
        expected
    )


def test_dotted_number_matches_as_consecutive_ip_addresses(spark, folder):
    expected = (
        (doc_id, 0, 25_000 * (text == DEGENERATE_TEXTS["dotted"]), 0, 0)
        for doc_id, text in ROWS
    )
    assert bag(
        row[:5] for row in queries.personal_data_spans(spark, folder).collect()
    ) == bag(expected)


def test_near_duplicates(spark, folder):
    assert bag(queries.near_duplicate_classes(spark, folder)) == bag(
        plain.near_duplicate_clusters(ROWS)
    )


def test_toxicity_scores_stay_in_range(spark, folder):
    assert queries.toxicity_scores(spark, folder).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(ROWS)


def test_repeated_passages(spark, folder):
    expected = (
        (*counts, plain.digest(" ".join(words)))
        for *counts, words in plain.remove_repeated_substrings(ROWS, 50)
    )
    assert bag(queries.repeated_passage_removal(spark, folder)) == bag(expected)


def test_benchmark_overlap(spark, folder):
    result = queries.benchmark_overlap(spark, folder).select(
        "doc_id", "n_words", "n_hit", "n_items"
    )
    assert bag(result) == bag(
        (*counts, len(item_ids))
        for *counts, item_ids in plain.contamination(ROWS, ITEMS)
    )


def test_every_token_is_packed(spark, folder):
    tokenizer = load_tokenizer()
    token_counts = (
        queries.packed_sequences(spark, folder).groupBy("doc_id").sum("n_tokens")
    )
    assert bag(token_counts) == bag(
        (doc_id, len(encode(tokenizer, text))) for doc_id, text in ROWS
    )
