from __future__ import annotations

from random import Random

import pytest

from rowtide.llm.substrings import SubstringDedupConfig, remove_duplicate_substrings
from tests.llm import plain
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import bag


def generate_overlapping_texts(window):
    """Generate rows whose texts share substrings of about ``window`` words.

    A third of them contain a common passage, and a few just repeat a short pattern.
    """
    rng = Random(window)
    texts = ["ha " * 3 * window, "ha " * window, "ha ho " * window, "ho ha " * window]
    passage = generate_text(rng, window + 3)
    for i in range(120):
        source = rng.choice(texts).split()
        start = rng.randrange(len(source))
        excerpt = source[start : start + window + rng.choice([-1, 0, 1, window])]
        parts = [
            generate_text(rng, rng.randint(0, 2 * window)),
            "\n".join(excerpt),
            passage * (i % 3 == 0),
        ]
        texts.append("  ".join(rng.sample(parts, 3)))
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(50, group_suffixes=100),
        SubstringDedupConfig(7, group_suffixes=200),
    ],
)
def test_substring_deduplication_matches_reference(spark, tiny_slices, repeats):
    rows = generate_overlapping_texts(repeats.window) + edge_case_rows(
        long_words=200 * repeats.window
    )
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), repeats
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, plain.words(row.text))
        for row in result.collect()
    ]
    assert bag(actual) == bag(plain.remove_repeated_substrings(rows, repeats.window))
    assert_other_columns_preserved(result, "n_words")


def test_preserves_whitespace_around_removed_substring(spark):
    rows = [(1, "a b c d"), (2, " Title\n\na b\tc d\nEnd.\n"), (3, "x y z w x y z w")]
    result = remove_duplicate_substrings(
        documents(spark, rows), SubstringDedupConfig(window=4)
    )
    assert bag(result.select("doc_id", "text")) == bag(
        [rows[0], (2, " Title\n\nEnd.\n"), rows[2]]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
