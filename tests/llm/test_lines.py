from __future__ import annotations

from random import Random

import pytest

from rowtide.llm.lines import LineIndex, drop_common_lines, compute_line_keys
from tests.llm import plain
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import bag, physical_plan

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def generate_corpus(n_docs, first_id=0):
    rng = Random(first_id)
    shared_lines = [f"Shared line {i}" for i in range(30)] + ["É", "é", "", " "]
    formatters = (
        str,
        str,
        lambda line: f" {line}\r",
        lambda line: line.replace("line", "LINE"),
    )

    def generate_document():
        lines = [rng.choice(formatters)(rng.choice(shared_lines)) for _ in range(3)] + [
            "Everywhere"
        ] * rng.randint(1, 4)
        return "\n".join(rng.sample([*lines, generate_text(rng, 5)], len(lines)))

    return [
        (doc_id, generate_document()) for doc_id in range(first_id, first_id + n_docs)
    ]


def test_removes_common_lines_from_every_document(spark):
    rows = (
        generate_corpus(100)
        + edge_case_rows()
        + [(500, "a repeated row is one document")] * 12
    )
    result = drop_common_lines(with_conflicting_columns(documents(spark, rows)))
    assert bag(result.select(*RESULT_COLUMNS)) == bag(
        plain.remove_common_lines(rows, 10)
    )
    assert_other_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, []), batches=1).collect() == []


def test_index_compacts_batches_by_level_and_persists_across_reopens(spark, tmp_path):
    batches = [generate_corpus(15, 100 * batch_id) for batch_id in range(5)]
    run_counts = []
    for batch_id, batch in enumerate(batches[:-1]):
        index = LineIndex(spark, str(tmp_path), runs_per_level=2, buckets=2)
        index.add(compute_line_keys(documents(spark, batch)), batch_id)
        run_counts.append([len(runs) for runs in index.levels])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]

    last_batch = documents(spark, batches[-1])
    expected = bag(plain.remove_common_lines(batches[-1], 6, seen=sum(batches, [])))
    for _ in range(2):
        assert (
            bag(
                LineIndex(spark, str(tmp_path))
                .admit(last_batch, 4, min_documents=6)
                .select(*RESULT_COLUMNS)
            )
            == expected
        )

    index = LineIndex(spark, str(tmp_path))
    assert "Exchange" not in physical_plan(index.counts())
    assert "SortMergeJoin" in physical_plan(
        index.surviving_lines(compute_line_keys(last_batch), 6)
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("rowtide_line_run")
    ]
    with pytest.raises(ValueError, match="expected batch 5"):
        index.add(compute_line_keys(last_batch), 7)
