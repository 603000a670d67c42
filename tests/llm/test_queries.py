"""Test reports on the sample data: exact reports against SQL or Python references, model-based ones on held-out rows."""

from __future__ import annotations

import zlib

import pytest

from rowtide.llm import queries, queries_sql
from rowtide.llm.tokens import encode, load_tokenizer
from tests.llm import plain
from tests.support.frames import assert_matches_sql, bag, stored_rows


@pytest.fixture(scope="module")
def rows(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]


def read_column_by_doc_id(data_dir, table, column):
    return {row["doc_id"]: row[column] for row in stored_rows(data_dir, table)}


def test_held_out_language_accuracy(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "documents", "lang")
    actual = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert len(actual) == len(labels) and sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_toxicity_f1_score(spark, larger_sample_dir):
    labels = read_column_by_doc_id(larger_sample_dir, "labels", "toxic")
    predictions = (
        queries.toxicity_scores(spark, larger_sample_dir).where("held_out").collect()
    )
    confusion = bag(
        (row.predicted, labels[row.doc_id])
        for row in predictions
        if row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.85
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.common_line_removal,
        queries.near_duplicate_classes,
        queries.repeated_passage_removal,
        queries.benchmark_overlap,
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    assert_matches_sql(
        report(spark, sample_dir),
        sample_dir,
        getattr(queries_sql, report.__name__.upper()),
    )


def test_quality_verdicts(spark, sample_dir, rows):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    assert bag(row[:6] for row in actual) == bag(
        (doc_id, *plain.quality_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_url_verdicts(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    result = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    pages = stored_rows(sample_dir, "pages")
    assert bag(result) == bag(
        (page["page_id"], *plain.match_url_rule(page["url"], queries.URL_RULES))
        for page in pages
    )


def test_sequence_hash_covers_all_tokens(spark, sample_dir, rows):
    tokenizer = load_tokenizer()
    texts = dict(rows)
    sequences = {}
    pieces = sorted(
        queries.packed_sequences(spark, sample_dir).collect(),
        key=lambda row: row.offset,
    )
    for row in pieces:
        ids = encode(tokenizer, texts[row.doc_id] or "")[
            row.first_token : row.first_token + row.n_tokens
        ]
        sequences.setdefault(row.sequence_id, []).extend(map(str, ids))
    assert {row.doc_id for row in pieces} == set(texts)
    assert all(
        row.sequence_sha256 == plain.digest(",".join(sequences[row.sequence_id]))
        for row in pieces
    )


def test_personal_data_spans(spark, sample_dir, rows):
    actual = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in rows:
        spans = [":".join(map(str, span)) for span in plain.find_pii_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][1:6] == (*counts, plain.digest(",".join(spans)))
        assert set(spans) <= set(actual[doc_id].spans.split(","))
