"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

from dataclasses import replace
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.identifiers import find_identifiers
from rowtide.llm.personal_data import find_personal_data, fit_tagger
from tests.llm import plain
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import bag

FRAGMENTS = [
    *"aé_@.- +(0",
    "25",
    "256",
    "1.2.",
    "b.c",
    "4111 1111 1111 1111",
    "5550100",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    rows = [
        (doc_id, " ".join(generate_text(rng, 9).capitalize() + "." for _ in range(8)))
        for doc_id in range(100)
    ]
    return fit_tagger(documents(spark, rows))


def extract_pii(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end, _ in tagger.find_spans(pa.array([text]))["pii_spans"][0]
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=500)
def test_identifiers_match_reference(text):
    assert find_identifiers(text) == plain.find_pii_spans(text)


def test_very_long_runs_are_scanned_in_linear_time():
    assert find_identifiers(
        "a" * 500_000 + " " + "9" * 200_000 + ".1.1.1 0000255.0.0.1"
    ) == [("ip", 700_008, 700_021)]


def test_context_cue_propagates_to_distant_mentions_only_via_skip_edges(tagger):
    rng = Random(1)
    text = f"{generate_text(rng, 9)} Okafor {generate_text(rng, 300)} Lisbon tor Dr. Okafor {generate_text(rng, 300)} Okafor,"
    assert extract_pii(tagger, text) == [("name", "Okafor")] * 3
    assert extract_pii(tagger, text.replace("Dr. ", "")) == []
    assert (
        len(
            extract_pii(
                replace(tagger, agreement=np.zeros_like(tagger.agreement)), text
            )
        )
        <= 1
    )


def test_repeated_mentions_do_not_override_local_evidence(tagger):
    rng = Random(2)
    for cue, token, kind in (
        ("Dear", "Okafor", "name"),
        ("", "password=0a1b2c3d4e5f6a7b8c", "secret"),
    ):
        text = f"{cue} " + " ".join(
            f"{token} {generate_text(rng, 30)}" for _ in range(6)
        )
        assert extract_pii(tagger, text) == [(kind, token)] * 6


def test_tagger_adds_spans_and_preserves_validated_identifiers(tagger):
    text = "ñ\U0001f600 ved jo.77@mail1.example.com tor password=0a1b2c3d4e5f6a7b8c ulf (212) 555-0100 ask 10.0.0.1 sko"
    assert extract_pii(tagger, text) == [
        ("email", "jo.77@mail1.example.com"),
        ("ip", "10.0.0.1"),
        ("phone", "(212) 555-0100"),
        ("secret", "password=0a1b2c3d4e5f6a7b8c"),
    ]


def test_edge_case_and_clean_rows_have_no_spans(spark, tagger):
    rows = edge_case_rows()
    result = find_personal_data(
        with_conflicting_columns(documents(spark, rows)), tagger
    )
    assert [row.pii_spans for row in result.collect()] == [[]] * len(rows)
    assert_other_columns_preserved(result)


def test_long_texts_are_batched_together(spark, monkeypatch):
    def report_max_length(texts):
        max_length = max(map(len, texts.to_pylist()))
        return {
            "pii_spans": [[("longest", 0, max_length, False)], *[[]] * (len(texts) - 1)]
        }

    monkeypatch.setattr("rowtide.llm.documents.CHUNK_BYTES", 4000)
    rows = [(doc_id, "a " * (50 if doc_id % 30 else 500)) for doc_id in range(240)]
    result = find_personal_data(
        documents(spark, rows).coalesce(1),
        SimpleNamespace(find_spans=report_max_length),
    )
    max_lengths = [span.end for row in result.collect() for span in row.pii_spans]
    assert len(max_lengths) == 8 and max_lengths.count(1000) <= 3


def test_spans_align_with_rows_regardless_of_length_order(spark, tagger, monkeypatch):
    monkeypatch.setattr("rowtide.llm.documents.CHUNK_BYTES", 1000)
    rng = Random(3)
    texts = [
        f"Dr. Okafor {generate_text(rng, n_words)} Okafor at 10.0.0.1"
        for n_words in (400, 3, 90, 3, 250, 20)
    ]
    rows = [
        (i % 4, text) for i, text in enumerate([*texts[:3], None, "", *texts[2:], " "])
    ]
    expected = [
        (doc_id, text, tagger.find_spans(pa.array([text or ""]))["pii_spans"][0])
        for doc_id, text in rows
    ]
    result = find_personal_data(documents(spark, rows).coalesce(1), tagger)
    assert bag(result.select("doc_id", "text", "pii_spans")) == bag(expected)


def test_tagger_without_training_data_still_finds_validated_identifiers(spark):
    tagger = fit_tagger(documents(spark, []))
    assert extract_pii(tagger, "Dr. Okafor at 10.0.0.1") == [("ip", "10.0.0.1")]
    assert find_personal_data(documents(spark, []), tagger).collect() == []
