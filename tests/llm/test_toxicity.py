"""Toxicity model tests, using synthetic words in place of real insults."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm.language import LanguageModel
from rowtide.llm.toxicity import (
    TextCNN,
    calibrate_threshold,
    fit_toxicity_model,
    score_toxicity,
)
from rowtide.llm.words import TokenizedTexts
from tests.llm.corpora import (
    SYLLABLES,
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = {"north": ["grumbok", "snerk"], "south": ["pifflo", "dweezo"]}
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def languages():
    texts = pa.array([generate_text(Random(0), 300, name) for name in SYLLABLES])
    return LanguageModel.fit(TokenizedTexts.split(texts), np.arange(2), list(SYLLABLES))


def generate_corpus(doc_ids):
    """Generate (doc_id, text) rows in which every third document is toxic."""
    rng, rows = Random(doc_ids[0]), []
    for doc_id in doc_ids:
        language = rng.choice(list(SYLLABLES))
        words = generate_text(rng, rng.randint(5, 80), language).split()
        for _ in range(2 * (doc_id % 3 == 0)):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS[language]))
        rows.append((doc_id, " ".join(words)))
    return rows


def test_classifies_unseen_documents_regardless_of_length(spark, languages):
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999_999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, generate_corpus(range(300))),
        documents(spark, labels, LABELS_SCHEMA),
        languages,
    )
    assert set(model.thresholds) == set(SYLLABLES)

    holdout_rows = [
        *generate_corpus(range(300, 450)),
        (900, generate_text(Random(1), 30_000) + " Grumbok, snerk!"),
    ]
    scored_rows = score_toxicity(documents(spark, holdout_rows), model).collect()
    assert [
        row.doc_id for row in scored_rows if row.predicted != (row.doc_id % 3 == 0)
    ] == []

    edge_case_df = score_toxicity(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    )
    assert [
        row.predicted == 0 <= row.score < 0.5 for row in edge_case_df.collect()
    ] == [True] * len(edge_case_rows())
    assert_other_columns_preserved(edge_case_df, "score")


def test_rare_language_threshold_uses_labels_outside_training_sample(spark, languages):
    rng = Random(0)
    rows = [
        (doc_id, generate_text(rng, 20) + " grumbok" * (doc_id % 2))
        for doc_id in range(200)
    ]
    # Each of these documents exceeds max_sample_bytes on its own.
    rows += [
        (doc_id, generate_text(rng, 4000, "south") + " grumbok" * (doc_id % 2))
        for doc_id in range(200, 204)
    ]
    labels_df = documents(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in rows], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, rows),
        labels_df,
        languages,
        max_labels=100,
        max_sample_bytes=20_000,
    )
    assert set(model.thresholds) == set(SYLLABLES)


def test_histogram_calibration_matches_per_document_calibration():
    logits = np.array([-1.0, 2.0, 6.0])
    is_toxic = np.array([False, False, True])
    counts = np.array([90, 7, 3])
    assert calibrate_threshold(logits, is_toxic, 0.0, counts) == calibrate_threshold(
        logits.repeat(counts), is_toxic.repeat(counts), 0.0
    )


def test_scores_are_zero_without_toxic_examples(spark, languages):
    model = fit_toxicity_model(
        documents(spark, []), documents(spark, [], LABELS_SCHEMA), languages
    )
    assert score_toxicity(documents(spark, [(1, "snerk")]), model).first().score == 0
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    is_toxic = np.array([True, False, True])
    tokens = TokenizedTexts.split(
        pa.array([generate_text(Random(seed), 12) for seed in range(3)])
    )
    shapes = [(1 << 19, 8), (1, 8, 4), (2, 8, 4), (3, 8, 4), (3, 4), 13]
    embeddings, *filters, biases, output_weights = (
        rng.normal(0, 0.2, shape) for shape in shapes
    )
    network = TextCNN(embeddings, filters, biases, output_weights)

    def compute_loss():
        return np.logaddexp(0, network.logits(tokens) * np.where(is_toxic, -1, 1)).sum()

    (row_indices, row_gradients), dense_gradients = network.gradients(tokens, is_toxic)
    embedding_gradients = np.zeros_like(embeddings)
    np.add.at(embedding_gradients, row_indices, row_gradients)
    for weights, gradient in zip(
        [embeddings, *filters, biases, output_weights],
        [embedding_gradients, *dense_gradients],
        strict=True,
    ):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_threshold_separates_classes_and_defaults_to_prior():
    logits = np.repeat([2.0, 9.0], 20)
    is_toxic = np.repeat([False, True], 20)
    assert 4 < calibrate_threshold(logits, is_toxic, prior=0.0) < 7
    assert calibrate_threshold(logits[:0], is_toxic[:0], prior=1.5) == pytest.approx(
        1.5
    )
