from __future__ import annotations

from random import Random

import pytest

from rowtide.llm.language import fit_language_model, identify_language
from tests.llm.corpora import (
    SYLLABLES,
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import physical_plan

LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (lang, generate_text(rng, 40, lang) + " ok")
        for lang in SYLLABLES
        for _ in range(30)
    ]
    return fit_language_model(
        documents(
            spark, [*rows, (None, "unlabelled"), ("north", None)], LABELLED_SCHEMA
        )
    )


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    rng = Random(1)
    text = " ".join(
        [
            generate_text(rng, 30),
            "42",
            generate_text(rng, 10, "south"),
            generate_text(rng, 20),
        ]
    )
    row = identify_language(documents(spark, [(1, text)]), model).first()
    assert [tuple(span) for span in row.lang_spans] == [
        ("north", 0, 30),
        ("south", 30, 10),
        ("north", 40, 20),
    ]
    assert row.lang_pred == "north" and row.score == pytest.approx(50 / 60, abs=0.02)


def test_ambiguous_word_is_labelled_from_context(spark, model):
    rows = list(
        enumerate(
            f"{generate_text(Random(2), 5, lang)} ok {generate_text(Random(3), 5, lang)}"
            for lang in SYLLABLES
        )
    )
    predictions = (
        identify_language(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [[span.lang for span in row.lang_spans] for row in predictions] == [
        ["north"],
        ["south"],
    ]


def test_edge_case_rows_get_one_prediction_each(spark, model):
    rows = edge_case_rows()
    result = identify_language(with_conflicting_columns(documents(spark, rows)), model)
    predictions = result.collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    assert_other_columns_preserved(result, "score")


def test_filter_on_result_evaluates_udf_once(spark, model):
    filtered_df = identify_language(documents(spark, [(1, "tor")]), model).where(
        "score > 0.5"
    )
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert identify_language(documents(spark, [(1, "words")]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
