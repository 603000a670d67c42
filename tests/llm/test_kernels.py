from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import documents as helpers
from rowtide.llm.learning import ChainBatch, potentials
from rowtide.llm.words import StringBuffer, TokenizedTexts
from tests.llm import plain
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support.frames import bag

TEXTS = st.lists(
    st.text(alphabet="abAé\U0001f600 \x1c\x00 \t\n\x0b\x0c\r", max_size=30), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_offsets_match_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    tokenized = TokenizedTexts.split(sliced)
    buffer = StringBuffer.of(sliced)
    expected = [word for text in texts for word in plain.words(text)]
    assert tokenized.vocabulary.take(tokenized.ids).to_pylist() == expected
    assert tokenized.counts.tolist() == [len(plain.words(text)) for text in texts]
    assert [
        buffer.data[start:end].tobytes().decode()
        for start, end in zip(*buffer.word_bounds())
    ] == expected


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab", "ba"]), max_size=25), max_size=4
    ),
    st.integers(1, 11),
)
@settings(deadline=None)
def test_window_hashes_are_equal_iff_windows_are_equal(texts, width):
    tokenized = TokenizedTexts.split(
        pa.array([" ".join(text) for text in texts], pa.string())
    )
    windows = [window for text in texts for window in plain.windows(text, width)]
    hashes = tokenized.window_hashes(width)[tokenized.window_starts(width)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for chain in np.split(scores, np.cumsum(lengths)[:-1]):
        totals = np.zeros_like(chain)
        steps = np.arange(len(chain))
        for labels in map(list, product(range(3), repeat=len(chain))):
            totals[steps, labels] += np.exp(
                chain[steps, labels].sum() + transitions[labels[:-1], labels[1:]].sum()
            )
        expected.append(totals / totals.sum(axis=1, keepdims=True))
    actual = (
        ChainBatch(lengths)
        .forward_backward(potentials(scores), transitions)
        .marginals()
    )
    assert np.allclose(actual, np.concatenate(expected))


def test_incremental_forward_backward_matches_full_recompute():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 5, 1, 6])
    positions = np.r_[0:3, 9:15]
    transitions = rng.normal(size=(3, 3))
    beliefs = ChainBatch(lengths).forward_backward(
        potentials(rng.normal(size=(15, 3))), transitions
    )
    beliefs.emissions[positions] = potentials(rng.normal(size=(len(positions), 3)))
    expected = ChainBatch(lengths).forward_backward(
        beliefs.emissions.copy(), transitions
    )
    ChainBatch(lengths[[0, 4]]).sweep_again(beliefs, positions)
    assert (
        np.allclose(beliefs.marginals(), expected.marginals())
        and (beliefs.emissions == expected.emissions).all()
    )


def test_training_sample_respects_size_limit_and_keeps_rare_strata(spark):
    rng = Random(0)
    rows = [("common", generate_text(rng, 20)) for _ in range(2000)] + [
        ("rare", generate_text(rng, 20)) for _ in range(5)
    ]
    rows += [("common", "a pile of copies")] * 1000 + [
        ("rare", generate_text(rng, 20_000))
    ]
    sample = helpers.sample_texts(
        documents(spark, rows, "kind STRING, text STRING"), "kind", 40_000
    ).to_pylist()
    assert 10_000 < sum(len(row["text"]) for row in sample) <= 40_000
    assert sum(row["kind"] == "rare" for row in sample) == 5


def test_text_udf_receives_complete_valid_texts_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(helpers, "CHUNK_BYTES", 100)
    df = spark.range(0, 40, 1, 1).selectExpr(
        "id", "concat(repeat('x', int(id * id)), string(x'ff')) AS text"
    )

    def measure_chunk(chunk):
        return {
            "size": [len(text) for text in chunk.to_pylist()],
            "together": [len(chunk)] * len(chunk),
        }

    rows = (
        helpers.with_struct_fields(
            df, helpers.apply_text_udf(measure_chunk, "size INT, together INT")
        )
        .drop("text")
        .collect()
    )
    assert [row.size for row in rows] == [i * i + 1 for i in range(40)]
    assert rows[0].together > 1 and rows[-1].together == 1


def test_extra_columns_round_trip_through_pack_and_unpack(spark):
    df = with_conflicting_columns(documents(spark, [(1, "a"), (None, None)]))
    restored_df = helpers.unpack_extra_columns(helpers.pack_extra_columns(df))
    assert restored_df.columns == df.columns and bag(restored_df) == bag(df)
