"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its byte n-grams, the word itself and its entry in a learned lexicon. Learned
transition scores model dependencies between adjacent words, and forward-backward computes each word's marginal
probability for each language, so a text may switch language at any word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.llm.documents import (
    Columns,
    sample_texts,
    apply_text_udf,
    get_text_array,
    with_struct_fields,
)
from rowtide.llm.learning import (
    AdaGrad,
    ChainBatch,
    minibatches,
    potentials,
    scatter_add,
)
from rowtide.llm.words import (
    StringBuffer,
    TokenizedTexts,
    hash_combine,
    list_of_structs,
    concat_ranges,
    run_starts,
    run_sums,
    top_bits,
)

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, lang_spans ARRAY<STRUCT<lang: STRING, first_word: BIGINT, n_words: BIGINT>>"

_FEATURE_BITS = 18
_LONGEST_AFFIX, _LONGEST_GRAM = 4, 3
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 24
_CHAIN_WORDS = 48
_CHAINS_PER_STEP = 64
_STEPS = 120


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` without a shuffle.

    ``lang_pred`` is the language with the highest expected word count, with ties broken alphabetically, and
    ``score`` is its expected fraction of the words. ``lang_spans`` lists the single-language spans, counting only
    words that contain a letter. Null texts and texts with no letters get ``und`` with score 0, as does every text
    if the model has no languages.
    """
    return with_struct_fields(
        documents,
        apply_text_udf(
            lambda texts: model.predict(TokenizedTexts.split(texts)), RESULT_SCHEMA
        ),
    )


def fit_language_model(
    labelled: DataFrame, max_sample_bytes: int = 3_000_000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a sample of at most ``max_sample_bytes`` split evenly across languages.

    Rows with a null ``lang`` are ignored. Word-level labels are generated by splicing segments of the sampled texts.
    """
    training_data = labelled.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    sample = sample_texts(training_data, "lang", max_sample_bytes)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    return LanguageModel.fit(
        TokenizedTexts.split(get_text_array(sample)), labels, languages.tolist()
    )


def _normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    return words.respelled(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"\PL+", "")
    )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words, each with a code for its dominant language and that language's share."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def learn(
        cls, words: TokenizedTexts, labels: np.ndarray, n_languages: int
    ) -> Lexicon:
        hashes, hash_indices = np.unique(
            StringBuffer.of(words.vocabulary).hashes(), return_inverse=True
        )
        flat_counts = np.bincount(
            hash_indices[words.ids] * n_languages + labels,
            minlength=len(hashes) * n_languages,
        )
        counts = flat_counts.reshape(len(hashes), n_languages)
        is_frequent = counts.sum(axis=1) >= _LEXICON_MIN_COUNT
        counts = counts[is_frequent]
        share_buckets = 4 * counts.max(axis=1) // counts.sum(axis=1)
        return cls(hashes[is_frequent], 1 + 5 * counts.argmax(axis=1) + share_buckets)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the code for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.codes[indices], 0)


class _Features:
    """Hashed feature indices for a vocabulary: several per word, plus one for each n-gram ending at each byte."""

    def __init__(self, vocabulary: pa.Array, lexicon: Lexicon):
        self._spelling = buffer = StringBuffer.of(vocabulary)
        word_hashes = buffer.hashes()
        per_word = [
            word_hashes,
            hash_combine(lexicon.look_up(word_hashes) + 3, 256),
            *buffer.affix_hashes(_LONGEST_AFFIX),
        ]
        ngrams = [hash_combine(np.zeros(1), buffer.data)]
        for _ in range(_LONGEST_GRAM - 1):
            ngrams.append(
                hash_combine(
                    np.where(buffer.place > 0, np.roll(ngrams[-1], 1), np.uint64(1)),
                    buffer.data,
                )
            )
        self._per_word = [top_bits(hashes, _FEATURE_BITS) for hashes in per_word]
        self._per_byte = [top_bits(hashes, _FEATURE_BITS) for hashes in ngrams]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        ngram_scores = run_sums(
            sum(weights.take(indices, axis=0) for indices in self._per_byte),
            self._spelling.offsets,
        )
        return ngram_scores + sum(
            weights.take(indices, axis=0) for indices in self._per_word
        )

    def spread(self, per_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight row index of every feature, along with the ``per_word`` value of its word."""
        per_byte = np.repeat(per_word, self._spelling.lengths, axis=0)
        values = [per_word] * len(self._per_word) + [per_byte] * len(self._per_byte)
        return np.concatenate(self._per_word + self._per_byte), np.concatenate(values)


def _simulate_code_switching(
    words: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> tuple[TokenizedTexts, np.ndarray]:
    """Split labelled words into random-length segments, shuffle the segments, and regroup them into short chains."""
    n_words = len(labels)
    starts = np.flatnonzero(
        run_starts(words.owner) | (rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
    )
    permutation = rng.permutation(len(starts))
    order = concat_ranges(
        starts[permutation], np.diff(starts, append=n_words)[permutation]
    )
    return (
        TokenizedTexts(
            words.vocabulary,
            words.ids[order],
            np.append(np.arange(0, n_words, _CHAIN_WORDS), n_words),
        ),
        labels[order],
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: TokenizedTexts, text_labels: np.ndarray, languages: list[str]
    ) -> LanguageModel:
        """Maximize the conditional likelihood of code-switched chains synthesized from monolingual texts."""
        n_labels = max(len(languages), 1)
        rng = np.random.default_rng(0)
        words = _normalize_words(texts)
        lexicon = Lexicon.learn(words, text_labels[words.owner], n_labels)
        chains, labels = _simulate_code_switching(words, text_labels[words.owner], rng)
        weights = np.zeros((1 << _FEATURE_BITS, n_labels), np.float32)
        transitions = np.zeros((n_labels, n_labels), np.float32)
        weight_optimizer = AdaGrad(weights, 0.08)
        transition_optimizer = AdaGrad(transitions, 0.6)
        for indices in minibatches(len(chains), _CHAINS_PER_STEP, _STEPS, rng):
            batch = chains.take(indices)
            targets = labels[
                concat_ranges(chains.offsets[indices], chains.counts[indices])
            ]
            features = _Features(batch.vocabulary, lexicon)
            emissions = potentials(features.scores(weights))[batch.ids]
            messages = ChainBatch(batch.counts).forward_backward(emissions, transitions)
            gradients = messages.marginals()
            gradients[np.arange(len(targets)), targets] -= 1
            weight_optimizer.sparse_step(
                *features.spread(
                    scatter_add(batch.ids, gradients, len(batch.vocabulary))
                )
            )
            transition_optimizer.step(
                messages.transition_gradient(targets, batch.window_starts(2) + 1)
            )
        return cls(languages, lexicon, weights, transitions)

    def predict(self, texts: TokenizedTexts) -> Columns:
        words = _normalize_words(texts)
        emissions = potentials(
            _Features(words.vocabulary, self.lexicon).scores(self.weights)
        )
        messages = ChainBatch(words.counts).forward_backward(
            emissions.take(words.ids, axis=0), self.transitions
        )
        marginals = messages.marginals()
        language_shares = (
            run_sums(marginals.astype(np.float64), words.offsets)
            / np.maximum(words.counts, 1)[:, None]
        )
        has_prediction = (words.counts > 0) & bool(self.languages)
        label_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(run_starts(words.owner, labels))
        return {
            "lang_pred": label_names.take(
                np.where(
                    has_prediction, language_shares.argmax(axis=1), len(label_names) - 1
                )
            ),
            "score": np.where(
                has_prediction, language_shares.max(axis=1).round(5).clip(0, 1), 0.0
            ),
            "lang_spans": list_of_structs(
                np.bincount(words.owner[starts], minlength=len(words)),
                lang=label_names.take(labels[starts]),
                first_word=starts - words.offsets[words.owner[starts]],
                n_words=np.diff(starts, append=len(labels)),
            ),
        }
