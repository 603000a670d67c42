"""Toxicity scoring with a small convolutional network and per-language thresholds.

Each word embedding is the sum of hashed embeddings for the word and its affixes. Convolution filters of several
widths are max-pooled over the whole text, and a linear layer maps the pooled features to a logit. The language
that selects the threshold is detected from the text, so the score depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rowtide.llm.documents import (
    Columns,
    bounded_sample,
    sample_texts,
    apply_text_udf,
    get_text_array,
    with_struct_fields,
)
from rowtide.llm.language import LanguageModel
from rowtide.llm.learning import AdaGrad, minibatches, scatter_add
from rowtide.llm.words import (
    StringBuffer,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    top_bits,
)
from rowtide.operators.skew import broadcast_if_small

RESULT_SCHEMA = "score DOUBLE, predicted INT"

FILTER_WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 4
_EMBEDDING_BITS, _DIMENSIONS = 19, 8
_SHORTEST_AFFIX, _LONGEST_AFFIX = 4, 6
_TEXTS_PER_STEP, _STEPS = 32, 240
_CALIBRATION_ONE_IN = 5
_BINS_PER_LOGIT = 64


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, where 0.5 is the language's threshold) and ``predicted`` (1 if ``score`` >= 0.5).

    Does not shuffle. Null texts and texts with no words score 0. If the model was trained without any toxic
    examples, every text scores 0.
    """
    return with_struct_fields(documents, apply_text_udf(model.predict, RESULT_SCHEMA))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    language_model: LanguageModel,
    max_labels: int = 100_000,
    max_sample_bytes: int = 8_000_000,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``toxic``) and the matching documents.

    Up to ``max_labels`` labels are broadcast-joined to their texts, and up to ``max_sample_bytes`` of text (half
    per class) is collected to train the network. Thresholds are calibrated on all labelled texts not used for
    training, with no size limit. Null labels are ignored, and documents with conflicting labels count as toxic.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = bounded_sample(
        doc_labels, "toxic", xxhash64("doc_id"), lit(1), max_labels
    )
    texts = documents.select("doc_id", "text")
    examples = texts.join(broadcast(sampled_labels), "doc_id").selectExpr(
        "toxic", "text", "xxhash64(text) AS text_hash"
    )
    training = _select_training_split(
        sample_texts(examples, "toxic", max_sample_bytes), language_model
    )
    is_toxic = training["toxic"].to_numpy().astype(bool)
    model = ToxicityModel(
        TextCNN.fit(
            _normalize_words(TokenizedTexts.split(get_text_array(training))), is_toxic
        ),
        language_model,
        {},
        np.inf,
    )
    if not is_toxic.any():
        return model
    training_hashes = broadcast(
        documents.sparkSession.createDataFrame(training.select(["text_hash"]))
    )
    labelled = texts.join(broadcast_if_small(doc_labels), "doc_id")
    return model.calibrated(
        labelled.join(
            training_hashes, xxhash64("text") == col("text_hash"), "left_anti"
        )
    )


def _select_training_split(sample: pa.Table, language_model: LanguageModel) -> pa.Table:
    """Return the training rows, holding out some for calibration since there may be no other labels.

    The split is stratified by language and class. The first text of each stratum is always used for training.
    """
    if not len(sample):
        return sample
    languages = language_model.predict(TokenizedTexts.split(get_text_array(sample)))[
        "lang_pred"
    ]
    strata = pa.table({"language": languages, "toxic": sample["toxic"]}).to_pandas()
    stratum_rank = strata.groupby(["language", "toxic"]).cumcount().to_numpy()
    return sample.filter(stratum_rank % _CALIBRATION_ONE_IN != 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    return words.respelled(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", "")
    )


def _embedding_rows(vocabulary: pa.Array) -> list[np.ndarray]:
    buffer = StringBuffer.of(vocabulary)
    affixes = buffer.affix_hashes(_LONGEST_AFFIX)[2 * (_SHORTEST_AFFIX - 1) :]
    return [top_bits(hashes, _EMBEDDING_BITS) for hashes in (buffer.hashes(), *affixes)]


def _log_count_ratios(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Return a conservative estimate of each embedding row's log-count ratio between toxic and clean texts."""
    vocab_size = len(words.vocabulary)
    text_idx, word_ids = np.divmod(
        np.unique(words.owner * vocab_size + words.ids), max(vocab_size, 1)
    )
    doc_freqs = [
        np.bincount(word_ids[is_toxic[text_idx] == label], minlength=vocab_size)
        for label in (False, True)
    ]
    rows = _embedding_rows(words.vocabulary)
    clean_counts, toxic_counts = (
        sum(np.bincount(row, counts, 1 << _EMBEDDING_BITS) for row in rows)
        for counts in doc_freqs
    )
    lower_bound = toxic_counts - np.sqrt(toxic_counts)
    expected_counts = (np.sqrt(clean_counts) + 1) ** 2 * toxic_counts.sum() / max(
        clean_counts.sum(), 1
    ) + 0.5
    return np.log(np.maximum(lower_bound / expected_counts, 1))


class _PaddedBatch:
    """Word ids with padding between texts, so that no filter spans two texts and even an empty text has a window."""

    def __init__(self, words: TokenizedTexts):
        padding = max(FILTER_WIDTHS) - 1
        bounds = lengths_to_offsets(words.counts + padding)
        self.starts, self.size = bounds[:-1], bounds[-1]
        self.ids = np.full(self.size + padding, len(words.vocabulary))
        self.ids[concat_ranges(self.starts + padding, words.counts)] = words.ids

    def under(self, width: int, offset: int) -> np.ndarray:
        """Return the word id at ``offset`` in each window of ``width`` words."""
        start = max(FILTER_WIDTHS) - width + offset
        return self.ids[start : start + self.size]


@dataclass(frozen=True)
class TextCNN:
    """A convolutional text classifier.

    ``filters`` holds one array per width, indexed by (offset, dimension, filter). The last element of ``output``
    is the output layer's bias.
    """

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(cls, words: TokenizedTexts, is_toxic: np.ndarray) -> TextCNN:
        """Minimise the log loss with backpropagation on class-balanced minibatches.

        Max pooling only propagates gradients to the argmax window, so random initialisation would rarely find the
        few informative words in a long text. One embedding dimension is therefore initialised to the log-count ratios.
        """
        rng = np.random.default_rng(0)
        shape = (_DIMENSIONS, FILTERS_PER_WIDTH)
        network = cls(
            np.zeros((1 << _EMBEDDING_BITS, _DIMENSIONS), np.float32),
            [
                rng.normal(0, 0.2, (width, *shape)).astype(np.float32)
                for width in FILTER_WIDTHS
            ],
            np.full((len(FILTER_WIDTHS), FILTERS_PER_WIDTH), 0.1, np.float32),
            np.append(np.full(len(FILTER_WIDTHS) * FILTERS_PER_WIDTH, 0.3), -4).astype(
                np.float32
            ),
        )
        network.embeddings[:, 0] = _log_count_ratios(words, is_toxic)
        for filters in network.filters:
            filters[:, 0] = np.abs(filters[:, 0]) + 0.1
        dense_optimisers = [AdaGrad(weights, 0.05) for weights in network.filters]
        dense_optimisers += [AdaGrad(network.biases, 0.2), AdaGrad(network.output, 0.1)]
        sparse_optimiser = AdaGrad(network.embeddings, 0.1)
        class_indices = [
            np.flatnonzero(is_toxic == label) for label in np.unique(is_toxic)
        ]
        samplers = [
            minibatches(len(indices), _TEXTS_PER_STEP // 2, _STEPS, rng)
            for indices in class_indices
        ]
        for class_batches in zip(*samplers, strict=True):
            batch_idx = np.concatenate(
                [
                    indices[batch]
                    for indices, batch in zip(class_indices, class_batches, strict=True)
                ]
            )
            sparse_grads, dense_grads = network.gradients(
                words.take(batch_idx), is_toxic[batch_idx]
            )
            sparse_optimiser.sparse_step(*sparse_grads)
            for optimiser, gradient in zip(dense_optimisers, dense_grads, strict=True):
                optimiser.step(gradient)
        return network

    def _vectors(self, rows: list[np.ndarray]) -> np.ndarray:
        """Return the embedding of each vocabulary entry, followed by a zero vector for the padding token."""
        return np.pad(
            sum(self.embeddings.take(row, axis=0) for row in rows), [(0, 1), (0, 0)]
        )

    def _responses(self, vectors: np.ndarray, padded: _PaddedBatch) -> list[np.ndarray]:
        """Return the feature map of each filter bank. Products are computed per vocabulary entry, not per occurrence."""
        return [
            sum(
                (vectors @ weights).take(padded.under(len(bank), offset), axis=0)
                for offset, weights in enumerate(bank)
            )
            for bank in self.filters
        ]

    def _pooled(
        self, feature_maps: list[np.ndarray], padded: _PaddedBatch
    ) -> np.ndarray:
        maxima = np.hstack(
            [
                np.maximum.reduceat(feature_map, padded.starts)
                for feature_map in feature_maps
            ]
        )
        return np.pad(
            np.maximum(maxima + self.biases.ravel(), 0),
            [(0, 0), (0, 1)],
            constant_values=1,
        )

    def logits(self, words: TokenizedTexts) -> np.ndarray:
        padded = _PaddedBatch(words)
        feature_maps = self._responses(
            self._vectors(_embedding_rows(words.vocabulary)), padded
        )
        return self._pooled(feature_maps, padded).astype(np.float64) @ self.output

    def gradients(
        self, words: TokenizedTexts, is_toxic: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], list[np.ndarray]]:
        """Return gradients of the summed log loss: sparse for embedding rows, dense for filters, biases and output."""
        padded = _PaddedBatch(words)
        rows = _embedding_rows(words.vocabulary)
        vectors = self._vectors(rows)
        feature_maps = self._responses(vectors, padded)
        pooled = self._pooled(feature_maps, padded)
        errors = _sigmoid(pooled @ self.output) - is_toxic
        grad_maxima = (errors[:, None] * self.output * (pooled > 0))[:, :-1].reshape(
            len(words), *self.biases.shape
        )
        grad_vectors = np.zeros_like(vectors)
        grad_filters = [np.zeros_like(filters) for filters in self.filters]
        for bank_idx, filters in enumerate(self.filters):
            text_maps = np.split(feature_maps[bank_idx], padded.starts[1:])
            max_positions = padded.starts[:, None] + np.stack(
                [text_map.argmax(axis=0) for text_map in text_maps]
            )
            for offset, weights in enumerate(filters):
                word_ids = padded.under(len(filters), offset)[max_positions]
                grad_filters[bank_idx][offset] = np.einsum(
                    "tf,tfd->df", grad_maxima[:, bank_idx], vectors[word_ids]
                )
                grad_inputs = (grad_maxima[:, bank_idx, :, None] * weights.T).reshape(
                    -1, _DIMENSIONS
                )
                grad_vectors += scatter_add(word_ids.ravel(), grad_inputs, len(vectors))
        nonzero_ids = np.flatnonzero(grad_vectors[:-1].any(axis=1))
        sparse_grads = np.concatenate([row[nonzero_ids] for row in rows]), np.tile(
            grad_vectors[nonzero_ids], (len(rows), 1)
        )
        return sparse_grads, [*grad_filters, grad_maxima.sum(axis=0), errors @ pooled]


def calibrate_threshold(
    logits: np.ndarray, is_toxic: np.ndarray, prior: float, counts: np.ndarray | int = 1
) -> float:
    """Return the threshold that minimises a sigmoid-smoothed error count, regularised towards ``prior``.

    ``counts`` gives the number of texts that each logit represents. With no data, the result is ``prior``.
    """
    candidates = prior + np.linspace(-12, 12, 481)
    errors = (
        counts * _sigmoid((logits - candidates[:, None]) * np.where(is_toxic, -1, 1))
    ).sum(axis=1)
    return float(candidates[np.argmin(errors + 0.01 * (candidates - prior) ** 2)])


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCNN
    languages: LanguageModel
    thresholds: dict[str, float]
    default_threshold: float

    def calibrated(self, labelled: DataFrame) -> ToxicityModel:
        """Return a copy with thresholds calibrated on all of ``labelled`` (``text``, ``toxic``).

        Only a histogram of logits is collected to the driver.
        """

        def compute_binned_logits(texts: pa.Array) -> Columns:
            tokenized = TokenizedTexts.split(texts)
            binned = (
                np.round(
                    self.network.logits(_normalize_words(tokenized)) * _BINS_PER_LOGIT
                )
                / _BINS_PER_LOGIT
            )
            return {
                "language": self.languages.predict(tokenized)["lang_pred"],
                "logit": binned,
            }

        group_cols = ["language", "toxic", "logit"]
        scored = with_struct_fields(
            labelled,
            apply_text_udf(compute_binned_logits, "language STRING, logit DOUBLE"),
        )
        histogram = (
            scored.groupBy(*group_cols)
            .count()
            .toArrow()
            .sort_by([(name, "ascending") for name in group_cols])
        )
        languages, is_toxic, logits, counts = (
            column.to_numpy() for column in histogram.columns
        )
        if not is_toxic.any():
            return replace(self, thresholds={}, default_threshold=0.0)
        default = calibrate_threshold(logits, is_toxic, 0.0, counts)
        language_masks = {lang: languages == lang for lang in set(languages[is_toxic])}
        thresholds = {
            lang: calibrate_threshold(
                logits[mask], is_toxic[mask], default, counts[mask]
            )
            for lang, mask in language_masks.items()
        }
        return replace(self, thresholds=thresholds, default_threshold=default)

    def predict(self, texts: pa.Array) -> Columns:
        tokenized = TokenizedTexts.split(texts)
        languages = self.languages.predict(tokenized)["lang_pred"].to_pylist()
        thresholds = np.array(
            [self.thresholds.get(lang, self.default_threshold) for lang in languages]
        )
        words = _normalize_words(tokenized)
        scores = np.where(
            words.counts > 0, _sigmoid(self.network.logits(words) - thresholds), 0.0
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
