"""PII detection using validated patterns and a skip-chain conditional random field (CRF).

The CRF labels each word from its orthographic features and its neighbours. In addition to the linear chain, skip
edges link each distinctive token to its next occurrence in the document, so "Dr. Okafor" helps label a bare
"Okafor" much later. These edges create cycles, so marginals are estimated with loopy belief propagation, which
alternates exact forward-backward sweeps over the chain with message passing over the skip edges.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowtide.llm.documents import (
    Columns,
    sample_texts,
    apply_text_udf,
    with_struct_fields,
)
from rowtide.llm.identifiers import KINDS, PREFILTER_PATTERN, Span, find_identifiers
from rowtide.llm.learning import (
    AdaGrad,
    ForwardBackwardMessages,
    ChainBatch,
    minibatches,
    normalize_rows,
    potentials,
    scatter_add,
)
from rowtide.llm.surrogates import PLAIN, Passage, generate_surrogate_passages
from rowtide.llm.words import (
    StringBuffer,
    TokenizedTexts,
    hash_combine,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    run_sums,
    top_bits,
)

RESULT_SCHEMA = "pii_spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_pattern: BOOLEAN>>"

_FEATURE_BITS = 19
_NEIGHBOUR_OFFSETS = (-2, -1, 1)
_MAX_SWEEPS, _TOLERANCE = 12, 0.02
_MIN_PROBABILITY = 0.7
_PASSAGES_PER_STEP, _STEPS = 32, 200
_OUTER_PUNCTUATION = ".,;:!?\"'"

# Pad the context window with an ordinary word at the start and end of each text.
_PADDING_TOKEN = "nothing"

# Word-shape class for each byte. Non-ASCII bytes count as lowercase letters, and symbols map to themselves.
_CAPITAL, _SMALL, _DIGIT = b"Aa9"
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[list(string.ascii_uppercase.encode())] = _CAPITAL
_SHAPES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = _SMALL
_SHAPES[list(string.digits.encode())] = _DIGIT


def find_personal_data(documents: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Add ``pii_spans`` with end-exclusive code point offsets, sorted by kind and start. Requires no shuffle.

    Spans with ``by_pattern`` set are validated emails, IP addresses, card numbers and phone numbers, in that order.
    Tagger spans are included only if they overlap none of these. A null or empty text has no spans.
    """
    # A sweep takes one step per word of the chunk's longest text, so group by length to process long texts together.
    return with_struct_fields(
        documents, apply_text_udf(tagger.find_spans, RESULT_SCHEMA, by_length=True)
    )


def fit_tagger(
    documents: DataFrame, max_sample_bytes: int = 1_000_000
) -> SkipChainTagger:
    """Train a tagger without annotations by injecting synthetic PII into a sample of at most ``max_sample_bytes``.

    If annotated passages are available, use ``SkipChainTagger.fit`` instead.
    """
    sample = sample_texts(
        documents.select(lit(0).alias("stratum"), "text"), "stratum", max_sample_bytes
    )
    return SkipChainTagger.fit(
        generate_surrogate_passages(
            sample["text"].to_pylist(), _PASSAGES_PER_STEP * _STEPS
        )
    )


class _TokenFeatures:
    """Hashed token features and skip edges for a batch of texts."""

    def __init__(self, words: TokenizedTexts):
        self.words = words
        self.vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([_PADDING_TOKEN])]
        )
        buffer = StringBuffer.of(self.vocabulary)
        shapes = StringBuffer(_SHAPES[buffer.data], buffer.offsets)
        is_digit = shapes.data == _DIGIT
        lowercased = StringBuffer(
            buffer.data | (shapes.data == _CAPITAL) * np.uint8(32), buffer.offsets
        )
        alnum = lowercased.where(
            is_digit | (shapes.data == _CAPITAL) | (shapes.data == _SMALL)
        )
        short_shapes = shapes.where(run_starts(shapes.data) | (buffer.place == 0))
        n_digits = run_sums(is_digit, buffer.offsets)
        capitalised = pc.utf8_is_upper(
            pc.utf8_slice_codeunits(self.vocabulary, 0, 1)
        ).to_numpy(zero_copy_only=False)
        word_hash = alnum.hashes()
        shape_hash = hash_combine(short_shapes.hashes(1), capitalised)
        length_hash = hash_combine(
            hash_combine(np.minimum(alnum.lengths // 2, 16), np.minimum(n_digits, 12)),
            capitalised,
        )
        # Random strings rarely share a shape, but tend to be long and to switch character class often.
        randomness_hash = hash_combine(
            hash_combine(
                np.minimum(alnum.lengths // 8, 3) + 32,
                np.minimum(short_shapes.lengths, 4),
            ),
            n_digits > 0,
        )
        prefixes = [alnum.affix_hashes(4)[-2], short_shapes.affix_hashes(3)[-2]]
        self._own = [
            word_hash,
            shape_hash,
            length_hash,
            hash_combine(shape_hash, length_hash),
            randomness_hash,
            *prefixes,
        ]
        self._as_neighbour = [word_hash, shape_hash]
        self._link(word_hash, (alnum.lengths >= 3) & (capitalised | (n_digits > 0)))

    def _link(self, word_hash: np.ndarray, is_distinctive: np.ndarray) -> None:
        """Link each distinctive token to its next occurrence in the same text, ignoring case and punctuation."""
        mentions = np.flatnonzero(is_distinctive[self.words.ids])
        keys = hash_combine(
            word_hash[self.words.ids[mentions]], self.words.owner[mentions]
        )
        order = np.argsort(keys, kind="stable")
        duplicate_idx = np.flatnonzero(~run_starts(keys[order]))
        self.earlier, self.later = (
            mentions[order[duplicate_idx - 1]],
            mentions[order[duplicate_idx]],
        )

    def support(self, beliefs: ForwardBackwardMessages) -> np.ndarray:
        """Return, per edge and PII label, the maximum probability over the token's mentions if above 0.5, else 0."""
        marginals = [
            normalize_rows(beliefs.forward[end] * beliefs.backward[end])
            for end in (self.earlier, self.later)
        ]
        is_first_edge = self.earlier != np.append(-1, self.later[:-1])
        max_probs = np.maximum.reduceat(
            np.maximum(*marginals), np.flatnonzero(is_first_edge)
        )
        max_probs[:, 0] = 0
        return (max_probs * (max_probs > 0.5))[np.cumsum(is_first_edge) - 1]

    def views(self) -> list[tuple[np.ndarray, list[np.ndarray]]]:
        """Return, for each context offset including 0, the vocabulary ID per token and the weight rows per ID."""
        words, views = self.words, []
        for offset in (0, *_NEIGHBOUR_OFFSETS):
            vocab_ids = np.roll(words.ids, -offset)
            pad_lengths = np.minimum(words.counts, abs(offset))
            pad_starts = (
                words.offsets[:-1] if offset < 0 else words.offsets[1:] - pad_lengths
            )
            vocab_ids[concat_ranges(pad_starts, pad_lengths)] = len(words.vocabulary)
            features = self._as_neighbour if offset else self._own
            views.append(
                (
                    vocab_ids,
                    [
                        top_bits(hash_combine(hashes, offset + 8), _FEATURE_BITS)
                        for hashes in features
                    ],
                )
            )
        return views


@dataclass(frozen=True)
class SkipChainTagger:
    """Skip-chain CRF tagger. The first entry in ``labels`` is the non-PII label.

    A skip edge whose endpoints share a label scores ``agreement[0]``, plus ``agreement[1]`` scaled by the strongest
    linear-chain support for that label at any mention of the token. Without the second term, many mentions with no
    contextual cue would outweigh the one that has a cue.
    """

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    agreement: np.ndarray

    @classmethod
    def fit(cls, passages: Sequence[Passage]) -> SkipChainTagger:
        """Maximize the conditional likelihood with AdaGrad, approximating marginals by loopy belief propagation."""
        labels = [
            PLAIN,
            *sorted({label for passage in passages for _, label in passage} - {PLAIN}),
        ]
        label_ids = np.array(
            [labels.index(label) for passage in passages for _, label in passage],
            np.intp,
        )
        encoded = pa.array(
            [token for passage in passages for token, _ in passage], pa.string()
        ).dictionary_encode()
        words = TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(list(map(len, passages))),
        )
        shapes = (1 << _FEATURE_BITS, len(labels)), (len(labels), len(labels)), 2
        tagger = cls(labels, *(np.zeros(shape, np.float32) for shape in shapes))
        optimisers = (
            AdaGrad(tagger.weights, 1, 8),
            AdaGrad(tagger.transitions, 0.3),
            AdaGrad(tagger.agreement, 2),
        )
        for batch_rows in minibatches(
            len(words), _PASSAGES_PER_STEP, _STEPS, np.random.default_rng(0)
        ):
            targets = label_ids[
                concat_ranges(words.offsets[batch_rows], words.counts[batch_rows])
            ]
            tagger._learn(_TokenFeatures(words.take(batch_rows)), targets, optimisers)
        return tagger

    def _learn(
        self, tokens: _TokenFeatures, targets: np.ndarray, optimisers: Sequence[AdaGrad]
    ) -> None:
        weights_opt, transitions_opt, agreement_opt = optimisers
        beliefs, support, to_earlier, to_later = self._propagate(tokens)
        errors = beliefs.marginals()
        earlier_cavity = normalize_rows(errors[tokens.earlier] / to_earlier)
        later_cavity = normalize_rows(errors[tokens.later] / to_later)
        agree_probs = earlier_cavity * later_cavity
        bonus = self._bonus(support)
        edge_grad = (
            agree_probs
            * (1 + bonus)
            / (1 + (agree_probs * bonus).sum(axis=1, keepdims=True))
        )
        edge_grad[np.arange(len(edge_grad)), targets[tokens.earlier]] -= (
            targets[tokens.earlier] == targets[tokens.later]
        )
        agreement_opt.step(np.array([edge_grad.sum(), (edge_grad * support).sum()]))
        transitions_opt.step(
            beliefs.transition_gradient(targets, tokens.words.window_starts(2) + 1)
        )
        errors[np.arange(len(targets)), targets] -= 1
        for vocab_ids, rows in tokens.views():
            vocab_grad = scatter_add(vocab_ids, errors, len(tokens.vocabulary))
            weights_opt.sparse_step(
                np.concatenate(rows), np.tile(vocab_grad, (len(rows), 1))
            )

    def _emissions(self, tokens: _TokenFeatures) -> np.ndarray:
        scores = np.zeros((len(tokens.words.ids), len(self.labels)), np.float32)
        for vocab_ids, rows in tokens.views():
            scores += sum(self.weights.take(row, axis=0) for row in rows).take(
                vocab_ids, axis=0
            )
        return potentials(scores)

    def _bonus(self, support: np.ndarray) -> np.ndarray:
        """Return each edge's potential for matching labels minus 1, the potential for mismatched labels."""
        return np.expm1(self.agreement[0] + self.agreement[1] * support)

    def _propagate(
        self, tokens: _TokenFeatures
    ) -> tuple[ForwardBackwardMessages, np.ndarray, np.ndarray, np.ndarray]:
        """Return the beliefs, edge support, and the messages applied to each edge's earlier and later endpoints.

        After the first sweep, a text is swept again only if a new message changes a belief by more than ``_TOLERANCE``.
        """
        words = tokens.words
        earlier = tokens.earlier
        later = tokens.later
        beliefs = ChainBatch(words.counts).forward_backward(
            self._emissions(tokens), self.transitions
        )
        # Messages only modify emissions at edge endpoints, so save just those to restore before each sweep.
        base_earlier = beliefs.emissions[earlier]
        base_later = beliefs.emissions[later]
        to_earlier, to_later = np.ones((2, len(earlier), len(self.labels)), np.float32)
        edges, support = np.arange(len(earlier)), tokens.support(beliefs)
        for _ in range(_MAX_SWEEPS):
            endpoints = [(earlier[edges], to_earlier), (later[edges], to_later)]
            cavities = [
                normalize_rows(
                    beliefs.forward[end] * beliefs.backward[end] / incoming[edges]
                )
                for end, incoming in endpoints
            ]
            messages = [
                normalize_rows(1 + self._bonus(support[edges]) * cavity)
                for cavity in reversed(cavities)
            ]
            deltas = [
                np.abs(
                    normalize_rows(cavity * message)
                    - normalize_rows(cavity * incoming[edges])
                ).sum(axis=1)
                for cavity, message, (_, incoming) in zip(
                    cavities, messages, endpoints, strict=True
                )
            ]
            text_ids = words.owner[earlier[edges]]
            unconverged = np.unique(text_ids[np.maximum(*deltas) > _TOLERANCE])
            if not len(unconverged):
                break
            active = np.isin(text_ids, unconverged)
            token_idx = concat_ranges(
                words.offsets[unconverged], words.counts[unconverged]
            )
            edges = edges[active]
            beliefs.emissions[earlier[edges]], beliefs.emissions[later[edges]] = (
                base_earlier[edges],
                base_later[edges],
            )
            for (end, incoming), message in zip(endpoints, messages, strict=True):
                incoming[edges] = message[active]
                beliefs.emissions[end[active]] *= message[active]
            ChainBatch(words.counts[unconverged]).sweep_again(beliefs, token_idx)
        return beliefs, support, to_earlier, to_later

    def tag(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's most likely label index, or 0 if its total PII probability is below the threshold."""
        marginals = self._propagate(_TokenFeatures(words))[0].marginals()
        tags = np.zeros(len(marginals), np.intp)
        pii_candidates = np.flatnonzero(marginals[:, 0] <= 1 - _MIN_PROBABILITY)
        tags[pii_candidates] = marginals[pii_candidates].argmax(axis=1)
        return tags

    def find_spans(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.split(texts)
        tags = self.tag(words)
        matches_prefilter = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        kinds = [*KINDS, *self.labels]
        spans: list[list[tuple]] = [[] for _ in texts]
        for row in np.flatnonzero(
            matches_prefilter | (run_sums(tags, words.offsets) > 0)
        ):
            text = texts[row].as_py()
            pattern_spans, covered = find_identifiers(text), np.zeros(len(text), bool)
            for _, start, end in pattern_spans:
                covered[start:end] = True
            tagged_spans = self._tagged_spans(
                text, tags[words.offsets[row] : words.offsets[row + 1]]
            )
            row_spans = [(*span, True) for span in pattern_spans]
            row_spans += [
                (*span, False)
                for span in tagged_spans
                if not covered[span.start : span.end].any()
            ]
            spans[row] = sorted(
                row_spans, key=lambda span: (kinds.index(span[0]), span[1])
            )
        return {"pii_spans": spans}

    def _tagged_spans(self, text: str, tags: np.ndarray) -> list[Span]:
        """Merge consecutive words with the same PII label into spans, stripping surrounding punctuation."""
        buffer = StringBuffer.of(pa.array([text]))
        code_points = lengths_to_offsets(buffer.data & 0xC0 != 0x80)
        starts, ends = (code_points[bound] for bound in buffer.word_bounds())
        first_idx = np.flatnonzero(run_starts(tags))
        last_idx = np.append(first_idx[1:], len(tags)) - 1
        spans = []
        for first, last in zip(
            first_idx[tags[first_idx] > 0], last_idx[tags[first_idx] > 0], strict=True
        ):
            span_text = text[starts[first] : ends[last]]
            if stripped := span_text.strip(_OUTER_PUNCTUATION):
                start = int(starts[first]) + span_text.index(stripped)
                spans.append(
                    Span(self.labels[tags[first]], start, start + len(stripped))
                )
        return spans
