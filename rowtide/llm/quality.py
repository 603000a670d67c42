"""Heuristic quality rules, run as a short-circuit cascade.

Each rule is evaluated only on texts that passed all earlier rules. Rule cost and selectivity are estimated from
a sample, and rules are ordered by rejections per unit cost among the remaining texts. The order affects only
performance, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from rowtide.llm.documents import (
    Columns,
    flat_map_texts,
    apply_text_udf,
    with_struct_fields,
)
from rowtide.llm.words import (
    StringBuffer,
    TokenizedTexts,
    hash_combine,
    interval_mask,
    run_starts,
    run_sums,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8


class TextMetrics:
    """Per-text counts keyed by the names in ``METRICS``. Each metric is computed lazily and cached."""

    def __init__(
        self,
        texts: pa.Array,
        words: TokenizedTexts | None = None,
        cached: Mapping[str, np.ndarray] | None = None,
    ):
        self.texts = texts
        self._words = words
        self._known = dict(cached or {})

    @property
    def words(self) -> TokenizedTexts:
        if self._words is None:
            self._words = TokenizedTexts.split(self.texts)
        return self._words

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = METRICS[name](self).astype(np.int64)
        return self._known[name]

    def copy(self) -> TextMetrics:
        return TextMetrics(self.texts, self._words, self._known)

    def take(self, rows: np.ndarray) -> TextMetrics:
        words = None if self._words is None else self._words.take(rows)
        return TextMetrics(
            self.texts.take(rows),
            words,
            {name: values[rows] for name, values in self._known.items()},
        )


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    buffer = StringBuffer.of(texts)
    return run_sums(
        np.isin(np.arange(256), list(target_bytes)).take(buffer.data), buffer.offsets
    )


def _sum_over_words(
    word_metric: Callable[[pa.Array], pa.Array],
) -> Callable[[TextMetrics], np.ndarray]:
    return lambda of: of.words.total(
        word_metric(of.words.vocabulary).to_numpy(zero_copy_only=False)
    )


def _count_duplicate_lines(of: TextMetrics) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(of.texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    n_distinct = max(len(encoded.dictionary), 1)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[line_ids]
    text_ids = lines.value_parent_indices().to_numpy()[has_word]
    keys = np.sort(text_ids * n_distinct + line_ids[has_word])
    return np.bincount(keys[~run_starts(keys)] // n_distinct, minlength=len(lines))


def _count_repeated_words(of: TextMetrics) -> np.ndarray:
    """Count words covered by any ``REPEAT_WINDOW_WORDS``-gram that occurs more than once in the same text."""
    words = of.words
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    keys = hash_combine(
        words.window_hashes(REPEAT_WINDOW_WORDS)[starts], words.owner[starts]
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_starts(keys[order]))
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx - 1])]]
    return run_sums(
        interval_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS, len(words.ids)
        ),
        words.offsets,
    )


def _count_consecutive_duplicate_words(of: TextMetrics) -> np.ndarray:
    """Count words that are identical to the preceding word."""
    return run_sums(~run_starts(of.words.ids, of.words.owner), of.words.offsets)


METRICS: dict[str, Callable[[TextMetrics], np.ndarray]] = {
    "n_words": lambda of: of.words.counts,
    "word_chars": _sum_over_words(lambda words: pc.utf8_length(words)),
    "n_capital_words": _sum_over_words(lambda words: pc.utf8_is_upper(words)),
    "n_letter_words": _sum_over_words(
        lambda words: pc.match_substring_regex(words, r"\pL")
    ),
    "n_symbols": lambda of: _count_bytes(of.texts, SYMBOLS),
    "n_lines": lambda of: _count_bytes(of.texts, b"\n") + 1,
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_stuttered_words": _count_consecutive_duplicate_words,
}


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


def max_percent_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    return Rule(name, lambda of: 100 * of[numerator] > max_percent * of[denominator])


MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

DEFAULT_RULES = (
    Rule("too_short", lambda of: of["n_words"] < MIN_WORDS),
    max_percent_rule("repeated_words", "n_repeat_words", "n_words", MAX_REPEAT_PERCENT),
    max_percent_rule("stuttering", "n_stuttered_words", "n_words", 25),
    max_percent_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    max_percent_rule("symbols", "n_symbols", "n_words", 10),
    max_percent_rule("capitals", "n_capital_words", "n_words", 25),
    max_percent_rule("overlong_words", "word_chars", "n_words", 1500),
    Rule("few_letters", lambda of: 100 * of["n_letter_words"] < 70 * of["n_words"]),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 4000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics named in ``report``, without shuffling the documents.

    ``rejected_by`` is the first rule in the cascade to reject the text. Rule order depends on measured timings, so
    it can vary between runs if a text fails several rules. Reported metrics are computed for every text and reused
    by the rules at no extra cost. A null text has no words and one empty line.
    """
    ordered_rules = order_rules(documents, rules, report, sample_rows)

    def apply_rules(texts: pa.Array) -> Columns:
        metrics = TextMetrics(texts)
        reported = {name: metrics[name] for name in report}
        remaining_rows = np.arange(len(texts))
        rejected_by = np.full(len(texts), None, object)
        for rule in ordered_rules:
            if len(remaining_rows) and (rejected := rule.rejects(metrics)).any():
                rejected_by[remaining_rows[rejected]] = rule.name
                remaining_rows, metrics = remaining_rows[~rejected], metrics.take(
                    np.flatnonzero(~rejected)
                )
        return {
            **reported,
            "kept": np.equal(rejected_by, None),
            "rejected_by": rejected_by,
        }

    schema = ", ".join(
        [*(f"{name} BIGINT" for name in report), "kept BOOLEAN", "rejected_by STRING"]
    )
    return with_struct_fields(documents, apply_text_udf(apply_rules, schema))


def order_rules(
    documents: DataFrame, rules: Sequence[Rule], report: Sequence[str], sample_rows: int
) -> list[Rule]:
    """Order rules by rejections per unit cost, profiled on the executors over about ``sample_rows`` documents."""

    def profile_rules(texts: pa.Array) -> Columns:
        metrics = TextMetrics(texts)
        metrics = TextMetrics(
            texts,
            metrics.words if report else None,
            {name: metrics[name] for name in report},
        )
        rejection_masks, seconds = [], []
        for rule in rules:
            start_time = time.process_time()
            rejection_masks.append(rule.rejects(metrics.copy()))
            seconds.append((time.process_time() - start_time) / len(texts))
        return {
            "verdicts": np.transpose(rejection_masks).tolist(),
            "seconds": [seconds] * len(texts),
        }

    if len(rules) < 2:
        return list(rules)
    sample = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    profiles = flat_map_texts(
        sample, profile_rules, "verdicts ARRAY<BOOLEAN>, seconds ARRAY<DOUBLE>"
    )
    seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcomes = (
        profiles.groupBy("verdicts")
        .agg(F.count("*").alias("texts"), seconds.alias("seconds"))
        .collect()
    )
    costs = [sum(outcome.seconds[i] for outcome in outcomes) for i in range(len(rules))]
    order = rank_by_rejections_per_cost(
        {tuple(outcome.verdicts): outcome.texts for outcome in outcomes}, costs
    )
    return [rules[i] for i in order]


def rank_by_rejections_per_cost(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Rank rules greedily. ``outcomes`` maps per-rule rejection flags to text counts, so overlaps count once."""
    order: list[int] = []
    while unranked := [rule for rule in range(len(costs)) if rule not in order]:
        remaining = {
            flags: count
            for flags, count in outcomes.items()
            if not any(flags[rule] for rule in order)
        }
        rejections = [
            sum(count for flags, count in remaining.items() if flags[rule])
            for rule in range(len(costs))
        ]
        order.append(
            min(
                (-rejections[rule] / max(costs[rule], 1e-9), costs[rule], rule)
                for rule in unranked
            )[2]
        )
    return order
