"""Pure-Python reference implementations of the exact operators. Rows are ``(doc_id, text)``."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def digest(text):
    return sha256(text.encode()).hexdigest()


def remove_common_lines(rows, min_documents, seen=None):
    """Remove common lines and yield ``(doc_id, text, n_lines, n_dropped)`` for each row.

    Document frequencies are computed over ``seen``, which defaults to ``rows``.
    """

    def line_key(line):
        return lower(line).strip(WHITESPACE)

    doc_freq = Counter(
        k
        for _, text in set(seen or rows)
        for k in set(map(line_key, (text or "").split("\n")))
        if k
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_freq[line_key(line)] < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def quality_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    repeated = {
        start + i
        for start, window in enumerate(windows(tokens, 8))
        if counts[window] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def match_url_rule(url, rules):
    """Return ``(host, path, rule, verdict)``; ``rule`` and ``verdict`` are None if no rule matches."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matches = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{lower(host)}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matches, default=(0, None, None))
    return lower(host), path, rule, verdict


def find_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        weighted = (
            digit * (1 + pos % 2)
            for pos, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def shingles(text, width):
    tokens = words(lower(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def similar_pairs(shingle_sets, min_percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= min_percent * len(a | b)
    ]


def near_duplicate_clusters(rows, min_percent=75, width=5):
    """Cluster rows by Jaccard similarity and return ``(doc_id, n_shingles, component_id)`` for each."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in similar_pairs(shingle_sets, min_percent):
        if labels[left] != labels[right]:
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    members = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows, strict=True):
        members[label] += [] if doc_id is None else [doc_id]
    return [
        (row[0], len(s), min(members[label], default=None))
        for row, s, label in zip(rows, shingle_sets, labels)
    ]


def remove_repeated_substrings(rows, width):
    """Remove windows that occur under a lower ``doc_id`` and yield ``(doc_id, n_words, n_removed, kept_words)``."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(windows(words(text), width), doc_id))
    for doc_id, text in rows:
        tokens = words(text)
        doc_windows = [] if doc_id is None else windows(tokens, width)
        starts = [
            start
            for start, window in enumerate(doc_windows)
            if min_doc_ids[window] < doc_id
        ]
        removed = {start + i for start in starts for i in range(width)}
        yield doc_id, len(tokens), len(removed), [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]


def contamination(rows, benchmark_items, width=10):
    """Find n-gram overlap with the benchmark and yield ``(doc_id, n_words, n_hit, item_ids)`` for each row."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in (
            windows(tokenize(text), min(width, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            ngram_index[ngram].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = tokenize(text)
        matches = [
            (start, ngram)
            for n in sizes
            for start, ngram in enumerate(windows(tokens, n))
            if ngram in ngram_index
        ]
        hit_positions = {
            start + i for start, ngram in matches for i in range(len(ngram))
        }
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ngram_index[ngram]
            if item_id is not None
        }
        yield doc_id, len(tokens), len(hit_positions), sorted(item_ids)
