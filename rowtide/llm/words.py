"""Vectorized tokenization and hashing for a batch of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each ordered pair of integers."""
    mixed = first.astype(np.uint64, copy=False) * _GOLDEN + np.asarray(second).astype(
        np.uint64, copy=False
    )
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of size ``2 ** bits``."""
    return (hashes >> (64 - bits)).astype(np.intp)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of rows. Unlike ``np.add.reduceat``, this returns 0 for an empty segment."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def list_of_structs(counts: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), structs
    )


@dataclass(frozen=True)
class StringBuffer:
    """Strings stored as a contiguous UTF-8 byte buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> StringBuffer:
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(strings) + 1, 4 * strings.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def place(self) -> np.ndarray:
        """The position of each byte within its string."""
        return concat_ranges(np.zeros(len(self.lengths), np.int64), self.lengths)

    def to_arrow(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        return pa.StringArray.from_buffers(
            len(self.lengths), offsets, pa.py_buffer(self.data)
        )

    def where(self, mask: np.ndarray) -> StringBuffer:
        return StringBuffer(
            self.data[mask], lengths_to_offsets(run_sums(mask, self.offsets))
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        return run_sums(
            hash_combine(self.place + 1 + (seed << 32), self.data), self.offsets
        )

    def affix_hashes(self, max_length: int) -> list[np.ndarray]:
        """Return alternating prefix and suffix hashes of each string, for 1 to ``max_length`` bytes."""
        data = np.append(self.data, np.uint8(0))
        prefix = np.full(len(self.lengths), 1)
        suffix = np.full(len(self.lengths), 2)
        affixes = []
        for i in range(max_length):
            in_bounds = i < self.lengths
            prefix = hash_combine(
                prefix, data[np.where(in_bounds, self.offsets[:-1] + i, -1)]
            )
            suffix = hash_combine(
                suffix, data[np.where(in_bounds, self.offsets[1:] - 1 - i, -1)]
            )
            affixes += [prefix, suffix]
        return affixes

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the tokens produced by ``TokenizedTexts.split``."""
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        return (
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, dictionary-encoded as a flat array of vocabulary indices.

    Values that depend only on a token's text are computed once per vocabulary entry and looked up by ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace: spaces, tabs, and line and page breaks."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        tokens = cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )
        return tokens.respelled(encoded.dictionary)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy using the given vocabulary, dropping tokens that map to an empty string."""
        non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.ids]
        return TokenizedTexts(
            vocabulary,
            self.ids[non_empty],
            lengths_to_offsets(run_sums(non_empty, self.offsets)),
        )

    def take(self, indices: np.ndarray) -> TokenizedTexts:
        """Select texts by index, pruning the vocabulary to the entries they use."""
        ids = self.ids[concat_ranges(self.offsets[indices], self.counts[indices])]
        used = np.zeros(len(self.vocabulary), bool)
        used[ids] = True
        return TokenizedTexts(
            self.vocabulary.filter(used),
            (np.cumsum(used) - 1)[ids],
            lengths_to_offsets(self.counts[indices]),
        )

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one per vocabulary entry) over the tokens of each text."""
        return run_sums(vocab_values[self.ids], self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of n-grams of ``width`` tokens that do not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the n-gram of ``width`` tokens at each position. Only the hashes at ``window_starts`` are valid."""
        hashes = StringBuffer.of(self.vocabulary).hashes(seed)[self.ids]
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = hash_combine(hashes[:-step], hashes[step:])
            current_width = current_width + step
        return hashes
