"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins").

Sets are grouped into size bands so that similar sets fall in the same or adjacent bands. A pair is matched in
the band of its smaller set, where the threshold allows at most k differing shingles. For that band, the shingle
domain is partitioned into parts and each part into cells, and a signature is a set's projection onto one of the
enumerated subsets of a part's cells. Sets that differ in few enough cells of some part share a signature.

A differing shingle affects only the subsets that contain its cell, so a set with more signatures than k
differences can affect has redundant ones. This budget is used to prune the signatures that would generate the
most false-positive candidate pairs: empty signatures first, then the most frequent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.words import (
    TokenizedTexts,
    hash_combine,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    run_sums,
)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of each text's distinct shingles, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts. A text under ``width`` words has one shingle, or none if it has no words."""
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        is_short = (words.counts > 0) & (words.counts < width)
        counts = np.maximum(words.counts - width + 1, is_short)
        offsets = lengths_to_offsets(counts)
        short_mask = np.repeat(is_short, counts)
        short = words.take(np.flatnonzero(is_short))
        positional_hashes = hash_combine(
            short.window_hashes(1),
            concat_ranges(np.zeros_like(short.counts), short.counts),
        )
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[short_mask] = run_sums(positional_hashes, short.offsets)
        hashes[~short_mask] = words.window_hashes(width)[words.window_starts(width)]
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = run_starts(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[distinct_mask], lengths_to_offsets(run_sums(distinct_mask, offsets))
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Signatures:
    """Signatures for the sets at ``rows``, in one band each, with total (``counts``) and prunable (``spare``) counts."""

    rows: np.ndarray
    counts: np.ndarray
    spare: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``shingle_words``-word shingle sets with a Jaccard similarity of at least ``percent``%."""

    percent: int = 75
    shingle_words: int = 5
    cells_per_part: int = 3
    cells_per_signature: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.cells_per_signature <= self.cells_per_part
        ):
            raise ValueError(f"not a usable scheme: {self}")

    def sign(self, sets: ShingleSets) -> list[Signatures]:
        """Compute signatures for each non-empty set in its own band, and in the band below if a match is possible."""
        upper_bounds = self._band_tops(int(sets.sizes.max(initial=0)))
        band = np.searchsorted(upper_bounds, sets.sizes)
        sizes = sets.sizes
        band_max = upper_bounds[band]
        prev_band_max = upper_bounds[np.maximum(band - 1, 0)]
        max_diffs = sizes * (100 - self.percent) // self.percent
        prev_max_diffs = (
            (sizes + prev_band_max) * (100 - self.percent) // (100 + self.percent)
        )
        prev_band_rows = np.flatnonzero(
            (prev_band_max > 0) & (100 * prev_band_max >= self.percent * sizes)
        )
        return [
            self._in_band(sets, np.flatnonzero(sizes), band_max, max_diffs),
            self._in_band(sets, prev_band_rows, prev_band_max, prev_max_diffs),
        ]

    def _band_tops(self, max_size: int) -> np.ndarray:
        upper_bounds = [0]
        while upper_bounds[-1] < max_size:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // self.percent)
        return np.array(upper_bounds)

    def _in_band(
        self,
        sets: ShingleSets,
        rows: np.ndarray,
        band_max: np.ndarray,
        max_diffs: np.ndarray,
    ) -> Signatures:
        sizes, band_max = sets.sizes[rows], band_max[rows]
        # Use more parts than the maximum number of differences in this band, so that some signatures can be pruned.
        n_parts = band_max * (100 - self.percent) // self.percent + 2
        part_offsets = lengths_to_offsets(n_parts)
        shingles = sets.hashes[concat_ranges(sets.offsets[rows], sizes)]
        cell_ids = (shingles >> 33).view(np.int64) * np.repeat(
            n_parts * self.cells_per_part, sizes
        ) >> 31
        cell_hashes = np.zeros(part_offsets[-1] * self.cells_per_part, np.uint64)
        np.add.at(
            cell_hashes,
            np.repeat(part_offsets[:-1] * self.cells_per_part, sizes) + cell_ids,
            shingles,
        )
        cells = cell_hashes.reshape(-1, self.cells_per_part).T
        subsets = np.stack(
            [sum(subset) for subset in combinations(cells, self.cells_per_signature)],
            axis=1,
        )
        counts = n_parts * subsets.shape[1]
        subsets = subsets.ravel()
        max_affected = max_diffs[rows] * comb(
            self.cells_per_part - 1, self.cells_per_signature - 1
        )
        n_nonempty = run_sums(subsets != 0, lengths_to_offsets(counts))
        needs_empty = n_nonempty <= max_affected
        keep_mask = (subsets != 0) | np.repeat(needs_empty, counts)
        hashes = hash_combine(concat_ranges(band_max << 32, counts), subsets)[keep_mask]
        # A matching set may omit shared empty signatures, so they never count toward the pruning budget.
        return Signatures(
            rows,
            np.where(needs_empty, counts, n_nonempty),
            np.maximum(n_nonempty - max_affected - 1, 0),
            hashes,
        )
