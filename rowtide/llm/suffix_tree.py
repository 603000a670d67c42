"""Sparse word-level suffix trees for finding maximal repeats, which correspond to deep internal nodes.

Suffixes start only at *anchors* (minimizers): the position of the stem (a short word n-gram) with the smallest
hash in each window. The choice depends only on the window's words, so identical windows have anchors at the same
offset, and their suffixes share a node at least as deep as the stem. Adjacent windows usually share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowtide.llm.words import TokenizedTexts, run_starts

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchors:
    """The position and stem hash of each anchor, and the run of consecutive windows that share it."""

    position: np.ndarray
    stem: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, window: int, stem_words: int) -> Anchors:
        stems = words.window_hashes(stem_words)
        # Pack the position into the low 32 bits of each hash so the sliding minimum breaks ties by leftmost position.
        min_hashes = stems & ~_LOW_32_BITS_MASK | np.arange(len(stems), dtype=np.uint64)
        width = 1
        stems_per_window = window - stem_words + 1
        while width < stems_per_window:
            step = min(width, stems_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        starts = words.window_starts(window)
        positions = (min_hashes[starts] & _LOW_32_BITS_MASK).astype(np.int64)
        first_idx = np.flatnonzero(run_starts(positions))
        return cls(
            positions[first_idx],
            stems[positions[first_idx]],
            starts[first_idx],
            np.diff(first_idx, append=len(starts)),
        )


class SuffixTree:
    """A suffix tree over word sequences (one per row), stored as sorted leaves and a longest common prefix (LCP) array.

    An internal node is a run of adjacent leaves whose LCP is at least the node's depth.
    """

    def __init__(self, rows: np.ndarray):
        rows = np.pad(rows, [(0, 0), (0, 1)])
        self._leaves = np.argsort(
            rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel()
        )
        sorted_rows = rows[self._leaves]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        mismatches[:, -1] = True
        self._parting_depth = np.append(-1, mismatches.argmax(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each row's shallowest ancestor that is at least ``depth`` words deep."""
        node_ids = np.empty_like(self._leaves)
        node_ids[self._leaves] = np.cumsum(self._parting_depth < depth)
        return node_ids


def _read_words(
    words: TokenizedTexts, starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the word ids at ``offsets`` from each text's position in ``starts``, or -1 outside the text."""
    positions = starts[:, None] + offsets
    in_bounds = (positions >= words.offsets[:-1, None]) & (
        positions < words.offsets[1:, None]
    )
    return np.where(
        in_bounds, words.ids.astype(np.int32).take(positions, mode="clip"), -1
    )


def find_maximal_repeats(
    excerpts: TokenizedTexts,
    anchor_offsets: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> tuple[np.ndarray, ...]:
    """Return how many words before and after each anchor match a document with a smaller id (both 0 if no match).

    Each excerpt covers the windows of one anchor, whose word position in it is given by ``anchor_offsets``. A deep
    suffix tree node is a right-maximal repeat. A second tree, built on the reversed words before each anchor,
    extends the repeat to the left. The two depths must sum to ``window``.
    """
    num_excerpts = len(excerpts)
    anchors = excerpts.offsets[:-1] + anchor_offsets
    forward_tree = SuffixTree(_read_words(excerpts, anchors, np.arange(window)))
    reverse_tree = SuffixTree(
        _read_words(excerpts, anchors, -1 - np.arange(anchor_offsets.max()))
    )
    before, after = np.zeros((2, num_excerpts), np.int64)
    doc_order = np.argsort(doc_ids)
    for left in range(anchor_offsets.max() + 1):
        leaves = doc_order[
            (
                (left <= anchor_offsets)
                & (anchor_offsets - left + window <= excerpts.counts)
            )[doc_order]
        ]
        window_keys = (
            forward_tree.nodes_at(window - left) * (num_excerpts + 1)
            + reverse_tree.nodes_at(left)
        )[leaves]
        _, first_idx, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        duplicates = leaves[doc_ids[leaves] > doc_ids[leaves[first_idx]][inverse]]
        before[duplicates], after[duplicates] = left, np.maximum(
            after[duplicates], window - left
        )
    return before, after
