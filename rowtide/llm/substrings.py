"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

The corpus suffix tree is built as independent subtrees. Each suffix is partitioned by its shortest prefix that is
shared by few enough suffixes, so frequent prefixes are extended while rare ones stay at a single word. Subtrees
are hashed into groups that fit in memory. Deep internal nodes correspond to repeats (see ``suffix_tree``).

A suffix whose stem (its leading n-gram) occurs in no other document cannot be a duplicate, so it is pruned before
any text is shuffled. If a stem is too frequent to fit in a group, its prefix is extended to whole windows. Each
such subtree is a single node, so an aggregation replaces the tree search.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from rowtide.functions.frames import union_by_name
from rowtide.llm.documents import (
    DOCUMENT_FIELD,
    Columns,
    document_key,
    flat_map_texts,
    look_up,
    apply_text_udf,
    with_struct_fields,
)
from rowtide.llm.suffix_tree import Anchors, find_maximal_repeats
from rowtide.llm.words import (
    StringBuffer,
    TokenizedTexts,
    hash_combine,
    interval_mask,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    run_sums,
)
from rowtide.operators.skew import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_batch_keys,
)
from rowtide.storage import ScratchDir

RESULT_SCHEMA = "text STRING, n_words BIGINT, n_removed BIGINT"

_SPAN_SCHEMA = f"{DOCUMENT_FIELD}, start BIGINT, end BIGINT"
_SUBTREES_PER_GROUP = 8


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window`` is the minimum match length in words. Searching a group of ``group_suffixes`` uses about 100 MB."""

    window: int = 50
    group_suffixes: int = 16_000

    @property
    def stem_words(self) -> int:
        return max(1, self.window // 3)

    @property
    def prefix_lengths(self) -> list[int]:
        """Prefix lengths to try for partitioning before falling back to the full stem."""
        return [length for length in (1, 2, 4) if length < self.stem_words]

    @property
    def subtree_suffixes(self) -> int:
        return max(2, self.group_suffixes // _SUBTREES_PER_GROUP)


def remove_duplicate_substrings(
    documents: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Each word is removed with its trailing whitespace;
    all other formatting is preserved. Adds ``n_words`` (the count before removal) and ``n_removed``. Repeats within
    a document, or between documents with the same id, are kept. Documents with a null id are excluded from matching.
    """
    keyed_docs = documents.where(col("doc_id").isNotNull()).select(
        document_key().alias("document"), "text"
    )
    with ScratchDir(documents.sparkSession, "substrings") as scratch:
        suffixes = _group_suffixes(keyed_docs, config, scratch)
        spans = union_by_name(
            scratch.store(
                _spans_from_trees(
                    keyed_docs, suffixes.where("group IS NOT NULL"), config
                )
            ),
            _spans_from_nodes(
                keyed_docs, suffixes.where("group IS NULL"), config, scratch
            ),
        )
        spans_agg = collect_set(struct("start", "end")).alias("spans")
        spans_by_doc = scratch.keep(spans.groupBy("document").agg(spans_agg))
    joined, lookup_col = look_up(documents, document_key(), spans_by_doc)
    return with_struct_fields(
        joined,
        apply_text_udf(_remove_word_spans, RESULT_SCHEMA, col(lookup_col)["spans"]),
    ).drop(lookup_col)


def _compute_anchors(documents: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return one row per anchored suffix, with its start position, the windows it covers and its prefix hashes."""

    def find_anchors(texts: pa.Array, keys: pa.Array) -> Columns:
        words = TokenizedTexts.split(texts)
        anchors = Anchors.of(words, config.window, config.stem_words)
        text_idx = words.owner[anchors.position]
        word_hashes = words.window_hashes(1)
        prefix_hashes = [np.zeros(len(text_idx), np.uint64)]
        for offset in range(max(config.prefix_lengths, default=0)):
            prefix_hashes.append(
                hash_combine(prefix_hashes[-1], word_hashes[anchors.position + offset])
            )
        return {
            "document": keys.take(text_idx),
            "position": anchors.position - words.offsets[text_idx],
            "lead": anchors.position - anchors.first_window,
            "windows": anchors.windows,
            "stem": anchors.stem.view(np.int64),
            **{
                f"prefix_{length}": prefix_hashes[length].astype(np.int32)
                for length in config.prefix_lengths
            },
        }

    prefix_fields = "".join(
        f", prefix_{length} INT" for length in config.prefix_lengths
    )
    schema = f"{DOCUMENT_FIELD}, position INT, lead INT, windows INT, stem BIGINT{prefix_fields}"
    return flat_map_texts(documents, find_anchors, schema, col("document"))


def _group_suffixes(
    documents: DataFrame, config: SubstringDedupConfig, scratch: ScratchDir
) -> DataFrame:
    """Return suffixes whose stem occurs in multiple documents, with a ``group`` (null if the stem is too frequent)."""
    prefix_cols = [f"prefix_{length}" for length in config.prefix_lengths]
    with ScratchDir(documents.sparkSession, "anchors") as anchor_scratch:
        anchors = anchor_scratch.store(_compute_anchors(documents, config))
        is_shared = (F.min("document.doc_id") < F.max("document.doc_id")).alias(
            "is_shared"
        )
        prefix_aggs = [F.min(name).alias(name) for name in prefix_cols]
        stem_stats = anchors.groupBy("stem").agg(
            is_shared, count("*").alias("count"), *prefix_aggs
        )
        stems = flagged_stems = anchor_scratch.store(stem_stats.where("is_shared"))
        num_groups = (
            1 + (stems.agg(F.sum("count")).first()[0] or 0) // config.group_suffixes
        )
        for name in prefix_cols:
            prefix_counts = stems.groupBy(name).agg(
                F.sum("count").alias(f"crowded_{name}")
            )
            hot_prefixes = anchor_scratch.store(
                prefix_counts.where(prefix_counts[1] > config.subtree_suffixes)
            )
            flagged_stems = flagged_stems.join(
                broadcast_if_small(hot_prefixes), name, "left"
            )
        prefix = coalesce(
            *(when(isnull(f"crowded_{name}"), col(name)) for name in prefix_cols),
            "stem",
        )
        group = when(
            col("count") <= config.subtree_suffixes, pmod(prefix, lit(num_groups))
        )
        grouped = lookup_join(
            anchors.drop(*prefix_cols),
            flagged_stems.select("stem", group.alias("group")),
            ["stem"],
            "inner",
        )
        return scratch.store(grouped.drop("stem"))


def _with_suffixes(documents: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join each document to a sorted array of its ``suffixes``, dropping documents that have none."""
    suffix = struct("position", "lead", "windows", "group")
    suffixes_by_doc = suffixes.groupBy("document").agg(
        sort_array(collect_set(suffix)).alias("suffixes")
    )
    return prefilter_by_batch_keys(documents, suffixes_by_doc, ["document"]).join(
        suffixes_by_doc, "document"
    )


def _unpack(suffixes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each suffix's text index, the start of its first window in that text, and its window count."""
    position, lead, window_counts = (
        suffixes.flatten().field(name).to_numpy()
        for name in ("position", "lead", "windows")
    )
    return (
        np.repeat(np.arange(len(suffixes)), suffixes.value_lengths()),
        position - lead,
        window_counts,
    )


def _spans_from_trees(
    documents: DataFrame, suffixes: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    def extract_excerpts(
        texts: pa.Array, keys: pa.Array, suffixes: pa.Array
    ) -> Columns:
        buffer, (text_idx, first_word, window_counts) = StringBuffer.of(texts), _unpack(
            suffixes
        )
        starts, ends = buffer.word_bounds()
        first_word = np.searchsorted(starts, buffer.offsets)[text_idx] + first_word
        data = buffer.data.tobytes()
        last_word = first_word + window_counts + config.window - 2
        bounds = zip(starts[first_word].tolist(), ends[last_word].tolist(), strict=True)
        return {
            "document": keys.take(text_idx),
            "excerpt": [data[start:end] for start, end in bounds],
            **{
                name: suffixes.flatten().field(name)
                for name in ("position", "lead", "group")
            },
        }

    def search_group(group: pa.Table) -> pa.Table:
        excerpts = TokenizedTexts.split(
            group["excerpt"].combine_chunks().cast(pa.string())
        )
        doc_ids = group["document"].combine_chunks().field("doc_id")
        position = group["position"].to_numpy()
        before, after = find_maximal_repeats(
            excerpts, group["lead"].to_numpy(), doc_ids.to_numpy(), config.window
        )
        spans = pa.table(
            {
                "document": group["document"],
                "start": position - before,
                "end": position + after,
            }
        )
        return spans.filter(after > 0)

    schema = f"{DOCUMENT_FIELD}, position INT, lead INT, group BIGINT, excerpt BINARY"
    candidate_docs = _with_suffixes(documents, suffixes)
    excerpts = flat_map_texts(
        candidate_docs, extract_excerpts, schema, col("document"), col("suffixes")
    )
    return excerpts.groupBy("group").applyInArrow(search_group, _SPAN_SCHEMA)


def _spans_from_nodes(
    documents: DataFrame,
    suffixes: DataFrame,
    config: SubstringDedupConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Find duplicate spans for stems that are too frequent for a suffix tree, comparing windows by 128-bit hash.

    Most of these suffixes are duplicates of each other, so identical segments (runs of consecutive windows) are
    deduplicated first and only the earliest copy of each is exploded into windows.
    """

    def hash_segments(texts: pa.Array, keys: pa.Array, suffixes: pa.Array) -> Columns:
        words, (text_idx, first_window, window_counts) = TokenizedTexts.split(
            texts
        ), _unpack(suffixes)
        anchors = (
            words.offsets[text_idx] + suffixes.flatten().field("position").to_numpy()
        )
        stems = words.window_hashes(config.stem_words)[anchors]
        bounds = lengths_to_offsets(window_counts)
        # In repetitive text, the same stem anchors many consecutive windows. Merge each such run into one segment.
        segment_starts = np.flatnonzero(
            run_starts(text_idx, stems, first_window - bounds[:-1])
        )
        window_starts = concat_ranges(
            words.offsets[text_idx] + first_window, window_counts
        )
        hashes = np.stack(
            [
                words.window_hashes(config.window, seed)[window_starts]
                for seed in (0, 1)
            ],
            axis=1,
        )
        segments = [
            hashes[start:end].tobytes()
            for start, end in pairwise([*bounds[segment_starts], len(hashes)])
        ]
        digests = [
            hashlib.blake2b(segment, digest_size=16).digest() for segment in segments
        ]
        return {
            "document": keys.take(text_idx[segment_starts]),
            "start": first_window[segment_starts],
            "hashes": segments,
            "node": digests,
        }

    def with_earliest_doc_id(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy("node").agg(F.min("document.doc_id").alias("earliest")),
            ["node"],
        )

    schema = f"{DOCUMENT_FIELD}, start BIGINT, hashes BINARY, node BINARY"
    candidate_docs = _with_suffixes(documents, suffixes)
    segments = scratch.store(
        flat_map_texts(
            candidate_docs, hash_segments, schema, col("document"), col("suffixes")
        )
    )
    end = expr(f"start + length(hashes) div 16 + {config.window - 1}")
    segments = scratch.store(with_earliest_doc_id(segments).withColumn("end", end))
    originals = segments.where("document.doc_id = earliest").select(
        "document", "start", "hashes"
    )
    windows = scratch.store(_distinct_windows(originals, config.window))
    duplicates = union_by_name(segments, with_earliest_doc_id(windows)).where(
        "document.doc_id > earliest"
    )
    return duplicates.select("document", "start", "end")


def _distinct_windows(segments: DataFrame, window: int) -> DataFrame:
    """Explode segments into window hashes (``node``) and spans, merging overlapping occurrences of the same window."""

    def explode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = batch["hashes"].to_pylist()
        hashes = np.frombuffer(b"".join(packed), np.uint64).reshape(-1, 2)
        counts = np.array([len(segment) // 16 for segment in packed])
        rows = np.arange(len(batch)).repeat(counts)
        starts = concat_ranges(batch["start"].to_numpy(), counts)
        order = np.lexsort((*hashes.T, rows))
        rows, starts, hashes = rows[order], starts[order], hashes[order]
        first_idx = np.flatnonzero(
            run_starts(rows, *hashes.T) | (np.diff(starts, prepend=0) > window)
        )
        spans = {
            "start": starts[first_idx],
            "end": np.maximum.reduceat(starts, first_idx) + window,
        }
        nodes = [node.tobytes() for node in hashes[first_idx]]
        return pa.record_batch(
            {
                "document": batch["document"].take(rows[first_idx]),
                **spans,
                "node": nodes,
            }
        )

    return segments.mapInArrow(
        lambda batches: map(explode_batch, batches), f"{_SPAN_SCHEMA}, node BINARY"
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    buffer = StringBuffer.of(texts)
    word_starts, _ = buffer.word_bounds()
    offsets = np.searchsorted(word_starts, buffer.offsets)
    shift = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0))
    span_starts, span_ends = (
        spans.flatten().field(name).to_numpy() + shift for name in ("start", "end")
    )
    removed_mask = interval_mask(span_starts, span_ends, len(word_starts))
    # Split the bytes into chunks: one for each text's leading whitespace, and one per word.
    bounds = np.insert(word_starts, offsets, buffer.offsets)
    lengths = np.diff(bounds)
    keep_mask = np.insert(~removed_mask, offsets[:-1], True)
    kept_bytes = run_sums(lengths * keep_mask, offsets + np.arange(len(offsets)))
    return {
        "text": StringBuffer(
            buffer.data[np.repeat(keep_mask, lengths)], lengths_to_offsets(kept_bytes)
        ).to_arrow(),
        "n_words": np.diff(offsets),
        "n_removed": run_sums(removed_mask, offsets),
    }
