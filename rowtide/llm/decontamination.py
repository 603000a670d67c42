"""Detect benchmark contamination in documents with a prefix-filtered containment join.

Each window of a benchmark item is a set of positional shingles, ordered by ascending corpus frequency. A document
span that meets the containment threshold must contain one of the first few shingles, so only that prefix is
joined. A matching shingle determines the window's alignment; candidates that fall outside the document bounds are
dropped, and the rest are verified word by word.

Everything runs in Spark SQL. The corpus is scanned twice regardless of benchmark size: once for shingle frequencies
and once for candidates. In both scans, a size-bounded Bloom filter discards nearly all shingles before any shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rowtide.llm.documents import document_key, look_up, with_struct_fields
from rowtide.operators.skew import broadcast_if_small
from rowtide.storage import ScratchDir

# ASCII characters other than digits and lowercase letters. Uppercase letters are lowercased before splitting.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A window matches when at least ``min_percent`` of its shingles appear at the expected offsets.

    The two ``max_*`` settings cap each broadcast at tens of megabytes and do not affect the result.
    A Bloom filter has at most ``max_filter_cells`` 64-bit cells and stays selective up to about ten shingles
    per cell. Above ``max_broadcast_prefixes`` prefix shingles, a sort-merge join replaces the broadcast join.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100
    max_filter_cells: int = 1 << 20
    max_broadcast_prefixes: int = 200_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``, given a benchmark of ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter than the window
    size forms a single window, and an item with no words forms none. ``n_hit`` counts the words covered by any match,
    and ``item_ids`` lists the distinct matched items as sorted strings. An item with a null id counts towards
    ``n_hit`` but is not listed.
    """
    joined, match_col = look_up(
        documents, document_key(), _find_benchmark_matches(documents, benchmark, config)
    )
    return (
        with_struct_fields(joined, col(match_col))
        .drop(match_col)
        .withColumn("contaminated", col("n_hit") > 0)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``. No text is shuffled if they are few enough to broadcast."""
    contaminated = (
        _find_benchmark_matches(documents, benchmark, config)
        .where("n_hit > 0")
        .select("document", "n_hit")
    )
    joined, match_col = look_up(
        documents, document_key(), broadcast_if_small(contaminated)
    )
    return joined.where(isnull(match_col)).drop(match_col)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    with ScratchDir(documents.sparkSession, "contamination") as scratch:
        shingles = scratch.store(_window_shingles(benchmark, config))
        widths = sorted(
            row.width for row in shingles.select("width").distinct().collect()
        )
        corpus = _corpus_shingles(documents, widths or [config.shingle_words])
        counts = (
            _prefilter_shingles(corpus, shingles, config)
            .where("may_match")
            .groupBy("shingle")
            .count()
        )
        prefixes = scratch.store(
            _select_prefix_shingles(shingles.join(counts, "shingle", "left"))
        )
        candidates = _with_excerpts(
            _prefilter_shingles(corpus, prefixes, config), config
        )
        return scratch.keep(
            _aggregate_hits_by_document(
                _verify_candidates(candidates, prefixes, config)
            )
        )


def _words() -> Column:
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, _SEPARATORS), "")


def _shingle_hash(words_col: str, position_col: str, max_width: int) -> Column:
    """Hash the ``width`` words starting at ``position_col``. Collisions only produce extra candidates."""
    return xxhash64(
        *(
            when(col("width") > i, get(words_col, col(position_col) + i))
            for i in range(max_width)
        )
    )


def _window_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item, distinct ``window`` and shingle ``offset``. ``needed`` is the minimum match count."""
    items = benchmark.select(
        col("item_id").cast("string"), _words().alias("words")
    ).where("size(words) > 0")
    starts = sequence(lit(1), greatest(size("words") - config.window_words + 1, lit(1)))
    exploded = items.withColumn("start", explode(starts))
    windows = exploded.select(
        "item_id", F.slice("words", "start", config.window_words).alias("window")
    ).distinct()
    with_width = windows.withColumn(
        "width", least(size("window"), lit(config.shingle_words))
    )
    n_shingles = size("window") - col("width") + 1
    with_threshold = with_width.withColumns(
        {"size": n_shingles, "needed": ceil(n_shingles * config.min_percent / 100)}
    )
    shingles = with_threshold.withColumn(
        "offset", explode(sequence(lit(0), n_shingles - 1))
    )
    return shingles.withColumn(
        "shingle", _shingle_hash("window", "offset", config.shingle_words)
    )


def _corpus_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word and shingle width, with a null position for a text with no words.

    Every row references its document's ``words`` array. The rows are filtered in the same whole-stage codegen loop,
    so the array is never copied.
    """
    tokenized = documents.select(
        document_key().alias("document"), _words().alias("words")
    )
    positions = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).drop("word")
    width = explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    return positions.withColumn("width", width).withColumn(
        "shingle", _shingle_hash("words", "position", widths[-1])
    )


def _prefilter_shingles(
    corpus: DataFrame, target_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add ``may_match`` by probing a Bloom filter built from the materialized ``target_shingles`` table.

    There are no false negatives and few false positives. A hash's high bits select the cell, and its low bits
    select four bits within that cell.
    """
    address_bits = max(
        1, min(target_shingles.count(), config.max_filter_cells).bit_length() - 1
    )
    cell = shiftrightunsigned("shingle", 64 - address_bits)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = target_shingles.groupBy(cell.alias("cell")).agg(
        bit_or(mask).alias("bits")
    )
    probed = corpus.withColumn("cell", cell).join(
        broadcast(bloom_filter), "cell", "left"
    )
    return probed.withColumn("may_match", col("bits").bitwiseAND(mask).eqNullSafe(mask))


def _with_excerpts(prefiltered: DataFrame, config: MatchConfig) -> DataFrame:
    """Return candidate shingles, each with an ``excerpt`` at ``excerpt_start`` covering every window it could be in.

    The first row of each document is always kept to preserve ``n_words``.
    """
    context_words = config.window_words - 1
    excerpt_start = greatest(col("position") - context_words, lit(0))
    return prefiltered.where("may_match OR coalesce(position, 0) = 0").select(
        "document",
        "shingle",
        "position",
        size("words").alias("n_words"),
        excerpt_start.alias("excerpt_start"),
        F.slice("words", excerpt_start + 1, 2 * context_words + 1).alias("excerpt"),
    )


def _select_prefix_shingles(shingle_counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one more than the allowed mismatches, then drop any not in the corpus."""
    frequency_window = Window.partitionBy("item_id", "window").orderBy(
        col("count").asc_nulls_first(), "offset"
    )
    ranked = shingle_counts.withColumn("rank", row_number().over(frequency_window))
    prefixes = ranked.where("rank <= size - needed + 1 AND count IS NOT NULL")
    return prefixes.select("shingle", "item_id", "window", "offset", "size", "needed")


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join candidates to windows, with a null ``hit`` unless the window matches. Spark splits skewed partitions."""
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    width = length - col("size") + 1

    def matches_at_offset(offset: Column) -> Column:
        document_shingle = F.slice(
            "excerpt", start - col("excerpt_start") + offset + 1, width
        )
        return document_shingle == F.slice("window", offset + 1, width)

    # A higher-order function keeps this out of the per-word codegen loop, which would otherwise be too large to compile.
    match_count = size(F.filter(sequence(lit(0), col("size") - 1), matches_at_offset))
    is_match = when(in_bounds, match_count >= col("needed"))
    hit = when(
        is_match,
        struct(
            "item_id",
            struct(start.alias("start"), length.alias("length")).alias("span"),
        ),
    )
    windows = (
        broadcast(prefixes)
        if prefixes.count() <= config.max_broadcast_prefixes
        else prefixes.hint("merge")
    )
    return candidates.join(windows, "shingle", "left").select(
        "document", "n_words", hit.alias("hit")
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    def expand_span(span: Column) -> Column:
        return sequence(span["start"], span["start"] + span["length"] - 1)

    hit_positions = array_distinct(
        flatten(transform(collect_set("hit.span"), expand_span))
    )
    return hits.groupBy("document").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        size(hit_positions).cast("bigint").alias("n_hit"),
        sort_array(collect_set("hit.item_id")).alias("item_ids"),
    )
