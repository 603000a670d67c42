"""Report queries that run each operator on the full tables in a data directory. Long outputs are reported as hashes.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from rowtide.llm import quality
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.jaccard import find_near_duplicates
from rowtide.llm.language import fit_language_model, identify_language
from rowtide.llm.lines import drop_common_lines
from rowtide.llm.packing import pack_sequences
from rowtide.llm.personal_data import find_personal_data, fit_tagger
from rowtide.llm.substrings import remove_duplicate_substrings
from rowtide.llm.tokens import load_tokenizer
from rowtide.llm.toxicity import fit_toxicity_model, score_toxicity
from rowtide.llm.urls import ALLOW, BLOCK, filter_urls, create_rule_table

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the document belongs to ``fold``. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _digest(text: Column | str) -> Column:
    return sha2(text, 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` 25% of documents."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_language(
        documents, fit_language_model(documents.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("lang_spans").alias("n_spans")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and report line counts and a hash of each cleaned text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it fails on those alone, and whether it passes all quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=count_cols
    )
    failed_sql = f"n_words < {quality.MIN_WORDS} OR 100 * n_repeat_words > {quality.MAX_REPEAT_PERCENT} * n_words"
    return evaluated.select(
        "doc_id", *count_cols, expr(failed_sql).alias("base_failed"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's verdict under ``URL_RULES`` and the host reputation scores derived from those rules."""
    evaluated = filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of each document's pattern-matched PII, plus all its spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("pii_spans", lambda span: span.by_pattern)
    return find_personal_data(documents, fit_tagger(documents)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        _digest(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained without the ``held_out`` 20% of documents."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    training = documents.where("NOT held_out")
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    model = fit_toxicity_model(training, labels, fit_language_model(training))
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, and report word counts and a hash of the remaining words."""
    cleaned = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _digest(normalized_text).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's placement in packed sequences of 512 to 8,192 tokens, with a hash of each sequence."""
    sequences = pack_sequences(
        read_table(spark, data_dir, "documents"), load_tokenizer()
    )
    tokens_csv = array_join(col("tokens").cast("ARRAY<STRING>"), ",")
    hashed = sequences.withColumn("sequence_sha256", _digest(tokens_csv))
    pieces = hashed.selectExpr(
        "inline(pieces)", "sequence_id", "capacity", "sequence_sha256"
    )
    return pieces.select(
        "doc_id",
        "first_token",
        "n_tokens",
        "sequence_id",
        "offset",
        "capacity",
        "sequence_sha256",
    )
