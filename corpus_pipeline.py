"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.documents import unpack_extra_columns, pack_extra_columns
from rowtide.llm.jaccard import drop_near_duplicates
from rowtide.llm.language import UNDETERMINED, fit_language_model, identify_language
from rowtide.llm.lines import drop_common_lines
from rowtide.llm.packing import pack_sequences
from rowtide.llm.queries import read_table
from rowtide.llm.tokens import load_tokenizer
from rowtide.storage import new_work_dir, write_table

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or in which no language accounts for at least half of the words.

    The model is trained on the input's ``lang`` column, so every document is dropped if none is labelled.
    """
    predictions = identify_language(pack_extra_columns(docs), fit_language_model(docs))
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_extra_columns(predictions.where(is_identified))


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, then drop blank documents."""
    stripped_docs = unpack_extra_columns(drop_common_lines(pack_extra_columns(docs)))
    non_blank_docs = stripped_docs.where(col("text").rlike(r"[^\x20\x09-\x0D]"))
    return non_blank_docs.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences. Each sequence lists its document segments in ``pieces``."""
    return pack_sequences(docs, load_tokenizer())


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_work_dir(spark, name))
    return docs
