from __future__ import annotations

from random import Random

from pyspark.sql.types import StructType

import corpus_pipeline
from rowtide.llm.tokens import encode, load_tokenizer
from tests.llm.corpora import (
    SYLLABLES,
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import add_parquet_file, bag

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_docs = {
        doc_id: (generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 15)
    }
    footer = generate_text(rng, 6)
    question = generate_text(rng, 12)
    texts = {
        doc_id: (f"{text}\n{footer}", lang)
        for doc_id, (text, lang) in clean_docs.items()
    }
    texts |= {
        100: (None, None),
        101: ("12 34", "north"),
        102: (footer, "north"),
        103: (f"{clean_docs[2][0]} tor", None),
    }
    texts |= {
        104: (f"{generate_text(rng, 50)} {question}", "north"),
        None: (generate_text(rng, 20_000), "north"),
    }
    rows = [(doc_id, text, lang, None, None) for doc_id, (text, lang) in texts.items()]
    add_parquet_file(
        tmp_path / "benchmark.parquet",
        [(1, question)],
        StructType.fromDDL(ITEMS_SCHEMA),
    )

    df = source_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    remaining_ids, dropped_ids = set(texts), []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == source_df.columns
        stage_input_df = df
        stage(spark, df, str(tmp_path)).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        output_ids = {
            row.doc_id
            for row in (
                df.selectExpr("inline(pieces)") if name == "packing" else df
            ).collect()
        }
        dropped_ids.append(remaining_ids - output_ids)
        remaining_ids = output_ids
    assert dropped_ids == [{100, 101}, {102}, {103}, {104}, set()]
    retained_rows = (
        stage_input_df.where("doc_id IS NOT NULL").orderBy("doc_id").collect()
    )
    assert [(row.text, row.n_chars) for row in retained_rows] == [
        (text, len(text)) for text, _ in clean_docs.values()
    ]
    assert_other_columns_preserved(stage_input_df)
    packed_df = df.selectExpr("tokens", "inline(pieces)")
    packed_df = packed_df.selectExpr(
        "doc_id", "first_token", "slice(tokens, int(offset) + 1, int(n_tokens))"
    )
    tokenizer = load_tokenizer()
    encoded = [
        (row.doc_id, encode(tokenizer, row.text)) for row in stage_input_df.collect()
    ]
    assert bag(packed_df) == bag(
        (doc_id, i, ids[i : i + 8192])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 8192)
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    add_parquet_file(
        tmp_path / "documents.parquet", [], StructType.fromDDL(DOCUMENTS_SCHEMA)
    )
    add_parquet_file(
        tmp_path / "benchmark.parquet", [], StructType.fromDDL(ITEMS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
