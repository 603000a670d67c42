"""Helpers for running vectorized kernels on a DataFrame's text column and joining the results back to its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_FIELD = "document STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Approximate bytes of text per kernel call, to bound memory usage. A single longer text is never split.
CHUNK_BYTES = 2 << 20


def document_key() -> Column:
    """Return the document join key. It is never null, so rows with a null id or text still join."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def clean_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add each field of the struct ``record`` as a column."""
    struct_col = unique_column_name(df, "record")
    df = df.withColumn(struct_col, record)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def pack_extra_columns(documents: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``, and pack the other columns into a struct so operators cannot overwrite them."""
    extra_columns = struct("*").withField("text", lit(""))
    return documents.select("doc_id", "text", extra_columns.alias("columns_aside"))


def unpack_extra_columns(documents: DataFrame) -> DataFrame:
    """Restore the columns packed by ``pack_extra_columns``, keeping the current value of ``text``."""
    return documents.select(
        col("columns_aside").withField("text", col("text")).alias("row")
    ).select("row.*")


def look_up(df: DataFrame, key: Column, lookup_df: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` as a single struct column, and return the result and that column's name.

    The first column of ``lookup_df`` must be a unique join key. Spark can split skewed partitions in this join
    because nothing downstream needs the rows to be partitioned by key.
    """
    struct_col = unique_column_name(df, "facts")
    key_col = unique_column_name(df, "facts_key")
    packed = lookup_df.select(
        lookup_df[0].alias(key_col), struct(*lookup_df.columns[1:]).alias(struct_col)
    )
    return (
        df.withColumn(key_col, key).join(packed, key_col, "left").drop(key_col),
        struct_col,
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _chunk_slices(
    texts: pa.Array, order: np.ndarray | slice = slice(None)
) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy()[order], dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(
    kernel: Callable[..., Columns],
    output_ddl: str,
    *args: Column,
    by_length: bool = False,
) -> Column:
    """Run ``kernel(texts, *args)`` as an Arrow UDF that returns one struct per text, with schema ``output_ddl``.

    With ``by_length``, texts of similar length are chunked together. Use it when the kernel's cost depends on the
    longest text in a chunk.
    """
    schema = arrow_schema(output_ddl)

    def concat_results(results: Iterator[Columns]) -> pa.Array:
        return pa.concat_arrays(
            [record_batch(result, schema).to_struct_array() for result in results]
        )

    def run(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if not by_length:
            return concat_results(
                kernel(texts[chunk], *(values[chunk] for values in extra_arrays))
                for chunk in _chunk_slices(texts)
            )
        order = np.argsort(pc.binary_length(texts).to_numpy(), kind="stable")
        results = (
            kernel(*(values.take(order[chunk]) for values in (texts, *extra_arrays)))
            for chunk in _chunk_slices(texts, order)
        )
        return concat_results(results).take(np.argsort(order))

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and run the kernel twice.
    return arrow_udf(run, StructType.fromDDL(output_ddl)).asNondeterministic()(
        clean_text(), *args
    )


def flat_map_texts(
    documents: DataFrame, kernel: Callable[..., Columns], output_ddl: str, *args: Column
) -> DataFrame:
    """Build a DataFrame with schema ``output_ddl`` from ``kernel(texts, *args)``, which may emit any number of rows."""
    schema = arrow_schema(output_ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.string())
            for chunk in _chunk_slices(texts):
                yield record_batch(
                    kernel(texts[chunk], *batch[chunk].columns[1:]), schema
                )

    inputs = [
        column.alias(f"input_{i}") for i, column in enumerate([clean_text(), *args])
    ]
    return documents.select(*inputs).mapInArrow(run, output_ddl)


def bounded_sample(
    df: DataFrame, stratum_col: str, row_hash: Column, weight: Column, budget: int
) -> DataFrame:
    """Return a deterministic stratified sample with a total ``weight`` of at most ``budget``, split evenly by stratum.

    ``row_hash`` is a 64-bit hash of the row. Rows are selected in hash order, in buckets that are each a few percent
    the size of all earlier buckets combined, so only a histogram is shuffled. Rows weighing more than half the budget
    are skipped, as are buckets weighing more than half their stratum's quota, such as those with many duplicates.
    """
    bucket = floor(32 * log2(shiftrightunsigned(row_hash, 16) + 1))
    bucketed = df.where(2 * weight <= budget).withColumn("_slot", bucket)
    histogram = bucketed.groupBy(stratum_col, "_slot").agg(
        F.sum(weight).alias("weight")
    )
    quota = budget / size(collect_set(stratum_col).over(Window.partitionBy(lit(0))))
    running_total = F.sum("weight").over(
        Window.partitionBy(stratum_col).orderBy("_slot")
    )
    eligible_buckets = (
        histogram.withColumn("share", quota)
        .where("2 * weight <= share")
        .withColumn("so_far", running_total)
    )
    selected_buckets = eligible_buckets.where("so_far <= share").select(
        stratum_col, "_slot"
    )
    return bucketed.join(
        broadcast(selected_buckets), [stratum_col, "_slot"], "left_semi"
    ).drop("_slot")


def sample_texts(labelled: DataFrame, stratum_col: str, max_bytes: int) -> pa.Table:
    """Collect up to ``max_bytes`` of distinct ``labelled`` rows for model training, shuffled deterministically."""
    hashed = labelled.withColumn("text", clean_text()).withColumn(
        "draw", xxhash64("text")
    )
    row_bytes = octet_length("text").cast("bigint") + 64
    sample = bounded_sample(
        hashed, stratum_col, col("draw"), row_bytes, max_bytes
    ).toArrow()
    distinct = sample.group_by(sample.column_names).aggregate([])
    ordered = distinct.sort_by(
        [(name, "ascending") for name in ("draw", *labelled.columns)]
    )
    return ordered.select(labelled.columns)


def get_text_array(sample: pa.Table) -> pa.Array:
    return sample["text"].combine_chunks().cast(pa.string())
