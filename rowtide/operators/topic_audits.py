"""Audits of topic messages: schema usage, schema drift, decode errors and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    min_by,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions import wire
from rowtide.functions.wire import ReaderSchema
from rowtide.model import LSN, MESSAGE_ID, PARTITION_KEY, SourceTable
from rowtide.operators.codec import decode, decode_lenient, strict_decode_error
from rowtide.operators.positions import build_offset_bitmaps, count_offsets_below
from rowtide.operators.skew import KeyOrder, lookup_join, max_before
from rowtide.sources.registry import SchemaRegistry
from rowtide.storage import materialize


def schema_usage(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Summarize schema usage for the keys and values of each topic. Only headers are parsed."""
    unpivoted = messages.selectExpr(
        "topic",
        "msg_ts",
        "stack(2, 'key', msg_key, 'value', msg_value) AS (side, bytes)",
    )
    headers = unpivoted.where(wire.has_header(col("bytes"))).withColumn(
        "header", wire.header("bytes")
    )
    usage = headers.groupBy("topic", "side", "header").agg(
        count("*").alias("messages"),
        F.sum(octet_length("bytes")).alias("total_bytes"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    catalog = registry.catalog()
    resolved = usage.withColumn("schema_id", wire.schema_id(col("header"))).join(
        catalog, "schema_id", "left"
    )
    return resolved.select(
        "topic",
        "side",
        *catalog.columns,
        "messages",
        "total_bytes",
        "first_ts",
        "last_ts",
    )


def schema_drift(
    messages: DataFrame, registry: SchemaRegistry, table_schema: StructType
) -> DataFrame:
    """Report extra, missing or retyped fields in the schemas in use, compared with ``table_schema``.

    In the output, ``messages`` counts the values that decode with the schema, and ``filled`` those with the field set.
    """
    decoded = decode(
        messages.where("msg_value IS NOT NULL"), registry, ReaderSchema(), filled=True
    )
    fill_patterns = (
        decoded.where("decoded.error IS NULL")
        .groupBy("topic", "decoded.schema_id", "decoded.filled")
        .count()
    )
    drift = wire.detect_schema_drift(
        col("schema_json"), ReaderSchema.for_table(table_schema)
    )
    differences = registry.texts().select("schema_id", inline(drift))
    return (
        fill_patterns.join(differences, "schema_id")
        .groupBy("topic", "schema_id", "field_name", "drift")
        .agg(
            F.sum("count").alias("messages"),
            expr("sum(IF(get(filled, place), count, 0)) AS filled"),
        )
    )


def find_strict_load_blockers(
    messages: DataFrame, registry: SchemaRegistry, reader_schema: ReaderSchema
) -> DataFrame:
    """Find the first message in each partition that would fail a strict load, and count the valid ones before it."""
    validated = decode(messages, registry, reader_schema).select(
        *MESSAGE_ID, strict_decode_error().alias("fault")
    )
    # Decode messages only once, then use the offset bitmaps to count the messages below any given offset.
    bitmaps = materialize(
        build_offset_bitmaps(validated, F.min("msg_offset").alias("low"), per=["fault"])
    )
    first_errors = (
        bitmaps.where("fault IS NOT NULL")
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("low").alias("first_bad_offset"),
            min_by("fault", "low").alias("first_fault"),
        )
    )
    message_count = bit_count("bits")
    loadable_count = when(isnull("first_bad_offset"), message_count).otherwise(
        count_offsets_below("first_bad_offset")
    )
    totals = (
        lookup_join(bitmaps, first_errors, PARTITION_KEY)
        .groupBy(*first_errors.columns)
        .agg(
            F.sum(message_count).alias("messages"),
            F.sum(when(isnotnull("fault"), message_count).otherwise(0)).alias(
                "bad_messages"
            ),
            F.sum(loadable_count).alias("good_before"),
        )
    )
    return totals.selectExpr(
        *PARTITION_KEY,
        "messages",
        "bad_messages",
        "first_bad_offset",
        "first_fault AS fault",
        "good_before",
    )


def find_out_of_order_messages(
    messages: DataFrame, registry: SchemaRegistry, table: SourceTable
) -> DataFrame:
    """Find messages that follow a higher LSN for the same key and partition. ``resent`` flags redeliveries."""
    row_key = [table.key, *PARTITION_KEY]
    change_key = [table.key, *PARTITION_KEY, LSN]
    reader_schema = ReaderSchema.for_table(table.changelog_schema, table.key, LSN)
    changes = materialize(
        decode_lenient(messages, registry, reader_schema, keep=MESSAGE_ID).dropna()
    )
    with_high_lsn = KeyOrder.fit(changes, row_key, ["msg_offset"]).scan(
        changes, high_lsn=max_before(LSN)
    )
    out_of_order = materialize(with_high_lsn.where(col(LSN) < col("high_lsn")))
    first_offsets = changes.groupBy(*change_key).agg(
        F.min("msg_offset").alias("first_offset"), count("*").alias("copies")
    )
    joined = lookup_join(out_of_order, first_offsets.where("copies > 1"), change_key)
    is_resent = expr("coalesce(first_offset < msg_offset, false) AS resent")
    return joined.select(*MESSAGE_ID, table.key, LSN, "high_lsn", is_resent)
