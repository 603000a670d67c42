"""Decode and encode topic messages, with a choice of failing on, dropping or reporting invalid ones.

No function shuffles messages. Streaming jobs should call them per micro-batch, with a refreshed registry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    lit,
    pmod,
    raise_error,
    timestamp_micros,
    try_multiply,
    when,
    xxhash64,
)

from rowtide.functions import wire
from rowtide.functions.wire import ReaderSchema
from rowtide.model import MESSAGE_ID
from rowtide.operators.envelopes import image
from rowtide.sources.registry import Coding, SchemaRegistry


def decode(
    df: DataFrame,
    registry: SchemaRegistry,
    reader: ReaderSchema,
    input_col: str = "msg_value",
    output_col: str = "decoded",
    filled: bool = False,
) -> DataFrame:
    """Add the ``wire.decode`` result struct, decoding each value of ``input_col`` with its own writer schema."""
    return registry.with_coded(
        df, **{output_col: _build_decoder(input_col, reader, filled)}
    )


def encode(
    df: DataFrame,
    registry: SchemaRegistry,
    record: Column,
    schema_id: Column,
    output_col: str,
) -> DataFrame:
    """Add the ``wire.encode`` result struct, encoding ``record`` with each row's ``schema_id``."""
    return registry.with_coded(df, **{output_col: _build_encoder(record, schema_id)})


def _build_decoder(
    input_col: str, reader: ReaderSchema, filled: bool = False
) -> Coding:
    payload = col(input_col)
    return wire.schema_id(payload), lambda schemas: wire.decode(
        payload, schemas, reader, filled
    )


def _build_encoder(record: Column, schema_id: Column) -> Coding:
    return schema_id, lambda schemas: wire.encode(record, schema_id, schemas)


def outcome(input_col: str = "msg_value") -> Column:
    """Return the status of a value after ``decode``: "null", "decoded", or its error."""
    return when(isnull(input_col), "null").otherwise(
        coalesce("decoded.error", lit("decoded"))
    )


def strict_decode_error(input_col: str = "msg_value") -> Column:
    """Return the first validation error for a value after ``decode``, or null if it is a complete row."""
    return (
        when(isnull(input_col), "null_value")
        .when(isnotnull("decoded.error"), "undecodable")
        .when(isnotnull("decoded.missing_field"), "missing_field")
        .when(isnotnull("decoded.null_field"), "null_field")
        .when(isnotnull("decoded.mistyped_field"), "wrong_type")
    )


def decode_strict(
    messages: DataFrame,
    registry: SchemaRegistry,
    reader: ReaderSchema,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``keep`` and the reader's columns. Any ``strict_decode_error`` fails the job with the message ID."""
    error = strict_decode_error()
    detail = coalesce(
        *(
            f"decoded.{name}"
            for name in ("error", "missing_field", "null_field", "mistyped_field")
        )
    )
    error_message = format_string(
        "bad message in topic %s, partition %d, offset %d: %s", *MESSAGE_ID, error
    )
    # Apply the check as a filter so that column pruning cannot remove it.
    validity_check = when(error.isNull(), True).otherwise(
        raise_error(concat_ws(" ", error_message, detail))
    )
    return (
        decode(messages, registry, reader)
        .where(validity_check)
        .select(*keep, "decoded.record.*")
    )


def decode_lenient(
    df: DataFrame,
    registry: SchemaRegistry,
    reader: ReaderSchema,
    input_col: str = "msg_value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``keep`` and the reader's columns, dropping rows that fail to decode."""
    return (
        decode(df, registry, reader, input_col)
        .where(isnotnull("decoded.record"))
        .select(*keep, "decoded.record.*")
    )


def decode_report(
    df: DataFrame,
    registry: SchemaRegistry,
    reader: ReaderSchema,
    input_col: str = "msg_value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode non-null values into the reader's columns, reporting ``error`` and ``failed_bytes`` on failure."""
    decoded = decode(df.where(isnotnull(input_col)), registry, reader, input_col)
    failed_bytes = when(isnotnull("decoded.error"), col(input_col)).alias(
        "failed_bytes"
    )
    return decoded.select(*keep, "decoded.error", failed_bytes, "decoded.record.*")


def decode_key_value(
    messages: DataFrame,
    registry: SchemaRegistry,
    key_reader: ReaderSchema,
    value_reader: ReaderSchema,
) -> DataFrame:
    """Add the decoded ``key`` and ``value`` records, each with a status of "null", "ok" or "error"."""
    decoders = {
        "key": _build_decoder("msg_key", key_reader),
        "value": _build_decoder("msg_value", value_reader),
    }
    df = registry.with_coded(messages, **decoders)
    for part in decoders:
        status = (
            when(isnull(f"msg_{part}"), "null")
            .when(isnull(f"{part}.error"), "ok")
            .otherwise("error")
        )
        df = df.withColumns({f"{part}_status": status, part: col(f"{part}.record")})
    return df


def decode_subject(
    messages: DataFrame, registry: SchemaRegistry, subject: str, reader: ReaderSchema
) -> DataFrame:
    """Decode non-null values, setting ``reason`` for those that fail to decode or do not belong to ``subject``."""
    in_subject = col("decoded.schema_id").isin(
        [version.schema_id for version in registry.versions(subject)]
    )
    decoded = decode(messages.where(isnotnull("msg_value")), registry, reader)
    return decoded.withColumn(
        "reason", coalesce("decoded.error", when(~in_subject, "other_subject"))
    )


def validate_against_table(
    df: DataFrame, registry: SchemaRegistry, reader: ReaderSchema, input_col: str
) -> DataFrame:
    """Validate whole records against a table with the reader's columns, as a warehouse does on insert.

    ``verdict`` is "dropped" for a value that does not decode, "rejected" for a record with an unknown or
    mistyped field (described by ``reason`` and ``field_name``), and "accepted" otherwise.
    """
    unknown = col("decoded.unknown_field")
    mistyped = col("decoded.mistyped_field")
    reason = when(unknown.isNotNull(), "unknown_field").when(
        mistyped.isNotNull(), "wrong_type"
    )
    verdict = (
        when(isnull("decoded.record"), "dropped")
        .when(reason.isNotNull(), "rejected")
        .otherwise("accepted")
    )
    return decode(df, registry, reader, input_col).select(
        *df.columns,
        verdict.alias("verdict"),
        "decoded.schema_id",
        reason.alias("reason"),
        coalesce(unknown, mistyped).alias("field_name"),
        "decoded.record",
    )


def encode_records(
    flattened: DataFrame, registry: SchemaRegistry, num_partitions: int
) -> DataFrame:
    """Encode flattened records as messages, using the latest version of each topic's key and value subjects.

    Adds the message columns and ``reason``, which explains why a record cannot be published. Messages are hash
    partitioned by key and use the record number as their offset, preserving per-key order without a shuffle.
    """
    df = flattened
    for part in ("key", "value"):
        df = registry.with_latest_id(
            df, concat("topic", lit(f"-{part}")), f"_{part}_schema"
        )
    df = registry.with_coded(
        df,
        _key=_build_encoder(col("record_key"), col("_key_schema")),
        _value=_build_encoder(col("row"), col("_value_schema")),
    )
    has_key = isnotnull("record_key")
    reason = (
        when(image().isNull(), "no_image")
        .when(isnull("topic"), "no_topic")
        .when(isnull("_value_schema") | isnull("_key_schema"), "no_subject")
        .when(isnotnull("_value.misfit"), concat(lit("value_misfit:"), "_value.misfit"))
        .when(isnotnull("_key.misfit"), concat(lit("key_misfit:"), "_key.misfit"))
    )
    partition_hash = when(has_key, xxhash64("_key.payload")).otherwise(
        xxhash64("record_no")
    )
    sent_at = timestamp_micros(try_multiply("envelope.ts_ms", lit(1000)))
    message_cols = {
        "reason": reason,
        "partition_no": pmod(partition_hash, lit(num_partitions)),
        "msg_offset": col("record_no"),
        "msg_key": col("_key.payload"),
        "msg_value": col("_value.payload"),
        "msg_ts": sent_at,
        "ts_type": when(sent_at.isNull(), -1).otherwise(0),
    }
    return df.withColumns(message_cols).drop(
        "_key", "_value", "_key_schema", "_value_schema"
    )


def reencode(
    messages: DataFrame, registry: SchemaRegistry, subject: str, version_no: int
) -> DataFrame:
    """Re-encode each value with the given version of ``subject``, adding ``converted`` and ``status``.

    Fields match by name: extra fields are dropped, missing ones take the version's default, and ints are widened.
    """
    target = registry.version(subject, version_no)
    decoded = decode(messages, registry, ReaderSchema.from_avro(target.schema_json))
    is_compatible = isnull("decoded.missing_field") & isnull("decoded.mistyped_field")
    encoded = encode(
        decoded,
        registry,
        when(is_compatible, col("decoded.record")),
        lit(target.schema_id),
        "encoded",
    )
    status = (
        when(isnull("msg_value"), "tombstone")
        .when(isnotnull("decoded.error"), "undecodable")
        .when(isnull("encoded.payload"), "incompatible")
        .otherwise("converted")
    )
    return encoded.select(
        *messages.columns,
        status.alias("status"),
        col("encoded.payload").alias("converted"),
    )
