"""Parsers for CDC envelopes captured as JSON Lines. All functions also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    is_variant_null,
    isnotnull,
    lit,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions.columns import is_delete
from rowtide.functions.frames import with_computed_once
from rowtide.functions.json_values import (
    is_valid_json,
    extract_fields,
    parse_json_with_checksum,
    cast_if_type_matches,
)
from rowtide.model import BIGINT, OPS, ORIGIN_SCHEMA, STRING

CHANGE = "change"
TOMBSTONE = "tombstone"
BAD = "bad"

ENVELOPE_FIELDS = ("lsn", "source_ts_ms", "tx_id", "capture_ts_ms")


def parse_lines(lines: DataFrame, key: str | None = "id") -> DataFrame:
    """Classify each ``line_text`` and extract its envelope fields.

    Adds ``status``, ``topic``, ``op``, the ``ENVELOPE_FIELDS``, the ``key`` column and ``image``. The image is the
    before image for deletes and the after image otherwise. It stays untyped because one feed contains many tables.
    A line is a change if it is a single, strictly valid JSON object with a known operation, a topic, an LSN and
    an integer key. If ``key`` is None, the caller is responsible for validating each table's key.
    """
    envelope, source = col("_own"), col("_source")
    server, schema, table = (
        cast_if_type_matches(source[part], STRING)
        for part in ("name", "schema", "table")
    )
    integer_fields = dict(
        zip(
            ENVELOPE_FIELDS,
            (source["lsn"], source["ts_ms"], source["tx_id"], envelope["ts_ms"]),
            strict=True,
        )
    )
    is_complete = col("op").isin(*OPS) & isnotnull("topic") & isnotnull("lsn")
    if key is not None:
        integer_fields[key] = extract_fields(col("_image"), [key])[key]
        is_complete &= isnotnull(key)
    parsed = with_computed_once(
        _with_json_parts(lines),
        _intact=is_valid_json(col("_sealed"), col("line_text")),
        _is_null=envelope.isNull()
        & is_variant_null(try_variant_get("_sealed", "$[0]", "variant")),
        topic=concat(server, lit("."), schema, lit("."), table),
        op=col("_op"),
        image=col("_image"),
        **{
            name: cast_if_type_matches(value, BIGINT)
            for name, value in integer_fields.items()
        },
    )
    status = (
        when(col("_intact") & is_complete, CHANGE)
        .when(expr("_intact AND _is_null"), TOMBSTONE)
        .otherwise(BAD)
    )
    return parsed.select(
        *lines.columns, status.alias("status"), "topic", "op", *integer_fields, "image"
    )


def _with_json_parts(lines: DataFrame) -> DataFrame:
    """Parse each line and extract shared fields into intermediate columns to avoid repeated lookups."""
    parsed_json = col("_sealed")
    before, after = (
        try_variant_get(parsed_json, f"$[0].{field}", "variant")
        for field in ("before", "after")
    )
    return (
        lines.withColumn("_sealed", parse_json_with_checksum(col("line_text")))
        .withColumn("_own", extract_fields(parsed_json, ["op", "ts_ms"], "$[0]"))
        .withColumn(
            "_source", extract_fields(parsed_json, ORIGIN_SCHEMA.names, "$[0].source")
        )
        .withColumn("_op", cast_if_type_matches(col("_own.op"), STRING))
        .withColumn("_image", when(is_delete("_op"), before).otherwise(after))
    )


def parse_changes(lines: DataFrame, key: str = "id") -> DataFrame:
    """Parse ``lines`` with ``parse_lines`` and return only the valid change events."""
    return (
        parse_lines(lines, key)
        .where(col("status") == CHANGE)
        .drop("status", "line_text")
    )


def image_columns(
    schema: StructType, int_to_string_cols: Collection[str] = ()
) -> list[Column]:
    """Return the fields of ``image`` as typed columns. Missing fields and JSON type mismatches become null.

    String columns in ``int_to_string_cols`` also accept integers, to support source columns whose type changed.
    """
    image = extract_fields(col("image"), schema.names)
    return [
        cast_if_type_matches(
            image[field.name], field.dataType, field.name in int_to_string_cols
        ).alias(field.name)
        for field in schema
    ]
