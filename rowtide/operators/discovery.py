"""Infer the tables and columns of a JSON feed from ``parse_changes`` output, without a predefined schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    schema_of_variant,
    when,
)

from rowtide.functions.json_values import json_type


def _image_fields() -> Column:
    return col("image").cast("map<string, variant>")


def profile_fields(changes: DataFrame) -> DataFrame:
    """Return the line count and LSN range per topic, top-level row image field and JSON type."""
    fields = changes.select(
        "topic", "lsn", explode(_image_fields()).alias("field_name", "value")
    )
    return fields.groupBy(
        "topic", "field_name", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("lines"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
    )


def infer_field_types(changes: DataFrame) -> DataFrame:
    """Infer a lossless ``data_type`` for each row image field, by ``topic`` and ``name``.

    A field whose non-null values are all strings, all integers or all booleans gets that type; others stay VARIANT.
    """
    fields = changes.select("topic", explode(_image_fields()).alias("name", "value"))
    value_type = nullif(schema_of_variant("value"), lit("VOID"))
    type_checks = {
        name: coalesce(bool_and(value_type == name), lit(False))
        for name in ("STRING", "BIGINT", "BOOLEAN")
    }
    inferred_type = coalesce(
        *(when(all_match, name) for name, all_match in type_checks.items()),
        lit("VARIANT"),
    )
    return fields.groupBy("topic", "name").agg(inferred_type.alias("data_type"))


def discover_columns(
    field_types: DataFrame, topic: str, reserved: Collection[str] = ()
) -> list[Column]:
    """Build the typed columns of a topic from stored ``infer_field_types`` output.

    Underscores are appended to names that are ``reserved`` or collide case-insensitively with another.
    """
    topic_fields = (
        field_types.where(col("topic") == topic).select("name", "data_type").collect()
    )
    columns: dict[str, Column] = {}
    for name, data_type in sorted(
        topic_fields, key=lambda row: (not row.name.islower(), row.name)
    ):
        alias = name or "_"
        while alias.lower() in columns or alias.lower() in reserved:
            alias += "_"
        columns[alias.lower()] = _image_fields()[name].cast(data_type).alias(alias)
    return list(columns.values())
